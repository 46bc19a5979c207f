"""Positions in a total order without gathering rows in one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned and sorted, written once to the
shared checkpoint folder so that partition membership is fixed, counted per
partition, and each row's position is its partition's offset plus its index
inside the partition.  The offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` with a 1-based bigint column ``name`` following ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()
                           .bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row") + 1)
            .drop("_part", "_row", "_offset"))
