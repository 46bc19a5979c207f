"""Comparing the members of hash buckets with each other, however large a bucket is.

Rows of a bucket meet in cells.  A small bucket is one cell; a large one is cut
into blocks, and a cell holds the owners of one block and the members of
another, so that every owner meets every member in exactly one cell.  Cells are
of bounded size and are spread over tasks, which report links without ever
emitting the pairs they compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(spots: DataFrame, member: str, block_rows: int) -> DataFrame:
    """``spots`` with the cells each row takes part in: columns cell, as_owner and as_partner are added.

    ``spots`` has a ``bucket``, the column ``member`` that names who is in it
    and ``own``, True for members that all others must meet.
    """
    large = (spots.groupBy("bucket").agg(F.count("*").alias("_n")).where(F.col("_n") > block_rows)
             .select("bucket", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")).checkpoint())
    blocks = F.coalesce("_blocks", F.lit(1))
    mine = F.pmod(F.xxhash64(member), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)

    def cell(i, j, owner, partner):
        return F.struct(i.alias("i"), j.alias("j"), owner.alias("as_owner"), partner.alias("as_partner"))

    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    as_partner = F.transform(every, lambda i: cell(i, mine, no, yes))
    as_owner = F.transform(every, lambda j: cell(mine, j, yes, no))
    places = (F.when(blocks == 1, F.array(cell(zero, zero, F.col("own"), yes)))
              .when(F.col("own"), F.concat(as_owner, as_partner)).otherwise(as_partner))
    return (spots.join(large, "bucket", "left").withColumn("_cell", F.explode(places))
            .withColumns({"as_owner": F.col("_cell.as_owner"), "as_partner": F.col("_cell.as_partner"),
                          "cell": F.xxhash64("bucket", "_cell.i", "_cell.j")}).drop("_cell", "_blocks"))


def whole_cells(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by ``cell`` in tables of about ``min_bytes`` that never cut a cell."""
    waiting: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        if size >= min_bytes:
            cut = int(np.argmax(cell != last)) if (cell != last).any() else len(cell)
            waiting.append(batch.slice(0, cut))
            if cut < len(cell):
                yield pa.Table.from_batches(waiting)
                waiting, size, batch = [], 0, batch.slice(cut)
        waiting.append(batch)
        size += batch.nbytes
        last = cell[-1] if len(cell) else last
    if waiting:
        yield pa.Table.from_batches(waiting)


def compare_cells(placed: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str,
                  min_bytes: int = 16 << 20) -> DataFrame:
    """``compare`` applied to tables of whole cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, whole_cells(batches, min_bytes))

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def groups(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of the runs of equal keys."""
    bounds = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])).tolist()
    return zip(bounds, [*bounds[1:], len(sorted_keys)]) if len(sorted_keys) else iter(())


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of n nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after
