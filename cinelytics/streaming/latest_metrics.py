"""A per-film table of the newest metrics, kept current from the snapshot stream.

The stream is aggregated per film with ``max`` over structs that order
snapshots by observation time, arrival time and values; the aggregate's
state lives in the checkpoint, so a snapshot of any lateness updates the
film if it is newer, and an exact re-delivery changes nothing.  Each
micro-batch's updated films are written as a batch of upserts; the current
table is each film's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.operators.snapshots import METRICS, snapshot_order
from cinelytics.streaming.common import (compact_upserts, landing_stream, read_upserts,
                                         state_partitions, upsert_writer, with_trigger)

SNAPSHOT_SCHEMA = ("film_id bigint, observed_at timestamp, rating decimal(3,1), reviews bigint, "
                   "popularity bigint, ingested_at timestamp")
COLUMNS = ["last_observed", *METRICS]


def start_latest_metrics(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         trigger_available_now: bool = False, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Start maintaining the per-film latest metrics from snapshots landing under ``landing``."""
    snapshots = landing_stream(spark, landing, SNAPSHOT_SCHEMA, max_files_per_trigger)
    latest = (snapshots.groupBy("film_id")
              .agg(F.max("observed_at").alias("last_observed"),
                   *[F.max(snapshot_order(m)).alias(f"_{m}") for m in METRICS]))
    upserts = latest.select("film_id", "last_observed",
                            *[F.col(f"_{m}.value").alias(m) for m in METRICS])
    writer = (upserts.writeStream.outputMode("update")
              .foreachBatch(upsert_writer(out))
              .option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        return with_trigger(writer, trigger_available_now, interval).start()


def read_latest_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The current per-film table: each film's row from its latest batch of upserts."""
    return read_upserts(spark, out, ["film_id"], COLUMNS)


def compact_latest_metrics(spark: SparkSession, out: str) -> None:
    """Merge the batches of the per-film table; readers see the same rows."""
    compact_upserts(spark, out, ["film_id"], COLUMNS)
