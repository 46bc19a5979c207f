"""Hourly lookup counts maintained from the request stream.

Requests are de-duplicated on request_id (every id is remembered, since a
copy can come arbitrarily late) and counted per UTC clock hour of
``requested_at``.  No watermark is set: a request counts in its hour
however late it arrives.  Each micro-batch writes the hours it changed; the
current table is each hour's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.streaming.common import (compact_upserts, landing_stream, read_upserts,
                                         state_partitions, upsert_writer, with_trigger)
from cinelytics.streaming.lookup_answers import REQUEST_SCHEMA


# The final hourly counts over every distinct request, stated in DuckDB SQL.
HOURLY_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
       count(*) AS requests, count(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM r GROUP BY 1
"""


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """The same hourly counts computed in one batch, for comparison and backfills."""
    return (requests.distinct().groupBy(F.window("requested_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("anonymous"))
            .select(F.col("window.start").alias("window_start"), "requests", "anonymous"))


def start_hourly_requests(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          trigger_available_now: bool = False, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Start counting requests per hour from requests landing under ``landing``."""
    requests = landing_stream(spark, landing, REQUEST_SCHEMA, max_files_per_trigger)
    hourly = (requests.dropDuplicates(["request_id"])
              .groupBy(F.window("requested_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("anonymous"))
              .select(F.col("window.start").alias("window_start"), "requests", "anonymous"))
    writer = (hourly.writeStream.outputMode("update")
              .foreachBatch(upsert_writer(out))
              .option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        return with_trigger(writer, trigger_available_now, interval).start()


def read_hourly_requests(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly counts."""
    return read_upserts(spark, out, ["window_start"], ["requests", "anonymous"])


def compact_hourly_requests(spark: SparkSession, out: str) -> None:
    """Merge the batches of the hourly table; readers see the same rows."""
    compact_upserts(spark, out, ["window_start"], ["requests", "anonymous"])
