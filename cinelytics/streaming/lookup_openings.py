"""Lookups matched with the films opened from them, as both streams arrive.

Lookups and openings are merged into one stream and aggregated per request, so
it does not matter which side comes first or how late.  The earliest time and
the set of films are the same when a row is delivered again.  The set's size is
that of the films opened from one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.streaming.common import (landing_stream, read_upserts, state_partitions, upsert_writer,
                                         with_trigger)
from cinelytics.streaming.lookup_answers import REQUEST_SCHEMA

OPENING_SCHEMA = ("open_id bigint, opened_at timestamp, received_at timestamp, user_id bigint, "
                  "request_id bigint, film_id bigint, stars int")
COLUMNS = ["requested_at", "first_opened_at", "films"]


def match_openings(requests: DataFrame, opens: DataFrame) -> DataFrame:
    """One row per request_id found on both sides, for streams and tables alike."""
    asked = requests.select("request_id", "requested_at", F.lit(True).alias("asked"))
    opened = opens.select("request_id", "opened_at", "film_id", F.lit(True).alias("opened"))
    return (asked.unionByName(opened, allowMissingColumns=True).where(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.min("requested_at").alias("requested_at"), F.min("opened_at").alias("first_opened_at"),
                 F.size(F.collect_set("film_id")).cast("bigint").alias("films"),
                 F.max("asked").alias("asked"), F.max("opened").alias("opened"))
            .where("asked AND opened").select("request_id", *COLUMNS))


MATCH_OPENINGS_SQL = """
SELECT r.request_id, min(r.requested_at) AS requested_at, min(o.opened_at) AS first_opened_at,
       count(DISTINCT o.film_id) AS films
FROM lookup_requests r JOIN film_opens o USING (request_id) GROUP BY 1
"""


def start_lookup_openings(spark: SparkSession, requests_landing: str, opens_landing: str, out: str,
                          checkpoint: str, trigger_available_now: bool = False, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None,
                          partitions: int | None = None) -> StreamingQuery:
    """Start matching lookups and openings that land in the two folders."""
    matched = match_openings(landing_stream(spark, requests_landing, REQUEST_SCHEMA, max_files_per_trigger),
                             landing_stream(spark, opens_landing, OPENING_SCHEMA, max_files_per_trigger))
    writer = (matched.writeStream.outputMode("update").foreachBatch(upsert_writer(out))
              .option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        return with_trigger(writer, trigger_available_now, interval).start()


def read_lookup_openings(spark: SparkSession, out: str) -> DataFrame:
    """The current matches."""
    return read_upserts(spark, out, ["request_id"], COLUMNS)
