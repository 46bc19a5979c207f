"""Users' visits followed live: lookups and opened films, split by 30 minutes without either.

The stream keeps one small state per user and half hour, never a whole visit:
events of one half hour always belong together, so visits are put together from
those pieces when they are read, and open visits show as well.  A user with
a large share of all events is spread over their half hours.

An event received over three days after it happened is late and goes to a
table of its own.  The watermark follows the slower of the two streams, once
both have delivered since the last start, and a piece is forgotten when no event
that counts can fall into it any more.  It is taken from
the earlier of event and arrival time, so a clock that runs ahead cannot close
pieces too early.  Both streams must arrive in the order of ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.streaming.common import (landing_stream, read_upserts, state_partitions, upsert_writer,
                                         with_trigger)
from cinelytics.streaming.lookup_answers import REQUEST_SCHEMA
from cinelytics.streaming.lookup_openings import OPENING_SCHEMA

GAP_MINUTES = 30
LATE_DAYS = 3
PIECE_KEYS = ["user_id", "piece", "seen_from"]
PIECE_COLUMNS = ["first_at", "last_at", "lookups", "openings", "films"]


def _is_late() -> Column:
    return F.col("received_at") > F.col("at") + F.expr(f"INTERVAL {LATE_DAYS * 24} HOURS")


def _events(requests: DataFrame, opens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lookups and openings of known users, with the time they happened as ``at``."""
    known = F.col("user_id").isNotNull()
    return (requests.where(known).select("user_id", F.col("requested_at").alias("at"), "received_at", "request_id"),
            opens.where(known).select("user_id", F.col("opened_at").alias("at"), "received_at", "open_id", "film_id"))


def visit_pieces(requests: DataFrame, opens: DataFrame) -> DataFrame:
    """One row per user and half hour with events, for streams and tables alike; repeated rows count once."""
    asked, opened = (
        events.where(~_is_late()).withColumn("seen", F.least("at", "received_at"))
        .withWatermark("seen", f"{LATE_DAYS} days") for events in _events(requests, opens))
    piece = F.floor(F.unix_micros("at") / F.lit(GAP_MINUTES * 60_000_000))
    return (asked.unionByName(opened, allowMissingColumns=True)
            .groupBy("user_id", piece.alias("piece"), F.window("seen", f"{GAP_MINUTES} minutes").alias("seen"))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"),
                 F.size(F.collect_set("request_id")).cast("bigint").alias("lookups"),
                 F.size(F.collect_set("open_id")).cast("bigint").alias("openings"),
                 F.collect_set("film_id").alias("films"))
            .select("user_id", "piece", F.col("seen.start").alias("seen_from"), *PIECE_COLUMNS))


def visits_from_pieces(pieces: DataFrame) -> DataFrame:
    """Visits: user_id, visit_start, visit_end, lookups, openings and the number of different films opened."""
    earlier = Window.partitionBy("user_id").orderBy("first_at", "last_at", "piece", "seen_from")
    last_before = F.max("last_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("starts", F.when(F.col("first_at") <= last_before + F.expr(f"INTERVAL {GAP_MINUTES} MINUTES"), 0).otherwise(1))
    numbered = starts.withColumn("visit", F.sum("starts").over(
        earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per film opened in a piece; the first one carries the piece's counts.
    spread = numbered.select("user_id", "visit", "first_at", "last_at", "lookups", "openings",
                             F.posexplode_outer("films").alias("place", "film_id"))
    counts = F.coalesce("place", F.lit(0)) == 0
    return (spread.groupBy("user_id", "visit")
            .agg(F.min("first_at").alias("visit_start"), F.max("last_at").alias("visit_end"),
                 F.sum(F.when(counts, F.col("lookups")).otherwise(0)).alias("lookups"),
                 F.sum(F.when(counts, F.col("openings")).otherwise(0)).alias("openings"),
                 F.countDistinct("film_id").alias("films"))
            .drop("visit"))


USER_VISITS_SQL = f"""
WITH e AS (
  SELECT DISTINCT user_id, requested_at AS t, received_at, request_id, NULL AS open_id, NULL AS film_id
  FROM lookup_requests UNION ALL
  SELECT DISTINCT user_id, opened_at, received_at, NULL, open_id, film_id FROM film_opens),
g AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL {GAP_MINUTES} MINUTE THEN 0 ELSE 1 END AS s
      FROM e WHERE user_id IS NOT NULL AND received_at <= t + INTERVAL {LATE_DAYS * 24} HOUR
      WINDOW w AS (PARTITION BY user_id ORDER BY t, request_id, open_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t, request_id, open_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, count(request_id) AS lookups,
       count(open_id) AS openings, count(DISTINCT film_id) AS films
FROM n GROUP BY user_id, visit
"""


def start_user_visits(spark: SparkSession, requests_landing: str, opens_landing: str, out: str, checkpoint: str,
                      trigger_available_now: bool = False, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start following visits from lookups and openings that land in the two folders."""
    pieces = visit_pieces(landing_stream(spark, requests_landing, REQUEST_SCHEMA, max_files_per_trigger),
                          landing_stream(spark, opens_landing, OPENING_SCHEMA, max_files_per_trigger))
    writer = (pieces.writeStream.outputMode("update").foreachBatch(upsert_writer(out))
              .option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        return with_trigger(writer, trigger_available_now, interval).start()


def start_late_events(spark: SparkSession, requests_landing: str, opens_landing: str, out: str, checkpoint: str,
                      trigger_available_now: bool = False, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start writing the late lookups and openings, as delivered, to the Parquet table at ``out``."""
    asked, opened = _events(landing_stream(spark, requests_landing, REQUEST_SCHEMA, max_files_per_trigger),
                            landing_stream(spark, opens_landing, OPENING_SCHEMA, max_files_per_trigger))
    writer = (asked.unionByName(opened, allowMissingColumns=True).where(_is_late())
              .writeStream.format("parquet").outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger_available_now, interval).start()


def read_user_visits(spark: SparkSession, out: str) -> DataFrame:
    """All visits so far, those still open included."""
    return visits_from_pieces(read_upserts(spark, out, PIECE_KEYS, PIECE_COLUMNS))
