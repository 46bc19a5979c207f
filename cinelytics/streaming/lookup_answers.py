"""Continuous lookup answers: each request answered once, against the current catalogue.

Re-deliveries are dropped by ``dropDuplicates`` on request_id, whose state
(in the checkpoint's state store) remembers every id seen, since a copy may
come arbitrarily late.  Each new request is joined with film counts per
(year, language, genre), and answers are appended through the exactly-once
file sink.

The counts are aggregated from the catalogue once, when the query starts,
and checkpointed: a stream-static join would otherwise re-read the whole
catalogue in every micro-batch.  Restart the query to answer against a newer
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.operators.lookup import (STATUS_BAD_YEAR, STATUS_NO_MATCH, STATUS_OK)
from cinelytics.functions.text import parse_typed_year
from cinelytics.session import ensure_checkpoint_dir
from cinelytics.streaming.common import landing_stream, state_partitions, with_trigger

REQUEST_SCHEMA = ("request_id bigint, requested_at timestamp, received_at timestamp, "
                  "user_id bigint, year_text string, language string, genre string")


def start_lookup_answers(spark: SparkSession, landing: str, films: DataFrame, out: str,
                         checkpoint: str, trigger_available_now: bool = False,
                         interval: str = "1 minute",
                         max_files_per_trigger: int | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Start answering lookups landing under ``landing``; answers are appended to ``out``."""
    ensure_checkpoint_dir(spark)
    requests = landing_stream(spark, landing, REQUEST_SCHEMA, max_files_per_trigger)
    combos = (films.where(F.col("year").isNotNull() & F.col("language").isNotNull()
                          & F.col("genre").isNotNull())
              .groupBy(F.col("year").alias("parsed_year"), "language", "genre")
              .agg(F.count(F.lit(1)).alias("catalogue_matches"))
              .checkpoint(eager=True))
    asked = (requests.dropDuplicates(["request_id"])
             .withColumn("parsed_year", parse_typed_year(F.col("year_text"))))
    joined = asked.join(combos, ["parsed_year", "language", "genre"], "left")
    matches = F.when(F.col("parsed_year").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("catalogue_matches"), F.lit(0))).cast("bigint")
    status = (F.when(F.col("parsed_year").isNull(), F.lit(STATUS_BAD_YEAR))
              .when(matches > 0, F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_NO_MATCH)))
    answers = joined.select("request_id", status.alias("status"), matches.alias("matches"))
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        return with_trigger(writer, trigger_available_now, interval).start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """The answers written so far, one row per request."""
    return spark.read.parquet(out).select("request_id", "status", "matches")
