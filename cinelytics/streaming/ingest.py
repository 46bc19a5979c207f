"""Continuous catalogue ingest: export lines parsed as they land, with a quarantine.

The parsing and validation are the batch ingest's own.  Each line is parsed
once and written by the exactly-once file sink, good rows and bad lines in
partitions of one table, so what has been written equals the batch ingest over
everything that has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.functions.parsing import LINE_CLASS_BAD, LINE_CLASS_GOOD
from cinelytics.plans.ingest import bad_lines, classify_lines, good_rows
from cinelytics.streaming.common import landing_stream, with_trigger

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def start_ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        trigger_available_now: bool = False, interval: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start parsing export lines landing under ``landing`` into the table at ``out``."""
    classified = classify_lines(landing_stream(spark, landing, LINE_SCHEMA, max_files_per_trigger))
    # Good lines keep their fields, bad ones their text.
    kept = (classified.where(F.col("line_class").isin(LINE_CLASS_GOOD, LINE_CLASS_BAD))
            .select("file_name", "line_no", "line_class",
                    F.when(F.col("line_class") == LINE_CLASS_BAD, F.col("value")).alias("value"),
                    F.when(F.col("line_class") == LINE_CLASS_GOOD, F.col("parsed")).alias("parsed")))
    writer = (kept.writeStream.format("parquet").outputMode("append").partitionBy("line_class")
              .option("path", out).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger_available_now, interval).start()


def read_ingested_films(spark: SparkSession, out: str) -> DataFrame:
    """The typed film rows ingested so far."""
    return good_rows(spark.read.parquet(out))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The bad lines set aside so far."""
    return bad_lines(spark.read.parquet(out))
