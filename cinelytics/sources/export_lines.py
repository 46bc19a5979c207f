"""Raw catalogue exports: CSV text files read as (file_name, line_no, value).

``spark.read.text`` splits large files across tasks and loses line numbers.
They are recovered exactly without reading a file in one task: within one
split, rows keep their order and get consecutive ids, so a row's place in its
split is its id minus the split's first id; a split's offset in its file is
the number of lines in the splits before it.  Only one row per split is
aggregated and joined back, and that table grows with the number of splits
(about one per 128 MB), not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.parsing import HEADER_LINE
from cinelytics.session import work_path


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based line number."""
    raw = (spark.read.text(path)
           .select("value",
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("row_id")))
    splits = (raw.groupBy("file_name", "split_start")
              .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")))
    earlier = (F.sum("lines").over(Window.partitionBy("file_name").orderBy("split_start")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
               - F.col("lines"))
    # Saved offsets have a known, small size, so the lines are joined where they are read.
    path = work_path(spark, "line-offsets")
    splits.select("file_name", "split_start", "first_id", earlier.alias("before")).write.parquet(path)
    offsets = spark.read.parquet(path)
    return (raw.join(offsets, ["file_name", "split_start"])
            .select("file_name",
                    (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
                    "value"))


def header_line(lines: DataFrame) -> DataFrame:
    """The first line of every file, as the header each export is expected to start with."""
    return (lines.groupBy("file_name")
            .agg(F.min_by("value", "line_no").alias("value")))


def subtract_header(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Every line except those equal to the header, wherever they stand; other repeats stay."""
    return lines.where(F.col("value") != F.lit(header))


HEADER_LINE_SQL = """
SELECT file_name, arg_min(value, line_no) AS value FROM film_lines GROUP BY file_name
"""

SUBTRACT_HEADER_SQL = f"SELECT * FROM film_lines WHERE value <> '{HEADER_LINE}'"
