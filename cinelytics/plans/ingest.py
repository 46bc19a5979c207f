"""Catalogue ingest: raw export lines to a typed film table and a quarantine table.

Every line is classified - header, good or bad - by JVM-side parsing that
cannot throw (see ``cinelytics.functions.parsing``).  Parsing is cheap and
deterministic, so the typed table and the quarantine table are each written
by their own pass over the lines rather than by first saving every parsed
line, which would write the whole input a second time; both passes classify
every line the same way, so the tables partition the non-header lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.parsing import (HEADER_LINE, LINE_CLASS_BAD, LINE_CLASS_GOOD,
                                          LINE_CLASS_HEADER, line_class, parsed_line)
from cinelytics.sources.export_lines import scan_text_lines
from cinelytics.sources.versions import write_version

TYPED_COLUMNS = ["title", "year", "rating", "reviews", "popularity", "actor", "director",
                 "genre", "language"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its class ('header', 'good', 'bad') and parsed fields."""
    parsed = lines.withColumn("parsed", parsed_line(F.col("value")))
    return parsed.withColumn("line_class", line_class(F.col("value"), F.col("parsed")))


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed film rows of the good lines, repeated lines kept."""
    return (classified.where(F.col("line_class") == LINE_CLASS_GOOD)
            .select("file_name", "line_no", *[F.col(f"parsed.{c}").alias(c) for c in TYPED_COLUMNS]))


def bad_lines(classified: DataFrame) -> DataFrame:
    """The raw lines that fail parsing or validation, exactly as stored."""
    return (classified.where(F.col("line_class") == LINE_CLASS_BAD)
            .select("file_name", "line_no", "value"))


def _number_sql(position: int, pattern: str, kind: str) -> str:
    """Whether a numeric field is blank or holds a number of that form and type."""
    text = f"trim(f[{position}], ' ')"
    return f"({text} = '' OR regexp_full_match({text}, '{pattern}') AND TRY_CAST({text} AS {kind}) IS NOT NULL)"


# The same classification in DuckDB SQL: split at every comma, then the field rules.
_CLASSIFIED_SQL = f"""
WITH l AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM film_lines),
c AS (
  SELECT *,
    CASE WHEN value = '{HEADER_LINE}' THEN 'header'
         WHEN len(f) >= 9
          AND {_number_sql(2, "[+-]?[0-9]+", "INTEGER")}
          AND {_number_sql(3, "[0-9]+([.][0-9])?", "DECIMAL(3,1)")}
          AND {_number_sql(4, "[+-]?[0-9]+", "BIGINT")}
          AND {_number_sql(5, "[+-]?[0-9]+", "BIGINT")}
          AND f[9] <> ''
         THEN 'good' ELSE 'bad' END AS cls
  FROM l)
"""


def ingest_film_lines(lines: DataFrame) -> DataFrame:
    """Typed film rows of every good export line; headers dropped, bad lines left out."""
    return good_rows(classify_lines(lines))


INGEST_FILM_LINES_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, f[1] AS title, TRY_CAST(trim(f[2], ' ') AS INTEGER) AS year,
       TRY_CAST(trim(f[3], ' ') AS DECIMAL(3,1)) AS rating, TRY_CAST(trim(f[4], ' ') AS BIGINT) AS reviews,
       TRY_CAST(trim(f[5], ' ') AS BIGINT) AS popularity, f[6] AS actor, f[7] AS director, f[8] AS genre,
       f[9] AS language
FROM c WHERE cls = 'good'
"""


def quarantine_film_lines(lines: DataFrame) -> DataFrame:
    """The export lines that fail parsing or validation."""
    return bad_lines(classify_lines(lines))


QUARANTINE_FILM_LINES_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, value FROM c WHERE cls = 'bad'
"""


def file_line_summary(lines: DataFrame) -> DataFrame:
    """Per export file: lines, header lines, good and bad lines, and whether line 1 is the header."""
    classified = classify_lines(lines)
    cls = F.col("line_class")
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(cls == LINE_CLASS_HEADER, F.lit(1))).alias("header_lines"),
                 F.count(F.when(cls == LINE_CLASS_GOOD, F.lit(1))).alias("good_lines"),
                 F.count(F.when(cls == LINE_CLASS_BAD, F.lit(1))).alias("bad_lines"),
                 F.coalesce(F.bool_or((F.col("line_no") == 1) & (cls == LINE_CLASS_HEADER)),
                            F.lit(False)).alias("first_line_is_header")))


FILE_LINE_SUMMARY_SQL = _CLASSIFIED_SQL + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'header') AS header_lines,
       count(*) FILTER (WHERE cls = 'good') AS good_lines,
       count(*) FILTER (WHERE cls = 'bad') AS bad_lines,
       coalesce(bool_or(line_no = 1 AND cls = 'header'), false) AS first_line_is_header
FROM c GROUP BY file_name
"""


def file_headers(lines: DataFrame) -> DataFrame:
    """The first line of every export file and whether it is exactly the expected header."""
    return (lines.groupBy("file_name")
            .agg(F.min_by("value", "line_no").alias("first_line"))
            .withColumn("is_header", F.col("first_line") == F.lit(HEADER_LINE)))


FILE_HEADERS_SQL = f"""
SELECT file_name, arg_min(value, line_no) AS first_line,
       arg_min(value, line_no) = '{HEADER_LINE}' AS is_header
FROM film_lines GROUP BY file_name
"""


def repeated_data_lines(lines: DataFrame) -> DataFrame:
    """Non-header line values occurring two or more times, with copies and files holding them."""
    data = lines.where(F.col("value") != F.lit(HEADER_LINE))
    return (data.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
            .where(F.col("copies") >= 2))


REPEATED_DATA_LINES_SQL = f"""
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files FROM film_lines
WHERE value <> '{HEADER_LINE}' GROUP BY value HAVING count(*) >= 2
"""


def load_movies_csv(spark, path: str) -> DataFrame:
    """Typed film rows from the CSV export files under ``path``.

    Lines are read with their file and line number, header lines are dropped
    wherever they stand, and only lines passing every field rule are kept.
    """
    return ingest_film_lines(scan_text_lines(spark, path))


@dataclass(frozen=True)
class IngestResult:
    header_lines: int
    good_lines: int
    bad_lines: int
    films_version: str
    quarantine_version: str


def run_ingest(lines: DataFrame, films_path: str, quarantine_path: str) -> IngestResult:
    """Validate every line, write the typed table and the quarantine table, and count.

    Each table gets a new version (see ``cinelytics.sources.versions``), which
    replaces the earlier one for readers without deleting it.  All nine fields
    of every line are validated before a row is written.  The counts come
    from the written versions and the line total; headers are the lines in
    neither table.
    """
    spark = lines.sparkSession
    films_version = write_version(ingest_film_lines(lines), films_path)
    quarantine_version = write_version(quarantine_film_lines(lines), quarantine_path)
    good = spark.read.parquet(films_version).count()
    bad = spark.read.parquet(quarantine_version).count()
    return IngestResult(lines.count() - good - bad, good, bad, films_version, quarantine_version)
