"""Checks on a loaded catalogue: column profile, re-listings and title spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import normalize_title
from cinelytics.sources.tables import FILM_COLUMNS

_TEXT_COLUMNS = {"title", "actor", "director", "genre", "language"}


def film_column_profile(films: DataFrame) -> DataFrame:
    """Per catalogue column: rows, nulls, empty strings and distinct non-null values.

    The table is unpivoted into (column, value text) once and counted per
    distinct value, so all ten distinct counts come from one shuffle that is
    reduced map-side, instead of ten separate distinct aggregations.
    Decimals are compared by value: every rating has one decimal place, so
    its text is canonical.
    """
    cells = films.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(name).cast("string").alias("value"),
                 F.lit(name in _TEXT_COLUMNS).alias("is_text"))
        for name in FILM_COLUMNS])))
    per_value = (cells.groupBy("column_name", "value", "is_text")
                 .agg(F.count(F.lit(1)).alias("n")))
    counted = (per_value.groupBy("column_name")
               .agg(F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("nulls"),
                 F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("empties"),
                 F.count("value").alias("distinct_values")))
    # An empty catalogue still has its columns.
    names = films.sparkSession.createDataFrame([(name,) for name in FILM_COLUMNS], "column_name string")
    return names.join(counted, "column_name", "left").na.fill(0)


FILM_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, "
    + (f"count(*) FILTER (WHERE {name} = '')" if name in _TEXT_COLUMNS else "CAST(0 AS BIGINT)")
    + f" AS empties, count(DISTINCT {name}) AS distinct_values FROM films"
    for name in FILM_COLUMNS)


def duplicate_listings(films: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but the listing id (null equals null).

    Grouping compares nulls as equal, which is exactly the re-listing rule.
    """
    keys = [c for c in FILM_COLUMNS if c != "film_id"]
    return (films.groupBy(*keys)
            .agg(F.min("film_id").alias("first_film_id"), F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") >= 2)
            .select("first_film_id", "listings", "title", "year", "language"))


DUPLICATE_LISTINGS_SQL = """
SELECT min(film_id) AS first_film_id, count(*) AS listings, title, year, language
FROM films GROUP BY title, year, rating, reviews, popularity, actor, director, genre, language
HAVING count(*) >= 2
"""


def normalized_title_counts(films: DataFrame) -> DataFrame:
    """Films per normalised title and how many raw spellings map to it.

    Normalising is NFC, full case folding and collapsed Unicode white space.
    Distinct raw titles are normalised once each, then the counts per raw
    title are summed per normalised title, so the Python step sees each
    spelling once, not each row.
    """
    per_title = (films.where(F.col("title").isNotNull())
                 .groupBy("title").agg(F.count(F.lit(1)).alias("n")))
    normalised = per_title.withColumn("norm_title", normalize_title(F.col("title")))
    return (normalised.where(F.col("norm_title") != "")
            .groupBy("norm_title")
            .agg(F.sum("n").alias("films"), F.count(F.lit(1)).alias("spellings")))
