"""Adding the films of new exports to the stored catalogue.

A film is known by its title, year, people, genre and language; its rating and
counts change over time and do not tell films apart.  Merging writes the added
films first and then a new catalogue version, so a merge that breaks off
leaves the catalogue as it was, and merging again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.ordinal import with_positions
from cinelytics.plans.ingest import INGEST_FILM_LINES_SQL, ingest_film_lines
from cinelytics.sources.tables import FILM_COLUMNS
from cinelytics.sources.versions import read_latest, write_version

_TEXT = ("title", "actor", "director", "genre", "language")
IDENTITY = ["title", "year", "actor", "director", "genre", "language"]


def _known_by(name: str) -> Column:
    """A column of a film's identity; exports write a null text as an empty field."""
    return (F.nullif(F.col(name), F.lit("")) if name in _TEXT else F.col(name)).alias(name)


def films_to_add(lines: DataFrame, films: DataFrame) -> DataFrame:
    """One row per film of the good export lines that ``films`` does not hold.

    The row is the film's last line, by file name and line number.  New ids
    follow the greatest one in use, in the order of those lines.
    """
    measures = ["rating", "reviews", "popularity"]
    exported = (ingest_film_lines(lines).select("file_name", "line_no", *measures, *map(_known_by, IDENTITY))
                .groupBy(*IDENTITY).agg(F.max(F.struct("file_name", "line_no", *measures)).alias("last"))
                .select("last.*", *IDENTITY))
    known = films.select(*map(_known_by, IDENTITY)).distinct()
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"k.{c}")) for c in IDENTITY]
    new = exported.alias("e").join(known.alias("k"), same, "left_anti")
    greatest = films.agg(F.coalesce(F.max("film_id"), F.lit(0))).first()[0]
    return (with_positions(new, ["file_name", "line_no"])
            .withColumn("film_id", F.lit(greatest).cast("bigint") + F.col("position"))
            .select("film_id", "file_name", "line_no", *FILM_COLUMNS[1:]))


def merge_export_films(spark: SparkSession, lines: DataFrame, catalogue_path: str, added_path: str) -> DataFrame:
    """Add the exports' new films to the newest catalogue version; returns them with their file and line.

    ``added_path`` keeps, as versions too, where each added film came from.
    """
    films = read_latest(spark, catalogue_path)
    added = spark.read.parquet(write_version(films_to_add(lines, films), added_path))
    if not added.isEmpty():
        write_version(films.unionByName(added.select(*films.columns)), catalogue_path)
    return added


_BLANK_AS_NULL_SQL = ", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT)

MERGE_EXPORT_FILMS_SQL = f"""
WITH e AS (SELECT * REPLACE ({_BLANK_AS_NULL_SQL}) FROM ({INGEST_FILM_LINES_SQL})),
k AS (SELECT * REPLACE ({_BLANK_AS_NULL_SQL}) FROM films),
newest AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY {", ".join(IDENTITY)}
                                                      ORDER BY file_name DESC, line_no DESC) = 1)
SELECT (SELECT coalesce(max(film_id), 0) FROM films) + row_number() OVER (ORDER BY file_name, line_no) AS film_id,
       file_name, line_no, title, year, rating, reviews, popularity, actor, director, genre, language
FROM newest n WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE {" AND ".join(f"k.{c} IS NOT DISTINCT FROM n.{c}" for c in IDENTITY)})
"""
