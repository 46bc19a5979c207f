"""The cleaned catalogue: tidy text, one spelling per label, re-listings merged.

Labels repeat, so each distinct spelling is tidied once and the spellings of
one label compete by the number of films that use them.  The result is a small
table of replacements, saved before it is joined: its size is known then, and
an actor or genre that holds a large share of the films is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import tidied
from cinelytics.session import work_path
from cinelytics.sources.tables import FILM_COLUMNS
from cinelytics.sources.versions import write_version

LABELS = ("actor", "director", "genre", "language")
_PEOPLE = ("actor", "director")
# What must be equal for two listings to be one film; titles are compared with their case folded.
_SAME_FILM = ["folded_title", *(c for c in FILM_COLUMNS if c not in ("film_id", "title"))]


def _without_stray_bracket(name: str) -> Column:
    """A person's name without the ']' left over from a list; names with a '[' keep theirs."""
    text = F.col(name)
    return F.when(text.contains("["), text).otherwise(F.translate(text, "]", ""))


def label_spellings(films: DataFrame) -> DataFrame:
    """(label, value, spelling): what every stored value of the four label columns is replaced with.

    Values that differ only in case, composition or white space take the tidied
    spelling of most films, or the least one of several.  Blank values become null.
    """
    cells = films.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("label"), F.col(c).alias("value"),
                 (_without_stray_bracket(c) if c in _PEOPLE else F.col(c)).alias("text")) for c in LABELS))))
    values = (cells.where(F.col("value").isNotNull()).groupBy("label", "value", "text")
              .agg(F.count(F.lit(1)).alias("films")).withColumn("text", tidied("text"))
              .select("label", "value", "films", "text.*"))
    chosen = (values.groupBy("label", "folded", "tidy").agg(F.sum("films").alias("films"))
              .groupBy("label", "folded").agg(F.min(F.struct(-F.col("films"), "tidy"))["tidy"].alias("spelling")))
    return values.join(chosen, ["label", "folded"], "left").select("label", "value", "spelling")


def _tidied_films(films: DataFrame) -> DataFrame:
    """Every listing with tidied text, and its title with the case folded."""
    spark = films.sparkSession
    path = work_path(spark, "label-spellings")
    label_spellings(films).write.parquet(path)
    spellings = spark.read.parquet(path)
    tidy = films.select(*FILM_COLUMNS)
    for label in LABELS:
        own = spellings.where(F.col("label") == label).select(F.col("value").alias(label), "spelling")
        tidy = tidy.join(own, label, "left").drop(label).withColumnRenamed("spelling", label)
    return (tidy.withColumn("text", tidied("title"))
            .select("film_id", F.col("text.tidy").alias("title"), F.col("text.folded").alias("folded_title"),
                    *_SAME_FILM[1:]))


def clean_catalogue(films: DataFrame, catalogue_path: str, listings_path: str) -> DataFrame:
    """Write the cleaned catalogue and the map of its listings as new versions; return the catalogue.

    The catalogue has the columns of ``films`` and ``listings``, the number of
    rows merged into one; the least film_id and its title are kept.  The map
    tells for each ``film_id`` the ``kept_film_id`` that stands for it now.
    """
    spark = films.sparkSession
    path = work_path(spark, "tidied-films")
    _tidied_films(films).write.parquet(path)
    listed = spark.read.parquet(path)
    kept = (listed.groupBy(*_SAME_FILM)
            .agg(F.min(F.struct("film_id", "title")).alias("first"), F.count(F.lit(1)).alias("listings"))
            .select("first.*", *_SAME_FILM, "listings"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in _SAME_FILM]
    write_version(listed.alias("l").join(kept.alias("k"), same)
                  .select("l.film_id", F.col("k.film_id").alias("kept_film_id")), listings_path)
    return spark.read.parquet(write_version(kept.select(*FILM_COLUMNS, "listings"), catalogue_path))
