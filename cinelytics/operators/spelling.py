"""Misspelt labels and names: repairing failed lookups, and finding variants of one person's name.

Spellings are compared after folding case, composition and white space, and by
the number of edits between them.  Only distinct spellings are compared, so how
many films or lookups hold one makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.edits import pairs_within_edits, within_edits
from cinelytics.functions.text import WHITE_SPACE, normalize_title, parse_typed_year
from cinelytics.operators.lookup import STATUS_OK, answered_requests
from cinelytics.session import ensure_checkpoint_dir

LABEL_EDITS = 2
NAME_EDITS_PERCENT = 15


def _spellings(table: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column with their folded form and number of rows."""
    return (table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("films")).withColumn("text", normalize_title("spelling")))


def repaired_labels(asked: DataFrame, films: DataFrame, column: str, edits: int = LABEL_EDITS) -> DataFrame:
    """For each label asked for, the catalogue's nearest one: (column), meant, folded.

    ``meant`` is the spelling that most films hold, ``folded`` its folded form.
    Of labels equally near, the one with most films wins, then the least.
    """
    known = (_spellings(films, column).where(F.col("text") != "").groupBy("text")
             .agg(F.sum("films").alias("films"),
                  F.min(F.struct((-F.col("films")).alias("n"), "spelling"))["spelling"].alias("meant"))).checkpoint()
    wanted = (asked.select(column).where(F.col(column).isNotNull()).distinct()
              .withColumn("text", normalize_title(column))).checkpoint()
    near = within_edits(wanted.select("text").distinct(), known.select("text"), [], lambda length: edits)
    best = (near.join(known.withColumnRenamed("text", "b"), "b").groupBy(F.col("a").alias("text"))
            .agg(F.min(F.struct("edits", (-F.col("films")).alias("n"), "b", "meant")).alias("best")))
    return wanted.join(best, "text").select(column, F.col("best.meant").alias("meant"), F.col("best.b").alias("folded"))


def repair_failed_lookups(requests: DataFrame, films: DataFrame) -> DataFrame:
    """For every lookup that found nothing: the year, language and genre probably meant, and the films found then.

    White space anywhere in the year is ignored.  A label more than two edits
    from all labels of the catalogue stays unknown (null), and a lookup with
    any part unknown finds no films.
    """
    ensure_checkpoint_dir(films.sparkSession)
    failed = (answered_requests(requests, films).where(F.col("status") != STATUS_OK)
              .select("request_id", parse_typed_year(F.regexp_replace("year_text", WHITE_SPACE, "")).alias("year"),
                      "language", "genre").checkpoint())
    counts = films.groupBy("year", "language", "genre").agg(F.count(F.lit(1)).alias("films"))
    for column in ("language", "genre"):
        folded = _spellings(films, column).select(F.col("spelling").alias(column), F.col("text").alias(f"{column}_folded"))
        counts = counts.join(folded, column)
        labels = repaired_labels(failed, films, column).select(
            F.col(column), F.col("meant").alias(f"{column}_meant"), F.col("folded").alias(f"{column}_folded"))
        failed = failed.join(labels, column, "left")
    keys = ["year", "language_folded", "genre_folded"]
    found = counts.groupBy(*keys).agg(F.sum("films").alias("films")).checkpoint()
    return failed.join(found, keys, "left").select(
        "request_id", "year", F.col("language_meant").alias("language"), F.col("genre_meant").alias("genre"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))


def person_name_variants(films: DataFrame, percent: int = NAME_EDITS_PERCENT) -> DataFrame:
    """Pairs of different actor or director names that are probably spellings of one name.

    Names are variants when the edits between them are at most ``percent`` in a
    hundred of the longer one's length.  Null and blank names are left out.
    """
    ensure_checkpoint_dir(films.sparkSession)
    names = None
    for role in ("actor", "director"):
        own = _spellings(films, role).select(F.lit(role).alias("role"), "text", "films")
        names = own if names is None else names.unionByName(own)
    names = (names.where(F.col("text") != "").groupBy("role", "text").agg(F.sum("films").alias("films"))).checkpoint()
    pairs = (pairs_within_edits(names, ["role"], lambda length: length * percent // 100)
             .select("role", F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits"))
    for side in ("a", "b"):
        pairs = pairs.join(names.select("role", F.col("text").alias(f"name_{side}"), F.col("films").alias(f"films_{side}")),
                           ["role", f"name_{side}"])
    return pairs.select("role", "name_a", "name_b", "edits", "films_a", "films_b")
