"""Film figures kept current: stored sums per year, actor, director, genre and language.

A catalogue is kept as versions.  Each version of the stored summaries names
the catalogue version that it describes, so a refresh compares that one with
the newest, sums only the rows that differ - those gone with a minus sign - and
adds them to what is stored.  Refreshing again without a new catalogue changes
nothing, and as the result is a new version, a refresh that breaks off leaves
the earlier summaries in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.snapshots import LATEST_FILM_METRICS_SQL
from cinelytics.sources.versions import latest_run, read_latest, version_path, write_version

GROUPINGS = ("year", "actor", "director", "genre", "language")
MEASURES = {"rating": "decimal(38,1)", "reviews": "decimal(38,0)", "popularity": "decimal(38,0)"}
# The catalogue version that stored summaries describe.
CATALOGUE_RUN = "catalogue_run"


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows that only one version holds, with ``change``: copies more (or, below zero, fewer) than before."""
    rows = after.withColumn("change", F.lit(1))
    if before is not None:
        rows = rows.unionByName(before.withColumn("change", F.lit(-1)))
    return rows.groupBy(*after.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def summed_changes(changes: DataFrame) -> DataFrame:
    """What changed rows add to the figures of each grouping and value."""
    values = F.array(*(F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("value")) for g in GROUPINGS))
    spread = changes.select("change", *MEASURES, F.inline(values)).where(F.col("value").isNotNull())

    def total(of: Column, name: str, kind: str = "bigint") -> Column:
        return F.sum(of * F.col("change")).cast(kind).alias(name)

    figures = [column for m, kind in MEASURES.items() for column in (
        total(F.col(m).isNotNull().cast("int"), f"{m}_count"),
        F.coalesce(total(F.col(m).cast("decimal(19,1)" if m == "rating" else "decimal(19,0)"), f"{m}_sum", kind),
                   F.lit(0).cast(kind)).alias(f"{m}_sum"))]
    return spread.groupBy("grouping", "value").agg(total(F.lit(1), "films"), *figures)


def refresh_film_summaries(spark: SparkSession, catalogue_path: str, summaries_path: str,
                           first: bool = False) -> DataFrame:
    """Bring the stored summaries up to the newest version of the catalogue and return them.

    ``first`` starts them from the whole catalogue.  Columns: grouping, value
    (as text), films, and for rating, reviews and popularity the number of known
    values and their exact sum.  Null values belong to no group.
    """
    newest = latest_run(spark, catalogue_path)
    after = spark.read.parquet(version_path(catalogue_path, newest))
    stored = before = None
    if not first:
        stored = read_latest(spark, summaries_path)
        described = stored.agg(F.max(CATALOGUE_RUN)).first()[0]
        if described == newest:
            return stored.drop(CATALOGUE_RUN)
        # Summaries without a row describe an empty catalogue.
        before = spark.read.parquet(version_path(catalogue_path, described)) if described else None
    totals = summed_changes(changed_rows(before, after))
    if stored is not None:
        kinds = {f.name: f.dataType.simpleString() for f in stored.schema}
        both = stored.drop(CATALOGUE_RUN).unionByName(totals)
        totals = (both.groupBy("grouping", "value")
                  .agg(*(F.sum(c).cast(kinds[c]).alias(c) for c in totals.columns[2:])).where("films > 0"))
    written = write_version(totals.withColumn(CATALOGUE_RUN, F.lit(newest)), summaries_path)
    return spark.read.parquet(written).drop(CATALOGUE_RUN)


# The same figures computed afresh from the catalogue with its newest metrics.
REFRESH_FILM_SUMMARIES_SQL = f"WITH m AS ({LATEST_FILM_METRICS_SQL})" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grouping, CAST({g} AS VARCHAR) AS value, count(*) AS films, "
    + ", ".join(f"count({m}) AS {m}_count, coalesce(sum({m}), 0) AS {m}_sum" for m in MEASURES)
    + f" FROM m WHERE {g} IS NOT NULL GROUP BY {g}" for g in GROUPINGS)
