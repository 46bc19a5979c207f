"""Approximate answers in bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile summary (``percentile_approx``); both keep a
fixed-size sketch per group and task, whatever the data size.

Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), of which
each task keeps one of a fixed size; merging them keeps the error a small
share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.numbers import utc_day
from cinelytics.operators.lookup import distinct_requests

# Relative standard deviation of the HyperLogLog++ sketches: a 1% standard
# error keeps each estimate well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_actors_per_year(films: DataFrame) -> DataFrame:
    """Per release year: exact rows and an estimate of distinct lead actors."""
    dated = films.where(F.col("year").isNotNull())
    return (dated.groupBy("year")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.approx_count_distinct("actor", DISTINCT_RSD).alias("approx_actors")))


APPROX_DISTINCT_ACTORS_PER_YEAR_SQL = """
SELECT year, count(*) AS films, count(DISTINCT actor) AS approx_actors
FROM films WHERE year IS NOT NULL GROUP BY year
"""


def approx_rating_median_per_genre(films: DataFrame) -> DataFrame:
    """Per genre: rated films and an approximate median rating, a value present in the genre."""
    rated = films.where(F.col("genre").isNotNull() & F.col("rating").isNotNull())
    return (rated.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("rated_films"),
                 F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("approx_median")))


def approx_reviews_percentiles(films: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of review counts, with the exact count."""
    reviewed = films.where(F.col("reviews").isNotNull())
    q = F.percentile_approx("reviews", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (reviewed.agg(F.count(F.lit(1)).alias("reviewed_films"), q.alias("q"))
            .select("reviewed_films", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_distinct_films(snapshots: DataFrame) -> DataFrame:
    """Per observation day: exact rows and an estimate of distinct films observed."""
    return (snapshots.groupBy(utc_day(F.col("observed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("film_id", DISTINCT_RSD).alias("approx_distinct_films")))


APPROX_DAILY_DISTINCT_FILMS_SQL = """
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT film_id) AS approx_distinct_films
FROM rating_snapshots GROUP BY 1
"""


def approx_distinct_users_per_day(requests: DataFrame) -> DataFrame:
    """Per request day: exact distinct requests and an estimate of distinct known users."""
    return (distinct_requests(requests)
            .groupBy(utc_day(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users")))


APPROX_DISTINCT_USERS_PER_DAY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT user_id) AS approx_users
FROM r GROUP BY 1
"""


def approx_top_lookup_combos(requests: DataFrame, min_share: float = 0.01,
                             tracked: int = 10_000) -> DataFrame:
    """Lookup combinations holding at least ``min_share`` of requests, found in bounded memory.

    A frequent-items sketch of ``tracked`` combinations per task is merged into
    one; its counts are off by far less than a quarter of ``min_share``.  So
    every combination at or above ``min_share`` passes the threshold of three
    quarters of it, and none below half of it does.
    """
    keys = ["year_text", "language", "genre"]
    present = distinct_requests(requests).dropna(subset=keys)
    most = int(2 / min_share) + 1
    top = present.select(F.to_json(F.struct(*keys)).alias("combo")).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(combo, {most}, {tracked})").alias("top"))
    return (top.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("total") * (0.75 * min_share))
            .select(F.from_json("t.item", "year_text string, language string, genre string").alias("k"),
                    F.col("t.count").alias("approx_requests"))
            .select("k.*", "approx_requests"))
