"""The rating-snapshot feed: observed rating, reviews and popularity per listing.

Rows arrive late, are re-delivered, and corrections re-send an observation
with other values and a later ``ingested_at``.  ``clean_snapshots`` keeps one
version per (film, observation time).  Per-film "latest" values are
``max(struct(order keys, value))`` aggregates with map-side partial steps, so
a heavily observed film is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import utc_day
from cinelytics.sources.tables import FILM_COLUMNS
from cinelytics.session import ensure_checkpoint_dir

METRICS = ["rating", "reviews", "popularity"]
LATE_AFTER_SECONDS = 24 * 60 * 60


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """One version per (film_id, observed_at): the latest arrival, then the greatest metrics.

    ``versions`` counts every input row of that observation, repeats included.
    Nulls sort lowest, as they do inside a struct comparison.
    """
    best = F.max(F.struct("ingested_at", "reviews", "rating", "popularity"))
    return (snapshots.groupBy("film_id", "observed_at")
            .agg(best.alias("v"), F.count(F.lit(1)).alias("versions"))
            .select("film_id", "observed_at", "v.rating", "v.reviews", "v.popularity",
                    "v.ingested_at", "versions"))


CLEAN_SNAPSHOTS_SQL = """
SELECT film_id, observed_at, rating, reviews, popularity, ingested_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY film_id, observed_at) AS versions,
         row_number() OVER (PARTITION BY film_id, observed_at
            ORDER BY ingested_at DESC, reviews DESC NULLS LAST, rating DESC NULLS LAST,
                     popularity DESC NULLS LAST) AS rn
  FROM rating_snapshots) WHERE rn = 1
"""


def snapshot_order(metric: str) -> Column:
    """Latest-snapshot order for one metric: a struct that is null when the metric is."""
    return F.when(F.col(metric).isNotNull(),
                  F.struct("observed_at", "ingested_at", "reviews", "rating", "popularity",
                           F.col(metric).alias("value")))


def latest_metrics_per_film(snapshots: DataFrame) -> DataFrame:
    """Per film: last observation time and, per metric, the latest non-null value."""
    return (snapshots.groupBy("film_id")
            .agg(F.max("observed_at").alias("last_observed"),
                 *[F.max(snapshot_order(m)).alias(f"_{m}") for m in METRICS])
            .select("film_id", "last_observed",
                    *[F.col(f"_{m}.value").alias(m) for m in METRICS]))


_ORDER_KEY = "(observed_at, ingested_at, reviews, rating, popularity)"

LATEST_METRICS_PER_FILM_SQL = f"""
SELECT s.film_id, max(s.observed_at) AS last_observed,
       arg_max(s.rating, {_ORDER_KEY}) FILTER (WHERE s.rating IS NOT NULL) AS rating,
       arg_max(s.reviews, {_ORDER_KEY}) FILTER (WHERE s.reviews IS NOT NULL) AS reviews,
       arg_max(s.popularity, {_ORDER_KEY}) FILTER (WHERE s.popularity IS NOT NULL) AS popularity
FROM rating_snapshots s GROUP BY s.film_id
"""


def latest_film_metrics(films: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The catalogue with each metric replaced by its latest observed non-null value.

    Films without a snapshot keep their values, and snapshots of unknown
    films are ignored.  Running it again on its own output gives the same table.
    """
    latest = latest_metrics_per_film(snapshots).drop("last_observed")
    latest = latest.select("film_id", *[F.col(m).alias(f"new_{m}") for m in METRICS])
    merged = films.join(latest, "film_id", "left")
    return merged.select(*[
        F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) if c in METRICS else F.col(c)
        for c in FILM_COLUMNS])


LATEST_FILM_METRICS_SQL = """
WITH o AS (
  SELECT film_id, observed_at, ingested_at, reviews, rating, popularity FROM rating_snapshots),
lr AS (SELECT film_id, arg_max(rating, (observed_at, ingested_at, reviews, rating, popularity)) AS v
       FROM o WHERE rating IS NOT NULL GROUP BY film_id),
lv AS (SELECT film_id, arg_max(reviews, (observed_at, ingested_at, reviews, rating, popularity)) AS v
       FROM o WHERE reviews IS NOT NULL GROUP BY film_id),
lp AS (SELECT film_id, arg_max(popularity, (observed_at, ingested_at, reviews, rating, popularity)) AS v
       FROM o WHERE popularity IS NOT NULL GROUP BY film_id)
SELECT f.film_id, f.title, f.year, coalesce(lr.v, f.rating) AS rating,
       coalesce(lv.v, f.reviews) AS reviews, coalesce(lp.v, f.popularity) AS popularity,
       f.actor, f.director, f.genre, f.language
FROM films f LEFT JOIN lr USING (film_id) LEFT JOIN lv USING (film_id) LEFT JOIN lp USING (film_id)
"""


def late_snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Per observation day: rows, rows more than a day late, and the worst delay in seconds."""
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    return (snapshots.groupBy(utc_day(F.col("observed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay_micros > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(1)))
                 .alias("late_rows"),
                 F.floor(F.max(delay_micros) / F.lit(1_000_000)).cast("bigint")
                 .alias("max_delay_seconds")))


LATE_SNAPSHOT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM rating_snapshots GROUP BY 1
"""


def _first_and_last(rows: DataFrame, value: str) -> DataFrame:
    """Per film: count, earliest and latest observation and the value at each."""
    return (rows.groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min(F.struct("observed_at", F.col(value).alias("value"))).alias("first"),
                 F.max(F.struct("observed_at", F.col(value).alias("value"))).alias("last")))


def reviews_growth_per_film(snapshots: DataFrame) -> DataFrame:
    """Growth of the review count between each film's first and last clean observation."""
    clean = clean_snapshots(snapshots).where(F.col("reviews").isNotNull())
    ends = _first_and_last(clean, "reviews").where(F.col("observations") >= 2)
    return ends.select("film_id",
                       F.col("first.observed_at").alias("first_observed"),
                       F.col("first.value").alias("first_reviews"),
                       F.col("last.observed_at").alias("last_observed"),
                       F.col("last.value").alias("last_reviews"),
                       (F.col("last.value") - F.col("first.value")).alias("growth"))


_CLEAN_CTE = f"WITH c AS ({CLEAN_SNAPSHOTS_SQL})"

REVIEWS_GROWTH_PER_FILM_SQL = _CLEAN_CTE + """
SELECT film_id, min(observed_at) AS first_observed, arg_min(reviews, observed_at) AS first_reviews,
       max(observed_at) AS last_observed, arg_max(reviews, observed_at) AS last_reviews,
       arg_max(reviews, observed_at) - arg_min(reviews, observed_at) AS growth
FROM c WHERE reviews IS NOT NULL GROUP BY film_id HAVING count(*) >= 2
"""


def trending_films(snapshots: DataFrame, films: DataFrame, start: str = "2025-12-01",
                   end: str = "2026-01-01", k: int = 20) -> DataFrame:
    """The ``k`` films whose review count grew most between ``start`` and ``end`` (UTC)."""
    start_ts = F.to_timestamp(F.lit(f"{start} 00:00:00+00:00"))
    end_ts = F.to_timestamp(F.lit(f"{end} 00:00:00+00:00"))
    clean = (clean_snapshots(snapshots)
             .where(F.col("reviews").isNotNull() & (F.col("observed_at") >= start_ts)
                    & (F.col("observed_at") < end_ts)))
    growth = (_first_and_last(clean, "reviews").where(F.col("observations") >= 2)
              .select("film_id", (F.col("last.value") - F.col("first.value")).alias("growth")))
    ensure_checkpoint_dir(films.sparkSession)
    top = growth.orderBy(F.desc("growth"), F.asc("film_id")).limit(k).checkpoint()
    # Only the winners' titles leave the catalogue scan; there are at most k of them.
    titles = films.select("film_id", "title").join(F.broadcast(top.select("film_id")), "film_id")
    titled = top.join(F.broadcast(titles), "film_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("growth"), F.asc("film_id"))).cast("int")
    return titled.select(rank.alias("rank"), "film_id", "title", "growth")


TRENDING_FILMS_SQL = _CLEAN_CTE + """,
d AS (SELECT * FROM c WHERE reviews IS NOT NULL
      AND observed_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND observed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
g AS (SELECT film_id, arg_max(reviews, observed_at) - arg_min(reviews, observed_at) AS growth
      FROM d GROUP BY film_id HAVING count(*) >= 2),
t AS (SELECT * FROM g ORDER BY growth DESC, film_id ASC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, t.film_id ASC) AS INTEGER) AS rank,
       t.film_id, f.title, t.growth
FROM t LEFT JOIN films f ON f.film_id = t.film_id
"""


def snapshot_orphans(snapshots: DataFrame, films: DataFrame) -> DataFrame:
    """Snapshot film ids missing from the catalogue, with their row counts and time range."""
    per_film = (snapshots.groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("observed_at").alias("first_observed"),
                     F.max("observed_at").alias("last_observed")))
    return per_film.join(films.select("film_id"), "film_id", "left_anti")


SNAPSHOT_ORPHANS_SQL = """
SELECT film_id, count(*) AS rows, min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM rating_snapshots s WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = s.film_id)
GROUP BY film_id
"""


def films_without_snapshot(films: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Catalogue films never observed by the metrics feed."""
    observed = snapshots.select("film_id").distinct()
    return films.select("film_id", "title").join(observed, "film_id", "left_anti")


FILMS_WITHOUT_SNAPSHOT_SQL = """
SELECT film_id, title FROM films f
WHERE NOT EXISTS (SELECT 1 FROM rating_snapshots s WHERE s.film_id = f.film_id)
"""


def daily_snapshot_activity(snapshots: DataFrame) -> DataFrame:
    """Per observation day: snapshot rows and distinct films observed."""
    return (snapshots.groupBy(utc_day(F.col("observed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("film_id").alias("distinct_films")))


DAILY_SNAPSHOT_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT film_id) AS distinct_films
FROM rating_snapshots GROUP BY 1
"""


def rating_change_counts(snapshots: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often each film's clean observed rating changed between consecutive observations.

    Observation times are unique per film after cleaning, so "consecutive"
    is well defined.  Changes are counted in two ordered passes so that a
    heavily observed film is spread over many tasks: first inside each
    (film, time bucket), then across each film's buckets, comparing the last
    rating of one bucket with the first of the next.  The second pass sees
    one row per bucket, bounded by the time span rather than by how often
    the film is observed.
    """
    clean = clean_snapshots(snapshots).where(F.col("rating").isNotNull())
    bucket = F.floor(F.unix_micros("observed_at") / F.lit(bucket_seconds * 1_000_000))
    in_bucket = Window.partitionBy("film_id", "bucket").orderBy("observed_at")
    prev = F.lag("rating").over(in_bucket)
    flagged = (clean.select("film_id", "observed_at", "rating", bucket.alias("bucket"))
               .withColumn("changed", F.when(prev.isNotNull() & (prev != F.col("rating")), 1)
                           .otherwise(0)))
    buckets = (flagged.groupBy("film_id", "bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("changed").alias("inner"),
                    F.min(F.struct("observed_at", "rating")).alias("first"),
                    F.max(F.struct("observed_at", "rating")).alias("last")))
    prev_last = F.lag(F.col("last.rating")).over(Window.partitionBy("film_id").orderBy("bucket"))
    joined = buckets.withColumn(
        "across", F.when(prev_last.isNotNull() & (prev_last != F.col("first.rating")), 1).otherwise(0))
    return (joined.groupBy("film_id")
            .agg(F.sum("n").alias("observations"),
                 (F.sum("inner") + F.sum("across")).cast("bigint").alias("changes"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            .select("film_id", "observations", "changes",
                    F.col("first.rating").alias("first_rating"),
                    F.col("last.rating").alias("last_rating")))


def snapshot_history(snapshots: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each film's metric history as validity intervals.

    From the clean observations, a row starts whenever rating, reviews or
    popularity differ from the film's previous observation (nulls compared
    as values); it is valid from that observation until the next change
    (``valid_to`` is null for the current values).

    Both ordered steps - comparing with the previous observation and finding
    the next change - run inside (film, time bucket) groups first and then
    across each film's buckets, whose number is bounded by the time span, so
    a film observed far more often than others is still spread over tasks.
    """
    metrics = F.struct("rating", "reviews", "popularity")
    bucket = F.floor(F.unix_micros("observed_at") / F.lit(bucket_seconds * 1_000_000))
    clean = (clean_snapshots(snapshots)
             .select("film_id", "observed_at", metrics.alias("m"), bucket.alias("bucket")))
    in_bucket = Window.partitionBy("film_id", "bucket").orderBy("observed_at")
    with_prev = clean.withColumn("prev", F.lag("m").over(in_bucket)).withColumn(
        "first_in_bucket", F.row_number().over(in_bucket) == 1)
    bucket_ends = (clean.groupBy("film_id", "bucket")
                   .agg(F.max(F.struct("observed_at", "m")).alias("last")))
    by_bucket = Window.partitionBy("film_id").orderBy("bucket")
    prev_bucket_last = bucket_ends.select(
        "film_id", "bucket", F.lag(F.col("last.m")).over(by_bucket).alias("prev_bucket_m"),
        F.lag(F.col("last.observed_at")).over(by_bucket).alias("prev_bucket_at"))
    flagged = (with_prev.join(prev_bucket_last, ["film_id", "bucket"])
               .withColumn("previous", F.when(F.col("first_in_bucket"), F.col("prev_bucket_m"))
                           .otherwise(F.col("prev")))
               .withColumn("has_previous", ~F.col("first_in_bucket") | F.col("prev_bucket_at").isNotNull()))
    changes = flagged.where(~F.col("has_previous") | ~F.col("m").eqNullSafe(F.col("previous")))
    next_in_bucket = F.lead("observed_at").over(
        Window.partitionBy("film_id", "bucket").orderBy("observed_at"))
    firsts = (changes.groupBy("film_id", "bucket").agg(F.min("observed_at").alias("first_change")))
    following = Window.partitionBy("film_id").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    next_bucket = firsts.select("film_id", "bucket",
                                F.first("first_change", ignorenulls=True).over(following)
                                .alias("next_bucket_change"))
    return (changes.withColumn("next_in_bucket", next_in_bucket)
            .join(next_bucket, ["film_id", "bucket"])
            .select("film_id", F.col("observed_at").alias("valid_from"),
                    F.coalesce("next_in_bucket", "next_bucket_change").alias("valid_to"),
                    "m.rating", "m.reviews", "m.popularity"))


SNAPSHOT_HISTORY_SQL = _CLEAN_CTE + """,
p AS (SELECT *, row_number() OVER w AS rn, lag(rating) OVER w AS pr, lag(reviews) OVER w AS pv,
             lag(popularity) OVER w AS pp
      FROM c WINDOW w AS (PARTITION BY film_id ORDER BY observed_at)),
ch AS (SELECT * FROM p WHERE rn = 1 OR pr IS DISTINCT FROM rating OR pv IS DISTINCT FROM reviews
                            OR pp IS DISTINCT FROM popularity)
SELECT film_id, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY film_id ORDER BY observed_at) AS valid_to,
       rating, reviews, popularity
FROM ch
"""


RATING_CHANGE_COUNTS_SQL = _CLEAN_CTE + """,
r AS (SELECT film_id, observed_at, rating,
             CASE WHEN lag(rating) OVER (PARTITION BY film_id ORDER BY observed_at) <> rating THEN 1 ELSE 0 END AS ch
      FROM c WHERE rating IS NOT NULL)
SELECT film_id, count(*) AS observations, CAST(sum(ch) AS BIGINT) AS changes,
       arg_min(rating, observed_at) AS first_rating, arg_max(rating, observed_at) AS last_rating
FROM r GROUP BY film_id
"""
