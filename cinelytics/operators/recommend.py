"""Recommending films from what a user looked up.

A user who looked up films of a language and genre in one year is likely to
enjoy the best films of that language and genre in neighbouring years, which
the exact-match lookup never shows.  For every known user the job suggests
the ``k`` best-rated such films released within ``year_window`` years of a
year they asked for, leaving out films that exactly match one of their own
lookups.

Candidates come from a per-(year, language, genre) shortlist of the
``k`` best films, built with a partial group limit before the
shuffle.  A user's neighbouring shortlists are first ranked by their best film
alone: only the ``k`` leading ones can hold a suggestion, and the further back a
shortlist stands, the fewer of its films can.  A user therefore brings at most
``k * (k + 1) / 2`` candidates, however many lookups they made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.text import decimal_digit_sql_translation, parse_typed_year
from cinelytics.operators.lookup import distinct_requests
from cinelytics.session import ensure_checkpoint_dir


GROUP = ["year", "language", "genre"]


def best_first() -> list[Column]:
    return [F.desc("rating"), F.desc_nulls_last("reviews"), F.asc("film_id")]


def leading_candidates(lookups: DataFrame, shortlist: DataFrame, k: int, year_window: int) -> DataFrame:
    """The films of neighbouring shortlists that can be among a user's ``k`` best, with user_id."""
    nearby = (lookups.select("user_id", "language", "genre", F.col("year").cast("bigint").alias("asked"),
                             F.explode(F.sequence(F.lit(-year_window), F.lit(year_window))).alias("offset"))
              .groupBy("user_id", "language", "genre", (F.col("asked") + F.col("offset")).alias("year"))
              .agg(F.max(F.col("offset") == 0).alias("looked_up"))
              .where(~F.col("looked_up")).drop("looked_up"))
    by_user = Window.partitionBy("user_id").orderBy(*best_first())
    best = shortlist.where(F.col("place") == 1).select("film_id", *GROUP, "rating", "reviews").distinct()
    leading = (nearby.join(best, GROUP)
               .withColumn("lead", F.row_number().over(by_user)).where(F.col("lead") <= k)
               .select("user_id", "lead", *GROUP))
    # Before a film come the best films of the shortlists ahead and the earlier films of its own.
    return leading.join(shortlist, GROUP).where(F.col("lead") + F.col("place") <= k + 1)


def recommend_similar_films(requests: DataFrame, films: DataFrame, k: int = 10,
                            year_window: int = 2) -> DataFrame:
    """Up to ``k`` suggested films per known user, ranked by rating, reviews and film id."""
    ensure_checkpoint_dir(films.sparkSession)
    lookups = (distinct_requests(requests)
               .where(F.col("user_id").isNotNull())
               .select("user_id", parse_typed_year(F.col("year_text")).alias("year"),
                       "language", "genre")
               .where(F.col("year").isNotNull() & F.col("language").isNotNull()
                      & F.col("genre").isNotNull())
               .distinct())
    rated = films.where(F.col("year").isNotNull() & F.col("language").isNotNull()
                        & F.col("genre").isNotNull() & F.col("rating").isNotNull())
    by_group = Window.partitionBy(*GROUP).orderBy(*best_first())
    shortlist = (rated
                 .withColumn("pick", F.row_number().over(by_group))
                 # Equal rows share a place and are one film.
                 .withColumn("place", F.dense_rank().over(by_group))
                 .where(F.col("pick") <= k)
                 .select("film_id", "title", *GROUP, "rating", "reviews", "place")
                 .distinct()
                 .checkpoint())
    candidates = leading_candidates(lookups, shortlist, k, year_window)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*best_first()))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "film_id", "title",
                    F.col("year").cast("int").alias("year"), "language", "genre", "rating"))


_YEAR_TEXT = decimal_digit_sql_translation("year_text")

# The same suggestions in DuckDB SQL, for the default k = 10, two years either side and a
# shortlist of ten films per (year, language, genre).
RECOMMEND_SIMILAR_FILMS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests WHERE user_id IS NOT NULL),
lk AS (SELECT DISTINCT user_id,
              CASE WHEN regexp_full_match({_YEAR_TEXT}, '[+-]?[0-9]+')
                   THEN TRY_CAST({_YEAR_TEXT} AS INTEGER) END AS year, language, genre
       FROM r),
looks AS (SELECT * FROM lk WHERE year IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL),
short AS (SELECT film_id, title, year, language, genre, rating, reviews FROM (
            SELECT *, row_number() OVER (PARTITION BY year, language, genre
                                         ORDER BY rating DESC, reviews DESC NULLS LAST, film_id) AS pick
            FROM films WHERE year IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL
                         AND rating IS NOT NULL) WHERE pick <= 10),
nearby AS (SELECT user_id, language, genre, CAST(year AS BIGINT) + o AS year
           FROM looks, (VALUES (-2), (-1), (1), (2)) t(o)),
cand AS (SELECT DISTINCT n.user_id, s.* FROM nearby n
         JOIN short s ON s.year = n.year AND s.language = n.language AND s.genre = n.genre
         WHERE NOT EXISTS (SELECT 1 FROM looks l WHERE l.user_id = n.user_id AND l.year = s.year
                           AND l.language = s.language AND l.genre = s.genre)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                        ORDER BY rating DESC, reviews DESC NULLS LAST, film_id) AS rank
           FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, film_id, title,
       CAST(year AS INTEGER) AS year, language, genre, rating
FROM ranked WHERE rank <= 10
"""
