"""Films to show beside a film: those that the same users opened.

Pairs of films are counted from each user's films, so a user with very many
films would cost the square of their number.  The busiest users are therefore
not paired: each film only keeps which of them opened it, and what two films
share of that is added to their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.openings import TOP, _opened_films
from cinelytics.session import ensure_checkpoint_dir

BUSY_FILMS = 1000
BUSY_USERS = 8


def _best(pairs: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` partners of each ``key`` with most users, ties to the least film."""
    order = Window.partitionBy(key).orderBy(F.desc("users"), "other_film_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def films_opened_together(opens: DataFrame, films: DataFrame, k: int = TOP, busy_films: int = BUSY_FILMS) -> DataFrame:
    """For every film the ``k`` films that most of its users opened too, at least two users each.

    Every user counts in full.  Up to ``BUSY_USERS`` users with over
    ``busy_films`` films are counted by what films share of them, all others
    pair by pair.
    """
    ensure_checkpoint_dir(films.sparkSession)
    opened = _opened_films(opens).checkpoint()
    busiest = (opened.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_films)
               .orderBy(F.desc("n"), "user_id").limit(BUSY_USERS).select("user_id").checkpoint())
    busy = (opened.join(F.broadcast(busiest), "user_id").groupBy("film_id")
            .agg(F.sort_array(F.collect_set("user_id")).alias("busy")))
    # A film that a single user opened shares no two users with any other.
    shared = (opened.groupBy("film_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("film_id")
              .join(films.select("film_id"), "film_id", "left_semi").join(busy, "film_id", "left").checkpoint())
    others = opened.join(F.broadcast(busiest), "user_id", "left_anti").join(shared, "film_id").checkpoint()
    first, second = (others.select("user_id", F.col("film_id").alias(f"film_{side}"), F.col("busy").alias(f"busy_{side}"))
                     for side in ("a", "b"))
    # What busy users add is counted before the pairs are dealt out, so their lists stay behind.
    by_busy = F.coalesce(F.array_size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    counted = (first.join(second, "user_id").where(F.col("film_a") < F.col("film_b"))
               .groupBy("film_a", "film_b", by_busy.alias("by_busy")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("users", F.col("n") + F.col("by_busy")).where(F.col("users") > 1))
    both_ways = F.explode(F.array(*[F.struct(F.col(film).alias("film_id"), F.col(other).alias("other_film_id"))
                                    for film, other in (("film_a", "film_b"), ("film_b", "film_a"))]))
    best = _best(counted.select(both_ways.alias("pair"), "users").select("pair.*", "users"), "film_id", k)
    if not busiest.isEmpty():
        by_busy_alone = _shared_by_busy_users(shared.where(F.col("busy").isNotNull()), k)
        candidates = best.select("film_id", "other_film_id", "users").unionByName(by_busy_alone)
        best = _best(candidates.groupBy("film_id", "other_film_id").agg(F.max("users").alias("users")), "film_id", k)
    return best.select("film_id", "rank", "other_film_id", "users")


def _shared_by_busy_users(busy: DataFrame, k: int) -> DataFrame:
    """Partners by busy users alone.

    Films opened by the same busy users are alike here, so the least ``k + 1`` of
    each such set of users are all that can be among anyone's first ``k``.
    """
    least = (busy.withColumn("place", F.row_number().over(Window.partitionBy("busy").orderBy("film_id")))
             .where(F.col("place") <= k + 1).select(F.col("film_id").alias("other_film_id"), F.explode("busy").alias("user_id")))
    sets = busy.select("busy").distinct().select("busy", F.explode("busy").alias("user_id"))
    overlap = (sets.join(least, "user_id").groupBy("busy", "other_film_id").agg(F.count(F.lit(1)).alias("users"))
               .where(F.col("users") > 1))
    return (busy.join(_best(overlap, "busy", k + 1), "busy").where(F.col("film_id") != F.col("other_film_id"))
            .select("film_id", "other_film_id", "users"))


FILMS_OPENED_TOGETHER_SQL = """
WITH k AS (SELECT DISTINCT user_id, film_id FROM film_opens
           WHERE user_id IS NOT NULL AND film_id IN (SELECT film_id FROM films)),
p AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS users
      FROM k a JOIN k b ON a.user_id = b.user_id AND a.film_id <> b.film_id GROUP BY 1, 2 HAVING count(*) > 1),
r AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY users DESC, other_film_id) AS rank FROM p)
SELECT film_id, CAST(rank AS INTEGER) AS rank, other_film_id, users FROM r WHERE rank <= 10
"""
