"""Means and summaries per key.

Means are kept as exact sums and counts inside the aggregate and finished in
one expression, so a group's result does not depend on how its rows were
split across tasks.  Comparisons with a mean ("at or above") multiply out the
division and compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import (at_or_above_mean, exact_mean, exact_sum,
                                          half_up_mean_1dp, rating_total, truncated_mean)


def mean_rating(films: DataFrame) -> DataFrame:
    """The unweighted mean of all non-null ratings, and how many there are."""
    return films.agg(
        exact_mean(rating_total(), F.count("rating")).alias("mean_rating"),
        F.count("rating").alias("rated"))


MEAN_RATING_SQL = """
SELECT CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS mean_rating, count(rating) AS rated FROM films
"""


def genre_avg_popularity(films: DataFrame) -> DataFrame:
    """Mean popularity figure per genre, truncated to a whole number.

    A higher figure is treated as more popular.
    """
    present = films.where(F.col("genre").isNotNull() & F.col("popularity").isNotNull())
    return (present.groupBy("genre")
            .agg(exact_sum(F.col("popularity")).alias("s"), F.count(F.lit(1)).alias("n"))
            .select("genre", truncated_mean(F.col("s"), F.col("n")).alias("avg_popularity")))


GENRE_AVG_POPULARITY_SQL = """
SELECT genre, CAST(sum(popularity)::HUGEINT // count(*) AS BIGINT) AS avg_popularity
FROM films WHERE genre IS NOT NULL AND popularity IS NOT NULL GROUP BY genre
"""


def avg_views_per_year(films: DataFrame) -> DataFrame:
    """Mean review count of each release year, truncated to a whole number."""
    present = films.where(F.col("year").isNotNull() & F.col("reviews").isNotNull())
    return (present.groupBy("year")
            .agg(exact_sum(F.col("reviews")).alias("s"), F.count(F.lit(1)).alias("n"))
            .select("year", truncated_mean(F.col("s"), F.col("n")).alias("avg_reviews")))


AVG_VIEWS_PER_YEAR_SQL = """
SELECT year, CAST(sum(reviews)::HUGEINT // count(*) AS BIGINT) AS avg_reviews
FROM films WHERE year IS NOT NULL AND reviews IS NOT NULL GROUP BY year
"""


def director_avg_rating(films: DataFrame) -> DataFrame:
    """Mean rating per director, rounded half up to one decimal; one film is enough."""
    present = films.where(F.col("director").isNotNull() & F.col("rating").isNotNull())
    return (present.groupBy("director")
            .agg(rating_total().alias("s"), F.count(F.lit(1)).alias("rated_films"))
            .select("director", half_up_mean_1dp(F.col("s"), F.col("rated_films")).alias("avg_rating"),
                    "rated_films"))


DIRECTOR_AVG_RATING_SQL = """
SELECT director,
       floor((sum(rating) * 20 + count(*))::HUGEINT // (2 * count(*))) / 10.0 AS avg_rating,
       count(*) AS rated_films
FROM films WHERE director IS NOT NULL AND rating IS NOT NULL GROUP BY director
"""


def actor_avg_rating(films: DataFrame, min_films: int = 5) -> DataFrame:
    """Rounded mean rating of actors with at least ``min_films`` rated films, dense-ranked.

    Only actors over the threshold are ranked; the ranking window runs over
    the per-actor aggregate.
    """
    present = films.where(F.col("actor").isNotNull() & F.col("rating").isNotNull())
    per_actor = (present.groupBy("actor")
                 .agg(rating_total().alias("s"), F.count(F.lit(1)).alias("rated_films"))
                 .where(F.col("rated_films") >= min_films)
                 .select("actor", "rated_films",
                         half_up_mean_1dp(F.col("s"), F.col("rated_films")).alias("avg_rating")))
    # Equal rounded means share a rank, so the rank is the position of the
    # mean among the distinct means: a join with that (small) ranking keeps
    # the actor rows spread over many tasks.
    ranks = (per_actor.select("avg_rating").distinct()
             .select("avg_rating",
                     F.dense_rank().over(Window.orderBy(F.col("avg_rating").desc()))
                     .cast("int").alias("rank")))
    return per_actor.join(ranks, "avg_rating").select("actor", "rated_films", "avg_rating", "rank")


ACTOR_AVG_RATING_SQL = """
WITH a AS (
  SELECT actor, count(*) AS rated_films,
         floor((sum(rating) * 20 + count(*))::HUGEINT // (2 * count(*))) / 10.0 AS avg_rating
  FROM films WHERE actor IS NOT NULL AND rating IS NOT NULL GROUP BY actor HAVING count(*) >= 5)
SELECT actor, rated_films, avg_rating, CAST(dense_rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rank FROM a
"""


def actor_director_pairs(films: DataFrame) -> DataFrame:
    """How often each actor worked with each director, and their mean rating."""
    present = films.where(F.col("actor").isNotNull() & F.col("director").isNotNull())
    return (present.groupBy("actor", "director")
            .agg(F.count(F.lit(1)).alias("films"),
                 exact_mean(rating_total(), F.count("rating")).alias("avg_rating")))


ACTOR_DIRECTOR_PAIRS_SQL = """
SELECT actor, director, count(*) AS films,
       CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating
FROM films WHERE actor IS NOT NULL AND director IS NOT NULL GROUP BY actor, director
"""


def director_career_span(films: DataFrame) -> DataFrame:
    """First and last release year, span and film count of every director."""
    present = films.where(F.col("director").isNotNull())
    return (present.groupBy("director")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .withColumn("span_years", (F.col("last_year") - F.col("first_year")).cast("int")))


DIRECTOR_CAREER_SPAN_SQL = """
SELECT director, count(*) AS films, min(year) AS first_year, max(year) AS last_year,
       max(year) - min(year) AS span_years
FROM films WHERE director IS NOT NULL GROUP BY director
"""


def language_summary(films: DataFrame) -> DataFrame:
    """Per language: films, rated films, mean rating and total reviews."""
    present = films.where(F.col("language").isNotNull())
    return (present.groupBy("language")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.count("rating").alias("rated_films"),
                 exact_mean(rating_total(), F.count("rating")).alias("avg_rating"),
                 F.coalesce(exact_sum(F.col("reviews")), F.lit(0)).cast("bigint")
                 .alias("total_reviews")))


LANGUAGE_SUMMARY_SQL = """
SELECT language, count(*) AS films, count(rating) AS rated_films,
       CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating,
       CAST(coalesce(sum(reviews), 0) AS BIGINT) AS total_reviews
FROM films WHERE language IS NOT NULL GROUP BY language
"""


def films_above_language_mean(films: DataFrame) -> DataFrame:
    """Per language, rows rated at or above and below the language's own mean.

    Rows are first reduced to counts per (language, rating) - at most 1,000
    ratings per language - so comparing each row with its language mean is a
    join of two small aggregates, however large one language is.
    """
    present = films.where(F.col("language").isNotNull() & F.col("rating").isNotNull())
    by_rating = present.groupBy("language", "rating").agg(F.count(F.lit(1)).alias("n"))
    stats = (by_rating.groupBy("language")
             .agg(F.sum(F.col("rating") * F.col("n")).alias("s"), F.sum("n").alias("cnt")))
    above = at_or_above_mean(F.col("rating"), F.col("s"), F.col("cnt"))
    return (by_rating.join(stats, "language")
            .groupBy("language")
            .agg(F.first(exact_mean(F.col("s"), F.col("cnt"))).alias("mean_rating"),
                 F.sum(F.when(above, F.col("n")).otherwise(F.lit(0))).alias("at_or_above"),
                 F.sum(F.when(above, F.lit(0)).otherwise(F.col("n"))).alias("below")))


FILMS_ABOVE_LANGUAGE_MEAN_SQL = """
WITH s AS (SELECT language, sum(rating) AS s, count(*) AS n FROM films
           WHERE language IS NOT NULL AND rating IS NOT NULL GROUP BY language)
SELECT f.language, CAST(any_value(s.s) AS DOUBLE) / any_value(s.n) AS mean_rating,
       count(*) FILTER (WHERE f.rating * s.n >= s.s) AS at_or_above,
       count(*) FILTER (WHERE f.rating * s.n < s.s) AS below
FROM films f JOIN s USING (language) WHERE f.rating IS NOT NULL GROUP BY f.language
"""
