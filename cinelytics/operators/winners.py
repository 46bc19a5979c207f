"""Winners: the best row per group and the nine headline answers.

A per-group winner is ``max(struct(measure, label))``: structs compare field
by field, so the greatest measure wins and a tie goes to the greatest label,
with a null label losing to any text.  The aggregate has a map-side partial
step, so a year holding a third of the catalogue is reduced inside each task
before the shuffle.  A headline is a top-1 over an aggregate
(``TakeOrderedAndProject``), which keeps one row per task.

Ties always go to the greatest key in Unicode code-point order, which is
Spark's (and UTF-8's) byte order for strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators import counts, means


def winner_per_group(df: DataFrame, group: str, measure: str, label: str) -> DataFrame:
    """One row per ``group``: the greatest ``measure``; ties to the greatest ``label``."""
    return (df.groupBy(group)
            .agg(F.max(F.struct(F.col(measure).alias(measure), F.col(label).alias(label)))
                 .alias("w"))
            .select(group, F.col("w")[measure].alias(measure), F.col("w")[label].alias(label)))


def top_one(df: DataFrame, *order) -> DataFrame:
    """The first row in the given order, as a one-row DataFrame (empty if none)."""
    return df.orderBy(*order).limit(1)


def most_watched_film_per_year(films: DataFrame) -> DataFrame:
    """Per release year, the most-reviewed film; ties to the greatest title."""
    present = films.where(F.col("year").isNotNull() & F.col("reviews").isNotNull())
    return winner_per_group(present, "year", "reviews", "title")


MOST_WATCHED_FILM_PER_YEAR_SQL = """
SELECT year, reviews, title FROM (
  SELECT year, reviews, title,
         row_number() OVER (PARTITION BY year ORDER BY reviews DESC, title DESC NULLS LAST) AS rn
  FROM films WHERE year IS NOT NULL AND reviews IS NOT NULL) WHERE rn = 1
"""


def most_watched_language_per_year(films: DataFrame) -> DataFrame:
    """Per release year, the language of the single most-reviewed film.

    Built from the films directly, not from the yearly winning film: a
    tie or a null language can make the two differ.
    """
    present = films.where(F.col("year").isNotNull() & F.col("reviews").isNotNull()
                          & F.col("language").isNotNull())
    return winner_per_group(present, "year", "reviews", "language")


MOST_WATCHED_LANGUAGE_PER_YEAR_SQL = """
SELECT year, reviews, language FROM (
  SELECT year, reviews, language,
         row_number() OVER (PARTITION BY year ORDER BY reviews DESC, language DESC) AS rn
  FROM films WHERE year IS NOT NULL AND reviews IS NOT NULL AND language IS NOT NULL) WHERE rn = 1
"""


def top_genre_per_year(films: DataFrame) -> DataFrame:
    """Per release year, the genre with most films and its count; ties to the greatest genre."""
    per_pair = counts.year_genre_counts(films)
    return winner_per_group(per_pair, "year", "films", "genre")


TOP_GENRE_PER_YEAR_SQL = """
SELECT year, films, genre FROM (
  SELECT year, genre, count(*) AS films,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, genre DESC) AS rn
  FROM films WHERE year IS NOT NULL AND genre IS NOT NULL GROUP BY year, genre) WHERE rn = 1
"""


def top_actor(films: DataFrame) -> DataFrame:
    """The actor with most films; ties to the greatest name."""
    return top_one(counts.actor_film_counts(films), F.desc("films"), F.desc("actor"))


TOP_ACTOR_SQL = """
SELECT actor, count(*) AS films FROM films WHERE actor IS NOT NULL
GROUP BY actor ORDER BY films DESC, actor DESC LIMIT 1
"""


def top_director(films: DataFrame, compare_as_text: bool = False) -> DataFrame:
    """The director with most films; ties to the greatest name.

    Counts compare as numbers (10 beats 9).  ``compare_as_text=True``
    compares their decimal text instead, as a text-typed report would.
    """
    per_director = counts.director_film_counts(films)
    measure = F.col("films").cast("string") if compare_as_text else F.col("films")
    return top_one(per_director, measure.desc(), F.desc("director"))


TOP_DIRECTOR_SQL = """
SELECT director, count(*) AS films FROM films WHERE director IS NOT NULL
GROUP BY director ORDER BY films DESC, director DESC LIMIT 1
"""


def most_popular_genre(films: DataFrame) -> DataFrame:
    """The genre with the highest truncated mean popularity; a higher figure is more popular."""
    return top_one(means.genre_avg_popularity(films), F.desc("avg_popularity"), F.desc("genre"))


MOST_POPULAR_GENRE_SQL = """
SELECT genre, CAST(sum(popularity)::HUGEINT // count(*) AS BIGINT) AS avg_popularity
FROM films WHERE genre IS NOT NULL AND popularity IS NOT NULL
GROUP BY genre ORDER BY avg_popularity DESC, genre DESC LIMIT 1
"""


def most_made_genre(films: DataFrame) -> DataFrame:
    """The genre with most films; ties to the greatest genre."""
    return top_one(counts.genre_film_counts(films), F.desc("films"), F.desc("genre"))


MOST_MADE_GENRE_SQL = """
SELECT genre, count(*) AS films FROM films WHERE genre IS NOT NULL
GROUP BY genre ORDER BY films DESC, genre DESC LIMIT 1
"""


def most_successful_director(films: DataFrame) -> DataFrame:
    """The director with the highest rounded mean rating; one film is enough."""
    return top_one(means.director_avg_rating(films).select("director", "avg_rating"),
                   F.desc("avg_rating"), F.desc("director"))


MOST_SUCCESSFUL_DIRECTOR_SQL = """
SELECT director,
       CAST(floor((sum(rating) * 20 + count(*))::HUGEINT // (2 * count(*))) / 10.0 AS DOUBLE) AS avg_rating
FROM films WHERE director IS NOT NULL AND rating IS NOT NULL
GROUP BY director ORDER BY avg_rating DESC, director DESC LIMIT 1
"""


def most_watched_film(films: DataFrame) -> DataFrame:
    """The most-reviewed yearly winner; ties between years to the latest year."""
    return top_one(most_watched_film_per_year(films), F.desc("reviews"), F.desc("year"))


MOST_WATCHED_FILM_SQL = f"""
SELECT year, reviews, title FROM ({MOST_WATCHED_FILM_PER_YEAR_SQL})
ORDER BY reviews DESC, year DESC LIMIT 1
"""


def least_watched_yearly_winner(films: DataFrame) -> DataFrame:
    """The least-reviewed of the yearly most-reviewed films; ties to the latest year.

    This is a minimum over yearly maxima - what the catalogue report prints
    as the least watched film - not the least-reviewed film overall.
    """
    return top_one(most_watched_film_per_year(films), F.asc("reviews"), F.desc("year"))


LEAST_WATCHED_YEARLY_WINNER_SQL = f"""
SELECT year, reviews, title FROM ({MOST_WATCHED_FILM_PER_YEAR_SQL})
ORDER BY reviews ASC, year DESC LIMIT 1
"""


def best_year(films: DataFrame) -> DataFrame:
    """The year with the highest truncated mean review count; ties to the latest year."""
    return top_one(means.avg_views_per_year(films), F.desc("avg_reviews"), F.desc("year"))


BEST_YEAR_SQL = f"""
SELECT year, avg_reviews FROM ({means.AVG_VIEWS_PER_YEAR_SQL}) ORDER BY avg_reviews DESC, year DESC LIMIT 1
"""


def worst_year(films: DataFrame) -> DataFrame:
    """The year with the lowest truncated mean review count; ties to the latest year."""
    return top_one(means.avg_views_per_year(films), F.asc("avg_reviews"), F.desc("year"))


WORST_YEAR_SQL = f"""
SELECT year, avg_reviews FROM ({means.AVG_VIEWS_PER_YEAR_SQL}) ORDER BY avg_reviews ASC, year DESC LIMIT 1
"""


def top_films_per_language(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed films of each language; ties by film id.

    Spark plans the rank filter as a partial group limit before the shuffle,
    so each task forwards at most ``k`` rows per language.
    """
    present = films.where(F.col("language").isNotNull() & F.col("reviews").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("reviews"), F.asc("film_id")))
    return (present.select("language", "film_id", "title", "reviews", rank.alias("rank"))
            .where(F.col("rank") <= k)
            .select("language", F.col("rank").cast("int").alias("rank"), "film_id", "title",
                    "reviews"))


TOP_FILMS_PER_LANGUAGE_SQL = """
SELECT language, CAST(rank AS INTEGER) AS rank, film_id, title, reviews FROM (
  SELECT language, film_id, title, reviews,
         row_number() OVER (PARTITION BY language ORDER BY reviews DESC, film_id ASC) AS rank
  FROM films WHERE language IS NOT NULL AND reviews IS NOT NULL) WHERE rank <= 10
"""
