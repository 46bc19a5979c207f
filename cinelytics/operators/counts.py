"""Counting analyses over the film catalogue.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one genre holding a third of the catalogue) is reduced to one row per task
before anything is shuffled.  Global totals are scalar subqueries: Spark runs
them once as a tiny job and folds the value into the plan as a literal, so no
row is joined to a total and nothing lands in a single task.

Text keys are compared exactly as stored: no trimming, case folding or Unicode
normalisation, and the empty string is a value like any other.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import share_pct

# The labels of the lookup form's language menu, in menu order, with the
# column each one gets in the genre-by-language matrix.
MENU_LANGUAGE_COLUMNS = [
    ("Bengali", "bengali"),
    ("English", "english"),
    ("Hindi", "hindi"),
    ("Kannada", "kannada"),
    ("Malayalam", "malayalam"),
    ("Tamil", "tamil"),
    ("Telugu", "telugu"),
]


def total_films(films: DataFrame) -> DataFrame:
    """Number of catalogue rows, whatever their nulls."""
    return films.agg(F.count(F.lit(1)).alias("total"))


TOTAL_FILMS_SQL = "SELECT count(*) AS total FROM films"


def count_by(films: DataFrame, *keys: str, name: str = "films") -> DataFrame:
    """Rows per distinct key combination; rows with a null key are left out."""
    present = films
    for key in keys:
        present = present.where(F.col(key).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def films_per_year_share(films: DataFrame) -> DataFrame:
    """Films per release year and the year's percentage of all dated films."""
    counted = count_by(films, "year")
    # The total is summed from the per-year counts, so the catalogue is
    # scanned once and the subquery reuses the aggregation's shuffle.
    total = counted.select(F.sum("films")).scalar()
    return counted.select("year", "films", share_pct(F.col("films"), total).alias("pct"))


FILMS_PER_YEAR_SHARE_SQL = """
SELECT year, count(*) AS films,
       count(*) * 100.0 / (SELECT count(*) FROM films WHERE year IS NOT NULL) AS pct
FROM films WHERE year IS NOT NULL GROUP BY year
"""


def actor_film_counts(films: DataFrame) -> DataFrame:
    """Films per lead actor."""
    return count_by(films, "actor")


ACTOR_FILM_COUNTS_SQL = """
SELECT actor, count(*) AS films FROM films WHERE actor IS NOT NULL GROUP BY actor
"""


def director_film_counts(films: DataFrame) -> DataFrame:
    """Films per director."""
    return count_by(films, "director")


DIRECTOR_FILM_COUNTS_SQL = """
SELECT director, count(*) AS films FROM films WHERE director IS NOT NULL GROUP BY director
"""


def genre_film_counts(films: DataFrame) -> DataFrame:
    """Films per genre."""
    return count_by(films, "genre")


GENRE_FILM_COUNTS_SQL = """
SELECT genre, count(*) AS films FROM films WHERE genre IS NOT NULL GROUP BY genre
"""


def year_language_counts(films: DataFrame) -> DataFrame:
    """Films per release year and language; absent pairs have no row."""
    return count_by(films, "year", "language")


YEAR_LANGUAGE_COUNTS_SQL = """
SELECT year, language, count(*) AS films FROM films
WHERE year IS NOT NULL AND language IS NOT NULL GROUP BY year, language
"""


def year_genre_counts(films: DataFrame) -> DataFrame:
    """Films per release year and genre."""
    return count_by(films, "year", "genre")


YEAR_GENRE_COUNTS_SQL = """
SELECT year, genre, count(*) AS films FROM films
WHERE year IS NOT NULL AND genre IS NOT NULL GROUP BY year, genre
"""


def project_fields(films: DataFrame) -> DataFrame:
    """Title, rating and language: the projection the hit/flop analysis starts from."""
    return films.select("title", "rating", "language")


PROJECT_FIELDS_SQL = "SELECT title, rating, language FROM films"


def sort_by_key_desc(df: DataFrame, *keys: str) -> DataFrame:
    """A total descending sort on every key column, as analyses are presented.

    Spark range-partitions on the keys, so the sort is distributed and the
    output parts are in order.
    """
    return df.orderBy(*[F.col(k).desc() for k in keys])


def year_language_rollup(films: DataFrame) -> DataFrame:
    """Counts per (year, language), per year and overall, in one result.

    ``rollup`` evaluates the three grouping levels in a single aggregate; the
    grouping id tells the levels apart even though a level's key is null.
    """
    present = films.where(F.col("year").isNotNull() & F.col("language").isNotNull())
    rolled = (present.rollup("year", "language")
              .agg(F.count(F.lit(1)).alias("films"),
                   F.grouping_id("year", "language").alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("pair"))
             .when(F.col("gid") == 1, F.lit("year"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "year", "language", "films")


YEAR_LANGUAGE_ROLLUP_SQL = """
SELECT CASE grouping(year, language) WHEN 0 THEN 'pair' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, language, count(*) AS films
FROM films WHERE year IS NOT NULL AND language IS NOT NULL
GROUP BY ROLLUP (year, language)
"""


def genre_language_matrix(films: DataFrame) -> DataFrame:
    """Film counts with one row per genre and one column per menu language.

    A fixed pivot is a single hash aggregate of conditional counts; no value
    list has to be discovered first.
    """
    present = films.where(F.col("genre").isNotNull() & F.col("language").isNotNull())
    labels = [label for label, _ in MENU_LANGUAGE_COLUMNS]
    aggs = [F.count(F.when(F.col("language") == label, F.lit(1))).alias(name)
            for label, name in MENU_LANGUAGE_COLUMNS]
    aggs.append(F.count(F.when(~F.col("language").isin(labels), F.lit(1)))
                .alias("other_languages"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return present.groupBy("genre").agg(*aggs)


GENRE_LANGUAGE_MATRIX_SQL = """
SELECT genre,
  count(*) FILTER (WHERE language = 'Bengali') AS bengali,
  count(*) FILTER (WHERE language = 'English') AS english,
  count(*) FILTER (WHERE language = 'Hindi') AS hindi,
  count(*) FILTER (WHERE language = 'Kannada') AS kannada,
  count(*) FILTER (WHERE language = 'Malayalam') AS malayalam,
  count(*) FILTER (WHERE language = 'Tamil') AS tamil,
  count(*) FILTER (WHERE language = 'Telugu') AS telugu,
  count(*) FILTER (WHERE language NOT IN ('Bengali','English','Hindi','Kannada','Malayalam','Tamil','Telugu')) AS other_languages,
  count(*) AS total
FROM films WHERE genre IS NOT NULL AND language IS NOT NULL GROUP BY genre
"""


def decade_genre_share(films: DataFrame) -> DataFrame:
    """Each genre's share of the films of each decade.

    Counts are taken per (decade, genre) first; the decade totals are then a
    window over that small aggregate, never over film rows.
    """
    present = films.where(F.col("year").isNotNull() & F.col("genre").isNotNull())
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    counted = (present.groupBy(decade.alias("decade"), "genre")
               .agg(F.count(F.lit(1)).alias("films")))
    decade_total = F.sum("films").over(Window.partitionBy("decade"))
    return counted.select("decade", "genre", "films",
                          share_pct(F.col("films"), decade_total).alias("pct"))


DECADE_GENRE_SHARE_SQL = """
WITH c AS (
  SELECT CAST(year - ((year % 10) + 10) % 10 AS INTEGER) AS decade, genre, count(*) AS films
  FROM films WHERE year IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2)
SELECT decade, genre, films, films * 100.0 / sum(films) OVER (PARTITION BY decade) AS pct FROM c
"""


def year_over_year_films(films: DataFrame) -> DataFrame:
    """Films per year from the first to the last year, gaps included, with the change.

    Every year that occurs brings the gap after it, a thousand years per row, so
    a single far-off year never becomes one array of the whole span.
    """
    counted = count_by(films, "year")
    after = F.coalesce(F.lead("year").over(Window.orderBy("year")).cast("bigint"), F.col("year") + F.lit(1).cast("bigint"))
    step = F.lit(1000).cast("bigint")
    years = (counted.where(F.col("year").isNotNull()).select(F.col("year").cast("bigint").alias("lo"), after.alias("next"))
             .select("next", F.explode(F.sequence("lo", F.col("next") - 1, step)).alias("lo"))
             .select(F.explode(F.sequence("lo", F.least(F.col("lo") + step, F.col("next")) - 1)).alias("year"))
             .select(F.col("year").cast("int")))
    filled = (years.join(counted, "year", "left")
              .select("year", F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))
    prev = F.lag("films").over(Window.orderBy("year"))
    return (filled.select("year", "films", prev.alias("prev_films"))
            .withColumn("change", F.col("films") - F.col("prev_films")))


YEAR_OVER_YEAR_FILMS_SQL = """
WITH c AS (SELECT year, count(*) AS films FROM films WHERE year IS NOT NULL GROUP BY year),
     y AS (SELECT CAST(unnest(range((SELECT min(year) FROM c), (SELECT max(year) FROM c) + 1)) AS INTEGER) AS year),
     f AS (SELECT y.year, coalesce(c.films, 0) AS films FROM y LEFT JOIN c USING (year))
SELECT year, films, lag(films) OVER (ORDER BY year) AS prev_films,
       films - lag(films) OVER (ORDER BY year) AS change
FROM f
"""


def rating_distribution(films: DataFrame) -> DataFrame:
    """Films per rating value with the running count and share from the top.

    A decimal(3,1) rating has at most 1,000 values, so the running total is a
    window over at most 1,000 aggregated rows.
    """
    counted = count_by(films, "rating")
    rated = counted.select(F.sum("films")).scalar()
    running = F.sum("films").over(
        Window.orderBy(F.col("rating").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counted.select("rating", "films", running.alias("at_or_above"))
            .withColumn("pct_at_or_above", share_pct(F.col("at_or_above"), rated)))


RATING_DISTRIBUTION_SQL = """
WITH c AS (SELECT rating, count(*) AS films FROM films WHERE rating IS NOT NULL GROUP BY rating)
SELECT rating, films,
       sum(films) OVER (ORDER BY rating DESC) AS at_or_above,
       sum(films) OVER (ORDER BY rating DESC) * 100.0 / (SELECT count(*) FROM films WHERE rating IS NOT NULL) AS pct_at_or_above
FROM c
"""
