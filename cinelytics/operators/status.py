"""Hit and flop: every rated film against the catalogue's mean rating.

A film is a HIT when its rating is at or above the mean of all non-null
ratings, else a FLOP.  The mean is never divided out: ``rating * n >= sum``
compares exactly, so a rating equal to the mean is a hit whatever the
floating-point noise.  The sum and count are scalar subqueries, computed once
and folded into the plan.

The catalogue's own hit/flop report counts films through a join of
(title, language) with (title, status).  Titles are not keys, so a title held
by k rows contributes k * k pairs.  Emitting those pairs would put a hot title
(``'Untitled'`` is a tenth of the catalogue) in one task and square its size;
instead rows are first counted per title and language, each title's hits and
flops are summed over its languages, and products are summed.  The answer is
the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import at_or_above_mean, rating_total

HIT = "HIT"
FLOP = "FLOP"


def global_rating_stats(films: DataFrame) -> tuple[Column, Column]:
    """The sum and count of all non-null ratings, as scalar-subquery columns."""
    rated = films.where(F.col("rating").isNotNull())
    return (rated.select(rating_total()).scalar(),
            rated.select(F.count(F.lit(1))).scalar())


def status_column(films: DataFrame) -> Column:
    """'HIT' or 'FLOP' for a row's rating against the whole catalogue's mean."""
    rating_sum, rated = global_rating_stats(films)
    return (F.when(at_or_above_mean(F.col("rating"), rating_sum, rated), F.lit(HIT))
            .otherwise(F.lit(FLOP)))


def film_status(films: DataFrame) -> DataFrame:
    """Every rated film with its HIT or FLOP label; a rating equal to the mean is a hit."""
    status = status_column(films)
    return (films.where(F.col("rating").isNotNull())
            .select("film_id", "title", status.alias("status")))


FILM_STATUS_SQL = """
SELECT film_id, title,
       CASE WHEN rating * (SELECT count(rating) FROM films) >= (SELECT sum(rating) FROM films)
            THEN 'HIT' ELSE 'FLOP' END AS status
FROM films WHERE rating IS NOT NULL
"""


def attach_global_stats(films: DataFrame) -> DataFrame:
    """Every row with the catalogue's row count and the sum and count of its ratings.

    The totals are scalar subqueries: computed once and attached as
    literals, so no row is joined to anything.
    """
    rating_sum, rated = global_rating_stats(films)
    total = films.select(F.count(F.lit(1))).scalar()
    return films.select("*", total.alias("total"), rating_sum.alias("rating_sum"),
                        rated.alias("rated"))


ATTACH_GLOBAL_STATS_SQL = """
SELECT *, (SELECT count(*) FROM films) AS total, (SELECT sum(rating) FROM films) AS rating_sum,
       (SELECT count(rating) FROM films) AS rated
FROM films
"""


def filter_hits(films: DataFrame) -> DataFrame:
    """Rated films at or above the catalogue's mean rating, labelled HIT."""
    return film_status(films).where(F.col("status") == HIT)


FILTER_HITS_SQL = f"SELECT * FROM ({FILM_STATUS_SQL}) WHERE status = 'HIT'"


def filter_flops(films: DataFrame) -> DataFrame:
    """Rated films below the catalogue's mean rating, labelled FLOP."""
    return film_status(films).where(F.col("status") == FLOP)


FILTER_FLOPS_SQL = f"SELECT * FROM ({FILM_STATUS_SQL}) WHERE status = 'FLOP'"


def film_status_union(films: DataFrame) -> DataFrame:
    """The bag union of hits and flops: one labelled row per rated film, labelled in one pass."""
    return film_status(films)


FILM_STATUS_UNION_SQL = f"{FILTER_HITS_SQL} UNION ALL {FILTER_FLOPS_SQL}"


def hit_flop_by_language_once(films: DataFrame) -> DataFrame:
    """HIT and FLOP counts per language, each film counted once.

    Rows are first counted per (language, rating); the status is decided on
    those few rows, so the plan has no per-row comparison after the shuffle.
    """
    rated = films.where(F.col("rating").isNotNull())
    by_rating = rated.groupBy("language", "rating").agg(F.count(F.lit(1)).alias("n"))
    # The mean covers every rated film, those without a language too, so the
    # totals are taken from counts that keep the null-language group.
    rating_sum = by_rating.select(F.sum(F.col("rating") * F.col("n"))).scalar()
    count = by_rating.select(F.sum("n")).scalar()
    status = (F.when(at_or_above_mean(F.col("rating"), rating_sum, count), F.lit(HIT))
              .otherwise(F.lit(FLOP)))
    return (by_rating.where(F.col("language").isNotNull())
            .select("language", status.alias("status"), "n")
            .groupBy("language", "status").agg(F.sum("n").alias("films")))


HIT_FLOP_BY_LANGUAGE_ONCE_SQL = """
SELECT language,
       CASE WHEN rating * (SELECT count(rating) FROM films) >= (SELECT sum(rating) FROM films)
            THEN 'HIT' ELSE 'FLOP' END AS status,
       count(*) AS films
FROM films WHERE rating IS NOT NULL AND language IS NOT NULL GROUP BY 1, 2
"""


def hit_flop_by_language(films: DataFrame) -> DataFrame:
    """HIT and FLOP counts per language, counted through the join on title.

    The count for (language, status) is the number of ordered row pairs
    (x, y) with equal non-null titles where x has that language and y is
    rated with that status; x and y may be the same row.
    """
    status = F.when(F.col("rating").isNotNull(), status_column(films))
    # Rows without a language stay until the hits and flops of their title are summed.
    counts = (films.where(F.col("title").isNotNull()).select("title", "language", status.alias("status"))
              .groupBy("title", "language")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("status") == s).alias(s) for s in (HIT, FLOP)]))
    same_title = Window.partitionBy("title")
    pairs = (counts.select("language", *[(F.col("n") * F.sum(s).over(same_title)).alias(s) for s in (HIT, FLOP)])
             .where(F.col("language").isNotNull()))
    return (pairs.groupBy("language").agg(*[F.sum(s).alias(s) for s in (HIT, FLOP)])
            .unpivot("language", [HIT, FLOP], "status", "films").where(F.col("films") > 0))


HIT_FLOP_BY_LANGUAGE_SQL = """
WITH s AS (
  SELECT title, CASE WHEN rating * (SELECT count(rating) FROM films) >= (SELECT sum(rating) FROM films)
                     THEN 'HIT' ELSE 'FLOP' END AS status
  FROM films WHERE rating IS NOT NULL AND title IS NOT NULL),
l AS (SELECT title, language FROM films WHERE language IS NOT NULL AND title IS NOT NULL),
ls AS (SELECT title, language, count(*) AS n FROM l GROUP BY 1, 2),
ss AS (SELECT title, status, count(*) AS n FROM s GROUP BY 1, 2)
SELECT language, status, CAST(sum(ls.n * ss.n) AS BIGINT) AS films
FROM ls JOIN ss USING (title) GROUP BY language, status
"""


def repeated_titles(films: DataFrame) -> DataFrame:
    """Titles held by two or more rows, with the pairs a join on title would produce."""
    titled = films.where(F.col("title").isNotNull())
    return (titled.groupBy("title")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("year").alias("distinct_years"))
            .where(F.col("rows") >= 2)
            .withColumn("pairs", F.col("rows") * F.col("rows")))


REPEATED_TITLES_SQL = """
SELECT title, count(*) AS rows, count(DISTINCT year) AS distinct_years, count(*) * count(*) AS pairs
FROM films WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""
