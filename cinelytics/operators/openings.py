"""What users did after a lookup: films opened, stars given, and what to suggest next.

``film_opens`` has one row per opened film.  Re-deliveries are exact copies, so
distinct rows are one row per opening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.ordinal import with_positions
from cinelytics.operators.lookup import (_ANSWERED_SQL, STATUS_NO_MATCH, STATUS_OK, answered_requests,
                                         distinct_requests)
from cinelytics.operators.recommend import recommend_similar_films
from cinelytics.session import ensure_checkpoint_dir

TOP = 10
# A film's share of the openings of its (genre, language) is shrunk by this many openings.
TASTE_SHRINKAGE = 20
STAR_FEATURES = ["genre", "director", "film_id", "user_id"]
STAR_SHRINKAGE = 3
MIN_STARS, MAX_STARS = 1.0, 10.0


def film_metrics_when_opened(opens: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every opening with the film's newest metrics that had been observed and ingested by then.

    A snapshot is known from the later of its two times, so the answer is a
    running maximum over known times.  It runs within (film, hour) and each
    film's hours are then chained, so a film with many rows is spread over many
    tasks.  An opening without a known snapshot has null metrics.
    """
    values = F.struct("observed_at", "ingested_at", "reviews", "rating", "popularity")
    known = (snapshots.where(F.col("observed_at").isNotNull() & F.col("ingested_at").isNotNull()
                             & F.col("film_id").isNotNull())
             .select("film_id", F.greatest("observed_at", "ingested_at").alias("at"), values.alias("known"),
                     F.lit(None).cast("bigint").alias("open_id")))
    opened = (opens.select("film_id", F.col("opened_at").alias("at"), "open_id").distinct()
              .withColumn("is_opening", F.lit(1)))
    rows = (known.withColumn("is_opening", F.lit(0)).unionByName(opened, allowMissingColumns=True)
            .withColumn("hour", F.floor(F.unix_micros("at") / F.lit(3_600_000_000))))
    earlier = Window.partitionBy("film_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("film_id", "hour").agg(F.max("known").alias("newest"))
            .select(F.col("film_id").alias("_film"), F.col("hour").alias("_hour"),
                    F.max("newest").over(earlier).alias("before")))
    # Snapshots sort before openings of the same moment.
    so_far = (Window.partitionBy("film_id", "hour").orderBy("at", "is_opening")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    newest = rows.withColumn("this_hour", F.max("known").over(so_far)).where(F.col("is_opening") == 1)
    return (newest.join(hours, (F.col("film_id") == F.col("_film")) & (F.col("hour") == F.col("_hour")), "left")
            .withColumn("known", F.greatest("this_hour", "before"))
            .select("open_id", "film_id", F.col("at").alias("opened_at"),
                    *[F.col(f"known.{c}").alias(c) for c in ("observed_at", "rating", "reviews", "popularity")]))


FILM_METRICS_WHEN_OPENED_SQL = """
WITH o AS (SELECT DISTINCT open_id, film_id, opened_at FROM film_opens),
j AS (SELECT o.open_id, s.observed_at, s.rating, s.reviews, s.popularity,
             row_number() OVER (PARTITION BY o.open_id ORDER BY s.observed_at DESC, s.ingested_at DESC,
               s.reviews DESC NULLS LAST, s.rating DESC NULLS LAST, s.popularity DESC NULLS LAST) AS pick
      FROM o JOIN rating_snapshots s ON s.film_id = o.film_id
       AND s.observed_at <= o.opened_at AND s.ingested_at <= o.opened_at)
SELECT o.open_id, o.film_id, o.opened_at, j.observed_at, j.rating, j.reviews, j.popularity
FROM o LEFT JOIN j ON j.open_id = o.open_id AND j.pick = 1
"""


def lookup_funnel(requests: DataFrame, films: DataFrame, opens: DataFrame) -> DataFrame:
    """Per submitted language and genre: lookups, and how many were answered, opened and rated."""
    opened = (opens.where(F.col("request_id").isNotNull()).groupBy("request_id")
              .agg(F.lit(1).alias("opened"), F.max(F.when(F.col("stars").isNotNull(), 1)).alias("rated")))
    return (answered_requests(requests, films).join(opened, "request_id", "left")
            .groupBy("language", "genre")
            .agg(F.count(F.lit(1)).alias("lookups"),
                 F.count(F.when(F.col("status") == STATUS_OK, 1)).alias("answered"),
                 F.count("opened").alias("opened"), F.count("rated").alias("rated")))


LOOKUP_FUNNEL_SQL = _ANSWERED_SQL + """,
f AS (SELECT request_id, count(stars) > 0 AS rated FROM film_opens WHERE request_id IS NOT NULL GROUP BY 1)
SELECT language, genre, count(*) AS lookups,
       count(*) FILTER (WHERE parsed_year IS NOT NULL AND matches > 0) AS answered,
       count(f.request_id) AS opened, count(*) FILTER (WHERE f.rated) AS rated
FROM a LEFT JOIN f USING (request_id) GROUP BY language, genre
"""


def nearest_year_answers(requests: DataFrame, films: DataFrame) -> DataFrame:
    """For each lookup without a match, the nearest year that has films of its language and genre.

    Of two equally near years the later one is offered.  Years asked for and
    years with films are put in order once per language and genre, so the work
    grows with distinct years and not with lookups times films.
    """
    ensure_checkpoint_dir(films.sparkSession)
    keys = ["language", "genre"]
    missed = answered_requests(requests, films).where(F.col("status") == STATUS_NO_MATCH).select(
        "request_id", F.col("parsed_year").alias("year"), *keys)
    present = F.col("language").isNotNull() & F.col("genre").isNotNull() & F.col("year").isNotNull()
    stocked = films.where(present).groupBy(*keys, "year").agg(F.count(F.lit(1)).alias("films"))
    asked = missed.where(present).select(*keys, "year").distinct()
    by_year = Window.partitionBy(*keys).orderBy("year")
    stock = F.when(F.col("films").isNotNull(), F.struct("year", "films"))
    years = (stocked.unionByName(asked, allowMissingColumns=True)
             .withColumn("below", F.last(stock, True).over(by_year.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("above", F.first(stock, True).over(by_year.rowsBetween(1, Window.unboundedFollowing))))
    year = F.col("year").cast("bigint")
    take_below = F.col("above").isNull() | (year - F.col("below.year") < F.col("above.year") - year)
    nearest = (years.where(F.col("films").isNull())
               .select(*keys, "year", F.when(take_below, F.col("below")).otherwise(F.col("above")).alias("near"))
               .checkpoint())
    return (missed.join(nearest, [*keys, "year"], "left")
            .select("request_id", F.col("year").alias("requested_year"), F.col("near.year").alias("nearest_year"),
                    F.coalesce("near.films", F.lit(0)).cast("bigint").alias("films")))


NEAREST_YEAR_ANSWERS_SQL = _ANSWERED_SQL + """,
m AS (SELECT * FROM a WHERE parsed_year IS NOT NULL AND matches = 0),
d AS (SELECT DISTINCT language, genre, parsed_year FROM m),
n AS (SELECT d.*, c.year, c.n, row_number() OVER (PARTITION BY d.language, d.genre, d.parsed_year
        ORDER BY abs(CAST(c.year AS BIGINT) - d.parsed_year), c.year DESC) AS pick
      FROM d JOIN c USING (language, genre))
SELECT m.request_id, m.parsed_year AS requested_year, n.year AS nearest_year,
       CAST(coalesce(n.n, 0) AS BIGINT) AS films
FROM m LEFT JOIN n ON n.language = m.language AND n.genre = m.genre
                  AND n.parsed_year = m.parsed_year AND n.pick = 1
"""


def _catalogue(films: DataFrame, *columns: str) -> DataFrame:
    """One row per film_id with its least values of ``columns``, should a film be listed twice."""
    return (films.where(F.col("film_id").isNotNull()).groupBy("film_id")
            .agg(F.min(F.struct(*columns)).alias("_film")).select("film_id", *[f"_film.{c}" for c in columns]))


def _before(cutoff: str) -> Column:
    return F.col("opened_at") < F.lit(cutoff).cast("timestamp")


def _opened_films(opens: DataFrame) -> DataFrame:
    """Distinct (user_id, film_id) of known users."""
    return opens.where(F.col("user_id").isNotNull() & F.col("film_id").isNotNull()).select(
        "user_id", "film_id").distinct()


def _counted(known: DataFrame, films: DataFrame) -> DataFrame:
    """Every film with its genre, language and number of distinct users in ``known``.

    Listings and openings are counted in one aggregate, so the catalogue is never sorted for a join.
    """
    listed = films.where(F.col("film_id").isNotNull()).select(
        "film_id", F.struct("genre", "language").alias("_film"), F.lit(1).alias("listed"), F.lit(0).alias("users"))
    opened = known.select("film_id", F.lit(0).alias("listed"), F.lit(1).alias("users"))
    return (listed.unionByName(opened, allowMissingColumns=True).groupBy("film_id")
            .agg(F.min("_film").alias("_film"), F.max("listed").alias("listed"), F.sum("users").alias("users"))
            .where(F.col("listed") == 1).select("film_id", "_film.genre", "_film.language", "users"))


def _first_unopened(wanted: DataFrame, opened: DataFrame, k: int) -> DataFrame:
    """The first ``k`` places of each user's lists that the user has not opened.

    ``wanted`` has (user_id, list, size) and ``opened`` the places (user_id,
    list, place) taken.  Free places lie in the gaps between taken ones, so no
    list is ever spelled out per user beyond ``k`` places.  ``taken`` counts the
    user's taken places of the list.
    """
    ends = wanted.select("user_id", "list", (F.col("size") + 1).alias("place"))
    by_place = Window.partitionBy("user_id", "list").orderBy("place")
    previous = F.coalesce(F.lag("place").over(by_place), F.lit(0))
    gaps = (opened.select("user_id", "list", "place").unionByName(ends)
            .withColumn("previous", previous)
            .withColumn("taken", F.count(F.lit(1)).over(Window.partitionBy("user_id", "list")) - 1)
            .withColumn("free_before", F.col("previous") - F.row_number().over(by_place) + 1)
            .withColumn("until", F.least(F.col("place") - 1, F.col("previous") + k - F.col("free_before"))))
    return (gaps.where(F.col("until") > F.col("previous"))
            .select("user_id", "list", "taken", F.explode(F.sequence(F.col("previous") + 1, "until")).alias("place")))


def _listed_places(counted: DataFrame) -> DataFrame:
    """The place of every film in the list of its taste and in list 0, which holds all films.

    Most opened films come first.  A taste's list is numbered by the position of
    its first film.  ``share`` is the film's part of the openings of its taste.
    """
    most_opened = [F.desc("users"), F.asc("film_id")]
    by_taste = with_positions(counted, [F.asc("genre"), F.asc("language"), *most_opened])
    tastes = (by_taste.groupBy(F.struct("genre", "language").alias("taste"))
              .agg(F.min("position").alias("list"), F.sum("users").alias("openings")).checkpoint())
    in_taste = (by_taste.withColumn("taste", F.struct("genre", "language")).join(tastes, "taste")
                .select("list", "film_id", "users", (F.col("position") - F.col("list") + 1).alias("place"),
                        (F.col("users") / (F.col("openings") + TASTE_SHRINKAGE)).alias("share")))
    overall = with_positions(counted.select("film_id", "users"), most_opened, "place")
    return in_taste.unionByName(overall.withColumn("list", F.lit(0).cast("bigint")).withColumn("share", F.lit(0.0)))


def recommend_from_openings(opens: DataFrame, films: DataFrame, cutoff: str, k: int = TOP) -> DataFrame:
    """``k`` films for each user with an opening before ``cutoff``, none of them opened before.

    Users keep to a few (genre, language) tastes.  A film scores the user's
    openings of its taste times its own share of that taste's openings; the
    films that most users opened fill up what is left.
    """
    ensure_checkpoint_dir(films.sparkSession)
    known = _opened_films(opens.where(_before(cutoff))).checkpoint()
    places = _listed_places(_counted(known, films).checkpoint()).checkpoint()
    opened = (known.join(places.where(F.col("users") > 0), "film_id")
              .select("user_id", "list", "place").checkpoint())
    # Users who only opened films missing from the catalogue still get the overall list.
    overall = known.select("user_id", F.lit(0).cast("bigint").alias("list"))
    wanted = (opened.select("user_id", "list").unionByName(overall).distinct()
              .join(places.groupBy("list").agg(F.count(F.lit(1)).alias("size")), "list"))
    # Nobody's first free places lie further back than k behind the most places that one user took.
    most_taken = opened.groupBy("user_id", "list").agg(F.count(F.lit(1)).alias("taken")).select(
        F.coalesce(F.max("taken"), F.lit(0))).scalar()
    scored = (_first_unopened(wanted, opened, k)
              .join(places.where(F.col("place") <= most_taken + k), ["list", "place"])
              .withColumn("score", F.col("taken") * F.col("share")))
    best = scored.groupBy("user_id", "film_id").agg(F.max("score").alias("score"), F.max("users").alias("users"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("users"), "film_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "film_id")


def score_recommendations(opens: DataFrame, films: DataFrame, requests: DataFrame, cutoff: str,
                          k: int = TOP) -> DataFrame:
    """How many users went on to open a film that each recommender had suggested before ``cutoff``.

    Judged are users with a lookup and an opening before it who later opened a
    catalogue film that was new to them.  ``most_opened`` suggests the same
    films to everyone.
    """
    ensure_checkpoint_dir(films.sparkSession)
    earlier = requests.where(F.col("requested_at") < F.lit(cutoff).cast("timestamp"))
    known = _opened_films(opens.where(_before(cutoff))).checkpoint()
    new = (_opened_films(opens.where(~_before(cutoff))).join(known, ["user_id", "film_id"], "left_anti")
           .join(films.select("film_id"), "film_id", "left_semi")
           .join(known.select("user_id").distinct(), "user_id", "left_semi")
           .join(distinct_requests(earlier).select("user_id").distinct(), "user_id", "left_semi").checkpoint())
    most_opened = (_counted(known, films)
                   .orderBy(F.desc("users"), "film_id").limit(k).select("film_id"))
    suggested = {
        "similar_films": new.join(recommend_similar_films(earlier, films, k), ["user_id", "film_id"], "left_semi"),
        "from_openings": new.join(recommend_from_openings(opens, films, cutoff, k), ["user_id", "film_id"],
                                  "left_semi"),
        "most_opened": new.join(F.broadcast(most_opened), "film_id", "left_semi"),
    }
    users = new.select(F.countDistinct("user_id").alias("users")).scalar()
    rows = [hits.agg(F.countDistinct("user_id").alias("hits"))
            .select(F.lit(method).alias("method"), users.alias("users"), "hits") for method, hits in suggested.items()]
    table = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return table.withColumn("hit_rate", F.when(F.col("users") > 0, F.col("hits") / F.col("users")))


# The most_opened row for the cutoff 2025-11-01 and ten films.
MOST_OPENED_SCORE_SQL = """
WITH k AS (SELECT DISTINCT user_id, film_id FROM film_opens
           WHERE opened_at < TIMESTAMPTZ '2025-11-01 00:00:00+00' AND user_id IS NOT NULL AND film_id IS NOT NULL),
n AS (SELECT DISTINCT user_id, film_id FROM film_opens o
      WHERE opened_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND film_id IN (SELECT film_id FROM films)
        AND user_id IN (SELECT user_id FROM k)
        AND user_id IN (SELECT user_id FROM lookup_requests
                        WHERE requested_at < TIMESTAMPTZ '2025-11-01 00:00:00+00')
        AND NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = o.user_id AND k.film_id = o.film_id)),
t AS (SELECT f.film_id FROM (SELECT DISTINCT film_id FROM films WHERE film_id IS NOT NULL) f
      LEFT JOIN k USING (film_id) GROUP BY 1 ORDER BY count(k.user_id) DESC, 1 LIMIT 10)
SELECT 'most_opened' AS method, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE film_id IN (SELECT film_id FROM t)) AS hits,
       count(DISTINCT user_id) FILTER (WHERE film_id IN (SELECT film_id FROM t))
         / nullif(count(DISTINCT user_id), 0) AS hit_rate
FROM n
"""


def _described(opens: DataFrame, films: DataFrame) -> DataFrame:
    return opens.select("open_id", "opened_at", "user_id", "film_id", "stars").distinct().join(
        _catalogue(films, "genre", "director"), "film_id", "left")


def predict_user_stars(opens: DataFrame, films: DataFrame, cutoff: str) -> DataFrame:
    """The stars expected for every opening from ``cutoff`` on, learned from those before it.

    The mean of all stars is moved by one shrunken mean residual per genre,
    director, film and user in turn.  Values without earlier stars, and nulls,
    move nothing; no row is dropped.  Without any earlier stars the middle of
    the scale is predicted.
    """
    ensure_checkpoint_dir(films.sparkSession)
    rows = _described(opens, films)
    learned = rows.where(_before(cutoff) & F.col("stars").isNotNull()).checkpoint()
    mean = learned.agg(F.avg("stars")).first()[0]
    mean = (MIN_STARS + MAX_STARS) / 2 if mean is None else mean
    learned = learned.withColumn("left_over", F.col("stars") - F.lit(mean))
    expected = rows.where(~_before(cutoff)).withColumn("expected", F.lit(mean))
    for feature in STAR_FEATURES:
        moves = (learned.where(F.col(feature).isNotNull()).groupBy(feature)
                 .agg((F.sum("left_over") / (F.count(F.lit(1)) + STAR_SHRINKAGE)).alias("move")).checkpoint())
        learned = (learned.join(moves, feature, "left")
                   .withColumn("left_over", F.col("left_over") - F.coalesce("move", F.lit(0.0))).drop("move")
                   .checkpoint())
        expected = (expected.join(moves, feature, "left")
                    .withColumn("expected", F.col("expected") + F.coalesce("move", F.lit(0.0))).drop("move"))
    return expected.select("open_id", F.greatest(F.lit(MIN_STARS), F.least(F.lit(MAX_STARS), "expected"))
                           .alias("predicted_stars"))


def star_errors(predicted: DataFrame, opens: DataFrame, cutoff: str) -> DataFrame:
    """Mean absolute error on later stars: of the prediction, and of always saying the earlier mean."""
    stars = opens.select("open_id", "opened_at", "stars").where(F.col("stars").isNotNull()).distinct()
    mean = stars.where(_before(cutoff)).select(F.avg("stars")).scalar()
    return (stars.where(~_before(cutoff)).join(predicted, "open_id")
            .agg(F.count(F.lit(1)).alias("openings"),
                 F.avg(F.abs(F.col("stars") - F.col("predicted_stars"))).alias("error"),
                 F.avg(F.abs(F.col("stars") - mean)).alias("baseline_error")))
