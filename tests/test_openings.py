"""Openings: what was known when, and films and stars suggested to users."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.operators import openings, together
from cinelytics.sources import tables
from tests.compare import assert_matches_sql, spark_rows

CUTOFF = "2025-02-01T00:00:00Z"
OPENS = "open_id bigint, opened_at string, user_id bigint, request_id bigint, film_id bigint, stars int"


def opens_of(spark, *rows):
    return spark.createDataFrame(list(rows), OPENS).withColumn("opened_at", F.col("opened_at").cast("timestamp"))


@pytest.fixture(scope="module")
def films(spark):
    """Twelve films of one taste, then two of another, one without any."""
    return spark.createDataFrame(
        [(i, "Drama", "Hindi", "a") for i in range(1, 13)] + [(13, "Action", "Tamil", "b"), (14, None, None, None)],
        "film_id bigint, genre string, language string, director string")


def test_users_get_new_films_until_none_are_left(spark, films):
    # User 1 opened the first twelve films, user 2 one of them, user 3 a film that is not listed.
    rows = [(i, "2025-01-05", 1, None, i, None) for i in range(1, 13)]
    rows += [(20, "2025-01-05", 2, None, 3, None), (21, "2025-01-06", 3, None, 99, None),
             (22, "2025-03-01", 4, None, 1, None), (23, "2025-01-01", None, None, 1, None)]
    got = openings.recommend_from_openings(opens_of(spark, *rows, rows[0]), films, CUTOFF).collect()
    by_user = {u: [r.film_id for r in sorted(got, key=lambda r: r["rank"]) if r.user_id == u] for u in (1, 2, 3, 4)}
    assert by_user[1] == [13, 14]
    assert by_user[2] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]
    assert by_user[3] == [3, 1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert by_user[4] == []


def test_users_get_films_though_nobody_opened_a_listed_one(spark, films):
    got = openings.recommend_from_openings(opens_of(spark, (1, "2025-01-05", 1, None, 99, None)), films, CUTOFF)
    assert sorted(spark_rows(got)) == [(1, i, i) for i in range(1, 11)]


def test_openings_are_counted_without_joining_the_catalogue(spark, films):
    known = spark.createDataFrame([(1, 3), (2, 3), (1, 14), (1, 99)], "user_id bigint, film_id bigint")
    # Film 3 is listed twice and counts once, with its least genre; film 99 is not listed.
    twice = films.where("film_id = 3").withColumn("genre", F.lit("Action"))
    counted = openings._counted(known, films.unionByName(twice))
    assert "Join" not in counted._jdf.queryExecution().executedPlan().toString()
    got = {r.film_id: (r.genre, r.language, r.users) for r in counted.collect()}
    assert set(got) == set(range(1, 15))
    assert got[3] == ("Action", "Hindi", 2) and got[14] == (None, None, 1) and got[1] == ("Drama", "Hindi", 0)


def test_recommendations_beat_the_most_opened_films(spark, sf_mid):
    scores = jobs.score_recommendations(spark, sf_mid).checkpoint()
    assert_matches_sql(scores.where("method = 'most_opened'"), sf_mid, openings.MOST_OPENED_SCORE_SQL)
    hits = {r.method: r.hits for r in scores.collect()}
    assert hits["from_openings"] >= 2 * hits["most_opened"]


def test_similar_films_are_judged_on_the_ten_best_of_many_lookups(spark):
    # One film a year, later ones with more reviews; both users looked up every third year.
    films = spark.range(1900, 2000).select(
        F.col("id").alias("film_id"), F.lit("t").alias("title"), F.col("id").cast("int").alias("year"),
        F.lit("7.0").cast("decimal(3,1)").alias("rating"), F.col("id").alias("reviews"),
        F.lit("Drama").alias("genre"), F.lit("Hindi").alias("language"))
    asked = [(user * 1000 + year, "2025-01-03", user, str(year), "Hindi", "Drama")
             for user in (1, 2) for year in range(1900, 2000, 3)]
    asked.append((5000, "2025-02-03", 2, "1901", "Hindi", "Drama"))
    requests = spark.createDataFrame(asked, "request_id bigint, requested_at string, user_id bigint, year_text string, "
                                            "language string, genre string").withColumn(
        "requested_at", F.col("requested_at").cast("timestamp")).withColumn("received_at", F.col("requested_at"))
    tenth, eleventh = [year for year in range(1999, 1899, -1) if year % 3 != 1900 % 3][9:11]
    opens = opens_of(spark, (1, "2025-01-05", 1, None, 1900, None), (2, "2025-01-05", 2, None, 1900, None),
                     (3, "2025-03-01", 1, None, tenth, None), (4, "2025-03-01", 2, None, eleventh, None))
    scores = {r.method: (r.users, r.hits) for r in openings.score_recommendations(opens, films, requests, CUTOFF).collect()}
    assert scores["similar_films"] == (2, 1)


def test_stars_are_predicted_for_every_later_opening(spark, films, sf_mid):
    rows = [(1, "2025-01-05", 1, None, 1, 9), (2, "2025-01-05", 2, None, 2, 3),
            (3, "2025-03-01", 1, None, 1, 1), (4, "2025-03-01", None, None, None, None), (5, "2025-03-01", 7, None, 99, 2)]
    got = dict(spark_rows(openings.predict_user_stars(opens_of(spark, *rows, rows[2]), films, CUTOFF)))
    assert set(got) == {3, 4, 5} and got[4] == got[5] == 6.0 and 6 < got[3] <= 9
    none = openings.predict_user_stars(opens_of(spark, *rows).where("open_id > 2"), films, CUTOFF)
    assert {v for _, v in spark_rows(none)} == {5.5}
    opens = tables.film_opens(spark, sf_mid)
    errors = openings.star_errors(jobs.predict_user_stars(spark, sf_mid), opens, jobs.LEARN_UNTIL).first()
    assert errors["error"] <= 0.8 * errors["baseline_error"]


@pytest.mark.parametrize("busy_films", [1000, 12])
def test_films_opened_together_equal_plain_counts(spark, sf_small, odd_dir, busy_films):
    for folder in (sf_small, odd_dir):
        got = together.films_opened_together(tables.film_opens(spark, folder), tables.films(spark, folder),
                                             busy_films=busy_films)
        assert_matches_sql(got, folder, together.FILMS_OPENED_TOGETHER_SQL)


def test_pairs_are_counted_without_lists_of_users(spark):
    # Users 1 and 2 share two films; openings come twice, without a user, without a film or of an unknown film.
    rows = [(1, "2025-01-05", 1, None, 1, None), (2, "2025-01-05", 1, None, 2, None), (3, "2025-01-06", 2, None, 1, None),
            (4, "2025-01-06", 2, None, 2, None), (5, "2025-01-07", None, None, 1, None), (6, "2025-01-07", 3, None, None, None),
            (7, "2025-01-07", 1, None, 99, None), (8, "2025-01-07", 2, None, 99, None), (9, "2025-01-08", 3, None, 2, None)]
    films = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "film_id bigint")
    got = together.films_opened_together(opens_of(spark, *rows, *rows[:2]), films)
    keys = re.findall(r"Aggregate \[([^\]]*)\]", got._jdf.queryExecution().optimizedPlan().toString())
    assert keys and not any(re.search(r"\bbusy", key) for key in keys)
    assert sorted(spark_rows(got)) == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_films_that_only_busy_users_share_are_found(spark):
    # Users 1 to 3 opened most films, so nearly all pairs come from them alone.
    rows = [(100 * u + i, "2025-01-05", u, None, i, None) for u in (1, 2, 3) for i in range(1, 40) if i % (u + 3)]
    rows += [(1000 + i, "2025-01-05", 4 + i % 2, None, 39 - i % 5, None) for i in range(10)] + [(2000, None, 9, None, 77, None)]
    opens = opens_of(spark, *rows)
    films = spark.createDataFrame([(i,) for i in range(1, 41)], "film_id bigint")
    plain, by_sets = (spark_rows(together.films_opened_together(opens, films, busy_films=n)) for n in (1000, 20))
    assert sorted(plain) == sorted(by_sets) and len(plain) > 300
