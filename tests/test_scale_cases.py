"""Cases that only show on large or odd inputs: long chains, hot keys, far-off years, stray line breaks."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from cinelytics.functions.text import parse_typed_year
from cinelytics.operators import counts, graph, lookup, quality, recommend, snapshots, status
from cinelytics.plans.ingest import load_movies_csv
from cinelytics.sources.export_lines import scan_text_lines
from cinelytics.sources.tables import FILM_COLUMNS, FILM_SCHEMA

SMALL_SKEW = {"spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}


@pytest.fixture
def small_skew(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_SKEW}
    for key, value in SMALL_SKEW.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_films(spark, rows):
    """Films with the given columns; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in FILM_COLUMNS) for r in rows], FILM_SCHEMA)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    found = graph.connected_components(links).collect()
    assert {r.component for r in found} == {0} and len(found) == 300


def test_a_hot_lookup_is_split(spark, small_skew):
    at = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame(
        [(i, at, at, i, "2024" if i % 10 else str(1990 + i % 30), "Hindi", "Drama") for i in range(20_000)],
        "request_id long, requested_at timestamp, received_at timestamp, user_id long, year_text string, "
        "language string, genre string")
    films = make_films(spark, [dict(film_id=i, title="t", year=1990 + i % 40, language="Hindi", genre="Drama")
                               for i in range(200)])
    assert "skew=true" in final_plan(lookup.answered_requests(requests, films))


def test_a_year_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("2024",), ("2024\n",), ("2024\r\n",), ("+2024",)], "t string")
    assert [r[0] for r in rows.select(parse_typed_year(rows.t)).collect()] == [2024, None, None, 2024]


def test_equal_titles_are_numbered_in_several_tasks(spark):
    films = make_films(spark, [dict(film_id=i, title="Same" if i % 20 else f"T{i}", year=2000, language="Hindi",
                                    genre="Drama") for i in range(4000)])
    rows = lookup.find_films_or_message(films.repartition(8), 2000, "Hindi", "Drama")
    found = [(r.position, r.title) for r in rows.collect()]
    titles = sorted("Same" if i % 20 else f"T{i}" for i in range(4000))
    assert sorted(found) == list(enumerate(titles, 1))


def test_an_empty_catalogue_has_a_profile_of_its_columns(spark):
    rows = quality.film_column_profile(make_films(spark, [])).collect()
    assert len(rows) == 10 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_gaps_between_years_are_filled(spark):
    films = make_films(spark, [dict(film_id=i, year=y) for i, y in enumerate([-500, 2000, 2000, 2002])])
    rows = counts.year_over_year_films(films).orderBy("year").collect()
    assert [r.year for r in rows] == list(range(-500, 2003))
    assert [(r.films, r.change) for r in rows[-3:]] == [(2, 2), (0, -2), (1, 1)]


def test_rating_totals_and_labels_take_one_pass(spark, sf_small):
    films = spark.read.parquet(f"{sf_small}/films.parquet")
    assert dict(status.attach_global_stats(films).dtypes)["rating_sum"] == "decimal(30,1)"
    main = final_plan(status.film_status_union(films)).split("Subqueries")[0]
    assert "Union" not in main


def test_only_the_winners_titles_leave_the_catalogue(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        tables = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("rating_snapshots", "films"))
        plan = final_plan(snapshots.trending_films(*tables)).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning(film_id" not in plan


def test_longer_recommendations_extend_shorter_ones(spark, sf_small):
    requests, films = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("lookup_requests", "films"))
    ten = {tuple(r) for r in recommend.recommend_similar_films(requests, films).collect()}
    more = {tuple(r) for r in recommend.recommend_similar_films(requests, films, k=25).collect()}
    assert ten == {r for r in more if r[1] <= 10} and len(more) > len(ten)


def test_line_numbers_join_without_shuffling_text(spark, scratch):
    path = os.path.join(scratch, "exports")
    os.makedirs(path)
    lines = ["TITLE,YEAR,RATING,REVIEWS,POPULARITY,CAST,DIRECTOR,GENRE,LANGUAGE"]
    lines += [f"Film {i},{1990 + i % 30},7.5,{i},5,Actor,Director,Drama,Hindi" for i in range(3000)]
    for name in ("one.csv", "two.csv"):
        with open(os.path.join(path, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        scanned = scan_text_lines(spark, path)
        plan = final_plan(scanned)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"Exchange hashpartitioning", plan)
    assert [r.value for r in scanned.where("file_name like '%one.csv'").orderBy("line_no").collect()] == lines
    films = load_movies_csv(spark, path)
    assert films.count() == 6000 and films.where("year = 1990 and rating = 7.5").count() == 200
