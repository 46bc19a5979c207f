"""Distributed positions, the text report, and the shape of the physical plans."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.functions.ordinal import with_positions
from cinelytics.functions.text import normalize_title_text, parse_typed_year
from cinelytics.operators import counts, lookup, winners
from cinelytics.operators import status
from cinelytics.plans import report
from cinelytics.sources import tables


def test_positions_follow_the_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = with_positions(df.repartition(9), [F.col("v")]).collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_find_films_or_message_positions(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    got = [r.title for r in jobs.find_films_or_message(spark, sf_mid).orderBy("position").collect()]
    expected = sorted(r.title for r in lookup.find_films(films, jobs.LOOKUP_YEAR, jobs.LOOKUP_LANGUAGE,
                                                         jobs.LOOKUP_GENRE).collect() if r.title is not None)
    assert got == expected


def test_year_text_parsing():
    cases = {"2024": 2024, "+2024": 2024, "-5": -5, "२०२४": 2024, "٢٠٢٤": 2024, " 2024": None,
             "2024 ": None, "": None, "20.4": None, "abc": None, "99999999999": None, "+": None}
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.y for r in df.select("t", parse_typed_year(F.col("t")).alias("y")).collect()}
    assert got == cases


def test_title_normalisation():
    assert normalize_title_text("  The  Straße ") == "the strasse"
    assert normalize_title_text("Café") == normalize_title_text("Café")
    assert normalize_title_text("UNTITLED") == normalize_title_text("untitled")
    assert normalize_title_text("　") == ""


def test_normalized_title_counts_sum_to_kept_rows(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    got = jobs.normalized_title_counts(spark, sf_mid)
    kept = [normalize_title_text(r.title) for r in films.select("title").collect() if r.title is not None]
    assert got.agg(F.sum("films")).first()[0] == sum(1 for t in kept if t)
    assert got.count() == len({t for t in kept if t})


def test_report_sections_in_order(spark, sf_small, scratch):
    out = os.path.join(scratch, f"report-{uuid.uuid4().hex}")
    lines = report.build_report(tables.films(spark, sf_small), out).collect()
    captions = [r.line for r in lines if r.part == report.PART_CAPTION and r.section > 0]
    assert [c.split(".")[0] for c in captions] == [str(i) for i in range(1, 13)]
    assert sum(1 for r in lines if r.part == report.PART_HEADLINE) == 9
    years = [r.num_key for r in lines if r.section == 1 and r.part == report.PART_ROW]
    assert years == sorted(years, reverse=True)
    written = spark.read.text(out).count()
    assert written == len(lines)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_plans_and_filters_reach_the_scan(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    for df in (counts.films_per_year_share(films), winners.most_watched_film_per_year(films),
               jobs.hit_flop_by_language(spark, sf_mid)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    found = plan_text(lookup.find_films(films, 2024, "Hindi", "Drama"))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(language), IsNotNull(genre), EqualTo(year,2024)" in found


def test_top_k_per_language_limits_before_the_shuffle(spark, sf_mid):
    text = plan_text(winners.top_films_per_language(tables.films(spark, sf_mid)))
    assert "WindowGroupLimit" in text


def test_counts_sum_to_their_totals(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    for df, key in ((counts.actor_film_counts(films), "actor"), (counts.genre_film_counts(films), "genre")):
        assert df.agg(F.sum("films")).first()[0] == films.where(F.col(key).isNotNull()).count()
    share = counts.films_per_year_share(films).agg(F.sum("pct")).first()[0]
    assert abs(share - 100.0) < 1e-6


def test_year_sections_equal_the_operators(spark, sf_mid, odd_dir):
    from cinelytics.operators import means
    from tests.compare import spark_rows
    for base in (sf_mid, odd_dir):
        films = tables.films(spark, base)
        derived = report.year_sections(report.yearly_cube(films))
        for name, operator in (("films_per_year_share", counts.films_per_year_share),
                               ("most_watched_film_per_year", winners.most_watched_film_per_year),
                               ("avg_views_per_year", means.avg_views_per_year),
                               ("top_genre_per_year", winners.top_genre_per_year),
                               ("year_language_counts", counts.year_language_counts),
                               ("most_watched_language_per_year", winners.most_watched_language_per_year)):
            assert spark_rows(derived[name]) == spark_rows(operator(films)), name


def test_title_normalisation_cases_worked_by_hand(spark):
    from pyspark.sql import functions as F
    from cinelytics.functions.text import normalize_title
    cases = {
        "Cafe\u0301": "caf\u00e9",                  # decomposed accent composes first
        "STRASSE": "strasse",
        "Stra\u00dfe": "strasse",                    # full case folding
        "\u03a3\u0391\u03a3": "\u03c3\u03b1\u03c3",
        "A\u00a0\u00a0B": "a b",                     # no-break spaces collapse
        "\u3000Title\u2003": "title",               # ideographic and em spaces trim
        "A\u200bB": "a\u200bb",                     # zero-width space is not white space
        "A\x1cB": "a\x1cb",                         # nor is a file separator
        " \t ": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", normalize_title(F.col("t")).alias("n")).collect()}
    assert got == cases


def test_key_sections_equal_the_operators(spark, sf_mid, odd_dir):
    from cinelytics.operators import means
    from tests.compare import spark_rows
    for base in (sf_mid, odd_dir):
        films = tables.films(spark, base)
        derived = report.key_sections(films)
        for name, operator in (("genre_film_counts", counts.genre_film_counts),
                               ("genre_avg_popularity", means.genre_avg_popularity),
                               ("director_film_counts", counts.director_film_counts),
                               ("director_avg_rating", means.director_avg_rating)):
            assert spark_rows(derived[name]) == spark_rows(operator(films)), name


def test_report_scans_films_only_for_titles_once_the_shared_aggregates_are_saved(spark, sf_small):
    films = tables.films(spark, sf_small)
    plan = report.report_lines(films)._jdf.queryExecution().optimizedPlan().toString()
    alone = status.hit_flop_by_language(films)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == alone.count("Relation [")
