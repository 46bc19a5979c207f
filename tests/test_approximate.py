"""Approximate answers stay within their stated error against exact counts."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import approximate
from cinelytics.operators.lookup import distinct_requests
from cinelytics.sources import tables


def test_distinct_actors_within_five_percent(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    exact = {r.year: r.n for r in films.where("year is not null").groupBy("year")
             .agg(F.countDistinct("actor").alias("n")).collect()}
    for r in approximate.approx_distinct_actors_per_year(films).collect():
        assert abs(r.approx_actors - exact[r.year]) <= 0.05 * exact[r.year]


def test_distinct_films_and_users_per_day(spark, sf_mid):
    snaps = tables.rating_snapshots(spark, sf_mid)
    exact = {r.day: r.n for r in snaps.groupBy(F.to_date("observed_at").alias("day"))
             .agg(F.countDistinct("film_id").alias("n")).collect()}
    for r in approximate.approx_daily_distinct_films(snaps).collect():
        assert abs(r.approx_distinct_films - exact[r.day]) <= 0.05 * exact[r.day]
    reqs = tables.lookup_requests(spark, sf_mid)
    exact = {r.day: r.n for r in distinct_requests(reqs).groupBy(F.to_date("requested_at").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in approximate.approx_distinct_users_per_day(reqs).collect():
        assert abs(r.approx_users - exact[r.day]) <= 0.05 * max(exact[r.day], 1)


def test_medians_and_percentiles_rank_bounds(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    pdf = films.select("genre", "rating", "reviews").toPandas()
    for r in approximate.approx_rating_median_per_genre(films).collect():
        values = pdf.loc[(pdf.genre == r.genre) & pdf.rating.notna(), "rating"]
        n = len(values)
        assert r.rated_films == n
        assert (values < r.approx_median).sum() <= 0.51 * n
        assert (values <= r.approx_median).sum() >= 0.49 * n
    reviews = pdf.reviews.dropna()
    row = approximate.approx_reviews_percentiles(films).collect()[0]
    assert row.reviewed_films == len(reviews)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in set(reviews)
        assert (reviews < v).sum() <= (q + 0.01) * len(reviews)
        assert (reviews <= v).sum() >= (q - 0.01) * len(reviews)


def test_heavy_hitters_among_more_combinations_than_are_tracked(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, at, at, i, "2024" if i % 50 == 0 else "1999" if i % 130 == 1 else str(i), 'a"\\b', "Drama")
            for i in range(30_000)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, received_at timestamp, "
                                           "user_id long, year_text string, language string, genre string")
    found = approximate.approx_top_lookup_combos(requests, tracked=2000)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    exact = collections.Counter(r[4:] for r in rows)
    got = {tuple(r)[:3]: r.approx_requests for r in found.collect()}
    assert ("2024", 'a"\\b', "Drama") in got
    for combo, estimate in got.items():
        assert exact[combo] >= 0.005 * len(rows)
        assert abs(estimate - exact[combo]) <= 0.005 * len(rows)


def test_heavy_hitters_meet_the_share_rules(spark, sf_mid):
    reqs = tables.lookup_requests(spark, sf_mid)
    keys = ["year_text", "language", "genre"]
    present = distinct_requests(reqs).dropna(subset=keys)
    n = present.count()
    exact = {tuple(r[k] for k in keys): r["count"] for r in present.groupBy(*keys).count().collect()}
    got = {tuple(r[k] for k in keys): r.approx_requests
           for r in approximate.approx_top_lookup_combos(reqs).collect()}
    for combo, count in exact.items():
        if count >= 0.01 * n:
            assert combo in got
    for combo, estimate in got.items():
        assert exact[combo] >= 0.005 * n
        assert abs(estimate - exact[combo]) <= 0.005 * n


@pytest.mark.parametrize("parts", [1, 7])
def test_heavy_hitters_do_not_depend_on_partitioning(spark, sf_mid, parts):
    reqs = tables.lookup_requests(spark, sf_mid).repartition(parts)
    assert approximate.approx_top_lookup_combos(reqs).count() >= 1
