"""Stored film summaries stay equal to fresh ones, from changed rows only."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cinelytics.plans.metrics_merge import merge_latest_metrics
from cinelytics.plans.summaries import REFRESH_FILM_SUMMARIES_SQL, changed_rows, refresh_film_summaries
from cinelytics.sources import tables
from cinelytics.sources.versions import latest_run, write_version
from tests.compare import assert_matches_sql


@pytest.fixture
def paths(scratch):
    folder = os.path.join(scratch, f"summaries-{uuid.uuid4().hex}")
    return f"{folder}/catalogue", f"{folder}/summaries"


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refreshed_summaries_equal_fresh_ones(spark, data_root, paths, name):
    base = os.path.join(data_root, name)
    write_version(tables.films(spark, base), paths[0])
    refresh_film_summaries(spark, *paths, first=True)
    merge_latest_metrics(spark, paths[0], tables.rating_snapshots(spark, base))
    refreshed = refresh_film_summaries(spark, *paths)
    assert_matches_sql(refreshed, base, REFRESH_FILM_SUMMARIES_SQL)
    version = latest_run(spark, paths[1])
    assert rows(refresh_film_summaries(spark, *paths)) == rows(refreshed)
    assert latest_run(spark, paths[1]) == version


def test_films_added_and_removed_change_the_summaries(spark, sf_small, paths):
    films = tables.films(spark, sf_small)
    write_version(films.where("film_id % 3 <> 0"), paths[0])
    refresh_film_summaries(spark, *paths, first=True)
    changed = films.where("film_id % 3 <> 1").withColumn(
        "genre", F.when(F.col("film_id") % 7 == 0, "Opera").otherwise(F.col("genre")))
    write_version(changed, paths[0])
    refreshed = rows(refresh_film_summaries(spark, *paths))
    fresh = rows(refresh_film_summaries(spark, paths[0], f"{paths[1]}-fresh", first=True))
    assert refreshed == fresh
    assert changed_rows(changed, changed).isEmpty()
