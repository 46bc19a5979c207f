"""Forecast review counts: better than repeating the last count, and blind to what came later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelytics.operators.growth import forecast_errors, forecast_film_reviews
from cinelytics.sources import tables
from tests.compare import spark_rows

SINCE = "2025-12-01T00:00:00Z"
SCHEMA = ("film_id bigint, observed_at timestamp, rating decimal(3,1), reviews bigint, popularity bigint, "
          "ingested_at timestamp")


def seen(film, day, reviews, received=None):
    at = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    return (film, at + dt.timedelta(days=day), None, reviews, None,
            at + dt.timedelta(days=day if received is None else received))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_is_a_tenth_of_repeating_the_last_count(spark, data_root, folder):
    snapshots = tables.rating_snapshots(spark, f"{data_root}/{folder}")
    found = forecast_errors(forecast_film_reviews(snapshots, SINCE), snapshots, SINCE).first()
    assert found["judged"] >= 100
    assert found["forecast_error"] <= 0.1 * found["repeat_error"], found


def test_later_counts_change_nothing(spark, sf_mid):
    snapshots = tables.rating_snapshots(spark, sf_mid)
    later = (F.col("observed_at") >= F.lit(SINCE).cast("timestamp")) | (
        F.col("ingested_at") >= F.lit(SINCE).cast("timestamp"))
    changed = snapshots.withColumn("reviews", F.when(later, F.lit(10 ** 12)).otherwise(F.col("reviews")))
    assert spark_rows(forecast_film_reviews(changed, SINCE)) == spark_rows(forecast_film_reviews(snapshots, SINCE))


def test_small_cases(spark):
    # Made-up snapshots: steady growth, one count, none, and a count that only arrived later.
    rows = [seen(1, 0, 100), seen(1, 10, 200), seen(1, 10, 200), seen(1, 40, None), seen(2, 30, 7), seen(2, 29, 50),
            seen(3, 35, 5), seen(4, 1, 9, received=33), seen(4, 31, 9)]
    found = {(r[0], r[1].day): r[2] for r in
             forecast_film_reviews(spark.createDataFrame(rows, SCHEMA), SINCE).collect()}
    assert len(found) == 4
    assert found[1, 11] == pytest.approx(500, abs=1)
    assert found[2, 1] == pytest.approx(60, abs=1)
    assert found[3, 6] == found[4, 2] == 50


def test_nothing_to_learn_from_gives_zero(spark):
    only_later = spark.createDataFrame([seen(1, 40, 5)], SCHEMA)
    assert [r["predicted_reviews"] for r in forecast_film_reviews(only_later, SINCE).collect()] == [0.0]
    assert forecast_film_reviews(only_later.limit(0), SINCE).isEmpty()
