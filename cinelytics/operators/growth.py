"""Forecasting a film's review count from how it grew before.

Reviews arrive at a steady pace that differs between films, so each film gets
a straight line through its earlier counts.  A pace seen over a few hours says
little; it is drawn towards the usual pace of all films, which also serves
films seen only once.  Everything a line needs are sums per film, so a film
that holds a large share of the snapshots is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.snapshots import clean_snapshots

# The usual pace weighs as much as counts spread over this many squared days.
USUAL_PACE_WEIGHT = 0.25


def _days(time: str, since: str) -> Column:
    """Days from ``since`` to ``time``."""
    return (F.unix_micros(time) - F.unix_micros(F.lit(since).cast("timestamp"))) / F.lit(86_400_000_000.0)


def _learnt_from(snapshots: DataFrame, since: str) -> DataFrame:
    """Snapshots with a review count that were both observed and received before ``since``."""
    moment = F.lit(since).cast("timestamp")
    return snapshots.where((F.col("observed_at") < moment) & (F.col("ingested_at") < moment))


def forecast_film_reviews(snapshots: DataFrame, since: str) -> DataFrame:
    """The review count expected at every observation from ``since`` on.

    Columns: film_id, observed_at, predicted_reviews.  Nothing observed or
    received from ``since`` on is used.  Films without an earlier count get the
    middle count of all films, and 0 if there is none at all.
    """
    known = clean_snapshots(_learnt_from(snapshots, since)).where(F.col("reviews").isNotNull())
    day = _days("observed_at", since)
    lines = (known.groupBy("film_id")
             .agg(F.avg(day).alias("day"), F.avg("reviews").alias("level"),
                  (F.var_pop(day) * F.count("*")).alias("spread"),
                  (F.covar_pop(day, F.col("reviews").cast("double")) * F.count("*")).alias("growth"))
             .checkpoint())
    usual = lines.agg(
        F.coalesce(F.percentile_approx(F.when(F.col("spread") > 1, F.col("growth") / F.col("spread")), 0.5),
                   F.lit(0.0)).alias("usual_pace"),
        F.coalesce(F.percentile_approx("level", 0.5), F.lit(0.0)).alias("usual_level")).first()
    weight = F.lit(USUAL_PACE_WEIGHT)
    pace = (F.col("growth") + weight * F.lit(usual["usual_pace"])) / (F.col("spread") + weight)
    expected = F.col("level") + pace * (_days("observed_at", since) - F.col("day"))
    later = (snapshots.where(F.col("observed_at") >= F.lit(since).cast("timestamp"))
             .select("film_id", "observed_at").distinct())
    return (later.join(lines, "film_id", "left")
            .select("film_id", "observed_at",
                    F.greatest(F.coalesce(expected, F.lit(usual["usual_level"])), F.lit(0.0))
                    .alias("predicted_reviews")))


def forecast_errors(forecast: DataFrame, snapshots: DataFrame, since: str) -> DataFrame:
    """One row: observations judged, and the median error of the forecast and of repeating the last count."""
    last = (_learnt_from(snapshots, since).where(F.col("reviews").isNotNull()).groupBy("film_id")
            .agg(F.max(F.struct("observed_at", "ingested_at", "reviews"))["reviews"].alias("last")))
    seen = clean_snapshots(snapshots).where(F.col("reviews").isNotNull()).select("film_id", "observed_at", "reviews")
    judged = forecast.join(seen, ["film_id", "observed_at"]).join(last, "film_id")

    def middle(guess: str) -> Column:
        return F.percentile_approx(F.abs(F.col("reviews") - F.col(guess)).cast("double"), 0.5)

    return judged.agg(F.count("*").alias("judged"), middle("predicted_reviews").alias("forecast_error"),
                      middle("last").alias("repeat_error"))
