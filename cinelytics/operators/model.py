"""Estimating missing ratings from year, genre, language, director and actor.

The model is additive: a base rating (the median, or the mean where that
does better) plus one shrunken offset per feature value, fitted one feature
at a time on the residuals of the features before it.  Each offset is a
fraction n / (n + shrinkage) of the median residual of that value's rated
films.  For absolute error the median is the best single
shift of a group, and error is convex in the shift, so moving part of the
way towards it never raises the group's error: the fitted model's mean
absolute error on rated films is at most the base's, which is at most the
mean's.

A feature is kept only if it generalises: its offsets are first fitted
without a validation slice of the rated films (chosen by a hash of the film
id), and the feature stays only if those offsets lower the error on the
slice.  Kept features are then fitted on all rated films.  Features that
carry no signal therefore add nothing, instead of memorising small groups.

Everything is an aggregate per feature value (a mergeable quantile sketch
for the medians) joined back to the rows, so the work is spread by feature
value and a hot value is reduced map-side.  A null feature value is a group
of its own, so no row is dropped, and values never seen among rated films
get no offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.numbers import rating_total
from cinelytics.session import ensure_checkpoint_dir

FEATURES = ["genre", "language", "year", "director", "actor"]
SHRINKAGE = 5.0
VALIDATION_PERCENT = 20
MEDIAN_ACCURACY = 10_000
MIN_RATING, MAX_RATING = 1.0, 10.0


def _offsets(rows: DataFrame, feature: str, shrinkage: float, current: str) -> DataFrame:
    residual = F.col("rating").cast("double") - F.col(current)
    return (rows.groupBy(feature)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(residual, 0.5, MEDIAN_ACCURACY).alias("median_residual"))
            .select(F.col(feature).alias("_key"),
                    (F.col("median_residual") * F.col("n") / (F.col("n") + shrinkage))
                    .alias("_offset")))


def _apply(rows: DataFrame, offsets: DataFrame, feature: str, current: str,
           updated: str | None = None) -> DataFrame:
    """Add each row's offset to ``current``, into ``updated`` (``current`` by default)."""
    joined = rows.join(offsets, F.col(feature).eqNullSafe(F.col("_key")), "left").drop("_key")
    return (joined.withColumn(updated or current,
                              F.col(current) + F.coalesce(F.col("_offset"), F.lit(0.0)))
            .drop("_offset"))


def _mean_abs_error(rows: DataFrame, *predictions: str) -> list[float | None]:
    row = rows.agg(*[F.avg(F.abs(F.col(p) - F.col("rating").cast("double"))).alias(p)
                     for p in predictions]).first()
    return [row[p] for p in predictions]


def _best_constant(rated: DataFrame) -> float:
    """The mean or the median of the ratings, whichever has the lower absolute error.

    The median minimises absolute error, so it normally wins; comparing both
    keeps the model at or below the mean's error even where they nearly agree.
    """
    rating = F.col("rating").cast("double")
    stats = rated.agg((rating_total() / F.count(F.lit(1))).cast("double").alias("mean"),
                      F.percentile_approx(rating, 0.5, MEDIAN_ACCURACY).alias("median")).first()
    if stats is None or stats["mean"] is None:
        return (MIN_RATING + MAX_RATING) / 2
    mean, median = float(stats["mean"]), float(stats["median"])
    errors = rated.agg(F.avg(F.abs(rating - F.lit(mean))).alias("mean"),
                       F.avg(F.abs(rating - F.lit(median))).alias("median")).first()
    return median if errors["median"] < errors["mean"] else mean


def fit_rating_model(films: DataFrame, shrinkage: float = SHRINKAGE,
                     validation_percent: int = VALIDATION_PERCENT
                     ) -> tuple[float, list[tuple[str, DataFrame]]]:
    """The base rating and an offset table for each kept feature, learned from rated films."""
    ensure_checkpoint_dir(films.sparkSession)
    rated = films.where(F.col("rating").isNotNull()).select("film_id", "rating", *FEATURES)
    base = _best_constant(rated)
    in_validation = F.pmod(F.xxhash64("film_id"), F.lit(100)) < validation_percent
    # "trial" is the model fitted without the validation slice, "prediction" the one
    # fitted on every rated film; both start at the base rating.
    rows = (rated.withColumn("validation", in_validation)
            .withColumn("trial", F.lit(base)).withColumn("prediction", F.lit(base))
            .checkpoint(eager=True))
    tables = []
    for feature in FEATURES:
        trial_offsets = _offsets(rows.where(~F.col("validation")), feature, shrinkage, "trial")
        tried = _apply(rows, trial_offsets, feature, "trial", "tried")
        before, after = _mean_abs_error(tried.where(F.col("validation")), "trial", "tried")
        if before is not None and after >= before:
            continue
        offsets = _offsets(rows, feature, shrinkage, "prediction").checkpoint(eager=True)
        tables.append((feature, offsets))
        # The next feature is fitted on these residuals; saving them cuts the
        # chain of joins the following stages would otherwise repeat.
        rows = (_apply(tried.drop("trial").withColumnRenamed("tried", "trial"), offsets, feature,
                       "prediction")
                .checkpoint(eager=True))
    return base, tables


def predict(films: DataFrame, base: float, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """film_id and predicted rating (clipped to 1.0-10.0) for every row of ``films``."""
    rows = films.select("film_id", *FEATURES).withColumn("prediction", F.lit(base))
    for feature, offsets in tables:
        rows = _apply(rows, offsets, feature, "prediction")
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return rows.select("film_id", clipped.cast("double").alias("predicted_rating"))


def predict_missing_ratings(films: DataFrame) -> DataFrame:
    """A predicted rating for every catalogue row whose rating is null."""
    base, tables = fit_rating_model(films)
    return predict(films.where(F.col("rating").isNull()), base, tables)
