"""Exact arithmetic helpers: truncated means, half-up rounding, shares.

Means are formed from exact sums and counts, never from floating-point
running averages, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(values: Column) -> Column:
    """Aggregate sum that cannot wrap: integers are summed as decimal(38,0)."""
    return F.sum(values.cast("decimal(38,0)"))


def rating_total() -> Column:
    """Aggregate sum of the one-decimal ratings, wide enough for any number of rows."""
    return F.sum(F.col("rating").cast("decimal(20,1)"))


def floor_div(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for a positive denominator, as bigint.

    Decimal division rounds its quotient to a fixed scale, which can push
    4.9999999 up to 5; removing the remainder first keeps the result exact.
    """
    remainder = F.pmod(numerator, denominator)
    return F.when(denominator > 0,
                  ((numerator - remainder) / denominator).cast("bigint"))


def truncated_mean(total: Column, count: Column) -> Column:
    """floor(total / count) of an exact total and a row count."""
    return floor_div(total, count)


def half_up_mean_1dp(rating_sum: Column, count: Column) -> Column:
    """Exact mean of one-decimal ratings, rounded half up to one decimal, as double.

    With the sum in tenths, floor((2 * tenths + count) / (2 * count)) is the
    mean in tenths rounded half up (ratings are never negative).
    """
    tenths = (rating_sum * 10).cast("decimal(38,0)")
    rounded_tenths = floor_div(tenths * 2 + count, count * 2)
    return (rounded_tenths / F.lit(10.0)).cast("double")


def exact_mean(total: Column, count: Column) -> Column:
    """total / count as an unrounded double, null for an empty group."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def share_pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole as an unrounded double."""
    return F.when(whole > 0, part.cast("double") * 100.0 / whole.cast("double"))


def at_or_above_mean(value: Column, group_sum: Column, group_count: Column) -> Column:
    """value >= group_sum / group_count, compared exactly without division."""
    return value * group_count >= group_sum


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
