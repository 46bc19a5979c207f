"""Active users over any range of dates, from one stored summary per day.

Distinct users cannot be added up over days, so each day keeps a mergeable
sketch of its users, at most a few kilobytes however many there were.  Once the
summaries are stored, a range of dates is answered by merging its sketches; the
lookups and openings are not read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.numbers import utc_day

# 2^14 registers: a standard error below one percent.
SKETCH_BITS = 14
WEEK, MONTH = 7, 30


def daily_user_summaries(requests: DataFrame, opens: DataFrame) -> DataFrame:
    """(day, users): a sketch of the known users who looked up or opened a film on each UTC date.

    Re-delivered rows change nothing, and a row counts on its own date however
    late it arrived.
    """
    seen = (requests.select("user_id", utc_day(F.col("requested_at")).alias("day"))
            .unionByName(opens.select("user_id", utc_day(F.col("opened_at")).alias("day"))))
    return (seen.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")))


def users_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row with the distinct users of the dates from ``first`` to ``last``, both included."""
    return (summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users")))


def active_users(summaries: DataFrame) -> DataFrame:
    """Per day with an active user: distinct users of that day, and of the 7 and 30 dates that end with it."""
    spread = summaries.select("users", F.posexplode(F.sequence("day", F.date_add("day", MONTH - 1))).alias("age", "day"))

    def users(dates: int):
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < dates, F.col("users"))))

    return (spread.groupBy("day")
            .agg(users(1).alias("day_users"), users(WEEK).alias("week_users"), users(MONTH).alias("month_users"),
                 F.min("age").alias("age"))
            .where("age = 0").drop("age"))


# The exact figures that the sketches estimate.
ACTIVE_USERS_SQL = """
WITH s AS (SELECT DISTINCT user_id, CAST(timezone('UTC', moment) AS DATE) AS day
           FROM (SELECT user_id, requested_at AS moment FROM lookup_requests
                 UNION ALL SELECT user_id, opened_at FROM film_opens) WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT day FROM s)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE s.day = d.day) AS day_users,
       count(DISTINCT user_id) FILTER (WHERE s.day > d.day - 7) AS week_users,
       count(DISTINCT user_id) AS month_users
FROM d JOIN s ON s.day > d.day - 30 AND s.day <= d.day GROUP BY d.day
"""
