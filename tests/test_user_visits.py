"""Visits followed live equal the batch result, whichever stream runs ahead and after restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cinelytics.sources import tables
from cinelytics.streaming import user_visits
from cinelytics.streaming.lookup_answers import REQUEST_SCHEMA
from cinelytics.streaming.lookup_openings import OPENING_SCHEMA
from tests.compare import assert_matches_sql, spark_rows

START = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_visits_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pieces = user_visits.visit_pieces(tables.lookup_requests(spark, base), tables.film_opens(spark, base))
    assert_matches_sql(user_visits.visits_from_pieces(pieces), base, user_visits.USER_VISITS_SQL)


def requests(spark, rows):
    """Made-up lookups from (id, user, seconds after the start, hours until received)."""
    made = [(i, START + dt.timedelta(seconds=s), START + dt.timedelta(seconds=s, hours=h), u) for i, u, s, h in rows]
    frame = spark.createDataFrame(made, "request_id bigint, requested_at timestamp, received_at timestamp, user_id bigint")
    return frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast(t).alias(c)
                          for c, t in (f.split() for f in REQUEST_SCHEMA.split(", "))))


def openings(spark, rows):
    """Made-up openings from (id, user, seconds after the start, film)."""
    made = [(i, START + dt.timedelta(seconds=s), START + dt.timedelta(seconds=s), u, None, f, None) for i, u, s, f in rows]
    return spark.createDataFrame(made, OPENING_SCHEMA)


def test_gaps_late_events_and_clocks_that_run_ahead(spark):
    asked = requests(spark, [(1, 1, 0, 0), (1, 1, 0, 0), (2, 1, 1800, 72), (3, 1, 3601, 0), (4, None, 5, 0),
                             (5, 1, 3000, 73), (6, 2, 0, -5), (7, 2, 60, 0)])
    opened = openings(spark, [(1, 1, 3700, 9), (2, 1, 3800, 9), (3, 3, 0, 4)])
    found = user_visits.visits_from_pieces(user_visits.visit_pieces(asked, opened))
    shown = sorted((r["user_id"], r["visit_start"].minute, r["lookups"], r["openings"], r["films"])
                   for r in found.collect())
    assert shown == [(1, 0, 1, 2, 1), (1, 0, 2, 0, 0), (2, 0, 2, 0, 0), (3, 0, 0, 1, 1)]


def test_stream_equals_batch_after_restarts_and_forgets_old_pieces(spark, sf_small, scratch):
    root = os.path.join(scratch, f"visits-{uuid.uuid4().hex}")
    folders = f"{root}/requests", f"{root}/opens"
    asked, opened = tables.lookup_requests(spark, sf_small), tables.film_opens(spark, sf_small)
    asked.limit(0).write.parquet(folders[0])

    def parts(table):
        middle = table.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
        early = F.unix_micros("received_at") < middle
        return table.where(early), table.where(~early)

    # Openings run ahead of the lookups at first; then both arrive together.
    (asked_1, asked_2), (opened_1, opened_2) = parts(asked), parts(opened)
    for wave in ([(opened_1, folders[1])], [(asked_1, folders[0])], [(asked_2, folders[0]), (opened_2, folders[1])]):
        for part, folder in wave:
            part.coalesce(1).write.mode("append").parquet(folder)
        query = user_visits.start_user_visits(spark, *folders, f"{root}/out", f"{root}/checkpoint",
                                              trigger_available_now=True, partitions=2)
        query.awaitTermination()
    pieces = user_visits.visit_pieces(asked, opened)
    assert spark_rows(user_visits.read_user_visits(spark, f"{root}/out")) == \
        spark_rows(user_visits.visits_from_pieces(pieces))
    kept = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert kept < pieces.count() / 2
    user_visits.start_late_events(spark, *folders, f"{root}/late", f"{root}/late-checkpoint",
                                  trigger_available_now=True).awaitTermination()
    late = sum(t.where(F.col("user_id").isNotNull() & (F.col("received_at") > F.col(at) + F.expr("INTERVAL 72 HOURS"))).count()
               for t, at in ((asked, "requested_at"), (opened, "opened_at")))
    assert spark.read.parquet(f"{root}/late").count() == late
