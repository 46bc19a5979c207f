"""Snapshot feed: corrections, rating changes across buckets, and the in-place merge.

The snapshots below are made up for the test.
"""

from __future__ import annotations

import os
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

from cinelytics.operators import snapshots
from cinelytics.plans.metrics_merge import merge_latest_metrics
from cinelytics.sources.versions import read_latest, write_version
from tests.compare import spark_rows
from tests.test_edge_cases import make_films

SCHEMA = ("film_id bigint, observed_at timestamp, rating decimal(3,1), reviews bigint, "
          "popularity bigint, ingested_at timestamp")
T0 = datetime(2025, 5, 1)


def snap(spark, rows):
    return spark.createDataFrame(
        [(f, T0 + timedelta(minutes=o), None if r is None else Decimal(r), v, p, T0 + timedelta(minutes=i))
         for f, o, r, v, p, i in rows], SCHEMA)


def test_corrections_and_redeliveries(spark):
    rows = [(1, 0, "7.0", 10, 5, 1), (1, 0, "7.0", 10, 5, 1),       # exact re-delivery
            (1, 0, "7.5", 12, 5, 9),                                  # later correction wins
            (2, 0, "6.0", None, 1, 3), (2, 0, "6.0", 4, 1, 3)]       # tie on arrival: greater reviews
    got = {(r.film_id): (str(r.rating), r.reviews, r.versions)
           for r in snapshots.clean_snapshots(snap(spark, rows)).collect()}
    assert got == {1: ("7.5", 12, 3), 2: ("6.0", 4, 2)}


def test_rating_changes_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for film in range(1, 6):
        for k in range(300 if film == 1 else 20):               # film 1 is observed far more often
            rows.append((film, k * 7 + rng.randint(0, 3), rng.choice(["6.0", "6.5", "7.0", None]),
                         k, 1, k * 7 + 1))
    df = snap(spark, rows)
    clean = {}
    for f, o, r, v, p, i in rows:
        key = (f, o)
        clean[key] = max(clean.get(key, (i, v, r)), (i, v, r), key=lambda t: (t[0], t[1]))
    expected = {}
    for film in {f for f, *_ in rows}:
        seq = [clean[k][2] for k in sorted(k for k in clean if k[0] == film) if clean[k][2] is not None]
        if seq:
            expected[film] = (len(seq), sum(a != b for a, b in zip(seq, seq[1:])), seq[0], seq[-1])
    got = {r.film_id: (r.observations, r.changes, str(r.first_rating), str(r.last_rating))
           for r in snapshots.rating_change_counts(df, bucket_seconds=600).collect()}
    assert got == expected


def test_merge_in_place_is_idempotent(spark, scratch):
    films = make_films(spark, [(1, "a", 2000, "5.0", 1, 1, "x", "y", "g", "l"),
                               (2, "b", 2000, "6.0", 2, 2, "x", "y", "g", "l")])
    path = os.path.join(scratch, f"catalogue-{uuid.uuid4().hex}")
    original = write_version(films, path)
    feed = snap(spark, [(1, 0, "7.0", 10, None, 1), (1, 5, None, 11, 3, 6), (99, 0, "9.9", 1, 1, 1)])
    merge_latest_metrics(spark, path, feed)
    first = spark_rows(read_latest(spark, path))
    merge_latest_metrics(spark, path, feed)
    assert spark_rows(read_latest(spark, path)) == first
    assert spark_rows(spark.read.parquet(original)) == spark_rows(films)   # earlier version kept
    by_id = {r[0]: r for r in first}
    assert by_id[1][3:6] == (7.0, 11, 3)                          # each metric from its latest non-null
    assert by_id[2][3:6] == (6.0, 2, 2)                           # no snapshot: unchanged
    assert set(by_id) == {1, 2}                                   # unknown film not inserted


def test_snapshot_history_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for film in range(1, 5):
        for k in range(200 if film == 1 else 15):
            rows.append((film, k * 5 + rng.randint(0, 2), rng.choice(["6.0", "6.5", None]),
                         rng.choice([k // 10, None]), 1, k * 5 + rng.randint(1, 3)))
    df = snap(spark, rows)
    clean = {}
    for f, o, r, v, p, i in rows:
        cand = (i, v if v is not None else -1, r or "", p)
        if (f, o) not in clean or cand > clean[(f, o)][0]:
            clean[(f, o)] = (cand, (r, v, p))
    expected = set()
    for film in {f for f, *_ in rows}:
        seq = [(o, clean[(film, o)][1]) for (f, o) in sorted(k for k in clean if k[0] == film)]
        starts = [(o, m) for n, (o, m) in enumerate(seq) if n == 0 or m != seq[n - 1][1]]
        for n, (o, m) in enumerate(starts):
            nxt = starts[n + 1][0] if n + 1 < len(starts) else None
            expected.add((film, T0 + timedelta(minutes=o),
                          None if nxt is None else T0 + timedelta(minutes=nxt), m))
    got = {(r.film_id, r.valid_from, r.valid_to,
            (None if r.rating is None else str(r.rating), r.reviews, r.popularity))
           for r in snapshots.snapshot_history(df, bucket_seconds=900).collect()}
    assert got == expected
