"""Tables kept as versions: writes add folders, readers take the newest."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from cinelytics.sources.versions import latest_run, new_run_id, read_latest, write_version


def test_run_ids_sort_by_time():
    first = new_run_id()
    time.sleep(0.002)
    second = new_run_id()
    assert first < second and len({first, second}) == 2


def test_newest_version_wins_and_older_ones_stay(spark, scratch):
    path = os.path.join(scratch, f"versions-{uuid.uuid4().hex}")
    old = write_version(spark.createDataFrame([(1,)], "x int"), path)
    new = write_version(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert old != new
    assert sorted(r.x for r in read_latest(spark, path).collect()) == [2, 3]
    assert [r.x for r in spark.read.parquet(old).collect()] == [1]
    assert latest_run(spark, path) == new.rsplit("run=", 1)[1]


def test_reading_a_table_without_versions_fails(spark, scratch):
    with pytest.raises(Exception):
        read_latest(spark, os.path.join(scratch, f"missing-{uuid.uuid4().hex}"))
