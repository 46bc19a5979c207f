"""The command-line runner and session helpers."""

from __future__ import annotations

import os
import uuid

from cinelytics.__main__ import available_queries, main
from cinelytics.session import checkpoint_root, work_path
from cinelytics.sources.versions import read_latest
from cinelytics.streaming.common import state_partitions


def test_cli_lists_and_runs_queries(spark, sf_small, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "hit_flop_by_language" in listed and "film_report" in listed
    assert set(listed) == set(available_queries())
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["top_actor", sf_small, out]) == 0
    assert main(["top_actor", sf_small, out]) == 0             # a second run adds a version
    assert read_latest(spark, out).count() == 1
    assert spark.read.parquet(out).select("run").distinct().count() == 2
    assert main(["no_such_query", sf_small, out]) == 2


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_state_partitions_only_change_the_setting_while_starting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with state_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
