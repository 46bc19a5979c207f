"""Tables kept as versions: each write adds a folder, readers take the newest.

Replacing a table never deletes anything.  A job writes its result as a new
folder ``run=<run id>`` under the table's path, and readers read the newest
version.  Run ids sort by time, so the newest is the greatest.  Older
versions stay until someone removes them, which also leaves the previous
table readable if a write fails halfway.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run"


def new_run_id() -> str:
    """A time-ordered, unique run id (UTC microseconds, then a random suffix)."""
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_path(path: str, run_id: str) -> str:
    return f"{path.rstrip('/')}/{RUN_COLUMN}={run_id}"


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version's folder."""
    target = version_path(path, new_run_id())
    df.write.format(fmt).save(target)
    return target


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest run id of a Parquet table kept as versions, or None if it has none.

    Only the run column is selected, so Spark reads file footers, not data.
    """
    row = spark.read.parquet(path).select(F.max(RUN_COLUMN)).first()
    return row[0] if row else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a Parquet table kept as versions."""
    run = latest_run(spark, path)
    if run is None:
        raise ValueError(f"no versions under {path}")
    return spark.read.parquet(version_path(path, run))
