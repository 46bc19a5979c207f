"""Saving intermediate tables between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelytics.session import work_path


def saved(table: DataFrame, name: str) -> DataFrame:
    """The table, written as compressed Parquet to the shared checkpoint folder and read back.

    Like a checkpoint it survives lost executors, at a fraction of the size.
    """
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
