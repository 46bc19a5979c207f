"""Shared pieces of the streaming jobs: sources, triggers and per-batch output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinelytics.sources.versions import write_version

BATCH_COLUMN = "batch_id"


def landing_stream(spark: SparkSession, landing: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing``, read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its number of state partitions from the session's
    shuffle-partition setting when it first starts (later restarts read it
    from the checkpoint), so the setting is changed only around ``start()``.
    ``None`` keeps the session's setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def upsert_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch's changed rows under ``<out>/batch_id=<id>``.

    A batch replayed after a failure holds the same rows as before, so a replay
    only adds exact copies within its own folder, which reading by key collapses.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
    return write


def _newest_per_key(updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of each key from its latest batch, with the number of that batch."""
    latest = F.max(F.struct(BATCH_COLUMN, *columns)).alias("v")
    return updates.groupBy(*keys).agg(latest).select(*keys, "v.*")


def _last_compaction(spark: SparkSession, out: str) -> Row | None:
    """(upto, path) of the newest finished compaction of the table at ``out``."""
    try:
        finished = spark.read.schema("upto bigint, path string").parquet(f"{out}-compactions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return finished.orderBy(F.desc("upto"), F.desc("path")).first()


def _updates(spark: SparkSession, out: str) -> DataFrame:
    """The compacted rows, if there are any, and the batches that came after them."""
    batches = spark.read.parquet(out)
    last = _last_compaction(spark, out)
    if last is None:
        return batches
    return batches.where(F.col(BATCH_COLUMN) > last["upto"]).unionByName(spark.read.parquet(last["path"]))


def read_upserts(spark: SparkSession, out: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table: the row of each key from its latest batch."""
    return _newest_per_key(_updates(spark, out), keys, columns).select(*keys, *columns)


def compact_upserts(spark: SparkSession, out: str, keys: list[str], columns: list[str]) -> None:
    """Merge all finished batches into one version that readers use in their place.

    The newest batch may still be written to, so it is left out.  A compaction
    counts once its line in ``<out>-compactions`` is written; one that breaks
    off before changes nothing.  Batches it replaces are no longer read and may
    be deleted by the storage's retention rules.
    """
    newest = spark.read.parquet(out).select(F.max(BATCH_COLUMN)).first()[0]
    last = _last_compaction(spark, out)
    if newest is None or newest - 1 <= (-1 if last is None else last["upto"]):
        return
    finished = _updates(spark, out).where(F.col(BATCH_COLUMN) < newest)
    path = write_version(_newest_per_key(finished, keys, columns), f"{out}-compacted")
    (spark.createDataFrame([(newest - 1, path)], "upto bigint, path string").coalesce(1)
     .write.mode("append").parquet(f"{out}-compactions"))
