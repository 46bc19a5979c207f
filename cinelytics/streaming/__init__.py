"""Structured Streaming versions of the continuous jobs.

Each job reads Parquet files as they land in a folder, keeps its progress
and state in a checkpoint folder, and writes output so that a stopped and
restarted query neither loses nor repeats rows:

* per-batch outputs are appended by ``foreachBatch`` under ``batch_id=N``
  folders; a batch replayed after a failure holds the same rows, so readers
  collapse the copies and nothing is ever deleted;
* append-only outputs use the file sink, whose commit log is exactly-once.

``trigger_available_now=True`` processes everything that has landed and
stops, for scheduled runs; otherwise the query polls every ``interval``.
"""
