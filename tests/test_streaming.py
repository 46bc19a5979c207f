"""Streaming jobs over data landed in waves, with a stop and restart between waves.

Each final result must equal the batch job over everything that landed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cinelytics.operators.lookup import answer_lookup_requests, distinct_requests
from cinelytics.operators.snapshots import latest_metrics_per_film
from cinelytics.plans import ingest as batch_ingest
from cinelytics.sources import tables
from cinelytics.sources.versions import write_version
from cinelytics.streaming import hourly_requests, ingest, latest_metrics, lookup_answers, lookup_openings
from cinelytics.streaming.common import compact_upserts, read_upserts, upsert_writer
from tests.compare import spark_rows


def folders(scratch, name):
    root = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def land_and_run(waves, landing, start):
    for wave in waves:
        for part in wave:
            part.coalesce(1).write.mode("append").parquet(landing)
        start().awaitTermination()


def split(df, column, parts=4):
    bucket = F.pmod(F.hash(column), F.lit(parts))
    frames = [df.where(bucket == i) for i in range(parts)]
    return [frames[:2], frames[2:]]


def test_stream_ingest_equals_batch_ingest(spark, sf_small, scratch):
    landing, out, checkpoint = folders(scratch, "ingest")
    lines = tables.film_lines(spark, sf_small)
    land_and_run(split(lines, "file_name"), landing, lambda: ingest.start_ingest_stream(
        spark, landing, out, checkpoint, trigger_available_now=True, max_files_per_trigger=1))
    assert spark_rows(ingest.read_ingested_films(spark, out)) == \
        spark_rows(batch_ingest.ingest_film_lines(lines))
    assert spark_rows(ingest.read_quarantine(spark, out)) == \
        spark_rows(batch_ingest.quarantine_film_lines(lines))


def test_stream_answers_each_request_once(spark, sf_small, scratch):
    landing, out, checkpoint = folders(scratch, "answers")
    requests = tables.lookup_requests(spark, sf_small)
    films = tables.films(spark, sf_small)
    waves = split(requests, "request_id")
    waves[1].append(requests.limit(50))                     # late re-deliveries of early requests
    land_and_run(waves, landing, lambda: lookup_answers.start_lookup_answers(
        spark, landing, films, out, checkpoint, trigger_available_now=True, max_files_per_trigger=1))
    assert spark_rows(lookup_answers.read_answers(spark, out)) == \
        spark_rows(answer_lookup_requests(requests, films))


def test_stream_latest_metrics_accepts_any_lateness(spark, sf_small, scratch):
    landing, out, checkpoint = folders(scratch, "metrics")
    snaps = tables.rating_snapshots(spark, sf_small)
    newest_first = [[snaps.where("observed_at >= '2025-07-01'")], [snaps.where("observed_at < '2025-07-01'"), snaps.limit(40)]]
    land_and_run(newest_first, landing, lambda: latest_metrics.start_latest_metrics(
        spark, landing, out, checkpoint, trigger_available_now=True, max_files_per_trigger=1))
    assert spark_rows(latest_metrics.read_latest_metrics(spark, out)) == \
        spark_rows(latest_metrics_per_film(snaps))


def test_stream_hourly_counts(spark, sf_small, scratch):
    landing, out, checkpoint = folders(scratch, "hourly")
    requests = tables.lookup_requests(spark, sf_small)
    waves = split(requests, "request_id")
    waves[1].append(requests.limit(30))
    land_and_run(waves, landing, lambda: hourly_requests.start_hourly_requests(
        spark, landing, out, checkpoint, trigger_available_now=True, max_files_per_trigger=1))
    expected = (distinct_requests(requests).groupBy(F.window("requested_at", "1 hour"))
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("anonymous"))
                .select(F.col("window.start").alias("window_start"), "requests", "anonymous"))
    assert spark_rows(hourly_requests.read_hourly_requests(spark, out)) == spark_rows(expected)


def test_replayed_batches_are_collapsed_on_read(spark, scratch):
    out = os.path.join(scratch, f"replay-{uuid.uuid4().hex}")
    write = upsert_writer(out)
    first = spark.createDataFrame([(1, 5), (2, 7)], "k bigint, v bigint")
    write(first, 0)
    write(first, 0)                                     # the same batch replayed after a failure
    write(spark.createDataFrame([(1, 6)], "k bigint, v bigint"), 1)
    assert spark_rows(read_upserts(spark, out, ["k"], ["v"])) == [(1, 6), (2, 7)]


def test_compaction_changes_no_row_and_later_batches_count(spark, scratch):
    out = os.path.join(scratch, f"compact-{uuid.uuid4().hex}")
    write = upsert_writer(out)

    def batch(number, *rows):
        write(spark.createDataFrame(list(rows), "k bigint, v bigint"), number)

    def read():
        return spark_rows(read_upserts(spark, out, ["k"], ["v"]))

    batch(0, (1, 5), (2, 7))
    batch(1, (1, 4), (3, None))
    for _ in range(2):                                  # the second finds nothing new
        compact_upserts(spark, out, ["k"], ["v"])
        assert read() == [(1, 4), (2, 7), (3, None)]
    batch(1, (1, 4), (3, None))                         # the newest batch is replayed
    batch(2, (2, 1))
    # A compaction that broke off leaves a version that no reader uses.
    write_version(spark.createDataFrame([(9, 9, 9)], "k bigint, v bigint, batch_id bigint"), f"{out}-compacted")
    assert read() == [(1, 4), (2, 1), (3, None)]
    compact_upserts(spark, out, ["k"], ["v"])
    assert read() == [(1, 4), (2, 1), (3, None)]
    batch(0, (5, 5))                                    # replaced batches are not read any more
    assert read() == [(1, 4), (2, 1), (3, None)]


def test_openings_match_whichever_side_arrives_first(spark, scratch):
    landing, out, checkpoint = folders(scratch, "openings")
    asked = spark.createDataFrame([(1, "2025-01-01 10:00:00"), (2, "2025-01-01 11:00:00"), (3, None), (None, None)],
                                  "request_id bigint, requested_at string").withColumn(
        "requested_at", F.col("requested_at").cast("timestamp"))
    opened = spark.createDataFrame(
        [(10, 1, 7, "2025-01-01 10:05:00"), (11, 1, 8, "2025-01-01 10:03:00"), (11, 1, 8, "2025-01-01 10:03:00"),
         (12, 2, None, None), (13, None, 7, None), (14, 99, 7, None)],
        "open_id bigint, request_id bigint, film_id bigint, opened_at string").withColumn(
        "opened_at", F.col("opened_at").cast("timestamp"))
    waves = [(asked.where("request_id = 1"), opened.where("open_id = 12")),
             (asked, opened.where("open_id = 10")), (asked, opened)]
    for requests, opens in waves:
        requests.write.mode("append").parquet(f"{landing}/requests")
        opens.write.mode("append").parquet(f"{landing}/opens")
        lookup_openings.start_lookup_openings(spark, f"{landing}/requests", f"{landing}/opens", out, checkpoint,
                                              trigger_available_now=True).awaitTermination()
    rows = lookup_openings.read_lookup_openings(spark, out)
    assert spark_rows(rows) == spark_rows(lookup_openings.match_openings(asked, opened))
    assert sorted((r.request_id, r.films) for r in rows.collect()) == [(1, 2), (2, 0)]
