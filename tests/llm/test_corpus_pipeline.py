"""All stages in a row, and every operator on empty tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from cinelytics.llm import jobs


def test_stages_keep_columns_and_make_decisions(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch, f"stage-{i}")
        stage(spark, docs, odd_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
            assert docs.count() < count or name == "personal_data"
            count = docs.count()
    assert docs.select("doc_id").distinct().count() == count


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, scratch):
    rng = random.Random(1)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(4)]
    item = " ".join(own[3].split()[5:20])
    rows = [(1, own[0], "x"), (1, own[0], "x"), (1, own[1], "x"), (2, own[0] + "!", "x"), (None, own[1], "x"),
            (None, own[2], "x"), (None, own[3], "x"), (2, own[3] + " more", "x"), (3, None, "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/own/benchmark.parquet")

    def texts(kept):
        return sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)

    alone = corpus_pipeline.drop_near_duplicates(spark, docs, f"{scratch}/own")
    assert texts(alone) == sorted([(1, own[0]), (1, own[1]), (None, own[2]), (2, own[3] + " more"), (3, None)], key=str)
    clean = corpus_pipeline.drop_contaminated(spark, docs, f"{scratch}/own")
    assert texts(clean) == sorted(((i, t) for i, t, _ in rows if own[3] not in (t or "")), key=str)


def test_redaction_keeps_columns_named_like_its_own(spark, scratch):
    # The address is made up for the test.
    docs = spark.createDataFrame([(1, "ask a.b@mail.example now", "b", "f", "d"), (None, None, None, "f", "d")],
                                 "doc_id long, text string, base string, found string, doc string")
    rows = corpus_pipeline.redact_personal_data(spark, docs, scratch).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(None, None, None, "f", "d"), (1, "ask [EMAIL] now", "b", "f", "d")]


def test_empty_tables_give_empty_results(spark, sf_small, scratch):
    base = os.path.join(scratch, "empty")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    for job in (jobs.embedding_neighbours, jobs.documents_without_repeats, jobs.packed_pieces, jobs.document_languages,
                jobs.toxicity_scores, jobs.license_notices, jobs.personal_data_spans, jobs.near_duplicate_documents,
                jobs.contaminated_documents, jobs.token_counts_per_document, corpus_pipeline.run):
        assert job(spark, base).count() == 0
