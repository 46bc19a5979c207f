"""Corpus jobs on small tables: digests, counts and flags, with null, repeated and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from cinelytics.llm import jobs
from tests.llm.test_models import invented
from tests.llm.test_scans import ODD, base_spans, tokenizer


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Odd texts, identifiers made up for the test, benchmark passages, and a repeated and a missing doc_id."""
    rng = random.Random(21)
    folder = str(tmp_path_factory.mktemp("corpus"))
    question = "Which of the nine grey herons first crossed the frozen lake before dawn"
    texts = [*ODD, "mail a@b.example, +1 (017) 555-7713 or 10.1.2.3", "card 4111 1111 1111 1111", f"so: {question.upper()}!",
             f"{question} or Two Words", " ".join(rng.choices(["one", "two", "Three"], k=3000))]
    rows = [*enumerate(texts), (12, "again c@d.example"), (None, "no id 10.1.2.3")]
    save(spark, folder, "documents", rows, "doc_id long, text string")
    save(spark, folder, "benchmark", [("q10", question), ("q9", question), ("w", "two words"), ("n", None)],
         "item_id string, text string")
    return folder, rows


def by_row(found, *columns):
    return sorted((tuple(r[c] for c in columns) for r in found.collect()), key=repr)


def test_personal_data_counts_and_digest(spark, corpus):
    folder, rows = corpus
    truth = []
    for doc_id, text in rows:
        spans = base_spans(text)
        kinds = [s[3] for s in spans]
        truth.append((doc_id, *(kinds.count(k) for k in ("email", "ip", "card", "phone")),
                      sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans))))
    assert by_row(jobs.personal_data_spans(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone",
                  "base_sha256") == sorted(truth, key=repr)


def test_contaminated_documents_name_their_items(spark, corpus):
    folder, rows = corpus
    found = {r["doc_id"]: r for r in jobs.contaminated_documents(spark, folder).collect() if r["doc_id"] != 12}
    assert found[14]["items_sha256"] == sha("q10,q9") and found[15]["items_sha256"] == sha("q10,q9,w")
    assert [(found[i]["n_items"], found[i]["n_hit"], found[i]["contaminated"]) for i in (14, 15, 0)] == [
        (2, 13, True), (3, 15, True), (0, 0, False)]
    assert found[0]["items_sha256"] == sha("") and found[None]["n_words"] == 6


def test_token_counts_mark_long_documents(spark, corpus):
    folder, rows = corpus
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    counts = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert any(n > 2048 for _, _, n in counts)
    assert by_row(jobs.token_counts_per_document(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(
        ((*c, c[2] > 2048) for c in counts), key=repr)


def test_repeated_ids_keep_their_own_texts(spark, corpus):
    folder, rows = corpus
    found = by_row(jobs.documents_without_repeats(spark, folder), "doc_id", "n_bytes")
    assert found == sorted(((i, len((t or "").encode())) for i, t in rows), key=repr)
    pieces = jobs.packed_pieces(spark, folder).groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sum(r["sum(length)"] for r in pieces) == sum(
        len(Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode(t or "", add_special_tokens=False).ids) + 1
        for _, t in rows)


def test_held_out_labels_change_no_prediction(spark, tmp_path_factory):
    rng = random.Random(22)
    texts = {i: invented(rng, "aa" if i % 2 else "bb") + " vilex grobz snark vilex" * (i % 5 == 0) for i in range(400)}
    results = []
    for changed in (False, True):
        folder = str(tmp_path_factory.mktemp("labels"))
        swap = {i for i in texts if changed and held_out(i)}
        docs = [(i, t, "cc" if i in swap else "aa" if i % 2 else "bb") for i, t in texts.items()]
        save(spark, folder, "documents", [*docs, (401, None, "dd"), (402, "12", "dd")], "doc_id long, text string, lang string")
        save(spark, folder, "labels", [(i, int((i % 5 == 0) != (i in swap))) for i in texts], "doc_id long, toxic int")
        results.append((by_row(jobs.document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score"),
                        by_row(jobs.toxicity_scores(spark, folder), "doc_id", "held_out", "score", "predicted")))
    (languages, toxic), (languages_again, toxic_again) = results
    for first, second in ((languages, languages_again), (toxic, toxic_again)):
        assert [r[:2] for r in first] == [r[:2] for r in second] and all(r[1] == held_out(r[0]) for r in first)
    assert [r[2] for r in languages] == [r[2] for r in languages_again]
    assert [r[3] for r in toxic] == [r[3] for r in toxic_again]
    assert [r[2] for r in toxic] == pytest.approx([r[2] for r in toxic_again], abs=1e-9)
    assert all(r[3] == (r[2] >= 0.3) and r[3] == (r[0] % 5 == 0) for r in toxic if r[0] < 400)
    assert {r[2] for r in languages if r[0] > 400} == {"und"}


def test_license_families_are_listed_once(spark, tmp_path_factory):
    rng = random.Random(23)
    folder = str(tmp_path_factory.mktemp("licenses"))
    docs = [(i, "\n".join(invented(rng, "aa", 12) for _ in range(4))) for i in range(60)]
    both = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."
    save(spark, folder, "documents", [*docs, (60, f"{both}\n{invented(rng, 'aa', 12)}.\n{both}"), (60, None)],
         "doc_id long, text string")
    rows = by_row(jobs.license_notices(spark, folder), "doc_id", "families", "n_confirmed")
    assert [r for r in rows if r[0] == 60] == [(60, "", 0), (60, "Apache,MIT", 4)]
