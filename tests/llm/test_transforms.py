"""Operators that rearrange texts: best-fit packing, fill-in-the-middle and runs of repeated words."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelytics.llm import jobs
from cinelytics.llm.best_fit import fit_runs, pack_best_fit
from cinelytics.llm.fill_in_middle import arrange_pieces, digest_pieces, join_pieces
from cinelytics.llm.periodic_runs import find_periodic_runs, periodic_runs, summarise_runs
from tests.llm.test_scans import ODD, frame, tokenizer


def sequences_of_best_fit(lengths, window):
    """Sequences that placing one piece after the other in the tightest gap needs."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else window
        opened += room == window
        if room > length:
            insort(rooms, room - length)
    return opened


def test_packing_in_bulk_equals_one_by_one():
    rng = random.Random(8)
    for window, n in ((7, 3), (10, 40), (64, 500), (2048, 5000)):
        for top in (window, max(window // 20, 1)):
            lengths = [rng.randint(1, top) for _ in range(n)]
            table = fit_runs(np.bincount(lengths, minlength=window + 1), window)
            fill = {}
            for position, length in enumerate(sorted(lengths, reverse=True)):
                first, sequence, each, offset, size = table[np.searchsorted(table[:, 0], position, "right") - 1].tolist()
                i = position - first
                assert size == length
                fill.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
            for own in fill.values():
                own.sort()
                ends = np.cumsum([length for _, length in own]).tolist()
                assert [o for o, _ in own] == [0, *ends[:-1]] and ends[-1] <= window
            assert len(fill) == sequences_of_best_fit(lengths, window)


def test_the_plan_does_not_grow_with_the_documents():
    counts = np.random.default_rng(9).integers(1, 100, 2049)
    counts[0] = 0
    small, large = (len(fit_runs(counts * k, 2048)) for k in (1, 1_000_000))
    assert large < 2 * small + 5000


def test_best_fit_pieces_hold_every_token_once(spark):
    rng = random.Random(10)
    texts = [*ODD, *(" ".join(rng.choices(["one", "two", "Three", "4"], k=rng.randint(1, 400))) for _ in range(90))]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    docs = frame(spark, texts).unionByName(frame(spark, texts).where("doc_id = 20"))
    rows = pack_best_fit(docs, tokenizer("byte_bpe_50k.json"), window=128).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
        pieces.setdefault(r["doc_id"], []).append(r)
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(pieces.pop(20)) == 2 * -(-len(library.encode(texts[20], add_special_tokens=False).ids + [0]) // 128)
    for i, own in pieces.items():
        own.sort(key=lambda r: r["piece"])
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert [x for r in own for x in r["ids"]] == ids
        assert [r["piece"] for r in own] == list(range(len(own))) and all(r["length"] == 128 for r in own[1:])
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own]).tolist()[:-1]]
    assert len(sequences) == sequences_of_best_fit([r["length"] for r in rows], 128)


def middle_last(doc_id, text):
    """The parts, form and output of one document, worked out by the rule on the whole text."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_outputs_follow_the_rule_and_restore(spark):
    rng = random.Random(11)
    texts = [*ODD, "a <S> b\nc", "<P\n>", "\n", "x\r\ny", "<\n<S\n", *("".join(rng.choices(
        ["é", "日本", "a b", "\n", "\n\n", "<", "P>"], k=rng.randint(1, 60))) for _ in range(150))]
    docs = frame(spark, texts).unionByName(frame(spark, texts).where("doc_id in (11, 30)"))
    for piece_bytes in (256 << 10, 7):
        pieces = arrange_pieces(docs, piece_bytes=piece_bytes)
        rows = join_pieces(pieces).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(texts)), 11, 30])
        for r in rows:
            text = texts[r["doc_id"]] or ""
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == middle_last(r["doc_id"], text)
            assert r["restored"] == text
        for r in digest_pieces(pieces).collect():
            text = texts[r["doc_id"]] or ""
            assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
            assert r["output_sha256"] == hashlib.sha256(middle_last(r["doc_id"], text)[4].encode()).hexdigest()


def brute_runs(words):
    """(start, end, period) of all maximal runs of at least six words and four periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def repetitive(rng):
    """Made-up words with many repeated passages, some cut short."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = rng.choices("abc", k=rng.randint(1, 6))
        words += (part * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


def test_periodic_runs_match_brute_force():
    rng = random.Random(12)
    thue_morse = [bin(i).count("1") % 2 for i in range(4096)]
    cases = [repetitive(rng) for _ in range(1500)] + [["a"] * 3000, [], ["a"], list("ab") * 700 + list("ba") * 700]
    for at in range(0, len(cases), 50):
        block = cases[at:at + 50]
        keys = np.array([hash(w) & (1 << 64) - 1 for words in block for w in words], np.uint64)
        bounds = np.append(0, np.cumsum([len(words) for words in block])).astype(np.int64)
        got = list(zip(*(x.tolist() for x in periodic_runs(keys, bounds))))
        truth = [(s + b, e + b, p) for words, b in zip(block, bounds.tolist()) for s, e, p in brute_runs(words)]
        assert got == truth
    # No stretch of this sequence stands there three times in a row, yet simple hashes take its halves for equal.
    assert not len(periodic_runs(np.array(thue_morse, np.uint64), np.array([0, 4096]))[0])


def test_runs_and_collapsed_texts_per_document(spark):
    rng = random.Random(13)
    texts = [*ODD, "no no no no no no yes", "\x1cx y " * 9, *(" \n".join(repetitive(rng)) for _ in range(80))]
    docs = frame(spark, texts)
    found = {r["doc_id"]: r for r in find_periodic_runs(docs).collect()}
    for r in summarise_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = brute_runs(words)
        assert [tuple(x) for x in found[r["doc_id"]]["runs"]] == [(s, e - s, p) for s, e, p in runs]
        gone = {i for s, e, p in runs for i in range(s + p, e)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[r["doc_id"]]["collapsed"] == collapsed
        assert r["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
        lines = "".join(f"{s},{e - s},{p}\n" for s, e, p in runs)
        assert (r["n_runs"], r["runs_sha256"]) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        s, e, p = min(runs, key=lambda x: ((x[0] - x[1]) / x[2], x[0], x[2]), default=(None, None, None))
        most = (s, e - s, p, 1000 * (e - s) // p) if runs else (None,) * 4
        assert (r["start"], r["length"], r["period"], r["exponent_milli"]) == most


def test_transforms_accept_empty_tables(spark, scratch):
    base = os.path.join(scratch, "no-documents")
    frame(spark, []).write.mode("overwrite").parquet(f"{base}/documents.parquet")
    assert jobs.best_fit_pieces(spark, base).count() == 0
    assert jobs.fill_in_middle_documents(spark, base).count() == 0
    assert summarise_runs(frame(spark, []).withColumn("runs", F.lit(1))).count() == 0
