"""Operators that read each text once: decontamination, tokens, packing, personal data, repeated passages."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelytics.llm.decontamination import find_benchmark_passages
from cinelytics.llm.packing import pack_documents
from cinelytics.llm.personal_data import CANDIDATE, SPANS, _mentions, find_personal_data, redact
from cinelytics.llm.repeated_passages import remove_repeated_passages
from cinelytics.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, items string, row string"
ODD = [None, "", " ", "\n\n", "it's we'll x's 'S", "<|endoftext|>x", "日本語 text’s İX Σας", "Ça l'ÉTÉ  d'or 12ab½",
       "a  b\t\n c ", "'", "x" * 5000, "ab " * 3000]


def frame(spark, texts):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("group_bytes", [4 << 20, 20])
def test_benchmark_passages_match_brute_force(spark, group_bytes):
    rng = random.Random(1)
    vocabulary = ["Ab", "cé", "d1", "e", "f"]
    items = [(1, "Ab cé d1"), (10, "E-f"), (2, None), (3, "..."), (10, "e f"), (None, "d1 d1 d1"),
             (4, " ".join(rng.choices(vocabulary, k=14)))]
    texts = [*ODD, items[-1][1].upper().replace("É", "é"),
             *(rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(60))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    found = {r["doc_id"]: r for r in find_benchmark_passages(
        frame(spark, texts), benchmark, group_bytes=group_bytes).collect()}
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, other in items:
            other = words(other)
            size = min(10, len(other))
            windows = {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else set()
            for at in range(len(own) - size + 1 if size else 0):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(item)
        assert (found[i]["n_words"], found[i]["n_hit"]) == (len(own), len(hit))
        assert found[i]["items"] == sorted(str(x) for x in ids if x is not None)
        covered = [w for s in found[i]["spans"] for w in words(text[s["start"]:s["end"]])]
        assert len(covered) == len(hit)


def test_token_counts_match_the_library(spark):
    rng = random.Random(2)
    texts = [*ODD, *("".join(rng.choices("aethinosr'S 1!?.éÉ\n", k=rng.randint(1, 90))) for _ in range(300))]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    truth = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for chunk in (4 << 20, 1000):
        rows = count_tokens(frame(spark, texts), tokenizer("word_bpe_49k.json"), chunk).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in rows] == truth
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]


def test_chunk_maps_compose_in_any_grouping():
    counter = TokenCounter(tokenizer("word_bpe_49k.json"))
    text = "It's  the 2 étés'll <|endoftext|>un-broken".encode()
    whole = counter.count_long(text)
    assert {counter.count_long(text, size) for size in range(1, len(text))} == {whole}


def test_packing_is_a_round_trip(spark):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choices(["one", "two", "Three", "4"], k=rng.randint(1, 400))) for _ in range(120))]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = pack_documents(frame(spark, texts), tokenizer("byte_bpe_50k.json"), window=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r["doc_tokens"] == len(ids) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


# The identifiers below are made up for the test.
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            odd = digits[::-1]
            luhn = sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((m.start(), rank, m.end(), kind))
    return sorted(spans)


def test_personal_data_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [*ODD, "a@b.c_d@e.f x@y@z.w 1.2.3.4.5.6.7.8", "é😀 +1 (017) 555-7713 4111 1111 1111 1111",
             *("".join(rng.choices("0123456789 .-@+a", k=80)) for _ in range(500))]
    for r in find_personal_data(frame(spark, texts)).collect():
        assert [tuple(s)[:4] for s in r["base"]] == base_spans(texts[r["doc_id"]])


def test_contexts_reveal_further_identifiers(spark):
    texts = [f"write to account: user{i}@mail.example today" for i in range(5)] + ["write to account: QX-2041-77 today"]
    found = find_personal_data(frame(spark, texts), keep=("doc_id", "text"))
    rows = (found.withColumn("clean", redact(F.col("text"), F.array_sort(F.concat("base", "found"))))
            .orderBy("doc_id").collect())
    assert [s["value"] for s in rows[5]["found"]] == ["QX-2041-77"] and not rows[5]["base"]
    assert {r["clean"] for r in rows} == {"write to account: [EMAIL] today"}


def test_contexts_are_followed_to_the_end_of_a_chain(spark):
    # The identifiers are made up.  A word is trusted only once the one before it has revealed its identifier.
    chain = ["account", "member", "ticket", "badge", "a-context-word-of-more-than-forty-characters:"]
    texts = [f"{word} user{k}{i}@mail.example" for k, word in enumerate(chain) for i in range(6)]
    texts += ["account first@mail.example", "order 2041-7-3344"]
    texts += [f"{word} ID-{k + i}-0417" for k, word in enumerate(chain) for i in (-1, 0) if k + i >= 0]
    found = {r["doc_id"]: [s["value"] for s in r["found"]] for r in find_personal_data(frame(spark, texts)).collect()}
    assert not any(found[i] for i in range(32))
    assert all(found[i] == [texts[i].split()[1]] for i in range(32, len(texts)))


def test_redaction_matches_cutting_span_by_span(spark):
    rng = random.Random(6)
    rows = []
    for n in (0, 1, 2, 7, 1024, 1025, 3000):
        text = "".join(rng.choices("abé😀 ", k=4 * n + 5))
        starts = sorted(rng.randrange(len(text) - 3) for _ in range(n))
        rows.append((text, [(s, 0, s + rng.randint(1, 3 + 9 * (i % 50 == 0)), "ip", "") for i, s in enumerate(starts)]))
    rows = [(text, [(s, k, min(e, len(text)), *rest) for s, k, e, *rest in spans]) for text, spans in rows]
    docs = spark.createDataFrame(rows, f"text string, spans {SPANS}")
    for (text, spans), found in zip(rows, docs.select(redact(F.col("text"), F.col("spans"))).collect()):
        clean, at = "", 0
        for start, _, end, *_ in spans:
            clean += text[at:start] + "[IP]" if start >= at else ""
            at = max(at, end)
        assert found[0] == clean + text[at:]


def test_other_tokens_never_overlap_identifiers(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["10.1.2.3", "a1b2c3d4", "x@y.example", "+1 (017) 555-7713", "4111 1111 1111 1111",
                                   "QX-2041-77", "v10.1.2.3-rc4", "word"], k=k)) for k in range(60)]
    for r in _mentions(frame(spark, texts)).collect():
        text = texts[r["doc_id"]]
        tokens = [m.span() for m in re.finditer(CANDIDATE.replace("*+", "*").replace("}+", "}"), text)]
        base = [(s[0], s[2]) for s in base_spans(text)]
        assert [(m["start"], m["end"]) for m in r["others"]] == [
            (s, e) for s, e in tokens if not any(b < e and s < c for b, c in base)]


@pytest.mark.parametrize("together", [20_000, 1])
def test_repeated_passages_match_brute_force(spark, together):
    rng = random.Random(5)
    parts = ["".join(rng.choices("abcd é", k=rng.randint(30, 260))) for _ in range(12)]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randint(1, 5))) + str(i) for i in range(40)), parts[0] * 3]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    for r in remove_repeated_passages(frame(spark, texts), max_together=together).collect():
        text = raw[r["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r["n_bytes"], r["n_removed"]) == (len(text), sum(gone))
        assert r["n_spans"] == len(re.findall(rb"\x01+", gone))
        assert r["kept"] == kept and r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
