"""Benchmark decontamination: find passages of test items in training documents.

All windows of all items form one Aho-Corasick automaton over normalised words
(ASCII lower case), each spelled as two signs that number the items'
vocabulary.  Each task scans its documents once, however many items there are, and maps the hits back to the
original text.  The automaton is built once per Python worker.  Test sets are
small by nature; a larger one is split by size into groups of items with an
automaton each, which scan the documents in turn, so that a worker never holds
more than one of bounded size, and a document's hits are then put together.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.saving import saved

WINDOW_WORDS = 10
GROUP_BYTES = 2 << 20
UNKNOWN = "\0\0"

# A-Z to lower case; digits, a-z and every byte of a non-ASCII character stay; the rest separates words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = "array<struct<first:int,last:int,start:int,end:int>>"

_automata: dict[str, tuple] = {}


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def _spelling(words: set[bytes]) -> dict[bytes, str]:
    """Two signs for each word, the first and the second from different alphabets of about equal size."""
    base = math.isqrt(len(words)) + 1
    return {w: chr(1 + n % base) + chr(1 + base + n // base) for n, w in enumerate(sorted(words))}


def _automaton(token: str, items: list[tuple[int, bytes]], window: int) -> tuple:
    """(automaton over all windows of all items, spelling of their words), kept for this worker's next task."""
    if token not in _automata:
        import ahocorasick

        _automata.clear()
        spelling = _spelling({w for _, text in items for w in _words(text)})
        automaton = ahocorasick.Automaton()
        for item, (_, text) in enumerate(items):
            words = [spelling[w] for w in _words(text)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                key = "".join(words[i:i + size])
                known = automaton.get(key, (size,))
                if known[-1] != item or len(known) == 1:
                    automaton.add_word(key, (*known, item))
        if spelling:
            automaton.make_automaton()
        _automata[token] = automaton if spelling else None, spelling
    return _automata[token]


def _scan(words: list[bytes], automaton, spelling: dict[bytes, str]) -> tuple[bytearray, set[int]]:
    """One byte per word, 1 where a window covers it, and the numbers of the items found."""
    hit, items = bytearray(), set()
    for end, (size, *found) in automaton.iter("".join(map(spelling.get, words, repeat(UNKNOWN)))):
        hit = hit or bytearray(len(words))
        last = end // 2 + 1
        hit[last - size:last] = b"\x01" * size
        items.update(found)
    return hit, items


def _spans(text: str, hit: bytearray) -> list[dict]:
    """Maximal runs of hit words, by word number and as character ranges of the original text."""
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"first": m.start(), "last": m.end(), "start": places[m.start()][0], "end": places[m.end() - 1][1]}
            for m in re.finditer(rb"\x01+", bytes(hit))]


def _scanned(documents: DataFrame, items: list[tuple[int, bytes]], window: int) -> DataFrame:
    """row, doc_id, n_words, items and spans of every document, for one group of items."""
    token = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, spelling = _automaton(token, items, window)
        for batch in batches:
            n_words, found, spans = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                words = _words(text)
                hit, own = _scan(words, automaton, spelling) if automaton and words else (b"", ())
                n_words.append(len(words))
                found.append(sorted({str(items[i][0]) for i in own if items[i][0] is not None}))
                spans.append(_spans(text.decode("utf-8", "replace"), hit) if hit else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(found, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([(c, pa.int32()) for c in ("first", "last", "start", "end")])))],
                ["row", "doc_id", "n_words", "items", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        scan, f"row bigint, doc_id {kind}, n_words bigint, items array<string>, spans {SPANS}")


def _merged(spans: Column) -> Column:
    """Spans by word number, those that overlap or touch made one."""
    none = F.array().cast(SPANS)

    def add(done: Column, s: Column) -> Column:
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], s["last"]).alias("last"),
                          top["start"].alias("start"), F.greatest(top["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= s["first"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s))).cast(SPANS)

    return F.aggregate(F.array_sort(spans), none, add)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Occurrences of benchmark items in documents, one row per document.

    Returns doc_id, n_words, n_hit (words inside any occurrence of an item's
    window), items (distinct item ids, sorted as strings) and spans (character
    ranges of the hit passages in the original text).  A window is ``window``
    consecutive words; an item with fewer words is one window.  Null and
    wordless texts, of documents or items, hit nothing.  Repeated documents
    are scanned each; repeated items count once; an item without an id marks
    words but is not listed.  Other columns of either table are ignored.
    Documents are read once for every ``group_bytes`` of item texts; an item is
    never split.
    """
    groups: list[list[tuple[int, bytes]]] = [[]]
    size = 0
    for item_id, text in (benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").cast("binary"))
                          .distinct().toLocalIterator()):
        if size and size + len(text) > group_bytes:
            groups.append([])
            size = 0
        groups[-1].append((item_id, bytes(text)))
        size += len(text)
    read = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                            F.col("text").cast("binary").alias("text"))
    found = _scanned(read, groups[0], window)
    if len(groups) > 1:
        # Most documents hit nothing, so only hits of the further groups are kept.
        parts = [saved(found, "benchmark-hits")] + [
            saved(_scanned(read, g, window).where(F.size("items") + F.size("spans") > 0), "benchmark-hits")
            for g in groups[1:]]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
