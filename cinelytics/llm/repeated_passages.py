"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of ``span`` bytes has an anchor: the one of its 32-byte grams with
the least hash.  Equal strings have equal anchors at equal places, so only
strings with a repeated anchor can be repeated.  Neighbouring strings mostly
share their anchor; such a run is described by one hash of all its bytes.

* Runs whose anchor is unique in the corpus are kept.
* Where all runs of an anchor are equal, all their strings are repeated.
* Where they differ, which happens at the edges of repeated passages, the
  strings of each different run are compared one by one.

Everything that is shuffled is a few bytes for about every eighty bytes of
text, and is counted by partial aggregates, so a passage that a third of all
documents share does not burden any task.  Strings are equal when their 64-bit
hashes are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.cells import compare_cells
from cinelytics.llm.columns import mixed, range_keys, text_blocks
from cinelytics.llm.saving import saved
from cinelytics.session import ensure_checkpoint_dir

SPAN = 200
GRAM = 32
# Anchors with more different runs than this are compared by an aggregate instead of in one task.
MAX_TOGETHER = 20_000
# Places in a block of text; no text is longer than 2 GB.
_PLACE_BITS = 31


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[:len(values)] = values
    blocks = full.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """(row, first start, last start, anchor, content) of the runs of strings that share their anchor."""
    nothing = np.zeros(0, np.int64)
    if len(data) < span:
        return nothing, nothing, nothing, nothing, nothing
    at = np.arange(len(data) - GRAM + 1)
    grams = range_keys(data, at, at + GRAM)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = sliding_least((grams & ~place) | at.astype(np.uint64), span - GRAM + 1)
    anchor = (least & place).astype(np.int64)
    start = np.arange(len(anchor))
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start + span <= offsets[row + 1]
    start, anchor, row = start[inside], anchor[inside], row[inside]
    if not len(start):
        return nothing, nothing, nothing, nothing, nothing
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    last = np.append(first[1:], len(start)) - 1
    begin, end, anchor = start[first], start[last], anchor[first]
    content = mixed(range_keys(data, begin, end + span) + (anchor - begin).astype(np.uint64))
    base = offsets[row[first]]
    return row[first], begin - base, end - base, grams[anchor].view(np.int64), content.view(np.int64)


def _runs(texts: DataFrame, span: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("row").to_numpy()
            for first, _, offsets, data in text_blocks(batch, "text"):
                row, begin, end, anchor, content = anchored_runs(data, offsets, span)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[first + row]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.array(anchor), pa.array(content)], ["row", "first", "last", "anchor", "content"])

    return texts.mapInArrow(find, "row bigint, first int, last int, anchor bigint, content bigint")


def _pieces(texts: DataFrame, span: int) -> DataFrame:
    """The bytes of the listed runs: (anchor, row, first, piece); row is null for runs known to repeat."""

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(r["anchor"], None if r["known"] else row.as_py(), r["first"], text[r["first"]:r["last"] + span])
                   for row, text, runs in zip(batch.column("row"), batch.column("text").to_pylist(), batch.column("runs"))
                   for r in runs.as_py()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["anchor", "row", "first", "piece"])

    return texts.mapInArrow(slice_runs, "anchor bigint, row bigint, first int, piece binary")


def _spelled(table: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, piece, start in its text) of every string of the pieces."""
    data = table["piece"].to_pylist()
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - span + 1
    piece = np.repeat(np.arange(len(data)), counts)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[piece] + inner
    return (range_keys(np.frombuffer(b"".join(data), np.uint8), at, at + span), piece,
            inner + table["first"].to_numpy()[piece])


def _found_together(table: pa.Table, span: int) -> pa.RecordBatch:
    """Strings of single runs that another piece of the table holds too, as (row, first, last)."""
    keys, piece, start = _spelled(table, span)
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    single = table["row"].is_valid().to_numpy()
    at = np.flatnonzero((count[place] > 1) & single[piece])
    new = np.append(True, (np.diff(at) != 1) | (np.diff(piece[at]) != 0))[:len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return pa.RecordBatch.from_arrays(
        [table["row"].combine_chunks().take(pa.array(piece[at[first]])), pa.array(start[at[first]].astype(np.int32)),
         pa.array(start[at[last]].astype(np.int32))], ["row", "first", "last"])


def _found_apart(pieces: DataFrame, span: int) -> DataFrame:
    """The same for pieces of anchors with too many runs for one task, by an aggregate over their strings."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                table = pa.Table.from_batches([batch.slice(at, 2000)])
                keys, piece, start = _spelled(table, span)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), table["row"].combine_chunks().take(pa.array(piece)),
                     pa.array(start.astype(np.int32))], ["string", "row", "first"])

    strings = saved(pieces.mapInArrow(spell, "string bigint, row bigint, first int"), "strings")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string").checkpoint()
    return strings.where("row is not null").join(twice, "string").select("row", "first", F.col("first").alias("last"))


def _cut(texts: DataFrame, span: int) -> DataFrame:
    """Texts without the strings that start in their ``repeats``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests, texts = [], [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                data = np.frombuffer(text.as_py(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                flat = repeats.values.flatten()
                np.add.at(edges, flat[0].to_numpy(), 1)
                np.add.at(edges, flat[1].to_numpy() + span, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                texts.append(data[~gone].tobytes())
                digests.append(hashlib.sha256(texts[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.binary())],
                ["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.mapInArrow(cut, "row bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def remove_repeated_passages(documents: DataFrame, span: int = SPAN, with_text: bool = True,
                             max_together: int = MAX_TOGETHER) -> DataFrame:
    """Documents (doc_id, text) without their repeated bytes.

    Every byte covered by a string of ``span`` bytes that also starts anywhere
    else, in another document or the same one, is removed; all occurrences go.
    Texts count as UTF-8 bytes, and no string crosses from one to the next.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (hex digest of what is left) and, unless ``with_text`` is off,
    kept (the bytes left).  Null texts count as empty.  Repeated rows are copies
    of each other; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    named = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    # Finding runs again costs less than keeping them all.
    runs = _runs(named.where(F.length("text") >= span).select("row", "text"), span)
    anchors = saved(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = saved(runs.join(anchors, "anchor"), "shared-runs")
    differing = saved(shared.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"))
                      .where("a != b").select("anchor"), "differing-anchors")
    edges = saved(shared.join(differing, "anchor"), "edge-runs")
    # Of equal runs at an anchor with different ones, all strings are repeated; one of them stands for all.
    kinds = saved(edges.groupBy("anchor", "content")
                  .agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")), "edge-kinds")
    listed = kinds.select("one.*", "anchor", (F.col("n") > 1).alias("known")).groupBy("row").agg(
        F.collect_list(F.struct("anchor", "first", "last", "known")).alias("runs"))
    texts = saved(named.join(shared.select("row").distinct(), "row").select("row", "text"), "texts")
    crowded = (kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > max_together)
               .select("anchor", F.lit(True).alias("crowded")).checkpoint())
    pieces = (_pieces(texts.join(listed, "row").select("row", "text", "runs"), span)
              .join(crowded, "anchor", "left"))
    pieces = saved(pieces, "pieces")
    together = (pieces.where("crowded is null").select("row", "first", "piece", F.col("anchor").alias("cell")))
    single = compare_cells(together, lambda table: _found_together(table, span), "row bigint, first int, last int",
                           min_bytes=2 << 20)
    if not crowded.isEmpty():
        single = single.unionByName(_found_apart(pieces.where("crowded").select("row", "first", "piece"), span))
    equal = (edges.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("row", "first", "last"))
    repeats = (shared.join(differing, "anchor", "left_anti").select("row", "first", "last").unionByName(equal).unionByName(single)
               .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("repeats")))
    cut = _cut(texts.join(repeats, "row").select("row", "text", "repeats"), span).dropDuplicates(["row"])
    cut = saved(cut if with_text else cut.drop("kept"), "cut-texts")
    whole = named.select("doc_id", "row", F.length("text").cast("long").alias("n_bytes"),
                         F.sha2("text", 256).alias("whole_sha256"), *(["text"] if with_text else []))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        *([F.coalesce("kept", "text").alias("kept")] if with_text else []))
