"""Packing token sequences without padding.

Documents are tokenised and packed in one pass.  Each task works on shards of
its documents of a bounded number of tokens.  In a shard

* stretches of a whole window are sequences by themselves;
* for what is left of each document, all combinations of two or three lengths
  that exactly fill a window are enumerated, and non-negative least squares
  finds how often to repeat each, so that together they use up the histogram
  of lengths;
* the repeat counts are rounded and applied as far as pieces last;
* the remaining pieces are laid end to end and cut where a window is full; the
  shard's last tokens go into sequences whose lengths are powers of two.

So few documents are cut, no token is lost or repeated, and no sequence needs
padding.  Nothing is shuffled, and a task that is run again gives the same
sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.columns import text_blocks
from cinelytics.llm.tokenize import PieceEncoder

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 8_000_000


def fillings(present: np.ndarray, window: int) -> np.ndarray:
    """All sorted triples of lengths that sum to ``window``; a pair has 0 as its first length.

    ``present`` is True for the lengths that occur.
    """
    lengths = np.flatnonzero(present)
    lengths = lengths[(lengths > 0) & (lengths < window)]
    usable = np.zeros(window + 1, bool)
    usable[lengths] = True
    found = []
    for a in [0, *lengths[lengths <= window // 3].tolist()]:
        b = lengths[(lengths >= max(a, 1)) & (lengths <= (window - a) // 2)]
        b = b[usable[window - a - b]]
        found.append(np.stack([np.full(len(b), a), b, window - a - b], 1))
    return np.concatenate(found)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 25) -> np.ndarray:
    """Non-negative x that brings the lengths used by x repeats of the combos close to the histogram.

    Accelerated projected gradient on |A x - histogram|^2, where column j of A
    counts the lengths in combination j.  The step is scaled per column by its
    rows' total use, a diagonal bound on the curvature.
    """
    target = histogram.astype(float)
    target[0] = 0
    size = len(target)
    used = np.bincount(combos.ravel(), minlength=size).astype(float)
    scale = 1 / np.maximum(used[combos].max(1) * 3, 1)
    x = np.zeros(len(combos))
    ahead, momentum = x, 1.0
    for _ in range(steps):
        total = sum(np.bincount(combos[:, k], ahead, size) for k in range(3))
        error = total - target
        error[0] = 0
        after = np.maximum(ahead - scale * error[combos].sum(1), 0)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = after + (momentum - 1) / grown * (after - x)
        x, momentum = after, grown
    return x


def plan(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of exactly filled windows that the histogram has enough pieces for."""
    combos = fillings(histogram > 0, window)
    if not len(combos):
        return []
    weights = repeat_counts(combos, histogram)
    left = histogram.tolist()
    chosen = []
    order = np.argsort(-weights, kind="stable")
    for (a, b, c), weight in zip(combos[order].tolist(), weights[order].tolist()):
        if weight <= 0:
            break
        if not (left[b] and left[c] and (left[a] or not a)):
            continue
        lengths = (a, b, c) if a else (b, c)
        most = min(left[x] // lengths.count(x) for x in lengths)
        repeats = min(most, max(1, round(weight)))
        if repeats:
            for x in lengths:
                left[x] -= repeats
            chosen.append((lengths, repeats))
    return chosen


def pack_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Where every token of every document goes: rows of (document, start, length, sequence, offset)."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for doc, whole in enumerate((lengths // window).tolist()):
        for k in range(whole):
            pieces.append((doc, k * window, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    starts = (lengths - rest).tolist()
    waiting: dict[int, list[int]] = {}
    for doc in np.flatnonzero(rest)[::-1].tolist():
        waiting.setdefault(int(rest[doc]), []).append(doc)
    for combo, repeats in plan(np.bincount(rest, minlength=window), window):
        for _ in range(repeats):
            offset = 0
            for length in combo:
                doc = waiting[length].pop()
                pieces.append((doc, starts[doc], length, sequence, offset))
                offset += length
            sequence += 1
    left = [(doc, length) for length in sorted(waiting, reverse=True) for doc in reversed(waiting[length])]
    remaining = sum(length for _, length in left)
    room, offset = 0, 0
    for doc, length in left:
        start = starts[doc]
        while length:
            if not room:
                room = window if remaining >= window else 1 << (remaining.bit_length() - 1)
                offset = 0
            part = min(room, length)
            pieces.append((doc, start, part, sequence, offset))
            start, length, offset = start + part, length - part, offset + part
            room, remaining = room - part, remaining - part
            sequence += not room
    return np.array(pieces, np.int64).reshape(-1, 5)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   shard_tokens: int = SHARD_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of documents laid into training sequences of at most ``window`` tokens.

    A document is its text's ids, then ``end_id``.  Returns one row per piece:
    doc_id, start (ids of the document before it), length, ids_crc32 (of the
    ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset
    (place in the sequence) and, unless ``with_ids`` is off, the ids.
    Sequences hold exactly ``window`` tokens or a smaller power of two.  A null
    or empty text is its end id alone; repeated documents are packed each.
    Every executor must find the tokenizer file at ``tokenizer_path``.  Other
    columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def packed(doc_ids: list, blocks: list, base: int) -> Iterator[pa.RecordBatch]:
        lengths = np.concatenate([np.diff(offsets) for _, offsets in blocks])
        ids = np.concatenate([ids for ids, _ in blocks])
        bounds = np.append(0, np.cumsum(lengths))
        table = pack_lengths(lengths, window)
        owner = pa.chunked_array(doc_ids).combine_chunks()
        for first in range(0, len(table), 10_000):
            doc, start, length, sequence, offset = table[first:first + 10_000].T
            begin = bounds[doc] + start
            raw = [ids[b:e].astype("<u4").tobytes() for b, e in zip(begin.tolist(), (begin + length).tolist())]
            columns = [owner.take(pa.array(doc)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(r) for r in raw], pa.int64()), pa.array(lengths[doc]),
                       pa.array(sequence + base), pa.array(offset)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                flat = pa.array(np.frombuffer(b"".join(raw), "<u4").astype(np.int32))
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        base = TaskContext.get().partitionId() << 36
        doc_ids, blocks, tokens = [], [], 0
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype(np.uint32)
                blocks.append((ids, bounds + np.arange(len(bounds))))
                doc_ids.append(batch.column("doc_id").slice(first, end - first))
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield from packed(doc_ids, blocks, base)
                    base += tokens
                    doc_ids, blocks, tokens = [], [], 0
        if doc_ids:
            yield from packed(doc_ids, blocks, base)

    schema = (f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint" + (", ids array<int>" if with_ids else ""))
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(pack, schema)
