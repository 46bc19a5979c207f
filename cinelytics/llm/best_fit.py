"""Best-fit packing in bulk: documents into as few training sequences as possible.

Documents are cut only where they exceed a sequence.  All pieces are sorted by
length across the cluster, longest first, and each gets its position in that
order.  Lengths and gaps are whole numbers up to the window, so however many
there are, equal ones form a few runs.  Packing goes in supersteps over these
runs: the longest pieces still waiting sweep up to the run of gaps that
succeeds their length, the tightest that takes them; where more pieces want a
gap than there are gaps, their positions decide; what is left of the gaps goes
back among them.  A new sequence is opened only when no gap is large enough.

A superstep settles whole runs of positions at once, so its outcome is a short
table, whose size depends on the window and not on the number of documents.
Tasks then look up where each of their pieces goes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.ordinal import with_positions
from cinelytics.llm.columns import text_blocks
from cinelytics.llm.packing import WINDOW
from cinelytics.llm.saving import saved
from cinelytics.llm.tokenize import PieceEncoder

END_ID = 0


def fit_runs(counts: np.ndarray, window: int) -> np.ndarray:
    """Best-fit of ``counts[length]`` pieces, longest first: rows (position, sequence, each, offset, length).

    Pieces from ``position`` on, up to the next row's, go into the sequences
    from ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    table: list[tuple[int, int, int, int, int]] = []
    position = opened = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((first, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (window // length))
                put(window, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            each = room // length
            full = min(n, left // each)
            for sequences, per_sequence in ((full, each), (int(full < n and left % each > 0), left - full * each)):
                if sequences and per_sequence:
                    table.append((position, first, per_sequence, window - room, length))
                    put(room - per_sequence * length, first, sequences)
                    position += sequences * per_sequence
                    left -= sequences * per_sequence
                    first, n = first + sequences, n - sequences
            put(room, first, n)
    return np.array(table, np.int64).reshape(-1, 5)


def encoded_pieces(documents: DataFrame, tokenizer_path: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    """Documents as token ids, cut into pieces of ``window`` ids of which the first may be shorter."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_path)
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                tokens = np.diff(bounds)
                count = -(-tokens // window)
                doc = np.repeat(np.arange(end - first), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                short = tokens - (count - 1) * window
                start = np.where(piece > 0, short[doc] + (piece - 1) * window, 0)
                length = np.where(piece > 0, window, short[doc])
                at = bounds[doc] + start
                sums = [zlib.crc32(ids[b:e].tobytes()) for b, e in zip(at.tolist(), (at + length).tolist())]
                columns = [batch.column("doc_id").slice(first, end - first).take(pa.array(doc)),
                           pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    ends = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                + (", ids array<int>" if with_ids else ""))


def pack_best_fit(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                  with_ids: bool = True) -> DataFrame:
    """Pieces of documents (doc_id, text) laid into few sequences of at most ``window`` tokens.

    A document is its text's ids, then ``end_id``.  Up to ``window`` ids it
    stays whole; a longer one is cut into pieces of ``window`` ids, of which
    only the first may be shorter.  Returns one row per piece: doc_id, piece
    (from 0), start (ids of the document before it), length, ids_crc32 (of the
    ids as little-endian 32-bit integers), sequence_id, offset (place in the
    sequence, without gaps) and, unless ``with_ids`` is off, the ids.  A null
    or empty text is its end id alone; repeated documents are packed each, and
    pieces of equal length in the order of the table.  Every executor must find
    the tokenizer file at ``tokenizer_path``.  Other columns are ignored.
    """
    pieces = encoded_pieces(documents, tokenizer_path, window, end_id, with_ids)
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    table = fit_runs(counts, window)
    names = [*pieces.drop("row").columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy() - 1
            first, sequence, each, offset, length = table[np.searchsorted(table[:, 0], position, "right") - 1].T
            within = position - first
            columns = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + within // each),
                                              pa.array(offset + within % each * length)], names)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("row").schema)
    return (with_positions(pieces, [F.desc("length"), F.col("row")])
            .mapInArrow(place, f"{types}, sequence_id bigint, offset bigint"))
