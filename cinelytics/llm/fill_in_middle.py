"""Fill-in-the-middle training texts by secondary sort.

A document is cut at two line ends into prefix, middle and suffix, and written
with the middle last, so that a model learns to fill a gap.  The parts travel
as pieces of bounded size, keyed by document and by their place in the output.
Partitioning by document and sorting by place puts every output in order, and
tasks stream its pieces into whatever is wanted: a text or a digest, which
needs no more memory than one piece.  To restore a document, the markers in the
output say where its pieces belong; sorted by that place, within the same
partitions, they give the original text again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where the part that follows a marker belongs in the original text.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
MARKER_BYTES = 3

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = "7"
PIECE_BYTES = 256 << 10
BATCH_BYTES = 8 << 20


def cut_pieces(text: bytes, start: int, end: int, size: int) -> Iterator[bytes]:
    """``text[start:end]`` in pieces of at most ``size`` bytes, cut after a line where one ends."""
    while end - start > size:
        cut = text.rfind(b"\n", start, start + size) + 1 or start + size
        yield text[start:cut]
        start = cut
    yield text[start:end]


def characters(text: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def split_document(text: bytes, name: str, seed: str, percent: int, suffix_first_percent: int,
                   piece_bytes: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """(lines, form, characters of prefix and middle, pieces in output order) of one document.

    Where it is cut and which form it takes follow from a hash of its name.
    """
    data = np.frombuffer(text, np.uint8)
    ends = np.append(0, np.flatnonzero(data == 10) + 1)
    if ends[-1] < len(text):
        ends = np.append(ends, len(text))
    lines = len(ends) - 1
    first, second, chance, order = unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
    if not text or chance % 100 >= percent or any(m in text for m in ORIGINAL):
        return lines, PLAIN, None, None, list(cut_pieces(text, 0, len(text), piece_bytes))
    a, b = sorted((int(ends[first % (lines + 1)]), int(ends[second % (lines + 1)])))
    suffix_first = order % 100 < suffix_first_percent
    parts = {PREFIX: (0, a), SUFFIX: (b, len(text)), MIDDLE: (a, b)}
    pieces: list[bytes] = []
    for marker in (SUFFIX, PREFIX, MIDDLE) if suffix_first else (PREFIX, SUFFIX, MIDDLE):
        of_part = list(cut_pieces(text, *parts[marker], piece_bytes))
        pieces += [marker + of_part[0], *of_part[1:]]
    return lines, SUFFIX_FIRST if suffix_first else PREFIX_FIRST, characters(data[:a]), characters(data[a:b]), pieces


def arrange_pieces(documents: DataFrame, seed: str = SEED, percent: int = 100, suffix_first_percent: int = 50,
                   piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The pieces of all outputs, each document's in one partition and in order.

    Of the documents (doc_id, text), ``percent`` in a hundred are rearranged as
    prefix, suffix, middle (``psm``) or, ``suffix_first_percent`` of these, as
    suffix, prefix, middle (``spm``); each part follows its marker.  Texts that
    are empty or hold a marker themselves stay ``plain``.  A null text is
    empty; rows with a repeated doc_id are separate documents that are cut
    alike, and a null doc_id counts as an empty name.  Other columns are
    ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n", "form", "prefix_chars", "middle_chars", "pieces", "place", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("name").to_pylist()
            owners, about, places, pieces, size = [], [], [], [], 0

            def ready() -> pa.RecordBatch:
                own = pa.array(owners, pa.int32())
                n, form, prefix, middle, count = zip(*about)
                return pa.RecordBatch.from_arrays(
                    [batch.column("row").take(own), batch.column("doc_id").take(own), pa.array(n, pa.int64()),
                     pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                     pa.array(count, pa.int32()), pa.array(places, pa.int32()), pa.array(pieces, pa.binary())], names)

            for i, text in enumerate(batch.column("text")):
                *facts, own = split_document(text.as_py() or b"", labels[i] or "", seed, percent,
                                             suffix_first_percent, piece_bytes)
                for place, piece in enumerate(own):
                    owners.append(i)
                    about.append((*facts, len(own)))
                    places.append(place)
                    pieces.append(piece)
                    size += len(piece)
                    if size >= BATCH_BYTES:
                        yield ready()
                        owners, about, places, pieces, size = [], [], [], [], 0
            if owners:
                yield ready()

    read = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                            F.col("doc_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    return (read.mapInArrow(cut, f"row bigint, doc_id {kind}, n bigint, form string, prefix_chars bigint, "
                                 "middle_chars bigint, pieces int, place int, piece binary")
            .repartition("row").sortWithinPartitions("row", "place"))


class Text:
    """Takes pieces like a hash and gives them back as one text."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []

    def update(self, piece: bytes) -> None:
        self.pieces.append(piece)

    def hexdigest(self) -> str:
        return b"".join(self.pieces).decode()


def _fold(pieces: DataFrame, sink: Callable, name: str) -> DataFrame:
    """One row per document: its output and its restored text, each streamed into a ``sink``."""

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, part = sink(), 0
        for batch in batches:
            originals, places, results = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("place", "pieces", "form", "piece"))
            for place, count, form, piece in zip(*columns):
                if place == 0:
                    result, part = sink(), 0
                result.update(piece)
                if form != PLAIN and piece[:MARKER_BYTES] in ORIGINAL:
                    part, piece = ORIGINAL[piece[:MARKER_BYTES]], piece[MARKER_BYTES:]
                originals.append(piece)
                places.append(part << 32 | place)
                results.append(result.hexdigest() if place == count - 1 else None)
            kept = batch.drop_columns(["place", "piece"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(places, pa.int64()), pa.array(originals, pa.binary()),
                 pa.array(results, pa.string())], [*kept.schema.names, "place", "piece", "output"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, seen, done = sink(), 0, None
        for batch in batches:
            rows, outputs, restored = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("pieces", "output", "piece"))
            for i, (count, out, piece) in enumerate(zip(*columns)):
                result.update(piece)
                seen, done = seen + 1, done if out is None else out
                if seen == count:
                    rows.append(i)
                    outputs.append(done)
                    restored.append(result.hexdigest())
                    result, seen, done = sink(), 0, None
            kept = batch.select(["doc_id", "n", "form", "prefix_chars", "middle_chars"]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(outputs, pa.string()),
                                              pa.array(restored, pa.string())],
                                             [*kept.schema.names, f"output{name}", f"restored{name}"])

    types = {f.name: f.dataType.simpleString() for f in pieces.schema}
    about = ", ".join(f"{c} {types[c]}" for c in ("doc_id", "n", "form", "prefix_chars", "middle_chars"))
    placed = pieces.mapInArrow(output, f"row bigint, {about}, pieces int, place bigint, piece binary, output string")
    return placed.sortWithinPartitions("row", "place").mapInArrow(
        restore, f"{about}, output{name} string, restored{name} string")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The training text of every document and, for checking, the text restored from it.

    Takes what ``arrange_pieces`` returns and gives doc_id, n (lines), form,
    prefix_chars, middle_chars (null for plain texts), output and restored.
    """
    return _fold(pieces, Text, "")


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """As ``join_pieces``, with SHA-256 digests instead of texts, in memory that text length does not change."""
    return _fold(pieces, hashlib.sha256, "_sha256")
