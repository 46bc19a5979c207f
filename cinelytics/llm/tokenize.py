"""Token ids of whole texts, encoding every distinct word once per worker.

Byte-level BPE never merges across the pieces its split pattern makes, so a
text's ids are those of its pieces in a row.  Boundaries are found for a whole
block of texts at once; the tokenizer library sees a piece only the first time
a worker meets it.  Texts the fast boundary rules do not cover (characters
beyond ASCII and Latin-1 letters, or a special token's string) go to the
library whole.

Distinct pieces are merged by tiktoken with the vocabulary of the tokenizer
file, several times faster than the tokenizers library and with the same ids
wherever tokens are numbered in the order of their merges; for other
vocabularies the library does it.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pandas as pd

from cinelytics.llm.columns import range_keys

SPACE, LETTER, DIGIT, OTHER = 0, 1, 2, 3
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
_CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = LETTER
_CLASS[48:58] = DIGIT

# Bytes that the class table does not settle: separators 0x1C-0x1F and characters outside Latin-1.
_UNSURE = np.zeros(256, bool)
_UNSURE[0x1C:0x20] = _UNSURE[0xC0:] = True
_UNSURE[0xC3] = False

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def unsure_rows(data: np.ndarray, offsets: np.ndarray, markers: list[bytes]) -> np.ndarray:
    """True for rows that hold characters or strings the byte classes do not settle."""
    unsure = _UNSURE[data]
    # U+00D7 and U+00F7 are the only signs among the letters U+00C0 to U+00FF.
    signs = np.flatnonzero(((data == 0x97) | (data == 0xB7)))
    unsure[signs[data[signs - 1] == 0xC3]] = True
    at = [np.flatnonzero(unsure)]
    block = data.tobytes()
    for marker in markers:
        place = block.find(marker)
        while place >= 0:
            at.append(np.array([place]))
            place = block.find(marker, place + 1)
    rows = np.zeros(len(offsets) - 1, bool)
    rows[np.searchsorted(offsets, np.concatenate(at), "right") - 1] = True
    return rows


def apply_contractions(data: np.ndarray, start: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> None:
    """Move piece starts so that 's, 't, 're, 've, 'm, 'll and 'd are pieces of their own.

    ``start`` marks piece starts; ``ends`` holds row ends, which no contraction crosses.
    """
    quotes = np.flatnonzero((data[:-1] == 39) & start[:-1] & letters[1:])
    if not len(quotes):
        return
    limits = ends[np.searchsorted(ends, quotes, "right")]
    for at, limit in zip(quotes.tolist(), limits.tolist()):
        tail = data[at + 1:min(at + 3, limit)].tobytes()
        size = next((len(c) for c in CONTRACTIONS if tail.startswith(c)), 0)
        if size:
            start[at + 1] = False
            if at + 1 + size < len(start):
                start[at + 1 + size] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces of a byte-level BPE's usual split pattern.

    Pieces are runs of letters, digits or other signs, each with one space
    before it if there is one; of a run of white space before text, the last
    character stands alone unless it is such a space.
    """
    kinds = _CLASS[data]
    start = np.ones(len(data) + 1, bool)
    start[1:-1] = kinds[1:] != kinds[:-1]
    start[offsets] = True
    after_space = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    after_space = after_space[~np.isin(after_space, offsets, assume_unique=False)]
    start[after_space - 1] = True
    start[after_space[data[after_space - 1] == 32]] = False
    start = start[:-1]
    apply_contractions(data, start, kinds == LETTER, offsets[1:])
    return np.flatnonzero(start)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves; the other bytes, in order, for
    the characters from U+0100 on.
    """
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_merger(path: str, special: set[str]):
    """A tiktoken encoding of single pieces, or None if tokens are not in the order of their merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    order = [model["vocab"][a + b] for a, b in pairs]
    if any(a >= b for a, b in zip(order, order[1:])):
        return None
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Ids of blocks of texts by a byte-level BPE tokenizer file, with a bounded cache of pieces."""

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.markers = [t.encode() for t in special]
        self.merger = _piece_merger(path, special)
        self.max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        if self.merger:
            encoded = [self.merger.encode_ordinary(t) for t in texts]
        else:
            encoded = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self.ids) + np.cumsum(count) - count
        self.known.update(zip(keys.tolist(), range(len(self.count), len(self.count) + len(keys))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(count.sum()))])
        self.first = np.concatenate([self.first, first])
        self.count = np.concatenate([self.count, count])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in a row, row offsets into them)."""
        rows = len(offsets) - 1
        totals = np.zeros(rows, np.int64)
        ids = np.zeros(0, np.uint32)
        odd = unsure_rows(data, offsets, self.markers) if len(data) else np.zeros(rows, bool)
        if len(data):
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            owner = np.searchsorted(offsets, starts, "right") - 1
            if odd.any():
                plain = ~odd[owner]
                starts, ends, owner = starts[plain], ends[plain], owner[plain]
            codes, keys = pd.factorize(range_keys(data, starts, ends))
            if len(self.known) + len(keys) > self.max_pieces:
                self._clear()
            slots = np.fromiter((self.known.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
            new = np.flatnonzero(slots < 0)
            if len(new):
                sample = np.zeros(len(keys), np.int64)
                sample[codes] = np.arange(len(codes))
                block = data.tobytes()
                self._learn(keys[new], [block[starts[i]:ends[i]].decode("utf-8") for i in sample[new]])
                slots[new] = np.arange(len(self.count) - len(new), len(self.count))
            slots = slots[codes]
            counts = self.count[slots]
            before = np.cumsum(counts) - counts
            ids = self.ids[np.repeat(self.first[slots] - before, counts) + np.arange(int(counts.sum()))]
            totals = np.bincount(owner, counts, rows).astype(np.int64)
        if odd.any():
            bounds = np.append(0, np.cumsum(totals))
            parts = [ids[bounds[r]:bounds[r + 1]] for r in range(rows)]
            for r in np.flatnonzero(odd):
                text = data[offsets[r]:offsets[r + 1]].tobytes().decode("utf-8", "replace")
                parts[r] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            ids = np.concatenate(parts)
            totals = np.fromiter(map(len, parts), np.int64, rows)
        return ids, np.append(0, np.cumsum(totals))
