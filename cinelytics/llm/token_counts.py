"""Token counts by a finite-state machine compiled from a BPE vocabulary.

The machine reads a word byte by byte.  Its state is all that the tokens to
come can depend on: the longest suffix read that can still grow into a longer
token, and the last token, and the number of tokens, of the encoding at each
place in it.  Each transition carries how many tokens it adds, so a word's
count is the sum along its path.  States and transitions are compiled from the
merge rules when a word first needs them; afterwards they are only looked up.

This works because a row of tokens is the encoding of its text exactly if
every two neighbours are, so the encoding of a longer text differs only in its
last token and what came before the place where that token starts.

White space puts the machine back to its start.  A very long text is therefore
read in chunks, one after another in the task that holds it.  A chunk keeps the
text before its first and after its last ASCII white space and the number of
tokens in between; neighbours are merged by counting the text that meets where
they join.  A text without such white space is joined again and counted whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.columns import LOWER, range_keys, text_blocks
from cinelytics.llm.tokenize import DIGIT, LETTER, SPACE, _CLASS, apply_contractions, byte_letters, unsure_rows

CHUNK_BYTES = 4 << 20
FINAL = 256
WORD_END = "</w>"
# The split pattern of lower-casing word-end vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACES = re.compile(rb"[\t-\r ]")


class BpeMachine:
    """The transducer of one vocabulary whose words end in a token with a word-end mark.

    Words are strings of one character per byte; the last byte of a word is
    raised by ``FINAL``, as its tokens carry the mark.
    """

    def __init__(self, vocabulary: set[str], merges: list[tuple[str, str]], max_states: int = 400_000):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.tokens = vocabulary
        self.stems = {t[:i] for t in vocabulary for i in range(len(t))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.max_states = max_states
        self._clear()

    def _clear(self) -> None:
        start = ("", (("", 0),))
        self.states, self.numbers, self.steps = [start], {start: 0}, [{}]

    def merge(self, text: str) -> list[str]:
        """The encoding of a string by the merge rules, lowest rank first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.fits:
            self.fits[pair] = self.merge(left + right) == [part for part in pair if part]
        return self.fits[pair]

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition from a state by a symbol: (next state, tokens added)."""
        suffix, places = self.states[state]
        text = suffix + symbol
        token, count = next((text[i:], places[len(suffix) - i][1] + 1) for i in range(len(text))
                            if text[i:] in self.tokens and self._fit(places[len(suffix) - i][0], text[i:]))
        keep = next(i for i in range(1, len(text) + 1) if text[i:] in self.stems) \
            if text not in self.stems else 0
        after = (text[keep:], ((token, 0), *((t, n - count) for t, n in places[:len(text) - keep])))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        step = self.steps[state][symbol] = (self.numbers[after], count)
        return step

    def count(self, word: str) -> int:
        """Tokens of a word, given as one character per byte."""
        if len(self.states) > self.max_states:
            self._clear()
        state = total = 0
        for symbol in word[:-1] + chr(ord(word[-1]) + FINAL):
            step = self.steps[state].get(symbol) or self._compile(state, symbol)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a stretch of text does: complete its first fragment, add tokens, leave its last fragment open.

    Without white space the stretch is one fragment, kept in ``head``, and ``tail`` is None.
    """

    head: bytes
    tokens: int
    tail: bytes | None


class TokenCounter:
    """Token counts of blocks of texts, by the machine compiled from a tokenizer file."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        letters = byte_letters()

        def symbols(token: str) -> str:
            final = token.endswith(WORD_END)
            raw = [letters[c] for c in token.removesuffix(WORD_END)]
            return "".join(map(chr, raw[:-1])) + chr(raw[-1] + FINAL * final)

        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        special = {t["content"] for t in settings["added_tokens"]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.machine = BpeMachine({symbols(t) for t in model["vocab"] if t not in special},
                                  [(symbols(a), symbols(b)) for a, b in pairs])
        self.markers = [t.encode() for t in special]
        self.marker = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.max_words = max_words
        self.known: dict[int, int] = {}

    def _count_unusual(self, text: str) -> int:
        """Tokens of a text with special tokens or characters that need Unicode rules."""
        parts = self.marker.split(text)
        plain = ("".join(map(str.lower, unicodedata.normalize("NFC", part))) for part in parts)
        return len(parts) - 1 + sum(self.machine.count(piece.encode().decode("latin-1"))
                                    for part in plain for piece in PIECES.findall(part))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row."""
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(rows, np.int64)
        unusual = unsure_rows(data, offsets, self.markers)
        small = LOWER[data]
        capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
        small[capital] += 32
        kinds = _CLASS[data]
        start = np.ones(len(data) + 1, bool)
        start[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        start[offsets] = True
        start = start[:-1]
        apply_contractions(small, start, kinds == LETTER, offsets[1:])
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))
        owner = np.searchsorted(offsets, starts, "right") - 1
        used = (kinds[starts] != SPACE) & ~unusual[owner]
        starts, ends, owner = starts[used], ends[used], owner[used]
        codes, keys = pd.factorize(range_keys(small, starts, ends))
        if len(self.known) + len(keys) > self.max_words:
            self.known = {}
        counts = np.fromiter((self.known.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(counts < 0)
        if len(new):
            sample = np.zeros(len(keys), np.int64)
            sample[codes] = np.arange(len(codes))
            block = small.tobytes().decode("latin-1")
            at = sample[new]
            counts[new] = [self.machine.count(block[s:e]) for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            self.known.update(zip(keys[new].tolist(), counts[new].tolist()))
        totals = np.bincount(owner, counts[codes], rows).astype(np.int64)
        for row in np.flatnonzero(unusual):
            totals[row] = self._count_unusual(data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace"))
        return totals

    def _count_bytes(self, text: bytes) -> int:
        return int(self.count(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        first = _SPACES.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        last = max(chunk.rfind(bytes([b])) for b in (9, 10, 11, 12, 13, 32))
        return ChunkMap(chunk[:first.start()], self._count_bytes(chunk[first.start():last]), chunk[last + 1:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two stretches in a row; composition is associative."""
        if left.tail is None:
            return right._replace(head=left.head + right.head)
        if right.tail is None:
            return left._replace(tail=left.tail + right.head)
        between = self._count_bytes(left.tail + right.head)
        return ChunkMap(left.head, left.tokens + between + right.tokens, right.tail)

    def count_long(self, text: bytes, chunk_bytes: int = CHUNK_BYTES) -> int:
        """Tokens of a text of any length, read in chunks whose maps are composed pairwise, level by level."""
        maps = [self.chunk_map(text[i:i + chunk_bytes]) for i in range(0, len(text), chunk_bytes)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0] if maps else ChunkMap(b"", 0, None)
        return self._count_bytes(whole.head) + whole.tokens + self._count_bytes(whole.tail or b"")


_counters: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(documents: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (of its UTF-8 form), n_tokens.

    Counts are those of the tokenizers library without begin, end or added
    special tokens; a special token's string inside a text is one token.  Null
    and empty texts have 0 of both.  Repeated rows are counted each; other
    columns are ignored.  Every executor must find the tokenizer file at
    ``tokenizer_path``.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                if len(data) > chunk_bytes and end - first == 1:
                    tokens = np.array([counter.count_long(data.tobytes(), chunk_bytes)])
                else:
                    tokens = counter.count(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.diff(offsets)), pa.array(tokens)],
                    ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
