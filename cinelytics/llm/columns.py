"""Whole Arrow columns of text as byte arrays, with word boundaries and word keys.

Tasks that look at every word of a corpus work on blocks: the bytes of many
documents in one numpy array.  A word is then a (start, end) pair and a 64-bit
key, so equal words are found and looked up together instead of one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# ASCII letters in lower case; everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words made of letters and digits; all bytes of non-ASCII characters count as letters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def text_blocks(batch: pa.RecordBatch, column: str,
                max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row offsets, bytes) of runs of rows of about ``max_bytes``.

    Rows are never cut; a longer text is a block of its own.  Nulls are empty.
    """
    values = batch.column(column).cast(pa.large_binary())
    if not len(values):
        return
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(values):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(values))
        yield first, end, offsets[first:end + 1] - offsets[first], data[offsets[first]:offsets[end]]
        first = end


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
            steps = np.full(n, step, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def range_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for the bytes of each range; equal bytes have equal keys wherever they stand."""
    up, down = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so any of them can serve as a hash."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut where a row begins."""
    edge = np.zeros(len(inside) + 1, bool)
    if len(inside):
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts = edges[edges < len(inside)]
    ends = np.append(starts[1:], len(inside))
    full = inside[starts]
    return starts[full], ends[full]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, starts and ends of the words of a block, ASCII case ignored."""
    starts, ends = runs(WORD_BYTES[data], offsets)
    return range_keys(LOWER[data], starts, ends), starts, ends
