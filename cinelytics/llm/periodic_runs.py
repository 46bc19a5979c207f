"""Passages that repeat themselves over and over, found on grammar-compressed texts.

A block of documents is compressed by pairing: neighbouring symbols that are
the most frequent pair around become one new symbol, again and again, until a
document is a single symbol.  Repetitive text needs few different symbols.
Every run of a period crosses the seam of exactly one smallest symbol that
holds it all, so runs are searched only around seams, and once per different
symbol however often it occurs.  They are then translated to all places where
the symbol stands, and runs that lie inside a longer one of their period are
dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.columns import mixed, range_keys, runs, text_blocks

MIN_WORDS = 6
MIN_REPEATS = 4
CANDIDATES = 1 << 20
BLOCK_BYTES = 2 << 20

# Words are separated by spaces and the characters from tab to carriage return.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_ODD = np.uint64(0xD6E8FEB86659FD93)
# Two primes below 2^31, so that products fit 64 bits, with a base for each.
MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_013))


def derivation(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol, start, seam and end of every node that pairing builds over the documents' words."""
    symbol, start = words.copy(), np.arange(len(words))
    end, last = start + 1, np.zeros(len(words), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    nodes = [(symbol[:0], start[:0], start[:0], start[:0])]
    while not last.all():
        free = np.flatnonzero(~last)
        pair = np.zeros(len(symbol), np.uint64)
        pair[free] = mixed(symbol[free] * _ODD + symbol[free + 1])
        codes, _ = pd.factorize(pair[free])
        often = np.minimum(np.bincount(codes)[codes], (1 << 24) - 1).astype(np.uint64)
        rank = np.zeros(len(symbol) + 1, np.uint64)
        rank[free] = often << np.uint64(40) | pair[free] >> np.uint64(24)
        # Streaks of one pair (a word repeated) are taken every other place; a pair gives way to a more frequent one.
        streak = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        value = rank[streak]
        top = (value > np.append(np.uint64(0), value[:-1])) & (value > np.append(value[1:], np.uint64(0)))
        sizes = np.diff(np.append(streak, len(rank)))
        even = (np.arange(len(rank)) - np.repeat(streak, sizes)) % 2 == 0
        left = np.flatnonzero(np.repeat(top, sizes) & even)
        nodes.append((pair[left], start[left], end[left], end[left + 1]))
        symbol[left], end[left], last[left] = pair[left], end[left + 1], last[left + 1]
        kept = np.ones(len(symbol), bool)
        kept[left + 1] = False
        symbol, start, end, last = symbol[kept], start[kept], end[kept], last[kept]
    return tuple(np.concatenate(column) for column in zip(*nodes))


class Stretches:
    """Compares stretches of words with those one period later, by hashes modulo two primes."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums, self.powers = [], []
        for prime, base in MODULI:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            values = (words % np.uint64(prime)).astype(np.int64) * powers[:len(words)] % prime
            self.sums.append(np.append(0, np.cumsum(values)) % prime)
            self.powers.append(powers)

    def same(self, at: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` on equal those ``period`` words later."""
        out = np.ones(len(at), bool)
        for (prime, _), sums, powers in zip(MODULI, self.sums, self.powers):
            here = (sums[at + length] - sums[at]) % prime * powers[period] % prime
            out &= here == (sums[at + period + length] - sums[at + period]) % prime
        return out

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """The greatest length up to ``most``, before or after ``at``, that is the same one period later."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(at - middle if back else at, period, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def seam_runs(words: np.ndarray, start: np.ndarray, seam: np.ndarray,
              end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(node, first, end, period) of the runs across the seams, as far as they lie inside their node.

    A run of four periods or more holds two on one side of the seam, so every
    period up to a quarter of the node is tried on both sides.
    """
    stretches = Stretches(words)
    most = (end - start) // MIN_REPEATS
    tried = np.append(0, np.cumsum(most))
    found = []
    first = 0
    while first < len(start):
        stop = max(first + 1, int(np.searchsorted(tried, tried[first] + CANDIDATES, "right")) - 1)
        node = np.repeat(np.arange(first, stop), most[first:stop])
        period = np.arange(len(node)) - (tried[node] - tried[first]) + 1
        for back in (False, True):
            # The words next to the seam settle most periods before any hash is looked up.
            at = seam[node] - 2 * period if back else seam[node]
            near = np.flatnonzero(at >= start[node] if back else at + 2 * period <= end[node])
            edge = at[near] + period[near] - 1 if back else at[near]
            near = near[words[edge] == words[edge + period[near]]]
            near = near[stretches.same(at[near], period[near], period[near])]
            n, q, here = node[near], period[near], at[near]
            begin = here - stretches.reach(here, q, here - start[n], back=True)
            finish = here + q + stretches.reach(here, q, end[n] - q - here)
            long = finish - begin >= np.maximum(MIN_REPEATS * q, MIN_WORDS)
            found.append(np.stack([n, begin, finish, q])[:, long])
        first = stop
    if not found:
        return tuple(np.zeros((4, 0), np.int64))
    node, begin, finish, period = np.concatenate(found, 1)
    # Multiples of a run's period give the same run; the smallest one counts.
    order = np.lexsort((period, finish, begin, node))
    node, begin, finish, period = (x[order] for x in (node, begin, finish, period))
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (begin[1:] != begin[:-1]) | (finish[1:] != finish[:-1])
    return node[new], begin[new], finish[new], period[new]


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all maximal runs, by start and then by period.

    ``words`` are keys, equal for equal words, of documents that begin at ``bounds``.
    """
    symbol, start, seam, end = (x for x in derivation(words, bounds))
    large = end - start >= MIN_WORDS
    symbol, start, seam, end = symbol[large], start[large], seam[large], end[large]
    codes, values = pd.factorize(symbol)
    order = np.argsort(codes, kind="stable")
    count = np.bincount(codes, minlength=len(values))
    place = np.cumsum(count) - count
    model = order[place]
    node, begin, finish, period = seam_runs(words, start[model], seam[model], end[model])
    # The k-th run is carried over to every node of the same symbol.
    times = count[node]
    run = np.repeat(np.arange(len(node)), times)
    turn = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    shift = start[order[place[node][run] + turn]] - start[model][node][run]
    begin, finish, period = begin[run] + shift, finish[run] + shift, period[run]
    order = np.lexsort((-finish, begin, period))
    begin, finish, period = begin[order], finish[order], period[order]
    reach = np.maximum.accumulate(finish + period * (len(words) + 1)) if len(period) else finish
    whole = np.ones(len(begin), bool)
    whole[1:] = (finish + period * (len(words) + 1))[1:] > reach[:-1]
    begin, finish, period = begin[whole], finish[whole], period[whole]
    order = np.lexsort((period, begin))
    return begin[order], finish[order], period[order]


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in documents (doc_id, text), and the texts without the repeats.

    Words are what white space of ASCII separates.  A run is a stretch of at
    least ``MIN_WORDS`` words that holds its smallest period ``MIN_REPEATS``
    times or more and cannot be extended.  Returns doc_id, runs (start, length,
    period in words, by start and then by period) and collapsed: the words that
    no run holds after its first period, joined by one space.  Null and empty
    texts have no words; repeated rows are searched each; other columns are
    ignored.  A task's memory grows with its longest text, about 150 bytes a word.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text", BLOCK_BYTES):
                starts, ends = runs(_IN_WORD[data], offsets)
                bounds = np.searchsorted(starts, offsets)
                begin, finish, period = periodic_runs(range_keys(data, starts, ends), bounds)
                repeats = np.zeros(len(starts) + 1, np.int64)
                np.add.at(repeats, begin + period, 1)
                np.add.at(repeats, finish, -1)
                kept = np.cumsum(repeats[:-1]) == 0
                owner = np.searchsorted(bounds, begin, "right") - 1
                block, at = data.tobytes(), offsets.tolist()
                texts = [block[a:b].split() for a, b in zip(at, at[1:])]
                for doc in np.unique(owner).tolist():
                    texts[doc] = list(compress(texts[doc], kept[bounds[doc]:bounds[doc + 1]].tolist()))
                found = pa.StructArray.from_arrays(
                    [pa.array(begin - bounds[owner]), pa.array(finish - begin), pa.array(period)],
                    ["start", "length", "period"])
                places = pa.array(np.searchsorted(owner, np.arange(end - first + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(places, found),
                     pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one that repeats most, and digests of runs and collapsed text.

    The run with the greatest length over period comes first, ties by start and
    then by period; a document without runs has nulls there.  ``runs_sha256``
    covers a line ``start,length,period`` for each run.
    """
    found = find_periodic_runs(documents)
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("exponent"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
