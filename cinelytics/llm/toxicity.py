"""Toxic passages by maximum-scoring segments of word log-odds.

Every word has a weight: its log-odds of standing in a toxic rather than a
clean text, with a Dirichlet prior taken from all words, so rare words weigh
little.  A text's running sum of weights, less a small cost per word, climbs
through toxic passages and falls elsewhere.  One linear scan finds all maximal
segments, weaker ones after stronger ones too.  In clean text their heights
follow an extreme-value law, which is fitted to the sample's clean texts; it
says how surprising each height is for a text of that length, and the surprises
of all passages add up to the score.

Words are hashed into a fixed number of rows, so the model's size is bounded.
It is fitted to a bounded sample of labelled texts; the half of the sample that
a weight was not learned from is used to calibrate it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.columns import text_blocks, words

MAX_LABELLED = 20_000
WORD_BITS = 18
COST = 0.15
PRIOR_WORDS = 2000.0
SURE = 2.5
SIGNIFICANT = 3.0


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights per word row from its numbers of toxic and clean texts.

    The prior shares ``PRIOR_WORDS`` occurrences among words as often as they
    occur at all.  Weights less than ``SURE`` standard errors from zero are zero.
    """
    total = toxic + clean
    prior = PRIOR_WORDS * total / max(total.sum(), 1) + 0.01
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.where(np.abs(odds) >= SURE * np.sqrt(1 / a + 1 / b), odds, 0.0).astype(np.float32)


def maximal_segments(weights: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal scoring segments of every row, in order: (row, first word, end word, height).

    They are what is left when the highest segment is taken out again and again
    of what stands before and after the ones taken.  Ruzzo and Tompa's scan finds
    them in linear time: a rise joins the latest segment that starts lower, unless
    that one already ends as high.
    """
    drop = float(np.maximum(weights, 0).sum()) + 1
    # The drop before each row puts it below all earlier ones, so no segment crosses rows.
    steps = np.insert(weights.astype(float), offsets[:-1], -drop)
    sums = np.cumsum(steps)
    edges = np.flatnonzero(np.diff(steps > 0, prepend=False, append=False))
    firsts, ends = edges[::2], edges[1::2]
    # (low, high, first, end, place of the latest segment before it that starts lower)
    found: list[tuple[float, float, int, int, int]] = []
    for low, high, first, end in zip(sums[firsts - 1].tolist(), sums[ends - 1].tolist(), firsts.tolist(), ends.tolist()):
        at = len(found) - 1
        while at >= 0:
            if found[at][0] >= low:
                at = found[at][4]
            elif found[at][1] >= high:
                break
            else:
                low, _, first, _, lower = found[at]
                del found[at:]
                at = lower
        found.append((low, high, first, end, at))
    if not found:
        return (np.zeros(0, int),) * 3 + (np.zeros(0),)
    lows, highs, firsts, ends, _ = map(np.array, zip(*found))
    rows = np.searchsorted(offsets[:-1] + np.arange(len(offsets) - 1), firsts, "right") - 1
    return rows, firsts - rows - 1, ends - rows - 1, highs - lows


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the extreme-value law of clean heights and the final calibration."""

    weights: np.ndarray
    rate: float
    decay: float
    slope: float
    base: float

    def surprise(self, heights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """-log of the number of such segments expected in clean text of that length, at least 0."""
        return np.maximum(self.decay * heights - np.log(self.rate * np.maximum(n_words, 1)), 0)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(surprise) + self.base, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and base of a ridge-regularised logistic regression on one feature, by Newton's method."""
    design = np.stack([x, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (chance - y) + 1e-3 * beta
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def _word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashed word, offsets of texts into the words, word starts, word ends)."""
    keys, starts, ends = words(data, offsets)
    return (keys >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.searchsorted(starts, offsets), starts, ends


def _text_counts(sample: DataFrame) -> np.ndarray:
    """Texts per (half, label, word row)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(4 << WORD_BITS, np.int64)
        for batch in batches:
            group = (batch.column("half").to_numpy() * 2 + batch.column("label").to_numpy()).astype(np.int64)
            for first, end, offsets, data in text_blocks(batch, "text"):
                found, bounds, _, _ = _word_rows(data, offsets)
                rows = np.repeat(np.arange(end - first), np.diff(bounds))
                once = np.unique(rows << WORD_BITS | found)
                place = group[first + (once >> WORD_BITS)] << WORD_BITS | once & (1 << WORD_BITS) - 1
                counts += np.bincount(place, minlength=len(counts))
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "n"])

    rows = sample.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(4 << WORD_BITS, np.int64)
    counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(2, 2, -1)


def fit_toxicity_model(labelled: DataFrame, documents: DataFrame,
                       max_labelled: int = MAX_LABELLED) -> ToxicityModel | None:
    """Learn from at most ``max_labelled`` rows of ``labelled`` (doc_id, toxic: 0 or 1) and their texts.

    The sample is chosen by a hash of doc_id; copies of a text count once, and as
    toxic if any of them is.
    Null labels and texts are left out.  Returns None unless both labels occur.
    """
    chosen = (labelled.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    key = F.xxhash64("text")
    sample = (documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.col("text").cast("binary").alias("text"), F.col("label").cast("long").alias("label"),
                      key.alias("key"), F.pmod(key, F.lit(2)).alias("half"))
              .groupBy("key", "half").agg(F.first("text").alias("text"), F.max("label").alias("label")).checkpoint())
    counts = _text_counts(sample)
    if not (counts.sum((0, 2)) > 0).all():
        return None
    halves = [log_odds(c[1], c[0]) for c in counts[::-1]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()
            for first, end, offsets, data in text_blocks(batch, "text"):
                found, bounds, _, _ = _word_rows(data, offsets)
                which = np.repeat(half[first:end], np.diff(bounds)) == 1
                rows, _, _, heights = maximal_segments(np.where(which, halves[1][found], halves[0][found]) - COST, bounds)
                at = np.searchsorted(rows, np.arange(end - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, end - first), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(heights))],
                    ["label", "n_words", "heights"])

    table = sample.mapInArrow(measure, "label bigint, n_words bigint, heights array<double>").toArrow().combine_chunks()
    label, n_words = table["label"].to_numpy(), table["n_words"].to_numpy()
    heights = table["heights"].combine_chunks()
    owner = np.repeat(np.arange(len(label)), heights.value_lengths().to_numpy(zero_copy_only=False))
    heights = heights.flatten().to_numpy()
    clean = np.sort(heights[label[owner] == 0])
    floor = clean[int(len(clean) * 0.9)] if len(clean) else 0.0
    tail = clean[clean >= floor]
    decay = 1 / max(float((tail - floor).mean()), 0.1) if len(tail) else 1.0
    rate = max(len(tail), 1) / max(n_words[label == 0].sum(), 1) * np.exp(decay * floor)
    weights = log_odds(counts[:, 1].sum(0), counts[:, 0].sum(0))
    model = ToxicityModel(weights, float(rate), float(decay), 1.0, 0.0)
    surprise = np.bincount(owner, model.surprise(heights, n_words[owner]), len(label))
    slope, base = fit_logistic(np.log1p(surprise), label.astype(float))
    return ToxicityModel(weights, float(rate), float(decay), slope, base)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Toxicity of every whole text: doc_id, score, passages.

    ``score`` is the calibrated probability of a toxic label, from 0 to 1.
    ``passages`` lists the significant toxic segments as byte ranges of the
    UTF-8 text with their surprise.  Null, empty and wordless texts have no
    passages and the score of a text without any; without a model every score
    is 0.  Repeated rows are scored each; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                n = end - first
                scores, at, passages = np.zeros(n), np.zeros(n + 1, np.int32), pa.array([], passage)
                if model:
                    found, bounds, starts, ends = _word_rows(data, offsets)
                    rows, begin, stop, heights = maximal_segments(model.weights[found] - COST, bounds)
                    surprise = model.surprise(heights, np.diff(bounds)[rows])
                    scores = model.probability(np.bincount(rows, surprise, n))
                    sure = surprise >= SIGNIFICANT
                    rows, begin, stop = rows[sure], begin[sure], stop[sure]
                    at = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                    passages = pa.StructArray.from_arrays(
                        [pa.array(starts[begin] - offsets[rows]), pa.array(ends[stop - 1] - offsets[rows]),
                         pa.array(surprise[sure])], fields=list(passage))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(at), passages)], ["doc_id", "score", "passages"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, f"doc_id {kind}, score double, passages array<struct<start:bigint,end:bigint,surprise:double>>")
