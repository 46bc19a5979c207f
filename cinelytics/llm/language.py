"""Language identification with averaged hashed subwords and a linear softmax.

A text is the mean of the embeddings of its subwords: runs of three and four
bytes that stay inside a word or take in one of its ends, hashed into a fixed
number of rows.  Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of each language's texts.  Because both steps are
linear, their product is a small table of class scores per subword, and whole
texts of any length are scored by adding up its rows.  With more languages than
embeddings have numbers, the embeddings are added up instead.

Scores are calibrated on texts that training did not see: a temperature makes
the probabilities honest, and a prediction below the rejection threshold is
marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.columns import LOWER, WORD_BYTES, text_blocks
from cinelytics.session import ensure_checkpoint_dir

TEXTS_PER_LANGUAGE = 750
MAX_TEXTS = 12_000
BUCKET_BITS = 16
UNDETERMINED = "und"

_LETTER = np.where(WORD_BYTES, LOWER, 0).astype(np.uint8)
_LETTER[48:58] = 0


def subwords(data: np.ndarray, offsets: np.ndarray, bits: int = BUCKET_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(hashed subwords, row of each) for a block of texts."""
    letters = np.insert(_LETTER[data], offsets, 0)
    starts = offsets + np.arange(len(offsets))
    wide = letters.astype(np.uint32)
    found, places = [], []
    for size, factor in ((3, 0x9E3779B1), (4, 0x85EBCA77)):
        last = len(letters) - size + 1
        if last < 1:
            continue
        inner = letters[1:last + 1] != 0
        gram = (wide[:last] << np.uint32(8)) | wide[1:last + 1]
        for k in range(2, size):
            gram = (gram << np.uint32(8)) | wide[k:last + k]
            if k < size - 1:
                inner &= letters[k:last + k] != 0
        at = np.flatnonzero(inner)
        hashed = (gram[at] * np.uint32(factor)) >> np.uint32(32 - bits)
        found.append(hashed.astype(np.int64) + (size - 3 << bits))
        places.append(at)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.searchsorted(starts, np.concatenate(places), "right") - 1


@dataclass(frozen=True)
class LanguageModel:
    """Numbers per subword, their weight for each class, the softmax's temperature and the rejection threshold."""

    languages: tuple[str, ...]
    table: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of calibrated class probabilities per text."""
        found, rows = subwords(data, offsets)
        n = len(offsets) - 1
        count = np.maximum(np.bincount(rows, minlength=n), 1)
        means = np.stack([np.bincount(rows, column[found], n) for column in self.table.T], 1) / count[:, None]
        return softmax((means @ self.weight + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: tuple[str, ...],
          width: int = 12, epochs: int = 8, rate: float = 2.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax to (subwords, shares) bags; every fifth text of a language is kept for calibration."""
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.3, (2 << BUCKET_BITS, width)).astype(np.float32)
    weight = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = random.permutation(len(bags))
    turn = np.zeros(len(bags), int)
    for label in range(len(languages)):
        own = order[labels[order] == label]
        turn[own] = np.arange(len(own))
    held, used = order[turn[order] % 5 == 4], np.flatnonzero(turn % 5 != 4)
    if len(bags) < 50 or not len(held):
        held, used = order, order.copy()
    steps = epochs * len(used)
    for step in range(steps):
        if step % len(used) == 0:
            random.shuffle(used)
        i = used[step % len(used)]
        found, share = bags[i]
        hidden = share @ embedding[found]
        error = softmax(hidden @ weight + bias)
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        change = np.outer(share, weight @ error) * (now * min(len(share), 50))
        weight -= now * 0.2 * np.outer(hidden, error)
        bias -= now * 0.02 * error
        embedding[found] -= change
    logits = np.array([bags[i][1] @ embedding[bags[i][0]] @ weight + bias for i in held])
    truth = labels[held]
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-9).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    best = softmax(logits / temperature)
    right = best.argmax(1) == truth
    threshold = float(np.quantile(best.max(1)[right], 0.01)) if right.any() else 1.0
    if len(languages) <= width:
        embedding, weight = embedding @ weight, np.eye(len(languages), dtype=np.float32)
    return LanguageModel(languages, embedding, weight, bias, temperature, threshold)


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                       max_texts: int = MAX_TEXTS) -> LanguageModel | None:
    """Train on at most ``texts_per_language`` distinct texts of every language in ``labelled`` (doc_id, text, lang).

    With many languages each gets an equal share of ``max_texts``, but at least
    one text.  Every labelled language with a lettered text is learned, however
    rare it is.
    The sample is chosen by a hash, so it is the same in every run; copies of a
    text count once per language.  Rows with a null text or language are left
    out, as are texts without subwords.  Returns None if nothing is left.
    """
    usable = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("text", "lang", F.xxhash64("text").alias("key")))
    ensure_checkpoint_dir(labelled.sparkSession)
    texts = usable.select("lang", "key").distinct().checkpoint()
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n")).checkpoint()
    texts_per_language = min(texts_per_language, max(max_texts // max(sizes.count(), 1), 1))
    # Only the lowest hashes of a large language are ranked: about twice as many as needed.
    share = (2 * texts_per_language + 50) / F.col("n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = (texts.join(F.broadcast(sizes), "lang")
              .where(F.col("key") / 2.0**64 + 0.5 <= share).withColumn("rank", rank)
              .where(F.col("rank") <= texts_per_language).select("lang", "key"))

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                found, rows = subwords(data, offsets)
                parts = [np.unique(found[rows == r], return_counts=True) for r in range(end - first)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, end - first),
                     pa.array([p[0].astype("<i4").tobytes() for p in parts], pa.binary()),
                     pa.array([p[1].astype("<i4").tobytes() for p in parts], pa.binary())],
                    ["lang", "subwords", "counts"])

    rows = (usable.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
            .select("lang", F.col("text").cast("binary").alias("text"))
            .mapInArrow(bag, "lang string, subwords binary, counts binary").collect())
    rows = sorted((r for r in rows if r["subwords"]), key=lambda r: (r["lang"], bytes(r["subwords"]), bytes(r["counts"])))
    if not rows:
        return None
    languages = tuple(sorted({r["lang"] for r in rows}))
    bags = []
    for r in rows:
        counts = np.frombuffer(r["counts"], "<i4").astype(np.float32)
        bags.append((np.frombuffer(r["subwords"], "<i4"), counts / counts.sum()))
    return train(bags, np.array([languages.index(r["lang"]) for r in rows]), languages)


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The most likely language of every text: doc_id, lang_pred, score, accepted.

    ``score`` is the calibrated probability of the prediction; ``accepted`` is
    False where it is below the model's rejection threshold.  A text that is
    null or holds no letter is 'und' with score 0, as is every text when there
    is no model.  Repeated rows are scored each; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                best, score = np.zeros(end - first, int), np.zeros(end - first)
                lettered = batch.column("lettered").slice(first, end - first).to_numpy(zero_copy_only=False)
                if model:
                    chances = model.probabilities(data, offsets)
                    best = chances.argmax(1)
                    score = np.where(lettered, chances.max(1), 0.0)
                names = [model.languages[b] if model and ok else UNDETERMINED for b, ok in zip(best, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(names, pa.string()), pa.array(score),
                     pa.array((score >= model.threshold) & lettered if model else np.zeros(end - first, bool))],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"),
                             F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean"))
