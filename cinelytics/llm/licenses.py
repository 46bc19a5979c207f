"""Licence notices by a trained paragraph classifier, confirmed against templates.

Every line of a text is a paragraph, together with the lines that it was wrapped
into.  A logistic regression over hashed words and word pairs assigns it to a
licence family, to 'unknown' (a notice of no known family) or to none.  It is
trained on the usual notices, full texts and names of each family, with words
dropped and surrounding text added, and on a bounded sample of the corpus's own
lines as examples of ordinary text.  Words of a licence's name are
never dropped, as they alone may tell two families apart.  Probabilities are
calibrated on examples that training did not see; a family below the threshold
becomes 'unknown' unless the paragraph names it.  A prediction is confirmed when
the paragraph names the family, or shares enough word pairs with a template that
works without a name; the likeliest confirmed family wins.  Neighbouring
paragraphs are one notice unless they are confirmed to be of different families.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.columns import mixed, text_blocks, words
from cinelytics.llm.language import softmax
from cinelytics.llm.license_texts import (BESIDE, DISCLAIMERS, FULL_TEXTS, NAMES, SHORT_NAMES, TEMPLATES, UNKNOWN,
                                          WORDINGS)

NONE = "none"
BITS = 16
MAX_SAMPLE_TEXTS = 200
LINES_PER_TEXT = 20
MIN_PAIRS_SHARED = 0.5
# Bytes of a line that may have been wrapped.
WRAPPED = (45, 100)


def paragraph_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where rows and lines begin, but for lines that go on with a wrapped one.

    A line counts as wrapped if it is as long as lines of wrapped texts are, ends
    without a full stop or the like, and is not followed by an empty line.
    """
    ends = np.flatnonzero(data == 10)
    lines = np.union1d(offsets[:-1], ends + 1)
    length = ends - lines[np.searchsorted(lines, ends, "right") - 1]
    last = data[ends - 1 - (data[ends - 1] == 13)]
    after = np.append(data, 10)[ends + 1]
    wrapped = (length >= WRAPPED[0]) & (length <= WRAPPED[1]) & ~np.isin(last, list(b".:;!?")) & ~np.isin(after, [10, 13])
    return np.union1d(offsets[:-1], ends[~wrapped])


def paragraph_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(feature, paragraph) of all words and word pairs, and (start, end, row) of the paragraphs with words."""
    keys, starts, _ = words(data, offsets)
    cuts = paragraph_starts(data, offsets)
    line = np.searchsorted(cuts, starts, "right") - 1
    used, paragraph = np.unique(line, return_inverse=True)
    same = paragraph[1:] == paragraph[:-1]
    pairs = mixed(keys[:-1] * np.uint64(3) + keys[1:])[same]
    shift = np.uint64(64 - BITS)
    feature = np.concatenate([keys >> shift, pairs >> shift]).astype(np.int64)
    begin = cuts[used]
    end = np.append(cuts, len(data))[used + 1]
    return feature, np.concatenate([paragraph, paragraph[:-1][same]]), begin, end, \
        np.searchsorted(offsets, begin, "right") - 1


def _block(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.replace("\n", " ").encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)


def _word_pairs(text: str) -> set[int]:
    data, offsets = _block([text])
    keys, _, _ = words(data, offsets)
    return set((keys[:-1] * np.uint64(3) + keys[1:]).tolist()) or set(keys.tolist())


def _plain(text: str) -> str:
    """Lower-case words with single spaces around them, in American spelling."""
    return f" {' '.join(re.findall('[a-z0-9]+', text.lower().replace('licence', 'license')))} "


_PHRASES = {family: [*map(_plain, names), *(_plain(b.format(SHORT_NAMES[family])) for b in BESIDE if family in SHORT_NAMES)]
            for family, names in NAMES.items()}


def names_family(family: str, text: str) -> bool:
    """Whether the text holds a name of the family's licence."""
    plain = _plain(text)
    return any(phrase in plain for phrase in _PHRASES.get(family, ()))


def _examples(family: str) -> list[str]:
    """Notices of the family: the usual ones, the paragraphs of the full text that tell it, and the full text."""
    full = FULL_TEXTS.get(family, [])
    return [*TEMPLATES[family], *(DISCLAIMERS if family == UNKNOWN else ()), *(p for p in full if p not in DISCLAIMERS),
            *([" ".join(full)] if full else [])]


# Word pairs of the notices that work without a name, and of everything that full texts say.
_NAMELESS = {family: [_word_pairs(t) for t in (*notices, *FULL_TEXTS.get(family, ()))
                      if t not in DISCLAIMERS and not names_family(family, t)] if family != UNKNOWN else []
             for family, notices in TEMPLATES.items()}
_SAID = set().union(*(_word_pairs(p) for full in FULL_TEXTS.values() for p in full))


def confirms(family: str, text: str) -> bool:
    """Whether the text names the family or holds, or is half of, one of its notices that work without a name."""
    pairs = _word_pairs(text)
    return names_family(family, text) or any(
        len(pairs & known) >= MIN_PAIRS_SHARED * min(len(known), max(len(pairs), 3)) for known in _NAMELESS[family])


def _goes_along(text: str) -> bool:
    """Whether an ordinary paragraph between two notices is a copyright line or a clause of some licence."""
    pairs = _word_pairs(text)
    return _plain(text).startswith((" copyright ", " c ")) or len(pairs & _SAID) >= MIN_PAIRS_SHARED * max(len(pairs), 1)


@dataclass(frozen=True)
class LicenseModel:
    """Weights per feature and class, the softmax temperature and the least probability of a family."""

    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, feature: np.ndarray, paragraph: np.ndarray, n: int) -> np.ndarray:
        size = np.sqrt(np.maximum(np.bincount(paragraph, minlength=n), 1))
        sums = np.stack([np.bincount(paragraph, self.weights[feature, c], n) for c in range(len(self.classes))], 1)
        return softmax((sums / size[:, None] + self.bias) / self.temperature)


def train_license_model(ordinary: list[str], copies: int = 60, epochs: int = 6, seed: int = 3) -> LicenseModel:
    """Fit the classifier to altered templates and ordinary paragraphs; every fifth example calibrates it."""
    random = np.random.default_rng(seed)
    classes = (*TEMPLATES, NONE)
    examples = {family: _examples(family) for family in TEMPLATES}
    templates = [_word_pairs(t) for ts in examples.values() for t in ts]
    ordinary = [t for t in ordinary if t.strip() and not any(names_family(f, t) for f in NAMES) and max(
        len(_word_pairs(t) & known) / max(len(known), 1) for known in templates) < MIN_PAIRS_SHARED]
    filler = " ".join(ordinary).split() or ["text"]
    texts, labels = list(ordinary), [len(classes) - 1] * len(ordinary)

    def some(most: int) -> list[str]:
        return [filler[i] for i in random.integers(0, len(filler), random.integers(0, most))]

    for label, (family, notices) in enumerate(examples.items()):
        names = [*NAMES.get(family, []), *([SHORT_NAMES[family]] if family in SHORT_NAMES else [])]
        telling = set(_plain(" ".join(names)).split())
        # A notice in the usual words with a name that nobody knows is of no known family.
        for notice in [*notices, *(names or [None])]:
            # Every family gets as many examples by name, however many names it has.
            for _ in range(copies if notice in notices else copies * len(WORDINGS) // max(len(names), 1)):
                text = notice
                if notice not in notices:
                    text = WORDINGS[random.integers(len(WORDINGS))].format(notice or " ".join(some(3) or filler[:1]))
                kept = [w for w in text.split() if random.random() > 0.08 or telling & set(_plain(w).split())]
                # Names are also learned inside longer sentences, whose other words say nothing.
                around = some(6 if notice in notices else 16)
                texts.append(" ".join(kept + around if random.random() < 0.5 else around + kept))
                labels.append(label)
    data, offsets = _block(texts)
    feature, paragraph, _, _, row = paragraph_features(data, offsets)
    order = np.argsort(paragraph, kind="stable")
    feature, bounds = feature[order], np.searchsorted(paragraph[order], np.arange(len(row) + 1))
    truth = np.array(labels)[row]
    weights, bias = np.zeros((1 << BITS, len(classes))), np.zeros(len(classes))
    mixed_up = random.permutation(len(row))
    held, used = mixed_up[::5], np.setdiff1d(mixed_up, mixed_up[::5])
    for epoch in range(epochs):
        random.shuffle(used)
        for i in used.tolist():
            found = feature[bounds[i]:bounds[i + 1]]
            size = np.sqrt(len(found))
            error = softmax(weights[found].sum(0) / size + bias)
            error[truth[i]] -= 1
            np.subtract.at(weights, found, 0.5 / (1 + epoch) * error / size)
            bias -= 0.05 / (1 + epoch) * error
    logits = np.array([weights[feature[bounds[i]:bounds[i + 1]]].sum(0) / np.sqrt(bounds[i + 1] - bounds[i]) + bias
                       for i in held])
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(held)), truth[held]] + 1e-9).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    best = softmax(logits / temperature)
    right = (best.argmax(1) == truth[held]) & (truth[held] < len(classes) - 2)
    threshold = float(np.clip(np.quantile(best.max(1)[right], 0.02), 0.3, 0.9)) if right.any() else 0.5
    return LicenseModel(classes, weights.astype(np.float32), bias, temperature, threshold)


def ordinary_lines(documents: DataFrame, max_texts: int = MAX_SAMPLE_TEXTS,
                   lines_per_text: int = LINES_PER_TEXT) -> list[str]:
    """Lines from all parts of a sample of texts, the same in every run.

    At most ``max_texts`` documents are chosen by a hash of doc_id, and of each
    whole text at most ``lines_per_text`` different lines by a hash of the line.
    """
    chosen = (documents.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    hashed = F.transform(F.array_distinct(F.split("text", "\n")), lambda line: F.struct(F.xxhash64(line), line.alias("line")))
    rows = (documents.join(F.broadcast(chosen), "doc_id")
            .select(F.slice(F.array_sort(hashed), 1, lines_per_text)["line"].alias("lines")).collect())
    return sorted({line for row in rows for line in row["lines"] or []})


def fit_license_model(documents: DataFrame, max_texts: int = MAX_SAMPLE_TEXTS) -> LicenseModel:
    """Train with lines of at most ``max_texts`` documents as ordinary text."""
    return train_license_model(ordinary_lines(documents, max_texts))


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices of every whole text: doc_id and notices.

    ``notices`` lists, in text order, the notices: family
    ('unknown' for none of the known ones), score (calibrated probability of a
    notice of that family), confirmed (the family's name or a template agrees) and
    the text.  Null and empty texts have none.  Repeated rows are read each; other
    columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    notice = pa.struct([("family", pa.string()), ("score", pa.float64()), ("confirmed", pa.bool_()),
                        ("text", pa.string())])

    def judged(chances: np.ndarray, model: LicenseModel, text: str) -> tuple[str, float, bool]:
        """The likeliest family that the text confirms, or else the likeliest one if it is likely enough."""
        order = np.argsort(-chances, kind="stable")
        for c in order:
            if model.classes[c] not in (NONE, UNKNOWN) and confirms(model.classes[c], text):
                return model.classes[c], float(chances[c]), True
        family, score = model.classes[order[0]], float(chances[order[0]])
        return family if score >= model.threshold else UNKNOWN, score, False

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                feature, paragraph, begin, stop, row = paragraph_features(data, offsets)
                found: list[list[dict]] = [[] for _ in range(end - first)]

                def part(start: int, stop: int) -> str:
                    return data[start:stop].tobytes().decode("utf-8", "replace").strip()

                if len(begin):
                    chances = model.probabilities(feature, paragraph, len(begin))
                    best = chances.argmax(1)
                    last = -1
                    for i in np.flatnonzero(best < len(model.classes) - 1).tolist():
                        family, score, sure = judged(chances[i], model, part(begin[i], stop[i]))
                        notices = found[row[i]]
                        if notices and (family == notices[-1]["family"] or not (sure and notices[-1]["confirmed"])) and all(
                                _goes_along(part(begin[k], stop[k])) for k in range(last + 1, i)):
                            old = notices[-1]
                            if (sure, family != UNKNOWN, score) > (old["confirmed"], old["family"] != UNKNOWN, old["score"]):
                                old.update(family=family, score=score, confirmed=sure)
                            old["end"] = stop[i]
                        else:
                            notices.append({"family": family, "score": score, "confirmed": sure, "start": begin[i],
                                            "end": stop[i]})
                        last = i
                    for notices in found:
                        for one in notices:
                            one["text"] = part(one.pop("start"), one.pop("end"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(found, pa.list_(notice))],
                    ["doc_id", "notices"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, notices array<struct<family:string,score:double,confirmed:boolean,text:string>>")
