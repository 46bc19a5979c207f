"""Trained operators: language, toxicity and licences, on texts made up for the test."""

from __future__ import annotations

import random
import textwrap

import numpy as np

from cinelytics.llm.language import fit_language_model, predict_languages
from cinelytics.llm.license_texts import FULL_TEXTS
from cinelytics.llm.licenses import find_licenses, fit_license_model, ordinary_lines
from cinelytics.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity

SYLLABLES = {"aa": ["tion", "ing", "the", "her"], "bb": ["keit", "sch", "ung", "der"], "cc": ["eau", "oir", "les", "que"]}


def invented(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_recognised_on_new_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang), lang, 0.0) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    schema = "doc_id long, text string, lang string, score double"
    model = fit_language_model(spark.createDataFrame(rows + [(999, None, "aa", 0.0), (998, "x", None, 0.0)], schema))
    new = [(i, invented(rng, lang), lang, 0.0) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(100, None, "aa", 0.0), (101, "12 !", "aa", 0.0), (102, "", None, 0.0), (103, "der " * 40_000, None, 0.0)]
    found = {r["doc_id"]: r for r in predict_languages(spark.createDataFrame(new + odd, schema), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in new) >= 58
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_rare_languages_are_learned(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, "cc" if i % 1000 == 7 else "aa"), "cc" if i % 1000 == 7 else "aa") for i in range(6000)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 100)
    assert model.languages == ("aa", "cc")
    new = spark.createDataFrame([(i, invented(rng, "cc")) for i in range(20)], "doc_id long, text string")
    assert sum(r["lang_pred"] == "cc" for r in predict_languages(new, model).collect()) >= 18


def test_many_languages_share_a_bounded_sample(spark):
    rng = random.Random(13)
    spoken = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)] for _ in range(300)]

    def text(lang):
        return " ".join("".join(rng.choices(spoken[lang], k=rng.randint(1, 3))) for _ in range(60))

    rows = [(i, text(i % 300), f"l{i % 300:03}") for i in range(9000)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_texts=6000)
    assert len(model.languages) == 300 and model.table.shape[1] <= 12
    new = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    found = predict_languages(new, model).collect()
    assert sum(r["lang_pred"] == f"l{r['doc_id']:03}" for r in found) >= 270


def test_copies_of_a_text_with_different_labels_are_toxic(spark):
    rng = random.Random(14)
    toxic, clean = (invented(rng, "bb", 50) for _ in range(2))
    docs = spark.createDataFrame([(i, toxic if i < 8 else f"{clean} {i}") for i in range(40)], "doc_id long, text string")
    scores = set()
    for marked in range(0, 8, 3):
        labels = spark.createDataFrame([(i, int(i == marked)) for i in range(40)], "doc_id long, toxic int")
        model = fit_toxicity_model(labels, docs)
        scores.add(tuple(round(r["score"], 9) for r in score_toxicity(docs, model).orderBy("doc_id").collect()))
    assert len(scores) == 1


def test_no_labelled_text_gives_no_language(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_language_model(nothing) is None
    rows = predict_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), None).collect()
    assert rows[0]["lang_pred"] == "und" and not rows[0]["accepted"]


def test_toxic_passages_are_found_on_new_texts(spark):
    rng = random.Random(2)

    def text(toxic, words=150):
        own = invented(rng, "aa", words).split()
        if toxic:
            at = rng.randrange(words - 20)
            own[at:at + 16:3] = rng.choices(["vilex", "grobz", "snark"], k=6)
        return " ".join(own)

    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, text(t), "x") for i, t in labels] + [(700, None, "x")],
                                 "doc_id long, text string, label string")
    model = fit_toxicity_model(spark.createDataFrame(labels + [(700, 1), (5, None)], "doc_id long, toxic int"), docs)
    new = [(i, text(i % 4 == 0)) for i in range(200)] + [(900, None), (901, ""), (902, "...")]
    found = {r["doc_id"]: r for r in score_toxicity(
        spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    right = sum((found[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert right >= 195
    start, end, _ = max(found[0]["passages"], key=lambda p: p["surprise"])
    assert sum(new[0][1][start:end].count(w) for w in ("vilex", "grobz", "snark")) >= 5
    assert all(found[i]["score"] < 0.5 and not found[i]["passages"] for i in (900, 901, 902))


def highest_first(weights, first, end):
    """Maximal segments by definition: the highest one, then those on both sides of it."""
    sums = np.append(0, np.cumsum(weights[first:end]))
    height, a, b = max(((sums[b] - sums[a], a, b) for b in range(len(sums)) for a in range(b)),
                       key=lambda s: (s[0], s[1] - s[2]), default=(0, 0, 0))
    if height <= 0:
        return []
    a, b = first + a, first + b
    return [*highest_first(weights, first, a), (a, b, height), *highest_first(weights, b, end)]


def test_every_maximal_segment_is_found():
    rows, first, end, height = maximal_segments(np.array([30.0] + [-0.15] * 130 + [15.0]), np.array([0, 132]))
    assert (rows.tolist(), first.tolist(), end.tolist(), height.round(6).tolist()) == ([0, 0], [0, 131], [1, 132], [30, 15])
    rng = np.random.default_rng(5)
    for _ in range(200):
        weights = rng.normal(-0.3, 2, rng.integers(0, 60))
        offsets = np.sort(np.concatenate([[0, len(weights)], rng.integers(0, len(weights) + 1, 3)]))
        found = list(zip(*(x.tolist() for x in maximal_segments(weights, offsets))))
        truth = [(row, *s) for row in range(4) for s in highest_first(weights, offsets[row], offsets[row + 1])]
        assert [f[:3] for f in found] == [t[:3] for t in truth]
        assert np.allclose([f[3] for f in found], [t[3] for t in truth])


def test_without_both_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "word"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert fit_toxicity_model(labels, docs) is None
    assert {r["score"] for r in score_toxicity(docs, None).collect()} == {0.0}


def test_license_notices_are_named_and_confirmed(spark):
    rng = random.Random(3)
    plain = [(i, "\n".join(invented(rng, "aa", 12) for _ in range(4)), "x") for i in range(80)]
    notices = [(100, "some words\nReleased under the MIT License.\nmore words", "x"),
               (101, "This work is licensed under the GNU General Public License, version 2.", "x"),
               (102, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", "x"),
               (103, None, "x"), (104, "", "x")]
    docs = spark.createDataFrame(plain + notices, "doc_id long, text string, notices string")
    found = {r["doc_id"]: [n["family"] for n in r["notices"] if n["confirmed"]]
             for r in find_licenses(docs, fit_license_model(docs)).collect()}
    assert [found[i] for i in range(100, 105)] == [["MIT"], ["GPL"], ["Apache", "CC"], [], []]
    assert not any(found[i] for i in range(80))


def test_licenses_are_named_in_other_words_than_the_templates(spark):
    rng = random.Random(4)
    notices = {
        "AGPL": "The server may be copied and changed under version 3 of the GNU Affero General Public License.",
        "Apache": "We publish these tools under Apache-2.0.",
        "Boost": "Use, modification and distribution are subject to the Boost Software License.",
        "CDDL": "These sources are covered by the CDDL, version 1.1.",
        "EPL": "All contributions are provided under the Eclipse Public License.",
        "GPL": "The plugin is available under GPLv3 or any later version.",
        "ISC": "The parser is open source under an ISC licence.",
        "LGPL": "You may link to this library under the GNU Lesser General Public License, version 2.1.",
        "MIT": "The examples are MIT licensed.",
        "MPL": "Our changes are shared under the Mozilla Public License.",
        "Unlicense": "The authors dedicate this code to everyone under the Unlicense.",
        "zlib": "The decoder comes with the zlib license.",
        "": "Licensed under the Harbour Group Terms, version 2.",
    }
    plain = [(i, "\n".join(invented(rng, "aa", 12) for _ in range(4))) for i in range(80)]
    docs = spark.createDataFrame(plain, "doc_id long, text string")
    new = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    rows = find_licenses(new, fit_license_model(docs)).orderBy("doc_id").collect()
    named = [",".join(n["family"] for n in r["notices"] if n["confirmed"] and n["family"] != "unknown") for r in rows]
    assert named == list(notices)


def test_whole_notices_are_one_notice_of_their_family(spark):
    rng = random.Random(12)
    plain = [(i, "\n".join(invented(rng, "aa", 12) for _ in range(4))) for i in range(80)]
    model = fit_license_model(spark.createDataFrame(plain, "doc_id long, text string"))
    texts = []
    for family, paragraphs in FULL_TEXTS.items():
        # The holder is made up for the test.
        parts = ["Copyright (c) 2020 Jane Example", *paragraphs]
        wrapped = ["\n".join(textwrap.wrap(p, width)) for width in (66, 78) for p in parts]
        shapes = ["\n\n".join(parts), "\n".join(parts), " ".join(parts), "\n\n".join(wrapped[:len(parts)]),
                  "\r\n\r\n".join(wrapped[len(parts):]).replace("\n", "\r\n").replace("\r\r", "\r")]
        texts += [(family, f"{invented(rng, 'aa', 30)}.\n\n{shape}\n\n{invented(rng, 'aa', 30)}.") for shape in shapes]
    # A long text with a notice at its very end, and a name that was broken by a short line.
    texts += [("MIT", f"{invented(rng, 'aa', 12)}.\n" * 20_000 + "Released under the MIT License."),
              ("LGPL", "You may link to this library under the terms of the GNU\nLesser General Public License.")]
    new = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    rows = find_licenses(new, model).orderBy("doc_id").collect()
    assert [[n["family"] for n in r["notices"] if n["confirmed"]] for r in rows] == [[family] for family, _ in texts]
    assert all(len(r["notices"]) == 1 for r in rows)


def test_ordinary_lines_come_from_all_parts_of_a_text(spark):
    docs = spark.createDataFrame([(1, "\n".join(f"line {i}" for i in range(1000))), (2, "one\none"), (3, None)],
                                 "doc_id long, text string")
    lines = ordinary_lines(docs)
    places = [int(line.split()[1]) for line in lines if line != "one"]
    assert len(lines) == 21 and len(places) == 20
    assert min(places) < 300 and max(places) >= 700
