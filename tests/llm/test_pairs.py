"""Near-duplicates of documents and embeddings against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinelytics.llm.embeddings import CrossPolytope, link_embeddings
from cinelytics.llm.near_duplicates import group_near_duplicates


def components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("block", [4096, 7])
def test_embedding_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    x = np.concatenate([centres[i % 30] + rng.normal(size=24) * 0.12 for i in range(150)]).reshape(-1, 24)
    x = np.concatenate([x, x[:20], x[:5] * 3]).astype(np.float32)
    units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = units @ units.T >= 0.9
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket string"), block_rows=block).collect()}
    a, b = np.nonzero(np.triu(close, 1))
    truth = components(len(x), zip(a.tolist(), b.tolist()))
    assert [found[i]["n_links"] for i in range(len(x))] == (close.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == truth
    assert all(found[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))


def close_pairs(rng, n, size, cosine):
    """Pairs of random unit vectors with exactly this cosine."""
    a, b = rng.normal(size=(2, n, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    return a, cosine * a + np.sqrt(1 - cosine ** 2) * b


@pytest.mark.parametrize("size", [64, 384, 1024, 2048])
def test_hashing_finds_pairs_at_the_threshold(size):
    a, b = (CrossPolytope().buckets(x) for x in close_pairs(np.random.default_rng(5), 1000, size, 0.9))
    met = (a[:, :, :1] == b).any((1, 2)) | (b[:, :, :1] == a).any((1, 2))
    assert met.mean() >= 0.98


def test_very_long_vectors_link(spark):
    a, b = close_pairs(np.random.default_rng(6), 12, 9000, 0.97)
    rows = [(k, x.tolist()) for k, x in enumerate(np.concatenate([a, b]))]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] % 12 for r in found)


def shared_words(a, b):
    """The most words that stretches of five or more can hold which stand in both texts in the same order."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    inside = [[(0, 0)] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            run, value = 0, -1
            if x == y:
                run, before = inside[i - 1][j - 1]
                run, value = run + 1, before + 1 if before >= 0 and run >= 5 else -1
                if run >= 5:
                    value = max(value, best[i - 5][j - 5] + 5)
            inside[i][j] = run, value
            best[i][j] = max(best[i - 1][j], best[i][j - 1], value)
    return best[-1][-1]


@pytest.mark.parametrize("block", [1024, 6])
def test_document_groups_match_all_pairs(spark, block):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(60, 200))
        for edits in (0, 0, 1, 2, 4, 60):
            words = list(base)
            for _ in range(edits):
                at = rng.randrange(len(words))
                words[at:at + rng.choice([0, 1, 1])] = [rng.choice(vocabulary)] * rng.choice([0, 1, 1])
            texts.append(" ".join(words))
    texts += ["Short one", "short, ONE!", "short two", "a b " * 500, "a b " * 500, texts[0].upper()]
    split = [t.lower().replace(",", "").replace("!", "").split() for t in texts]
    links = []
    for i, a in enumerate(split):
        for j in range(i):
            if len(set(a) & set(split[j])) >= 0.5 * len(set(a)):
                both = shared_words(a, split[j])
                if a == split[j] or both >= 0.8 * (len(a) + len(split[j]) - both):
                    links.append((i, j))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (901, "", 0), (902, "?!", 0), (903, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    found = {r["doc_id"]: r for r in group_near_duplicates(docs, block_rows=block).collect()}
    assert [found[i]["group_id"] for i in range(len(texts))] == components(len(texts), links)
    assert all(found[i]["group_id"] == i and found[i]["kept"] for i in (900, 901, 902, 903))


def test_copies_with_one_word_in_twenty_replaced_are_found(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randint(150, 400))
        copy = list(words)
        for at in rng.sample(range(len(words)), len(words) // 20):
            copy[at] = rng.choice(vocabulary)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    found = {r["doc_id"]: r["group_id"] for r in group_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(400)) >= 0.9 * 400
    assert all(group in (doc, doc - 1) for doc, group in found.items())


def test_a_large_group_of_copies_is_joined_through_one_member(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    passage = rng.choices(vocabulary, k=100)
    rows = []
    for i in range(600):
        # Two groups of near copies and unlike texts that all share a long passage.
        own = rng.choices(vocabulary, k=60) if i % 10 == 9 else vocabulary[i % 2 * 60:i % 2 * 60 + 60]
        words = passage + own
        words[rng.randrange(100, 160)] = f"x{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alone = {i for i in range(600) if i % 10 == 9}
    for block in (1024, 50):
        found = group_near_duplicates(docs, block_rows=block).collect()
        assert all(r["group_id"] == (r["doc_id"] if r["doc_id"] in alone else r["doc_id"] % 2) for r in found)
