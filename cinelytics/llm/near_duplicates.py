"""Near-duplicate documents by order-sensitive min-hashing and banded alignment.

A document is its sequence of five-word shingles, each labelled with how often
it occurred before.  A sketch takes the few shingles with the least hashes and
keeps them in the order of the text, so it agrees for texts that share their
shingles in the same order.  Documents with an equal sketch in any table are
candidates; an alignment of their shared shingles, inside a band around the
diagonal, decides.  It counts the words that aligned shingles cover, so a
changed word costs about one word and not five shingles.

Texts with the same words are one class from the start.  What counts is which
classes are connected, so a task never compares two that it knows to be.  A
large bucket is dealt into blocks that each hold the same two members as well,
which connects a group of copies in one step; afterwards only members outside
the bucket's main group still meet all others.  Matrix products count for a
whole block how many words they can cover, so only pairs that can pass are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.cells import compare_cells, groups
from cinelytics.llm.columns import mixed, text_blocks, words
from cinelytics.llm.saving import saved
from cinelytics.operators.graph import connected_components
from cinelytics.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TABLES = 12
SKETCH_SHINGLES = 3
BLOCK_ROWS = 1024
BLOCK_WORDS = 8 << 20
# Groups of up to FEW texts are aligned directly; larger ones are counted COLUMNS shingles at a time.
FEW = 8
COLUMNS = 4096

_ODD = np.uint64(0xD6E8FEB86659FD93)


def shingles(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurrence-labelled shingle hashes, offsets of texts) from word keys.

    A text with fewer than five words is one shingle; one without words has none.
    """
    counts = np.diff(bounds)
    padded = np.insert(keys, np.repeat(bounds[1:], SHINGLE_WORDS - 1), np.uint64(0))
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    offsets = np.append(0, np.cumsum(sizes))
    shift = bounds[:-1] + np.arange(len(counts)) * (SHINGLE_WORDS - 1) - offsets[:-1]
    at = np.arange(offsets[-1]) + np.repeat(shift, sizes)
    found = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        found = found * _ODD + padded[at + k]
    found = mixed(found)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), sizes)
    grouped = found + text * _ODD
    order = np.argsort(grouped, kind="stable")
    ordered = grouped[order]
    place = np.arange(len(order))
    first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1])[:len(order)], place, 0))
    seen = np.zeros(len(order), np.uint64)
    seen[order] = (place - first).astype(np.uint64)
    return mixed(found + seen * np.uint64(0xA0761D6478BD642F)), offsets


def sketches(hashes: np.ndarray, offsets: np.ndarray, tables: int = TABLES,
             size: int = SKETCH_SHINGLES) -> np.ndarray:
    """(text, table) keys, each from the ``size`` least shingles in the order of the text; no text may be empty."""
    starts, counts = offsets[:-1], np.diff(offsets)
    random = np.random.default_rng(5)
    place = np.arange(len(hashes))
    used_up = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.zeros((len(starts), tables), np.uint64)
    for table in range(tables):
        rank = (hashes ^ np.uint64(random.integers(1 << 62))) * np.uint64(random.integers(1 << 62) * 2 + 1)
        found = np.zeros((len(starts), size), np.int64)
        for k in range(size):
            least = np.repeat(np.minimum.reduceat(rank, starts), counts)
            found[:, k] = np.minimum.reduceat(np.where(rank == least, place, len(place)), starts)
            rank[found[:, k]] = used_up
        found.sort(axis=1)
        key = np.full(len(starts), table + 1, np.uint64)
        for k in range(size):
            key = key * _ODD + hashes[found[:, k]]
        out[:, table] = mixed(key)
    return out


def _in_order(places: np.ndarray) -> np.ndarray:
    """Indices of a longest increasing subsequence."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(places), -1)
    for k, place in enumerate(places.tolist()):
        i = bisect_left(ends, place)
        ends[i:i + 1] = [place]
        last[i:i + 1] = [k]
        before[k] = last[i - 1] if i else -1
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Words that shingles matched in order cover, over all words of both texts.

    ``a`` and ``b`` are labelled shingles in text order.  Similar enough texts
    keep matches near the diagonal, so only those inside the band count; 0 is
    returned as soon as ``least`` is out of reach.
    """
    total = len(a) + len(b) + 2 * (SHINGLE_WORDS - 1)
    need = least / (1 + least) * total
    if min(len(a), len(b)) + SHINGLE_WORDS - 1 < need:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * need + 1
    if SHINGLE_WORDS * near.sum() < need:
        return 0.0
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    chain = _in_order(at_b)
    # A shingle adds the words that the one before it leaves free in both texts.
    steps = np.minimum(np.diff(at_a[chain]), np.diff(at_b[chain]))
    matched = SHINGLE_WORDS + int(np.minimum(steps, SHINGLE_WORDS).sum())
    return matched / (total - matched)


def _text_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key per text for its whole sequence of words."""
    place = np.arange(len(keys), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mixed(keys + place * _ODD), dtype=np.uint64))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _sketched(documents: DataFrame) -> DataFrame:
    """doc_id, key of the word sequence (null without words), number of words and sketch of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                found, starts, _ = words(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                full = np.diff(bounds) > 0
                hashes, places = shingles(found, bounds)
                rows = np.append(places[:-1][full], places[-1])
                keys = sketches(hashes, rows) if full.any() else np.zeros((0, TABLES), np.uint64)
                ends = np.append(0, np.cumsum(np.where(full, TABLES, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first),
                     pa.array(_text_keys(found, bounds).view(np.int64), mask=~full), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "key", "size", "sketch"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, f"doc_id {kind}, key bigint, size bigint, sketch array<bigint>")


def _shingled(documents: DataFrame) -> DataFrame:
    """The labelled shingles of documents that carry the ``key`` of their words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, offsets, data in text_blocks(batch, "text"):
                found, starts, _ = words(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                hashes, places = shingles(found, bounds)
                key = batch.column("key").slice(first, end - first)
                same = _text_keys(found, bounds).view(np.int64) == key.to_numpy()
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                at = places.tolist()
                raw = [short[s:e].tobytes() for s, e in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([key, pa.array(raw, pa.binary())],
                                                 ["key", "shingles"]).filter(pa.array(same))

    return documents.mapInArrow(spell, "key bigint, shingles binary").dropDuplicates(["key"])


def _shared(texts: list[np.ndarray], rest: np.ndarray) -> np.ndarray:
    """(text of ``rest``, text): how many values the two have in common; each text holds a value once."""
    n = len(texts)
    owner = np.repeat(np.arange(n), np.fromiter(map(len, texts), np.int64, n))
    _, column, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    # Only values that occur in several texts can be shared.
    common = np.cumsum(count > 1) - 1
    used = count[column] > 1
    owner, column = owner[used], common[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(rest), n), np.float32)
    for at in range(0, int(common[-1]) + 1, COLUMNS):
        first, end = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((n, COLUMNS), np.float32)
        part[owner[first:end], column[first:end] - at] = 1
        shared += part[rest] @ part.T
    return shared


def _promising(texts: list[np.ndarray], rest: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text in ``rest`` and any other whose shared shingles cover enough words for ``least``."""
    if len(texts) <= FEW:
        return np.triu_indices(len(texts), 1)
    # A stretch of n shared shingles holds n - 1 shared pairs of neighbours and covers n + 4 words.
    pairs = [t[:-1].astype(np.uint64) << np.uint64(32) | t[1:] for t in texts]
    covered = SHINGLE_WORDS * _shared(texts, rest) - (SHINGLE_WORDS - 1) * _shared(pairs, rest)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + SHINGLE_WORDS - 1
    i, j = np.nonzero(covered >= least / (1 + least) * (lengths[rest][:, None] + lengths) - 0.01)
    return rest[i], j


def _comparison(min_similarity: float):
    """The function that turns a table of whole cells into links which connect what is similar.

    Rows (a, b) without a bucket are links.  For each member a of a large
    bucket's cell, a row with the bucket tells whether it is connected with
    one of the two members that all cells of the bucket hold: b is that one, or
    a itself.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, row, members = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
        bucket, cell, component = (table[c].to_numpy() for c in ("bucket", "cell", "component"))
        large = table["large"].to_numpy()
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        raw = table["shingles"].combine_chunks().take(pa.array(row)).to_pylist()
        texts = [np.frombuffer(t, np.uint32) for t in raw]
        # Each text starts in the component it is known to belong to.
        root = np.unique(component[row], return_inverse=True)[1].tolist()
        root = np.unique(root, return_index=True)[1][root].tolist()

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links: list[tuple[int, int]] = []
        groups_found = [np.zeros((3, 0), np.int64)]

        def join(a: int, b: int) -> None:
            """Link two texts, unless they are known to be connected or differ too much."""
            if find(a) != find(b) and aligned_similarity(texts[a], texts[b], min_similarity) >= min_similarity:
                links.append((a, b))
                root[find(b)] = find(a)

        for first, end in groups(cell):
            own, place = np.unique(members[first:end], return_index=True)
            rows, rest = first + place, np.arange(len(own))
            if len(own) > FEW:
                # Copies of one text are all connected through the first; only others still meet everyone.
                for other in own[1:].tolist():
                    join(int(own[0]), other)
                roots = np.unique([find(m) for m in own.tolist()], return_inverse=True)[1]
                rest = np.flatnonzero(roots != np.bincount(roots).argmax())
            if len(rest):
                i, j = _promising([texts[m] for m in own], rest, min_similarity)
                # A pair that shares several buckets is aligned in the first of them, or in a large one.
                same = sketch[rows[i]] == sketch[rows[j]]
                here = large[first] | (sketch[rows[i], same.argmax(1)] == bucket[first])
                for a, b in zip(own[i[here]].tolist(), own[j[here]].tolist()):
                    join(a, b)
            if large[first]:
                roots = np.array([find(m) for m in own.tolist()])
                of = np.where(roots == roots[0], own[0], np.where(roots == roots[-1], own[-1], own))
                groups_found.append(np.stack([ids[own], ids[of], np.full(len(own), bucket[first])]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        member, of, where = np.concatenate(groups_found, 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids[a], member)), pa.array(np.append(ids[b], of)),
             pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(where)])], ["a", "b", "bucket"])

    return compare


def _dealt(members: DataFrame, large: DataFrame) -> DataFrame:
    """Members in one cell per bucket; those of large buckets in blocks, each with the least and the greatest."""
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.when(F.col("key").isin(F.col("least"), F.col("most")), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("key"), blocks).cast("int")))
    return (members.join(large, "bucket", "left").withColumn("block", F.explode(block))
            .select("key", "bucket", "sketch", F.xxhash64("bucket", "block").alias("cell"),
                    F.col("blocks").isNotNull().alias("large"), F.col("key").alias("component")))


def _left_over(members: DataFrame, large: DataFrame, found: DataFrame, block_rows: int) -> DataFrame:
    """Cells in which members of large buckets outside the bucket's main group meet all others."""
    # The two members that stand in all cells are connected with something else in some of them only.
    known = (found.where(F.col("bucket").isNotNull()).groupBy("bucket", F.col("a").alias("key"))
             .agg(F.coalesce(F.min(F.when(F.col("a") != F.col("b"), F.col("b"))), "a").alias("component")))
    inside = members.join(known, ["bucket", "key"]).join(large.select("bucket", "blocks"), "bucket")
    main = (known.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max_by("component", "count").alias("main"), (F.sum("count") - F.max("count")).alias("others"))
            .where("others > 0").checkpoint())
    own = F.col("component") != F.col("main")
    owner_blocks = F.ceil(F.col("others") / block_rows).cast("int")

    def spread(blocks: Column, as_owner: bool) -> Column:
        mine = F.pmod(F.xxhash64("key"), F.col("blocks") if not as_owner else owner_blocks).cast("int")
        return F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
            (mine if as_owner else k).alias("i"), (k if as_owner else mine).alias("j")))

    cells = F.concat(spread(owner_blocks, False), F.when(own, spread(F.col("blocks"), True)).otherwise(
        F.array().cast("array<struct<i:int,j:int>>")))
    return (inside.join(main, "bucket").withColumn("at", F.explode(F.array_distinct(cells)))
            .select("key", "bucket", "sketch", F.xxhash64("bucket", "at.i", "at.j").alias("cell"),
                    F.lit(True).alias("large"), "component"))


def group_near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY,
                          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of near-duplicates among documents (doc_id, text): doc_id, group_id, kept.

    Two texts are linked when the words in aligned shingles make up at least
    ``min_similarity`` of all their words, a matched pair counting once; case
    and signs do not count.
    ``group_id`` is the least doc_id reachable over links and ``kept`` is True
    for that document.  Texts that are null or hold no word are groups of
    their own.  Rows with a repeated doc_id are grouped by their texts; other
    columns are ignored.
    Of copies with words replaced here and there, about 96 in 100 are found when
    3% of the words changed and 86 in 100 when 5% did; beyond that most are not.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sketched = saved(_sketched(documents), "sketches")
    spots = sketched.select("key", "size", "sketch", F.explode("sketch").alias("bucket"))
    shared = (spots.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("most"))
              .where(F.col("least") != F.col("most")).select("bucket").checkpoint())
    members = saved(spots.join(shared, "bucket").dropDuplicates(["key", "bucket"]), "members")
    blocks = F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("size") / BLOCK_WORDS)).cast("int")
    large = (members.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("most"), blocks.alias("blocks"))
             .where("blocks > 1").checkpoint())
    classes = (sketched.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("doc_id").alias("doc_id"))
               .checkpoint())
    sources = classes.join(members.select("key").distinct(), "key")
    spelled = saved(_shingled(documents.select("doc_id", F.col("text").cast("binary").alias("text"))
                             .join(sources, "doc_id").select("key", "text")), "shingles")
    compare = _comparison(min_similarity)
    schema = "a bigint, b bigint, bucket bigint"
    found = compare_cells(_dealt(members, large).join(spelled, "key"), compare, schema).checkpoint()
    if not large.isEmpty():
        rest = _left_over(members, large, found, block_rows).join(spelled, "key")
        found = found.unionByName(compare_cells(rest, compare, schema))
    links = found.where(F.col("bucket").isNull()).select("a", "b").checkpoint()
    components = connected_components(links).withColumnRenamed("vertex", "key")
    named = (classes.join(components, "key", "left")
             .withColumn("component", F.coalesce("component", "key")).checkpoint())
    names = named.groupBy("component").agg(F.min("doc_id").alias("group_id")).checkpoint()
    of_key = named.join(names, "component").select("key", "group_id").checkpoint()
    return (sketched.select("doc_id", "key").join(of_key, "key", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True))))
