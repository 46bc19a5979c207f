"""Near-duplicate embeddings by cross-polytope hashing with multiprobe.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform; its hash is the axis it then lies closest to, and two rotations give
a bucket.  A vector is kept in its own bucket of each table and also looks into
the next likeliest buckets, so few tables find nearly all close pairs.  Every
candidate pair is verified by its exact cosine.

Exactly equal vectors are one class from the start.  Pairs are formed and
counted inside tasks and never leave them: a task reports how many links each
class has and which classes its links connect.  A pair that meets in several
buckets counts only in the first of them.  A bucket of any size is cut into
blocks, and pairs of blocks are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.cells import cells, compare_cells, groups, local_roots
from cinelytics.operators.graph import connected_components
from cinelytics.session import ensure_checkpoint_dir

MIN_COSINE = 0.9
TABLES = 6
PROBES = 4
BLOCK_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; the width must be a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x


@dataclass(frozen=True)
class CrossPolytope:
    """Hash tables of two rotations each; longer vectors are harder to hit and get more than ``tables``."""

    tables: int = TABLES
    probes: int = PROBES
    seed: int = 11

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """(row, table, probe): the own bucket first, then the next likeliest ones."""
        width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
        random = np.random.default_rng(self.seed + width)
        padded = np.zeros((len(vectors), width))
        padded[:, :vectors.shape[1]] = vectors
        tables = max(self.tables, width.bit_length() - 1)
        out = np.zeros((len(vectors), tables, self.probes), np.int64)
        for table in range(tables):
            axes, sizes = [], []
            for _ in range(2):
                turned = padded
                for _ in range(3):
                    turned = hadamard(turned * random.choice([-1.0, 1.0], width)) / np.sqrt(width)
                best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :self.probes]
                value = np.take_along_axis(turned, best, 1)
                axes.append(best * 2 + (value < 0))
                sizes.append(np.abs(value))
            # Candidates change one of the two axes; the smaller the loss, the likelier the bucket.
            firsts = np.concatenate([axes[0], np.repeat(axes[0][:, :1], axes[1].shape[1] - 1, 1)], 1)
            seconds = np.concatenate([np.repeat(axes[1][:, :1], axes[0].shape[1], 1), axes[1][:, 1:]], 1)
            loss = np.concatenate([sizes[0][:, :1] - sizes[0], sizes[1][:, :1] - sizes[1][:, 1:]], 1)
            order = np.argsort(loss, 1, kind="stable")[:, :self.probes]
            ids = (table * 2 * width + firsts) * 2 * width + seconds
            chosen = np.take_along_axis(ids, order, 1)
            out[:, table, :chosen.shape[1]] = chosen
            out[:, table, chosen.shape[1]:] = -1
        return out


def first_meetings(mine: np.ndarray, theirs: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """True where ``bucket`` is the least bucket that one side owns and the other looks into.

    Arguments are the (pair, table, probe) buckets of both sides; they are
    numbered by table, so the least one is in the first table the pair meets in.
    """
    never = np.iinfo(np.int64).max
    met_mine = np.where((theirs == mine[:, :, :1]).any(2), mine[:, :, 0], never)
    met_theirs = np.where((mine == theirs[:, :, :1]).any(2), theirs[:, :, 0], never)
    return np.minimum(met_mine, met_theirs).min(1) == bucket


def _close_pairs(cell: np.ndarray, owner: np.ndarray, partner: np.ndarray, units: np.ndarray,
                 min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an owner and a partner of the same cell whose cosine is high enough, in bounded steps."""
    for first, end in groups(cell):
        left = first + np.flatnonzero(owner[first:end])
        right = first + np.flatnonzero(partner[first:end])
        for at in range(0, len(left), 512):
            part = left[at:at + 512]
            i, j = np.nonzero(units[part] @ units[right].T >= min_cosine)
            if len(i):
                yield part[i], right[j]


def _checked(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: vec_id (the least of its copies), copies and the embedding."""
    usable = (F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    return vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def link_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE, hashing: CrossPolytope = CrossPolytope(),
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Near-duplicates among ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the least vec_id reachable over links and ``kept`` is
    True for that vector itself.  Vectors that are null, empty or all zero, or
    hold null or non-finite numbers, link with nothing, nor do vectors of
    different lengths.  Repeated rows with equal vectors link like copies;
    other columns are ignored.  Hashing finds a pair at the threshold with a
    probability of about 0.99, closer ones almost surely.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = _checked(vectors)
    classes = (usable.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
               .checkpoint())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy()
            flat, starts = column.flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                units = flat[starts[rows][:, None] + np.arange(size)]
                units = units / np.abs(units).max(1, keepdims=True)
                units /= np.sqrt((units * units).sum(1, keepdims=True))
                buckets = hashing.buckets(units)
                raw = [u.tobytes() for u in units], [b.tobytes() for b in buckets]
                ends = np.arange(len(rows) + 1, dtype=np.int32) * buckets[0].size
                yield pa.RecordBatch.from_arrays(
                    [batch.column("class").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)),
                     pa.array(np.full(len(rows), size, np.int32)), pa.array(raw[0], pa.binary()),
                     pa.array(raw[1], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))],
                    ["class", "copies", "size", "unit", "signature", "buckets"])

    placed = classes.mapInArrow(place, "class bigint, copies bigint, size int, unit binary, signature binary, "
                                       "buckets array<bigint>").checkpoint()
    spots = (placed.select("class", "copies", "size", "unit", "signature",
                           F.posexplode("buckets").alias("place", "number")).where("number >= 0")
             .withColumns({"own": F.col("place") % hashing.probes == 0, "bucket": F.struct("size", "number")}))
    met = cells(spots, "class", block_rows).select("class", "copies", "unit", "signature", "number", "cell",
                                                   "as_owner", "as_partner")

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, members = np.unique(table["class"].to_numpy(), return_inverse=True)
        copies, number, cell = (table[c].to_numpy() for c in ("copies", "number", "cell"))
        owner, partner = table["as_owner"].to_numpy(), table["as_partner"].to_numpy()
        signatures, raw = table["signature"].to_pylist(), table["unit"].to_pylist()
        sizes = np.array([len(u) for u in raw])
        links, ends = np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)]
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = np.frombuffer(b"".join(raw[i] for i in rows)).reshape(len(rows), -1)
            signature = np.frombuffer(b"".join(signatures[i] for i in rows), np.int64).reshape(
                len(rows), -1, hashing.probes)
            for i, j in _close_pairs(cell[rows], owner[rows], partner[rows], units, min_cosine):
                a, b = rows[i], rows[j]
                # Two owners of a bucket see each other twice; the smaller class counts the pair.
                both = (signature[j, :, 0] == number[b][:, None]).any(1)
                once = (members[a] != members[b]) & (~both | (members[a] < members[b]))
                a, b, i, j = a[once], b[once], i[once], j[once]
                first = first_meetings(signature[i], signature[j], number[a])
                a, b = a[first], b[first]
                links += np.bincount(members[a], copies[b], len(ids)).astype(np.int64)
                links += np.bincount(members[b], copies[a], len(ids)).astype(np.int64)
                ends.append(members[a] * len(ids) + members[b])
        joined = np.unique(np.concatenate(ends))
        root = local_roots(joined // len(ids), joined % len(ids), len(ids))
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])],
                                          ["class", "links", "root"])

    found = compare_cells(met, compare, "class bigint, links bigint, root bigint").checkpoint()
    components = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    totals = (found.groupBy("class").agg(F.sum("links").alias("links"))
              .join(components.withColumnRenamed("vertex", "class"), "class", "left"))
    per_class = classes.join(totals, "class", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id")).checkpoint()
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .join(per_class, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
