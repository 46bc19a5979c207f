"""Finding texts within a few edits of each other, without comparing all pairs.

An edit inserts, deletes or replaces one code point.  A text that may differ in
k edits is cut into k + 1 parts; at least one of them stands unchanged in the
other text, at most a few places further on.  Texts are therefore joined on
their parts, and only such candidates have their edits counted.

Many texts share a part, such as a first name, so within one large table short
texts are instead joined on what is left after removing as many characters as
they may differ in.  Only texts that are nearly equal share such a rest.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import ensure_checkpoint_dir

# A text has about length ** edits / edits! rests; beyond this many edits, parts are fewer.
MOST_REMOVED = 3


def parts(length: int, edits: int) -> list[tuple[int, int]]:
    """(start, end) of the ``edits + 1`` nearly equal parts of a text."""
    bounds = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(bounds, bounds[1:]))


def own_keys(text: str, allowed: Callable[[int], int]) -> list[str]:
    """One key for each part of a text: its length, the part's number and the part."""
    return [f"{len(text)} {i} {text[s:e]}" for i, (s, e) in enumerate(parts(len(text), allowed(len(text))))]


def probe_keys(text: str, allowed: Callable[[int], int], shorter_too: bool) -> list[str]:
    """The keys by which texts within the allowed edits of this one can be found.

    If a part is the first unchanged one, each part before it took an edit, and
    each part after it may; this bounds how far it can have moved.
    """
    size, found = len(text), set()
    length = max(size - allowed(size), 0) if shorter_too else size
    while length - allowed(length) <= size:
        edits, shift = allowed(length), size - length
        for i, (start, end) in enumerate(parts(length, edits)):
            first = max(start - i, start + shift - (edits - i), 0)
            last = min(start + i, start + shift + (edits - i), size - (end - start))
            found.update(f"{length} {i} {text[at:at + end - start]}" for at in range(first, last + 1))
        length += 1
    return sorted(found)


def within_edits(left: DataFrame, right: DataFrame, on: list[str], allowed: Callable[[int], int],
                 shorter_too: bool = True) -> DataFrame:
    """Pairs of a ``text`` of ``left`` and one of ``right`` that differ in few edits: on, a, b, edits.

    ``allowed`` gives the edits for a length and may not fall as it grows.  With
    ``shorter_too`` it must be the same for all lengths; without, only texts of
    ``right`` that are at least as long are found, and their length decides.
    The ``on`` columns must be equal.  Both tables should hold a text once.
    """

    @F.pandas_udf("array<string>")
    def owned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: own_keys(t, allowed))

    @F.pandas_udf("array<string>")
    def probed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: probe_keys(t, allowed, shorter_too))

    @F.pandas_udf("int")
    def limit(lengths: pd.Series) -> pd.Series:
        return lengths.map(allowed)

    index = right.select(*on, F.col("text").alias("b"), limit(F.length("text")).alias("most"),
                         F.explode(owned("text")).alias("key"))
    probes = left.select(*on, F.col("text").alias("a"), F.explode(probed("text")).alias("key"))
    return (probes.join(index, [*on, "key"]).withColumn("edits", F.levenshtein("a", "b"))
            .where(F.col("edits") <= F.col("most")).select(*on, "a", "b", "edits").distinct())


def longest_near(size: int, allowed: Callable[[int], int]) -> int:
    """The greatest length a text can have within the allowed edits of one of this size."""
    length = size
    while length + 1 - allowed(length + 1) <= size:
        length += 1
    return length


def rests(text: str, allowed: Callable[[int], int]) -> list[str]:
    """What can be left of a text so that it shares a rest with every text within the allowed edits.

    Of two texts the longer one's length decides: it loses as many characters
    as it has edits, and the other one is cut to the same length.
    """
    longer = range(len(text), longest_near(len(text), allowed) + 1)
    lengths = {length - allowed(length) for length in longer if 0 < allowed(length) <= MOST_REMOVED}
    return list({"".join(left) for n in lengths for left in combinations(text, n)})


def pairs_within_edits(texts: DataFrame, on: list[str], allowed: Callable[[int], int]) -> DataFrame:
    """Pairs of different texts of one table that differ in few edits, each pair once: on, a, b, edits.

    ``allowed`` gives the edits for the longer text's length; it may not fall as
    the length grows, and grows slower than it.  The ``on`` columns must be
    equal.  ``texts`` should hold a ``text`` once for each value of them.
    """
    ensure_checkpoint_dir(texts.sparkSession)

    @F.pandas_udf("array<string>")
    def left_over(column: pd.Series) -> pd.Series:
        return column.map(lambda t: rests(t, allowed))

    @F.pandas_udf("int")
    def limit(lengths: pd.Series) -> pd.Series:
        return lengths.map(allowed)

    @F.pandas_udf("int")
    def longer_limit(lengths: pd.Series) -> pd.Series:
        return lengths.map(lambda size: allowed(longest_near(size, allowed)))

    # A short text has many rests, so the texts are spread over all partitions however small they are.
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (texts.select(*on, "text").repartition(spread, "text")
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    # Rests are joined by hash; the edits counted afterwards settle which pairs stay.
    keys = (numbered.select("id", *on, F.explode(left_over("text")).alias("rest"))
            .select("id", F.xxhash64(*on, "rest").alias("key")))
    # Most rests belong to one text only, so they are dealt out and read once, and only shared ones are joined.
    shared = (keys.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("key")))
              .where(F.col("texts") > 1).select("id", "key").checkpoint())
    # The texts look small enough to broadcast, their shared rests need not be.
    near = (shared.withColumnRenamed("id", "id_a").join(shared.withColumnRenamed("id", "id_b").hint("merge"), "key")
            .where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct())
    short = (near.join(numbered.select(F.col("id").alias("id_a"), *on, F.col("text").alias("a")), "id_a")
             .join(numbered.select(F.col("id").alias("id_b"), *[F.col(c).alias(f"{c}_b") for c in on],
                                   F.col("text").alias("b")), "id_b"))
    for column in on:
        short = short.where(F.col(column).eqNullSafe(F.col(f"{column}_b")))
    most = limit(F.greatest(F.length("a"), F.length("b")))
    short = (short.withColumn("edits", F.levenshtein("a", "b")).withColumn("most", most)
             .where((F.col("edits") <= F.col("most")) & (F.col("most") <= MOST_REMOVED)))
    long = within_edits(numbered.where(longer_limit(F.length("text")) > MOST_REMOVED),
                        numbered.where(limit(F.length("text")) > MOST_REMOVED), on, allowed, shorter_too=False)
    return (short.select(*on, "a", "b", "edits").unionByName(long.where(F.col("a") != F.col("b")))
            .select(*on, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits").distinct())
