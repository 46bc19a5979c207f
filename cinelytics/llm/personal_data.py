"""Personal data: exact patterns for four kinds, and bootstrapped contextual extraction for more.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked (Luhn digits, address parts, digit counts).  They are also
the seeds of a search for identifiers that no pattern describes: the word
before an identifier is a lexical pattern for it, and every code-like token
after such a word is an instance.  Patterns and instances form a graph whose
scores are computed by joins and aggregates: a pattern is as good as the share
of its instances that are known identifiers, an instance as good as the
patterns that lead to it.  Instances found surely enough become known
identifiers for the next pass.  Passes go on until no pattern gains trust;
then everything that a trusted pattern points to is reported.

All of it is DataFrame expressions; texts are read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.session import ensure_checkpoint_dir, work_path

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats keep the matcher linear and free of recursion; where a match may start in the
# middle of a run (\G), it does so only right after the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Code-like tokens: six or more letters, digits and signs with at least four digits.
CANDIDATE = r"(?<![A-Za-z0-9@._+-])(?=(?:[A-Za-z@._+-]*+[0-9]){4})[A-Za-z0-9@._+-]{6,}+"

MIN_SEEDS = 3
TRUSTED = 0.8
# Scores only rise; once all contexts together gain less than this in a round, they have settled.
SETTLED = 0.01
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
MATCH = "struct<start:int,end:int,value:string,before:string>"
BLOCK_SPANS = 1024


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for every item of an array."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each number and all before it.

    Every step takes in neighbours twice as far away, so long arrays need few steps.
    """
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int")),
                        lambda i: F.power(F.lit(2), i).cast("int"))

    def widen(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x)).cast(
            "array<int>")

    return F.aggregate(steps, numbers.cast("array<int>"), widen)


def _located(values: Column, gaps: Column) -> Column:
    """Matches as (start, end, value, word before), from the text between them."""
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(
        v.alias("v"), F.length(v).alias("size"), (F.length(v) + F.length(g)).alias("step"),
        F.lower(F.regexp_extract(g, r"(?<!\S)(\S++)\s*+$", 1)).alias("before")))
    return _once(pairs, lambda p: F.zip_with(p, _running(p["step"], lambda a, b: a + b), lambda m, end: F.struct(
        (end - m["size"]).alias("start"), end.alias("end"), m["v"].alias("value"), m["before"].alias("before"))))


def _apart(others: Column, base: Column) -> Column:
    """The matches among ``others`` that overlap no span of ``base``."""
    far = F.lit(2**31 - 1)
    marks = F.array_sort(F.concat(
        F.transform(base, lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"),
                                             F.lit(None).cast(MATCH).alias("other"))),
        F.transform(others, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                               m.cast(MATCH).alias("other")))))

    def free(marks: Column) -> Column:
        ends = F.transform(marks, lambda m: F.when(m["other"].isNull(), m["end"]).otherwise(0))
        starts = F.transform(F.reverse(marks), lambda m: F.when(m["other"].isNull(), m["start"]).otherwise(far))
        around = F.zip_with(_running(ends, F.greatest), F.reverse(_running(starts, F.least)),
                            lambda before, after: F.struct(before.alias("before"), after.alias("after")))
        return F.array_compact(F.zip_with(marks, around, lambda m, a: F.when(
            (a["before"] <= m["start"]) & (a["after"] >= m["end"]), m["other"])))

    return F.when((F.size(others) > 0) & (F.size(base) > 0), _once(marks, free)).otherwise(others)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _base_spans(rank: int, kind: str) -> Column:
    """The matches of one pattern that pass its check, with their kind."""
    return F.transform(
        F.filter(f"_{kind}", lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                           F.lit(kind).alias("kind"), m["value"].alias("value"), m["before"].alias("before")))


def _mentions(documents: DataFrame) -> DataFrame:
    """Base spans and other code-like tokens of every document."""
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumns({f"_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0))
                                   for k, p in {**PATTERNS, "other": CANDIDATE}.items()})
    none = F.array().cast(f"array<{MATCH}>")
    found = found.withColumns({
        f"_{k}": F.when(F.size(f"_{k}") > 0, _located(F.col(f"_{k}"), F.split(text, p, -1))).otherwise(none)
        for k, p in {**PATTERNS, "other": CANDIDATE}.items()})
    base = F.concat(*(_base_spans(i, k) for i, k in enumerate(KINDS)))
    found = found.withColumn("base", F.array_sort(base)).drop(*(f"_{k}" for k in KINDS))
    return found.withColumn("others", _apart(F.col("_other"), F.col("base"))).drop("_other")


def _trusted_patterns(mentions: DataFrame, min_seeds: int, trusted: float) -> DataFrame:
    """(before, kind) of the words that mostly come before identifiers of one kind."""
    seeds = (mentions.select(F.explode("base").alias("m")).select("m.before", "m.value", "m.kind"))
    others = (mentions.select(F.explode("others").alias("m"))
              .select("m.before", "m.value", F.lit(None).cast("string").alias("kind")))
    links = (seeds.unionByName(others).where(F.col("before") != "")
             .groupBy("before", "value").agg(F.max("kind").alias("kind"))).checkpoint()
    links = links.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    reached = 0.0
    while True:
        patterns = (links.groupBy("before")
                    .agg(F.count("*").alias("n"), F.sum("score").alias("known"), F.count("kind").alias("seeds"),
                         F.max(F.struct("score", "kind"))["kind"].alias("kind"))
                    .where((F.col("seeds") >= min_seeds) & (F.col("known") / F.col("n") >= trusted))
                    .select("before", F.col("kind").alias("pattern_kind"), (F.col("known") / F.col("n")).alias("weight")))
        patterns = patterns.checkpoint()
        total = patterns.agg(F.sum("weight")).first()[0] or 0.0
        if total - reached < SETTLED:
            return patterns.select("before", F.col("pattern_kind").alias("kind"))
        reached = total
        # An instance is missed only if every pattern that leads to it is wrong.
        instances = (links.join(patterns, "before").groupBy("value")
                     .agg((1 - F.exp(F.sum(F.log(1.001 - F.col("weight"))))).alias("reached"),
                          F.max("pattern_kind").alias("reached_kind")))
        links = (links.join(instances, "value", "left")
                 .select("before", "value",
                         F.when(F.col("reached") >= trusted, F.coalesce("kind", "reached_kind"))
                         .otherwise(F.col("kind")).alias("kind"),
                         F.greatest("score", F.coalesce("reached", F.lit(0.0))).alias("score"))).checkpoint()


def find_personal_data(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                       min_seeds: int = MIN_SEEDS, trusted: float = TRUSTED) -> DataFrame:
    """Personal data in every whole text: the ``keep`` columns, base and found.

    ``base`` holds the checked matches of the four patterns, each the leftmost
    ones of its kind that do not overlap, and ``found`` the identifiers that
    trusted contexts revealed; none of these overlaps a base span.  Both are
    arrays of (start, rank, end, kind, value), ordered by start and then by
    kind as in ``KINDS``; places count characters.  A context is trusted when at
    least ``min_seeds`` different known identifiers follow it and make up the
    share ``trusted`` of all that does.  Null and empty texts have none.
    Repeated rows are searched each; columns not kept are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_path(spark, "personal-data")
    read = documents.select(F.struct(*keep).alias("_kept"), "text")
    _mentions(read).select(F.monotonically_increasing_id().alias("_row"), "_kept", "base", "others").write.parquet(path)
    saved = spark.read.parquet(path)
    patterns = _trusted_patterns(saved, min_seeds, trusted)
    ranks = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    found = (saved.select("_row", F.explode("others").alias("m")).select("_row", "m.*").join(patterns, "before")
             .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
                 "start", ranks[F.col("kind")].alias("rank"), "end", "kind", "value"))).alias("found")))
    slim = F.transform("base", lambda b: F.struct(b["start"], b["rank"], b["end"], b["kind"], b["value"]))
    return (saved.join(found, "_row", "left")
            .select("_kept.*", slim.cast(SPANS).alias("base"), F.coalesce("found", F.array().cast(SPANS)).alias("found")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one.

    ``spans`` are ordered by start.  They are applied in blocks, each to its own
    part of the text, so that a long text is not walked through for every span.
    """

    def cut(spans: Column) -> Column:
        ends = _running(spans["end"], F.greatest)
        return F.zip_with(spans, F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1)), lambda s, at: F.struct(
            at.alias("at"), F.greatest(at, s["start"]).alias("to"), F.greatest(at, s["end"]).alias("end"),
            F.when(s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("").alias("mark")))

    def apply(block: Column) -> Column:
        first = block[0]["at"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        return _once(F.struct(part.alias("text"), first.alias("first"), block.alias("cuts")), lambda b: F.array_join(
            F.transform(b["cuts"], lambda c: F.concat(
                F.substring(b["text"], c["at"] - b["first"] + 1, c["to"] - c["at"]), c["mark"])), ""))

    def whole(cuts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(cuts), F.lit(BLOCK_SPANS)),
                             lambda i: _once(F.slice(cuts, i, BLOCK_SPANS), apply))
        return F.concat(F.array_join(blocks, ""), F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(_once(spans, lambda s: _once(cut(s), whole)))
