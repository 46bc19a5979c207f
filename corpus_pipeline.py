"""A training corpus from raw documents: filter, de-duplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame.  All but the
last keep the columns of ``documents``; a stage works on whatever its
predecessor kept.  Documents are told apart by doc_id and text, so rows that
share an id, or have none, are judged each by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import jobs
from cinelytics.llm.decontamination import find_benchmark_passages
from cinelytics.llm.near_duplicates import group_near_duplicates
from cinelytics.llm.packing import pack_documents
from cinelytics.llm.personal_data import find_personal_data, redact
from cinelytics.llm.toxicity import fit_toxicity_model, score_toxicity
from cinelytics.session import work_path


# Documents are dropped only when a toxic label is likelier than a clean one.
REJECTED = 0.5


def _name(docs: DataFrame) -> Column:
    """What tells documents apart: their id, which may be null or repeated, and a hash of their text."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def _named(docs: DataFrame) -> DataFrame:
    """The texts of the documents under their names."""
    return docs.select(_name(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, names: DataFrame) -> DataFrame:
    """The documents without those whose names are listed; the list is saved first."""
    listed = names.select(F.col("doc_id").alias("name")).distinct().checkpoint()
    return docs.join(listed, _name(docs) == listed["name"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is likely toxic go; the model learns from the labelled documents."""
    model = fit_toxicity_model(spark.read.parquet(f"{base_dir}/labels.parquet"), docs)
    return _without(docs, score_toxicity(_named(docs), model).where(F.col("score") >= REJECTED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays, and one row of each document."""
    decided = (group_near_duplicates(_named(docs)).groupBy("doc_id", "kept").agg(F.count("*").alias("n"))
               .where(~F.col("kept") | (F.col("n") > 1)).checkpoint())
    repeated = decided.where("kept").select(F.col("doc_id").alias("name"))
    single = _without(docs, decided)
    if repeated.isEmpty():
        return single
    rows = docs.select(_name(docs).alias("name"), F.struct("*").alias("doc"))
    return single.unionByName(rows.join(repeated, "name").dropDuplicates(["name"]).select("doc.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item go."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_passages(_named(docs), benchmark).where(F.col("n_hit") > 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Personal data is replaced by its kind in brackets; every document stays."""
    found = find_personal_data(docs.select("text", F.struct("*").alias("doc")), keep=("doc",))
    clean = redact(F.col("doc.text"), F.array_sort(F.concat("base", "found")))
    return found.select(*(clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as pieces of full training sequences, with their token ids."""
    return pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read back by the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
