"""Corpus jobs by name: each takes (spark, base_dir), reads the tables there and returns a DataFrame.

``base_dir`` holds one Parquet folder or file per table: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (best_fit, decontamination, embeddings, fill_in_middle, language, licenses,
                            near_duplicates, packing, personal_data, repeated_passages, token_counts, toxicity)

TOXIC = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens laid into training sequences of 2048, one row per piece."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                  with_ids=False)


def best_fit_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens laid whole into as few sequences of 2048 as possible, one row per piece."""
    return best_fit.pack_best_fit(_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                  with_ids=False)


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for filling gaps: its cuts, and digests of the output and the restored text."""
    return fill_in_middle.digest_pieces(fill_in_middle.arrange_pieces(_table(spark, base_dir, "documents")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of the items found."""
    found = decontamination.find_benchmark_passages(_table(spark, base_dir, "documents"),
                                                    _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def _held_out() -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = _table(spark, base_dir, "documents")
    model = language.fit_language_model(documents.where(~_held_out()))
    return language.predict_languages(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity_model(_table(spark, base_dir, "labels").where(~_held_out()), documents)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC, 1).otherwise(0).alias("predicted"), F.size("passages").alias("n_passages"))


def token_counts_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 2048 tokens."""
    counts = token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.WINDOW)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.array_sort(F.concat("base", "found"))).alias("spans"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links per vector, its component, and whether it is the one to keep."""
    return embeddings.link_embeddings(_table(spark, base_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that every document names in confirmed notices, and its number of notices."""
    documents = _table(spark, base_dir, "documents")
    found = licenses.find_licenses(documents, licenses.fit_license_model(documents))
    sure = F.filter("notices", lambda n: n["confirmed"] & (n["family"] != licenses.UNKNOWN))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct(F.transform(
        sure, lambda n: n["family"]))), ",").alias("families"),
        F.size(sure).cast("long").alias("n_confirmed"), F.size("notices").cast("long").alias("n_notices"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of every document are repeats of 200 bytes or more, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents"), with_text=False)
