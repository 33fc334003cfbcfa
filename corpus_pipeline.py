"""Turns raw documents into a tokenized training corpus.

``STAGES`` are applied in order, each to all documents that the one before
kept: quality rules, near duplicates, benchmark passages, private data,
tokens.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, privacy, queries, similar_sets
from ledgerflow.session import ship_package, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    rows = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("document"))
    return queries.judged_documents(spark, rows, sf_dir).where("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: a similarity of 0.8 or more over five-word shingles.

    Rows are told apart by a number of their own, as ids may be missing or repeated.  The least id of a group stays."""
    ship_package(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    linked = similar_sets.link_similar(rows, width=5, percent=80, key="_row").join(rows.select("_row", "doc_id"), "_row")
    heads = linked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("head"))
    return rows.join(heads.select("head._row"), "_row", "left_semi").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold passages of benchmark items."""
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = decontamination.find_passages(rows, queries.read(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select("document.*")


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets by surrogates."""
    ship_package(spark)
    rest = F.struct(*(name for name in docs.columns if name not in ("text", "n_chars"))).alias("document")
    replaced = privacy.replace_private_data(docs.select("text", rest), queries.surrogate_key())
    return replaced.select("text", F.length("text").cast("long").alias("n_chars"), "document.*").select(docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids and their number."""
    ship_package(spark)
    ranks = queries.vocabulary(queries.BPE_RANKS)
    encoded = docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), ranks))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("private data", private_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
