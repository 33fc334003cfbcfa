"""The operators applied to the landed tables, as functions of ``(spark, root)``."""

from __future__ import annotations

import hashlib
import os
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    page_text,
    privacy,
    quality,
    sharding,
    similar_sets,
    vector_codes,
    word_pieces,
)
from ledgerflow.session import ship_package, stored
from ledgerflow.sources.tables import table_path

#: Files of public tokenizers, in the folder that TOKENIZER_DIR names.
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table; its operators run Python on the executors, so the package goes along."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def vocabulary(name: str) -> bytes:
    """The content of a tokenizer file, read once on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of byte-level BPE tokens and digests of the ids
    and of the bytes decoded from them.  One function does it all, so that no
    ids travel and a task has one Python worker."""
    ranks = vocabulary(BPE_RANKS)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                 hashlib.sha256(byte_bpe.joined_tokens(memoryview(ids).cast("i"), ranks)).hexdigest()) for ids in byte_bpe.packed_ids(texts, ranks)]
        columns = zip(*rows) if rows else [()] * 3
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    digested = read(spark, root, "documents").select("doc_id", digests.asNondeterministic()("text").alias("_digests"))
    return digested.select("doc_id", "_digests.*")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words lie in passages of benchmark items, and which items those are."""
    found = decontamination.find_passages(read(spark, root, "documents").select("doc_id", "text"),
                                          read(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("passages.item")))
    return found.select("doc_id", "n_words", decontamination.covered_words(F.col("passages")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))


def judged_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` without the text, with measures and verdict of each row, and with cutoffs for each language chosen on the labelled ones."""
    measured = stored(quality.measure(documents), "document_measures")
    labels = read(spark, root, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return quality.judge(measured, quality.choose_cutoffs(measured.join(labels, "doc_id"), "lang", "good"), "lang")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the quality rules, whether the base rules fail, and whether it is kept."""
    return judged_documents(spark, read(spark, root, "documents").select("doc_id", "lang", "text"), root).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, documents with equal texts together."""
    dealt = sharding.assign_shards(read(spark, root, "documents").select("doc_id", "text"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, root, "pages")
    texts = pages.select("page_id", "url", page_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of words and of greedy word pieces."""
    documents = read(spark, root, "documents")
    counts = word_pieces.count_pieces(F.col("text"), vocabulary(BPE_RANKS))
    return documents.select("doc_id", counts.alias("_counts")).select("doc_id", "_counts.*")


def surrogate_key() -> bytes:
    """The secret behind surrogates: SURROGATE_KEY, or a new one for this run."""
    return os.environ.get("SURROGATE_KEY", secrets.token_hex()).encode()


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets."""
    return privacy.replace_private_data(read(spark, root, "documents").select("doc_id", "text"), surrogate_key())


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component among those linked by a Jaccard similarity of 4-word shingles of 0.85 or more."""
    return similar_sets.link_similar(read(spark, root, "documents"), width=4, percent=85)


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of 4-word shingles and its component among fingerprints that differ in at most 4 bits."""
    linked = fingerprints.link_fingerprints(read(spark, root, "documents"), width=4, radius=4)
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vector_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code of 8 parts, its error and that of its label, and a digest of the codebooks."""
    vectors = vector_codes.integer_vectors(read(spark, root, "embeddings"), "embedding", "steps")
    vectors = stored(vectors.select("vec_id", "label", "steps"), "integer_vectors")
    books = vector_codes.train_codebooks(vectors, "vec_id", "steps", parts=8, entries=16, rounds=6)
    coded = stored(vectors.select("vec_id", "label", vector_codes.encode(F.col("steps"), books).alias("_coded")), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("_coded.error").alias("label_error"))
    digits = F.transform("_coded.code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), F.col("_coded.error").alias("error"), "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))
