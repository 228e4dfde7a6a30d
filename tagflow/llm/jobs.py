"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table, with_group_values
from tagflow.llm.decontamination import find_passages
from tagflow.llm.html_text import extract_text, train_labeller
from tagflow.llm.line_dedup import dedup_lines
from tagflow.llm.near_duplicates import near_duplicates
from tagflow.llm.packing import pack_documents
from tagflow.llm.quality import judge_quality
from tagflow.llm.repeated_spans import remove_repeated_spans
from tagflow.llm.secrets import scan_secrets, secret_digest
from tagflow.llm.sharding import shard_documents
from tagflow.llm.toxicity import TOXIC_FROM, ToxicityModel, toxicity, train_toxicity
from tagflow.llm.url_filter import filter_urls
from tagflow.llm.vector_codes import compress_vectors
from tagflow.sources.tables import load_table

# Verdict, host and path prefix of the site rules in force.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def tokenizer_file() -> str:
    """The vocabulary that sequences are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their id, never serves for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    return train_toxicity(docs, load_table(spark, folder, "labels").filter(~held_out()))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(load_table(spark, folder, "documents")).drop("clean_text")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from every document as copies, and a digest of what stays."""
    kept = dedup_lines(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_digest(scan_secrets(load_table(spark, folder, "documents")))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, by equal row counts."""
    shards = shard_documents(load_table(spark, folder, "documents"))
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(load_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(load_table(spark, folder, "documents"), words=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(load_table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold."""
    return find_passages(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter's labels."""
    docs = load_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), toxicity_model(docs, spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = load_table(spark, folder, "pages")
    return extract_text(pages, train_labeller(pages)).select("page_id", "url", "text", "n_chars")


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as part of a passage that an earlier document holds, and a digest of what stays."""
    kept = remove_repeated_spans(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of its label as a whole, and a digest of the codebooks."""
    codes, books = compress_vectors(load_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    numbers = ",".join(str(x) for book in books.books for x in book.ravel().tolist())
    # Null labels form a group of their own, so the key is a struct; sums may outgrow 64 bits.
    keyed = codes.withColumns({"key": F.struct("label"), "exact": F.col("error").cast("decimal(38,0)")})
    summed = with_group_values(stage_table(keyed, "vector_codes"), ["key"], "id", {"label_error": (F.sum, "exact")})
    return summed.select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.least("label_error", F.lit(2**63 - 1).cast("decimal(38,0)")).cast("bigint").alias("label_error"),
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
