"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is
written to shared storage before the next one starts, so a stage can be judged,
repeated or resumed by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.llm.common import stage_table
from tagflow.llm.decontamination import decontaminate
from tagflow.llm.jobs import tokenizer_file, toxicity_model
from tagflow.llm.line_dedup import dedup_lines
from tagflow.llm.near_duplicates import drop_near_duplicates
from tagflow.llm.packing import pack_documents
from tagflow.llm.toxicity import drop_toxic
from tagflow.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, toxicity_model(docs, spark, folder))


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return dedup_lines(docs).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate(docs, load_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences for training."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
