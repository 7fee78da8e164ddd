"""Turns a table of documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs no earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import decontamination, packing, perplexity, pii, textjoin, tokens
from dwell.llm.jobs import table
from dwell.runtime import write_and_reload


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose perplexity exceeds their language's limit."""
    return _without(docs, perplexity.rate(docs, table(spark, tables_dir, "labels")).where("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    return _without(docs, textjoin.near_duplicate_texts(docs).where("doc_id != component_id"))


def benchmark_quotations(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that quote benchmark items."""
    return decontamination.without_quotations(docs, table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into training sequences."""
    return packing.pack(packing.token_pieces(docs, tokens.tokenizer_path()))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("benchmark_quotations", benchmark_quotations),
    ("personal_data", personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), name)
    return docs
