"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)``.

The folder holds ``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels`` and ``conversations`` as Parquet tables. Every job reads its whole
tables and returns one row per document, page, vector, piece or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import (
    collocations, decontamination, exactcopies, htmltext, packing, perplexity, pii, reputation, textjoin, tokenfiles, tokens, vectors,
)
from dwell.runtime import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the 2,048-token training sequences."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokens.tokenizer_path())
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token-id files and looks every one up in them."""
    path = scratch_path(spark, "token-files")
    tokenfiles.write_token_files(table(spark, tables_dir, "documents"), path, tokens.tokenizer_path())
    return tokenfiles.read_token_files(spark, path)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, with the one to keep of each component."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents by word shingles, grouped by links of a similarity of 0.8 or more."""
    return textjoin.near_duplicate_texts(table(spark, tables_dir, "documents"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts per kind and where they are."""
    found = pii.find_spans(table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_quotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote benchmark items, and how much of each item."""
    return decontamination.quoted_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it passes its language's limit."""
    return perplexity.rate(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by rules and by its host's reputation.

    The second part of a page's path names the document that it shows, whose
    labels are the page's outcome: bad if it is of low quality or toxic.
    """
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    shown = pages.select("page_id", F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]{1,18})", 1).try_cast("long").alias("doc_id"))
    bad = ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int").alias("bad")
    return reputation.judge(pages, shown.join(labels, "doc_id").select("page_id", bad))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return htmltext.extract(table(spark, tables_dir, "pages"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, of which the newest stays."""
    return exactcopies.equal_texts(table(spark, tables_dir, "documents"), keep="largest")
