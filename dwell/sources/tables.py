"""Readers of the staged tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dwell import schemas


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table as stored, with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "status_rows"), schemas.TRANSITIONS)


def created_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "created_rows"), schemas.CREATES)


def day_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "day_overrides"), schemas.OVERRIDES)


def status_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "status_classes"), schemas.STATUS_CLASSES)


def issue_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "issue_index"), schemas.ISSUE_INDEX)


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "search_pages"), schemas.SEARCH_PAGES)


def staged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "staged_csv"), schemas.STAGED_CSV)
