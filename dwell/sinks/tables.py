"""Table sinks: the monthly result tables and the raw store of downloaded pages."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import schemas
from dwell.operators.cohort import month_bounds


def monthly_table_name(as_of: dt.date) -> str:
    """``full_result_<english month>_<yyyy>`` of the month before ``as_of``."""
    lo, _ = month_bounds(as_of)
    return f"full_result_{lo.strftime('%B').lower()}_{lo.year}"


def sink_monthly_table(report: DataFrame, root: str, as_of: dt.date) -> str:
    """Store ``report`` as the month's table, replacing only that month.

    The rows lie in a folder under ``root``, and the session's catalog names
    them: ``SELECT * FROM full_result_february_2026``. Returns the folder.
    """
    name = monthly_table_name(as_of)
    path = f"{root.rstrip('/')}/{name}"
    report.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return path


def land_issue_batches(pages: DataFrame, store: str) -> str:
    """Land a delivery of downloaded pages in ``store``, partitioned by download run and delivery.

    Every call adds a delivery and touches no earlier one, so a stop at any
    point loses nothing that had landed. A page that is landed again counts
    once: ``read_landed`` takes its newest copy.
    """
    delivered = pages.select("page_id", "batch_id", "fetched_at", "body", F.lit(time.time_ns()).alias("delivery"))
    delivered.write.mode("append").partitionBy("batch_id", "delivery").parquet(store)
    return store


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """The landed store as a table of pages, each in its newest delivery.

    Only pages that were landed more than once are looked up, by narrow rows,
    so the bodies are read once and not shuffled when those are few.
    """
    rows = spark.read.schema(T.StructType([*schemas.SEARCH_PAGES.fields, T.StructField("delivery", T.LongType())])).parquet(store)
    key = ["batch_id", "page_id"]
    repeated = rows.groupBy(*key).agg(F.max("delivery").alias("newest"), F.min("delivery").alias("oldest")).filter("newest > oldest")
    found = rows.join(repeated, key, "left").filter("newest IS NULL OR delivery = newest")
    return found.select("page_id", "batch_id", "fetched_at", "body")
