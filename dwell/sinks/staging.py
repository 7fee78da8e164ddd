"""Headerless staging CSV files, as the flattening step of the monthly run writes them.

Every non-null value is wrapped in double quotes with inner quotes doubled, a
NULL is an empty bare field and nothing is trimmed. Lines are built with JVM
string functions and written as text, so the layout is exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators.sequence import global_rank

STATUS_FIELDS = ("issue_key", "created", "author_key", "author_name", "from_string", "to_string")
CREATED_FIELDS = ("issue_key", "created")
KEY = ("page_id", "issue_pos", "hist_pos", "item_pos")


def quoted(c: str) -> Column:
    """``"value"`` with inner quotes doubled, or an empty string for NULL."""
    v = F.col(c)
    return F.coalesce(F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"')), F.lit(""))


def csv_line(fields: Sequence[str]) -> Column:
    return F.concat_ws(",", *[quoted(c) for c in fields])


def append_lines(rows: DataFrame, fields: Sequence[str], key: Sequence[str], path: str) -> DataFrame:
    """Append the CSV lines of ``rows`` to ``path`` in ``key`` order, as a delivery of their own.

    Returns the lines as they stand in the written files, without their line
    break, each with its key. ``key`` must be unique.
    """
    ranked = global_rank(rows.select(*key, *fields), [F.col(k) for k in key], "_line")
    delivery = f"{path.rstrip('/')}/delivery={uuid.uuid4().hex}"
    ranked.orderBy("_line").select(csv_line(fields).alias("line")).write.option("lineSep", "\n").text(delivery)
    return ranked.select(*key, "_line").join(read_lines(rows.sparkSession, delivery, fields), "_line").select(*key, "line")


def read_lines(spark: SparkSession, delivery: str, fields: Sequence[str]) -> DataFrame:
    """The lines of one delivery by number (``_line``, from 1); line breaks inside quotes belong to their line."""
    stored = spark.read.csv(
        delivery, schema=", ".join(f"{f} string" for f in fields), multiLine=True, lineSep="\n", escape='"',
        nullValue=uuid.uuid4().hex, emptyValue="",  # a bare empty field is NULL, a quoted one an empty string
    )
    lines = stored.select(csv_line(fields).alias("line"), F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    return global_rank(lines, [F.col("_file"), F.col("_pos")], "_line").select("_line", "line")


def sink_staging_csv(status_changes: DataFrame, creates: DataFrame, out_dir: str) -> DataFrame:
    """Append status lines and created lines under ``out_dir``; returns the written status lines with their keys."""
    append_lines(creates, CREATED_FIELDS, ("page_id", "issue_pos"), f"{out_dir}/created")
    return append_lines(status_changes, STATUS_FIELDS, KEY, f"{out_dir}/status")
