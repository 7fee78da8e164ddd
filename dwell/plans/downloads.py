"""From the tracker's downloaded response files to a report that can be queried by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dwell import schemas
from dwell.operators import report
from dwell.sinks import tables as table_sinks
from dwell.sources import search_pages


def stage_pages(pages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the pages' transitions and creation times as tables under ``out_dir``, and return both.

    Pages that cannot be read are set aside in ``quarantine`` beside them.
    """
    spark, out = pages.sparkSession, out_dir.rstrip("/")
    search_pages.quarantine_bad_pages(pages).write.mode("overwrite").parquet(f"{out}/quarantine")
    search_pages.changelog_transitions(pages).write.mode("overwrite").parquet(f"{out}/transitions")
    search_pages.occurrence_creates(pages).select("issue_key", "create_date").write.mode("overwrite").parquet(f"{out}/creates")
    return spark.read.parquet(f"{out}/transitions"), spark.read.parquet(f"{out}/creates")


def report_from_downloads(
    spark: SparkSession, responses: str | list[str], overrides: DataFrame | None, classes: DataFrame, as_of: dt.date, out_dir: str
) -> DataFrame:
    """Report on every issue in the response files under ``responses``.

    The download was the selection, so no cohort applies. The staging tables
    and the record of unreadable documents lie under ``out_dir/staging``. The
    result is stored as table ``full_result_<month>_<yyyy>`` of the month before
    ``as_of``, replacing it, and returned. A change that was downloaded several
    times counts once.
    """
    pages = search_pages.read_response_files(spark, responses)
    transitions, creates = stage_pages(pages, f"{out_dir.rstrip('/')}/staging")
    rows = report.status_time_report(transitions.select(*schemas.TRANSITION_COLUMNS), creates, overrides, classes)
    table_sinks.sink_monthly_table(rows, f"{out_dir.rstrip('/')}/tables", as_of)
    return spark.table(table_sinks.monthly_table_name(as_of))
