"""Temporary views for SQL users: the staged tables and chosen job results.

    from dwell.plans import views
    views.register(spark, "hdfs:///staging/helpdesk", jobs=["status_time_report"])
    spark.sql("SELECT status, sum(wrk_t_minstr) FROM status_time_report GROUP BY status")

Job results are registered only when asked for, since some jobs write their
numbering or steps when they are built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from dwell.plans import jobs as job_module
from dwell.sources import tables

STAGED_TABLES = {
    "status_rows": tables.status_rows,
    "created_rows": tables.created_rows,
    "day_overrides": tables.day_overrides,
    "status_classes": tables.status_classes,
    "issue_index": tables.issue_index,
    "search_pages": tables.search_pages,
    "staged_csv": tables.staged_csv,
}


def register(spark: SparkSession, tables_dir: str, jobs: Iterable[str] = ()) -> list[str]:
    """Register the staged tables and each named job's result as temp views; return the view names."""
    names = []
    for name, read in STAGED_TABLES.items():
        read(spark, tables_dir).createOrReplaceTempView(name)
        names.append(name)
    for name in jobs:
        job = getattr(job_module, name, None)
        if job is None or name.startswith("_"):
            raise ValueError(f"no job named {name!r}")
        job(spark, tables_dir).createOrReplaceTempView(name)
        names.append(name)
    return names
