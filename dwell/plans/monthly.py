"""The monthly run and its backfill.

``monthly_status_report`` is the whole job of one month, from downloaded
search pages to the stored table and the CSV export. Each step writes its
output under the run folder. A run that was stopped continues after its last
finished step; after a finished one the next run computes everything anew and
replaces the month's table.

``backfill_monthly_reports`` builds every month of a history in one pass:
transitions are paired with the months whose cohort holds their issue, and one
global numbering over ``(month, issue)`` restarts its ids per month.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import runtime, schemas
from dwell import statuses as st
from dwell.operators import cohort, intervals, report, sequence
from dwell.operators.analytics import export_encoding_problems
from dwell.operators.worktime import WorkCalendar
from dwell.sinks import report_export
from dwell.sinks import tables as table_sinks
from dwell.sources import search_pages, tables

MONTHLY_TIES = ("hist_pos", "item_pos")


def _step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` to ``path`` unless a previous run committed it; return it read back."""
    if not runtime.step_done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_folder(spark: SparkSession, tables_dir: str, as_of: dt.date) -> str:
    """The folder of one month's runs over one set of tables, stable across restarts."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{runtime.checkpoint_root(spark)}/dwell-monthly/{source}/{as_of.isoformat()}"


def _unfinished(spark: SparkSession, root: str) -> str:
    """The run to continue, or a new one when all before it are finished."""
    n = 1
    while runtime.step_done(spark, f"{root}/run-{n}/finished"):
        n += 1
    return f"{root}/run-{n}"


def monthly_status_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date,
    run_dir: str | None = None,
) -> DataFrame:
    """Run the month before ``as_of`` end to end and return its stored report table.

    Steps: quarantine unreadable pages; keep each issue's newest fetched
    occurrence (stored, so the bodies are parsed only for these two steps);
    select the cohort by its nested histories and flatten those; build and store
    ``full_result_<month>_<yyyy>``; export the Windows-1251 CSV. When report
    text holds characters Windows-1251 lacks, the export writes nothing and
    the blocking rows are stored under ``export_rejected`` instead.
    """
    root = (run_dir or run_folder(spark, tables_dir, as_of)).rstrip("/")
    run = _unfinished(spark, root)
    pages = tables.search_pages(spark, tables_dir)

    _step(spark, f"{run}/quarantine", lambda: search_pages.quarantine_bad_pages(pages))
    # the bodies are parsed once more here; later steps read the stored nested rows
    newest = _step(spark, f"{run}/newest", lambda: search_pages.newest_occurrences(pages))
    closed = newest.filter(search_pages.closed_between(*cohort.month_bounds(as_of)))
    reported = cohort.reported_issues(tables.issue_index(spark, tables_dir)).select("issue_key")
    # only the month's issues are flattened
    picked = _step(spark, f"{run}/cohort", lambda: closed.join(reported, "issue_key", "left_semi"))
    transitions = _step(spark, f"{run}/transitions", lambda: search_pages.occurrence_transitions(picked))

    def build_report() -> DataFrame:
        return report.status_time_report(
            transitions.select("issue_key", "stop_time", "jira_login", "person_name", "from_status", "to_status", *MONTHLY_TIES),
            search_pages.occurrence_create_dates(picked),
            tables.day_overrides(spark, tables_dir),
            tables.status_classes(spark, tables_dir),
            dedupe=False,
            ties=MONTHLY_TIES,
        )

    stored = _step(spark, f"{run}/report", build_report)
    export_path = f"{run}/export/{table_sinks.monthly_table_name(as_of)}"
    rejected_path = f"{run}/export_rejected"
    if not runtime.step_done(spark, export_path) and not runtime.step_done(spark, rejected_path):
        report_export.sink_report_csv(stored, export_path)
        if not runtime.step_done(spark, export_path):  # refused as a whole; keep the rows that block it
            export_encoding_problems(stored).write.mode("overwrite").parquet(rejected_path)
    table_path = table_sinks.sink_monthly_table(stored, f"{root}/tables", as_of)
    spark.range(1).write.mode("overwrite").parquet(f"{run}/finished")
    return spark.read.parquet(table_path)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, both included."""
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def backfill_monthly_reports(
    spark: SparkSession,
    transitions: DataFrame,
    creates: DataFrame,
    issues: DataFrame,
    overrides: DataFrame | None,
    classes: DataFrame,
    months: list[dt.date],
    tables_root: str | None = None,
    dedupe: bool = True,
    ties: Sequence[str] = sequence.DEFAULT_TIES,
) -> DataFrame:
    """Reports of every month in ``months``, each over its cohort, with ``report_month``.

    When ``tables_root`` is given, each month's rows are also stored as that
    month's table, replacing it on a rerun and leaving other months alone.
    ``dedupe`` drops exact repeats; ``ties`` orders an issue's changes at one instant.
    """
    cohorts = cohort.monthly_cohorts(issues, transitions, months).select("report_month", "issue_key")
    cohorts = runtime.write_and_reload(cohorts, "backfill-cohorts")

    group_key = F.concat(F.col("report_month").cast("string"), F.lit("|"), F.col("issue_key"))
    rows = (sequence.drop_exact_repeats(transitions) if dedupe else transitions).join(cohorts, "issue_key")
    rows = rows.select(group_key.alias("_group_key"), "*")
    first = sequence.earliest_creates(creates).join(cohorts, "issue_key")
    first = first.select(group_key.alias("_group_key"), "create_date")

    cal = WorkCalendar(spark, overrides)
    keyed = rows.withColumnRenamed("issue_key", "_real_key").withColumnRenamed("_group_key", "issue_key")
    numbered = sequence.number_transitions(
        keyed,
        first.withColumnRenamed("_group_key", "issue_key"),
        ties=ties,
    )
    starts = numbered.groupBy("report_month").agg(F.min("id").alias("_first_id"))
    numbered = (
        numbered.join(starts, "report_month")
        .withColumn("id", F.col("id") - F.col("_first_id") + 1)
        .drop("_first_id", "issue_key")
        .withColumnRenamed("_real_key", "issue_key")
    )
    measured = report.measured_stays(intervals.status_intervals(numbered), cal)
    out = report.format_rows(
        report.classify(report.labelled(measured), classes), ("report_month", *st.REPORT_COLUMNS)
    )
    out = runtime.write_and_reload(out, "backfill-report")
    if tables_root:
        for m in months:
            as_of = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            table_sinks.sink_monthly_table(out.filter(F.col("report_month") == F.lit(m)).drop("report_month"), tables_root, as_of)
    return out


def restate_late_months(
    pages: DataFrame, issues: DataFrame, overrides: DataFrame | None, classes: DataFrame, tables_root: str | None = None
) -> DataFrame:
    """The reports of all months that late downloads have made incomplete, with ``report_month``.

    A month is late when one of its status changes was first downloaded after
    its report was due. Its report is built anew over all pages present now and,
    when ``tables_root`` is given, replaces that month's table; the other
    months' tables are not touched. Nothing late gives no rows.
    """
    spark = pages.sparkSession
    late = search_pages.late_transitions(pages).select("stop_month").distinct().orderBy("stop_month")
    months = [r["stop_month"] for r in late.collect()]  # one row per month
    if not months:
        return spark.createDataFrame([], T.StructType([T.StructField("report_month", T.DateType()), *schemas.REPORT.fields]))
    newest = runtime.write_and_reload(search_pages.newest_occurrences(pages), "newest-issues")
    transitions = search_pages.occurrence_transitions(newest).drop("page_id", "issue_pos")
    return backfill_monthly_reports(
        spark, runtime.write_and_reload(transitions, "newest-transitions"), search_pages.occurrence_create_dates(newest),
        issues, overrides, classes, months, tables_root, dedupe=False, ties=MONTHLY_TIES,
    )
