"""The time-in-status report: one row per classified stay.

Pipeline: drop exact repeats -> number globally -> stays -> business and
wall-clock seconds -> label, return flag, close date -> classify. Only the
numbering shuffles the transition rows; the calendar and the classification
table are small, so Spark sends them to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions import labels
from dwell.functions.timefns import format_timestamp, seconds_between
from dwell.operators import intervals, sequence
from dwell.operators.worktime import WorkCalendar

REPORT_BASE_COLUMNS = (
    "id",
    "issue_key",
    "person_name",
    "start_time",
    "status",
    "stop_time",
    "return_check",
    "close_date",
    "wrk_t_minstr",
    "wrk_t_all",
)


def stays(
    transitions: DataFrame,
    creates: DataFrame | None,
    scope: str = "issue",
    dedupe: bool = True,
    ties: Sequence[str] = sequence.DEFAULT_TIES,
) -> DataFrame:
    """Numbered stays of staged transitions, creation times reduced to the earliest."""
    rows = sequence.drop_exact_repeats(transitions) if dedupe else transitions
    first_creates = sequence.earliest_creates(creates) if creates is not None else None
    numbered = sequence.number_transitions(rows, first_creates, ties=ties)
    return intervals.status_intervals(numbered, scope=scope)


def measured_stays(stays_df: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Add ``business_seconds`` and ``elapsed_seconds`` to stays."""
    out = calendar.with_business_seconds(stays_df, "start_time", "stop_time", "business_seconds")
    return out.withColumn("elapsed_seconds", seconds_between("start_time", "stop_time"))


def labelled(measured: DataFrame) -> DataFrame:
    """Add the report's derived columns to measured stays, times kept as timestamps."""
    return measured.select(
        "*",
        labels.transition_label().alias("status"),
        labels.return_flag().alias("return_check"),
        labels.close_date("to_status", "stop_time").alias("close_date"),
        F.col("business_seconds").alias("wrk_t_minstr"),
        F.col("elapsed_seconds").alias("wrk_t_all"),
    )


def format_rows(rows: DataFrame, columns=REPORT_BASE_COLUMNS) -> DataFrame:
    """Project labelled rows onto report columns, printing the times as text."""
    text = {"start_time": format_timestamp("start_time"), "stop_time": format_timestamp("stop_time")}
    return rows.select(*[text[c].alias(c) if c in text else F.col(c) for c in columns])


def report_columns(measured: DataFrame) -> DataFrame:
    """Shape measured stays into the report's columns, before classification."""
    return format_rows(labelled(measured))


def classify(rows: DataFrame, classes: DataFrame, label: str = "status") -> DataFrame:
    """Inner-join rows to the classification table on the exact label.

    Rows whose label is NULL or missing from the table drop out; a label listed
    k times gives k rows.
    """
    table = classes.select(F.col("status").alias("_label"), "minstr_stat", "work_stat")
    return rows.join(table, F.col(label) == F.col("_label"), "inner").drop("_label")


def classified(
    transitions: DataFrame,
    creates: DataFrame | None,
    overrides: DataFrame | None,
    classes: DataFrame,
    scope: str = "issue",
    dedupe: bool = True,
    ties: Sequence[str] = sequence.DEFAULT_TIES,
    calendar: WorkCalendar | None = None,
) -> DataFrame:
    """Classified report rows with every helper column, times still timestamps."""
    cal = calendar or WorkCalendar(transitions.sparkSession, overrides)
    measured = measured_stays(stays(transitions, creates, scope, dedupe, ties), cal)
    return classify(labelled(measured), classes)


def status_time_report(
    transitions: DataFrame,
    creates: DataFrame | None,
    overrides: DataFrame | None,
    classes: DataFrame,
    scope: str = "issue",
    dedupe: bool = True,
    ties: Sequence[str] = sequence.DEFAULT_TIES,
    calendar: WorkCalendar | None = None,
) -> DataFrame:
    """The full report over staged transitions, in the twelve export columns."""
    rows = classified(transitions, creates, overrides, classes, scope, dedupe, ties, calendar)
    return format_rows(rows, st.REPORT_COLUMNS)
