"""Selecting the issues a monthly report covers.

The download selected, on the tracker, the issues of two projects, without
sub-tasks or the test label, that moved to Closed during the previous month,
oldest first and at most 200,000. Here each of those predicates is a
DataFrame operator over an issue table and the staged transitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions.timefns import wall_clock
from dwell.operators.sequence import global_rank


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """``[lo, hi)``: the first day of the month before ``as_of`` and of its own month."""
    hi = as_of.replace(day=1)
    lo = (hi - dt.timedelta(days=1)).replace(day=1)
    return lo, hi


def filter_projects(issues: DataFrame, projects: Sequence[str] = st.REPORTED_PROJECTS) -> DataFrame:
    """Issues whose project is exactly one of ``projects``."""
    return issues.filter(F.col("project").isin(list(projects)))


def filter_issue_type(issues: DataFrame, excluded: str = st.EXCLUDED_ISSUE_TYPE) -> DataFrame:
    """Issues whose type is not exactly ``excluded``; a NULL type is kept."""
    return issues.filter(F.col("issuetype").isNull() | (F.col("issuetype") != F.lit(excluded)))


def without_label(label: str = st.TEST_LABEL) -> Column:
    """True unless the labels hold an element exactly equal to ``label``."""
    return ~F.coalesce(F.exists(F.col("labels"), lambda x: x == F.lit(label)), F.lit(False))


def filter_saved(issues: DataFrame, label: str = st.TEST_LABEL) -> DataFrame:
    """The saved filter of the download: leave out issues carrying the test label."""
    return issues.filter(without_label(label))


def closed_keys(transitions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Distinct keys with a change to exactly Closed at an unrounded time in ``[lo, hi)``."""
    t = transitions
    hit = (
        (F.col("to_status") == F.lit(st.CLOSED))
        & (F.col("stop_time") >= wall_clock(lo))
        & (F.col("stop_time") < wall_clock(hi))
    )
    return t.filter(hit).select("issue_key").distinct()


def closed_in_period(issues: DataFrame, transitions: DataFrame, as_of: dt.date) -> DataFrame:
    """Issues that moved to Closed during the month before ``as_of``, each once."""
    lo, hi = month_bounds(as_of)
    return issues.join(closed_keys(transitions, lo, hi), "issue_key", "left_semi")


def oldest_issues(issues: DataFrame, n: int = st.RESULT_CAP, name: str = "rank") -> DataFrame:
    """The first ``n`` issues by creation time, then key (NULL times last), with their rank."""
    order = [F.col("created").asc_nulls_last(), F.col("issue_key").asc_nulls_last(), F.col("issue_id").asc_nulls_last()]
    return global_rank(issues, order, name).filter(F.col(name) <= n)


def reported_issues(
    issues: DataFrame,
    projects: Sequence[str] = st.REPORTED_PROJECTS,
    excluded: str = st.EXCLUDED_ISSUE_TYPE,
    label: str = st.TEST_LABEL,
) -> DataFrame:
    """Issues that a report covers if they close in its month: ``issue_key, issue_id, created``."""
    picked = filter_saved(filter_issue_type(filter_projects(issues, projects), excluded), label)
    return picked.select("issue_key", "issue_id", "created")


def monthly_cohort(
    issues: DataFrame,
    transitions: DataFrame,
    as_of: dt.date,
    projects: Sequence[str] = st.REPORTED_PROJECTS,
    excluded: str = st.EXCLUDED_ISSUE_TYPE,
    label: str = st.TEST_LABEL,
    cap: int | None = None,
) -> DataFrame:
    """Issues to report for the month before ``as_of``: ``issue_key, issue_id, created``.

    All of them, or the oldest ``cap``.
    """
    picked = closed_in_period(reported_issues(issues, projects, excluded, label), transitions, as_of)
    return picked if cap is None else oldest_issues(picked, cap, "_rank").drop("_rank")


def monthly_cohorts(
    issues: DataFrame,
    transitions: DataFrame,
    months: Sequence[dt.date],
    projects: Sequence[str] = st.REPORTED_PROJECTS,
    excluded: str = st.EXCLUDED_ISSUE_TYPE,
    label: str = st.TEST_LABEL,
    cap: int | None = None,
) -> DataFrame:
    """The cohorts of many months at once: ``report_month, issue_key, issue_id, created``.

    One pass pairs each issue with the months it closed in, and one global rank
    over ``(month, created, key)`` applies the cap within each month.
    """
    first, last = min(months), max(months)
    lo = wall_clock(first)
    hi = wall_clock((last.replace(day=28) + dt.timedelta(days=4)).replace(day=1))
    closes = (
        transitions.filter(
            (F.col("to_status") == F.lit(st.CLOSED)) & (F.col("stop_time") >= lo) & (F.col("stop_time") < hi)
        )
        .select(F.trunc(F.col("stop_time").cast("date"), "month").alias("report_month"), "issue_key")
        .filter(F.col("report_month").isin(list(months)))
        .distinct()
    )
    pairs = closes.join(reported_issues(issues, projects, excluded, label), "issue_key")
    if cap is None:
        return pairs
    order = [F.col("report_month"), F.col("created").asc_nulls_last(), F.col("issue_key").asc_nulls_last(), F.col("issue_id").asc_nulls_last()]
    ranked = global_rank(pairs, order, "_rank")
    firsts = ranked.groupBy("report_month").agg(F.min("_rank").alias("_first"))
    within = ranked.join(F.broadcast(firsts), "report_month").withColumn("_in_month", F.col("_rank") - F.col("_first") + 1)
    return within.filter(F.col("_in_month") <= cap).select("report_month", "issue_key", "issue_id", "created")
