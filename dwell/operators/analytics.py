"""Summaries over stays and report rows, and data-quality listings of the staging tables.

Every grouping here is a hash aggregation with a map-side partial step, so a
hot issue, author or label is pre-combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions import labels
from dwell.functions.timefns import month_start, round_to_second, seconds_between, seconds_of_day, to_date

# Accuracy asked of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def issue_status_totals(measured: DataFrame) -> DataFrame:
    """Per issue and from-status: stays, business seconds and non-null elapsed seconds."""
    return measured.groupBy("issue_key", "from_status").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.sum("business_seconds").cast("long").alias("business_seconds"),
        F.sum("elapsed_seconds").cast("long").alias("elapsed_seconds"),
    )


def _report_sums(grouped, *extra) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("return_check") == "1", 1).otherwise(0)).cast("long").alias("n_returns"),
        F.sum("wrk_t_minstr").cast("long").alias("business_seconds"),
        F.sum("wrk_t_all").cast("long").alias("elapsed_seconds"),
        *extra,
    )


def person_month_totals(rows: DataFrame) -> DataFrame:
    """Per author and month of the rounded stop: rows, returns and time."""
    out = _report_sums(rows.groupBy("person_name", month_start("stop_time").alias("month")))
    return out.select("person_name", "month", "n_rows", "n_returns", "business_seconds", "elapsed_seconds")


def status_class_totals(rows: DataFrame) -> DataFrame:
    """Per month and transition class: rows and time."""
    out = rows.groupBy(month_start("stop_time").alias("month"), "minstr_stat", "work_stat").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("wrk_t_minstr").cast("long").alias("business_seconds"),
        F.sum("wrk_t_all").cast("long").alias("elapsed_seconds"),
    )
    return out


def cohort_issue_summary(rows: DataFrame) -> DataFrame:
    """Per issue: rows, time worked and elapsed, returns and the last close date."""
    out = _report_sums(rows.groupBy("issue_key"), F.max("close_date").alias("last_close_date"))
    return out.select("issue_key", "n_rows", "business_seconds", "elapsed_seconds", "n_returns", "last_close_date")


def unmapped_status_labels(numbered: DataFrame, classes: DataFrame) -> DataFrame:
    """Labels the classification table lacks (NULL included), with rows and distinct issues."""
    known = classes.select(F.col("status").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    rows = numbered.select("issue_key", labels.transition_label().alias("status"))
    missing = rows.join(known, F.col("status") == F.col("_known"), "left_anti")
    per_issue = missing.groupBy("status", "issue_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_issue.groupBy("status").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_issues")
    )


def status_duration_quantiles(rows: DataFrame) -> DataFrame:
    """Per label: exact row count and approximate median and 90th percentile of business time."""
    q = F.percentile_approx("wrk_t_minstr", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select(
        "status", "n_rows", F.col("_q")[0].cast("long").alias("p50_business"), F.col("_q")[1].cast("long").alias("p90_business")
    )


def approx_distinct_issues_per_person(transitions: DataFrame) -> DataFrame:
    """Per login: exact rows and its number of distinct issues.

    A sketch cannot promise a relative error for every login: on small groups
    one hash collision already costs 1/n. The count is therefore exact, done in
    two aggregations (distinct login-issue pairs, pre-combined on the map side,
    then a count per login), so a login behind many rows never gathers them in
    one task.
    """
    rows = transitions.filter(F.col("jira_login").isNotNull())
    pairs = rows.groupBy("jira_login", "issue_key").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("jira_login").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count("issue_key").cast("double").alias("approx_issues"),
    )


def reversed_stays(measured: DataFrame) -> DataFrame:
    """Stays that end before they start."""
    s, e = F.col("start_time"), F.col("stop_time")
    return measured.filter(s.isNotNull() & e.isNotNull() & (e < s)).select(
        "id", "issue_key", "start_time", "stop_time", "elapsed_seconds", "business_seconds"
    )


def conflicting_creates(creates: DataFrame) -> DataFrame:
    """Issues whose staged creation rows give two or more distinct times."""
    per_time = creates.groupBy("issue_key", "create_date").agg(F.count(F.lit(1)).alias("_n"))
    out = per_time.groupBy("issue_key").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count("create_date").alias("n_distinct"),
        F.min("create_date").alias("earliest"),
        F.max("create_date").alias("latest"),
    )
    return out.filter(F.col("n_distinct") >= 2)


def transitions_without_creates(transitions: DataFrame, creates: DataFrame) -> DataFrame:
    """Issues with transitions but no non-null creation time."""
    per_issue = transitions.groupBy("issue_key").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = creates.groupBy("issue_key").agg(F.count("create_date").alias("_n_times"))
    joined = per_issue.join(keys, "issue_key", "left")
    return joined.filter(F.coalesce(F.col("_n_times"), F.lit(0)) == 0).select(
        "issue_key", "n_rows", F.col("_n_times").isNotNull().alias("has_key_row")
    )


def export_encoding_problems(rows: DataFrame) -> DataFrame:
    """Report rows whose text Windows-1251 cannot encode, with the first failing column."""
    checked = ("issue_key", "person_name", "status", "minstr_stat", "work_stat")
    first = F.lit(None).cast("string")
    for c in reversed(checked):
        first = F.when(labels.not_windows_1251(c), F.lit(c)).otherwise(first)
    return rows.select("id", "issue_key", "person_name", first.alias("bad_column")).filter(
        F.col("bad_column").isNotNull()
    )


def issue_cycle_times(numbered: DataFrame, calendar) -> DataFrame:
    """Per issue that closed: creation, first close and the business and wall-clock time between.

    One aggregation per issue finds its first id and its first transition into
    exactly Closed; ids are consecutive within an issue, so the number of
    transitions up to that close follows from the two ids without a join.
    """
    closed = F.when(F.col("to_status") == F.lit(st.CLOSED), F.struct(F.col("id").alias("id"), F.col("stop_rounded").alias("t")))
    per_issue = numbered.groupBy("issue_key").agg(
        F.min("id").alias("_first_id"),
        F.min(closed).alias("_close"),
        F.max("create_date").alias("create_date"),
    )
    done = per_issue.filter(F.col("_close").isNotNull()).select(
        "issue_key",
        "create_date",
        F.col("_close")["t"].alias("first_close"),
        (F.col("_close")["id"] - F.col("_first_id") + 1).alias("n_transitions"),
    )
    measured = calendar.with_business_seconds(done, "create_date", "first_close", "business_seconds")
    return measured.select(
        "issue_key",
        "create_date",
        "first_close",
        "n_transitions",
        "business_seconds",
        seconds_between("create_date", "first_close").alias("elapsed_seconds"),
    )


def author_hour_profile(transitions: DataFrame, calendar) -> DataFrame:
    """Per login and hour of day of the rounded stop time: changes, and those inside business hours.

    A change is inside business hours when its date is a working day and its
    time of day lies in the open part of the day (09:00 to 18:00 by default).
    One partial aggregation per (login, hour): a busy login pre-combines map-side.
    """
    t = transitions.filter(F.col("jira_login").isNotNull() & F.col("stop_time").isNotNull()).select(
        "jira_login", round_to_second("stop_time").alias("_t")
    )
    t = calendar.with_working_flag(t.withColumn("_d", to_date("_t")), "_d", "_working")
    tod = seconds_of_day(F.col("_t"))
    inside = F.col("_working") & (tod >= calendar.open_seconds) & (tod < calendar.open_seconds + calendar.length_seconds)
    return t.groupBy("jira_login", F.hour("_t").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum(inside.cast("long")).alias("n_in_business_hours"),
    )
