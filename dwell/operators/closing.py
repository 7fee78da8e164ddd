"""When issues are closed for the first time: against a promised time, and as a share over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions.timefns import round_to_second, wall_clock
from dwell.operators.sequence import earliest_creates


def first_closes(transitions: DataFrame, creates: DataFrame, as_of: dt.date) -> DataFrame:
    """Issues created before ``as_of`` with ``closed_at``, their first close since then and before ``as_of``.

    Reopening an issue changes nothing. Only the changes to Closed are joined.
    """
    until = wall_clock(as_of)
    created = earliest_creates(creates).filter(F.col("create_date") < until)
    closes = transitions.filter(F.col("to_status") == st.CLOSED).select("issue_key", round_to_second("stop_time").alias("_closed"))
    counted = F.when((F.col("_closed") >= F.col("create_date")) & (F.col("_closed") < until), F.col("_closed"))
    return created.join(closes, "issue_key", "left").groupBy("issue_key", "create_date").agg(F.min(counted).alias("closed_at"))


def close_deadlines(transitions: DataFrame, creates: DataFrame, calendar, hours: int, as_of: dt.date) -> DataFrame:
    """Each issue's deadline, ``hours`` of business time after its creation, and whether it was kept.

    ``state`` is ``met`` or ``missed`` for closed issues and ``open`` or
    ``overdue`` for the others, as things stood at midnight of ``as_of``.
    """
    due = calendar.with_time_after(first_closes(transitions, creates, as_of), "create_date", hours * 3600, "due_at")
    in_time = F.coalesce("closed_at", wall_clock(as_of)) <= F.col("due_at")
    state = F.when(F.col("closed_at").isNotNull(), F.when(in_time, "met").otherwise("missed")).otherwise(
        F.when(in_time, "open").otherwise("overdue")
    )
    return due.select("issue_key", "create_date", "due_at", "closed_at", state.alias("state"))


def time_to_close_curve(transitions: DataFrame, creates: DataFrame, calendar, as_of: dt.date) -> DataFrame:
    """Per month of creation: the share of issues still unclosed after each number of whole working days.

    Unfinished issues count for as long as they have been watched (the
    Kaplan-Meier estimate), so that slow issues do not drop out of the figures.
    """
    ended = first_closes(transitions, creates, as_of).withColumn("_end", F.coalesce("closed_at", wall_clock(as_of)))
    aged = calendar.with_business_seconds(ended, "create_date", "_end", "_seconds")
    ages = aged.groupBy(
        F.trunc(F.to_date("create_date"), "month").alias("created_month"),
        F.floor(F.col("_seconds") / calendar.length_seconds).alias("age_days"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.count("closed_at").alias("n_closed"))
    # one row per month and age from here on
    month = Window.partitionBy("created_month")
    at_risk = F.sum("_n").over(month.orderBy(F.desc("age_days")))
    closed = ages.withColumn("n_at_risk", at_risk).filter(F.col("n_closed") > 0)
    share = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(month.orderBy("age_days"))
    return closed.select("created_month", "age_days", "n_at_risk", "n_closed", share.alias("open_share"))
