"""Where issues are now, how they got there, and where their histories have gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions.timefns import round_to_second, seconds_between
from dwell.operators.sequence import DEFAULT_TIES

PATH_SEPARATOR = " > "
UNKNOWN_STATUS = "?"


def _last_first(names: Sequence[str]) -> Column:
    """A struct whose maximum is the row that the numbering puts last: NULL sorts after every value."""
    parts = []
    for c in names:
        parts += [F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def current_status_ages(transitions: DataFrame, creates: DataFrame, calendar, as_of: dt.date) -> DataFrame:
    """Unfinished issues at midnight of ``as_of``: status, since when, and the time spent in it so far.

    An issue without an earlier change is New since its creation; one that did
    not exist yet has no row. A single aggregation per issue reads both tables,
    so no history is sorted or gathered.
    """
    until = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    changes = transitions.filter(F.col("stop_time") < until).select(
        "issue_key", _last_first(["stop_time", *DEFAULT_TIES]).alias("_last"), F.lit(None).cast("timestamp_ntz").alias("create_date")
    )
    created = creates.select("issue_key", F.lit(None).cast(changes.schema["_last"].dataType).alias("_last"), "create_date")
    per_issue = changes.union(created).groupBy("issue_key").agg(F.max("_last").alias("_last"), F.min("create_date").alias("create_date"))
    moved = F.col("_last").isNotNull()
    now = per_issue.filter(moved | (F.col("create_date") < until)).select(
        "issue_key",
        F.when(moved, F.col("_last.to_status")).otherwise(st.NEW).alias("status"),
        F.when(moved, round_to_second(F.col("_last.stop_time"))).otherwise(F.col("create_date")).alias("since"),
        until.alias("_until"),
    )
    waiting = now.filter(~F.col("status").eqNullSafe(st.CLOSED))
    measured = calendar.with_business_seconds(waiting, "since", "_until", "business_seconds")
    return measured.select("issue_key", "status", "since", "business_seconds", seconds_between("since", "_until").alias("elapsed_seconds"))


def history_breaks(numbered: DataFrame, index: DataFrame) -> DataFrame:
    """Changes that do not start from the status before them, and issues that the index shows in another final status.

    ``numbered`` carries the previous row's ``to_status``. Changes without a
    time are left out; they are an issue's last ones, so the others keep their
    predecessor.
    """
    timed = numbered.filter(F.col("stop_time").isNotNull())
    follows = F.coalesce(F.col("prev_same_issue"), F.lit(False))
    starts = timed.select(
        "id",
        F.when(follows, "middle").otherwise("start").alias("kind"),
        "issue_key",
        F.when(follows, F.col("prev_to_status")).otherwise(st.NEW).alias("expected"),
        F.col("from_status").alias("found"),
    )
    last = timed.groupBy("issue_key").agg(F.max(F.struct("id", "to_status")).alias("_last"))
    ends = last.join(index.select("issue_key", F.col("status").alias("found")).distinct(), "issue_key").select(
        F.col("_last.id").alias("id"), F.lit("end").alias("kind"), "issue_key", F.col("_last.to_status").alias("expected"), "found"
    )
    return starts.union(ends).filter(~F.col("expected").eqNullSafe(F.col("found")))


def status_paths(numbered: DataFrame, calendar) -> DataFrame:
    """The ways through the statuses that closed issues take: how many take each, and their median business time.

    Issues are grouped by a digest of their steps, which adds up row by row. The
    text of a path is put together once, from the history of one issue that took it.
    """
    issues = numbered.groupBy("issue_key").agg(
        F.min("id").alias("_first"), F.max(F.struct("id", "to_status", "stop_rounded")).alias("_last"), F.max("create_date").alias("create_date")
    )
    issues = issues.filter(F.col("_last.to_status") == st.CLOSED).withColumnRenamed("issue_key", "_key")
    same = F.col("issue_key").eqNullSafe(F.col("_key"))
    named = lambda c: F.coalesce(F.col(c), F.lit(UNKNOWN_STATUS)).alias(c)
    steps = numbered.select("issue_key", "id", named("from_status"), named("to_status")).join(issues.select("_key", "_first"), same)
    # only the first step's from-status is part of the path
    place = F.col("id") - F.col("_first")
    parts = [place, F.when(place == 0, F.col("from_status")), F.col("to_status")]
    digests = steps.groupBy("issue_key").agg(*(F.bit_xor(F.xxhash64(F.lit(seed), *parts)).alias(f"_digest{seed}") for seed in (1, 2)))
    closed = issues.withColumn("_closed", F.col("_last.stop_rounded")).join(digests, same)
    measured = calendar.with_business_seconds(closed, "create_date", "_closed", "_seconds")
    known = F.col("create_date").isNotNull() & F.col("_closed").isNotNull()
    taken = measured.groupBy("_digest1", "_digest2").agg(
        F.min("_first").alias("_example"),
        F.count(F.lit(1)).alias("n_issues"),
        F.median(F.when(known, F.col("_seconds"))).alias("median_business_seconds"),
    )
    example = steps.join(taken.select(F.col("_example").alias("_first")), "_first").groupBy("_first").agg(
        F.sort_array(F.collect_list(F.struct("id", "from_status", "to_status"))).alias("_steps")
    )
    path = F.concat_ws(PATH_SEPARATOR, F.col("_steps")[0]["from_status"], F.col("_steps")["to_status"])
    return taken.join(example, F.col("_example") == F.col("_first")).select(path.alias("path"), "n_issues", "median_business_seconds")


def daily_status_backlog(transitions: DataFrame, creates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many issues are in each status at the end of every day from ``first`` to ``last``.

    Each issue keeps its last change of a day, which moves it from one status
    to another; the moves add up to the counts. So an issue costs at most one
    row per day on which it changes, and each status one row per day.
    """
    final = F.max(_last_first(["stop_time", *DEFAULT_TIES])).alias("_last")
    changes = transitions.filter(F.col("stop_time").isNotNull()).groupBy("issue_key", F.to_date("stop_time").alias("day")).agg(final)
    created = creates.filter(F.col("create_date").isNotNull()).groupBy("issue_key").agg(F.to_date(F.min("create_date")).alias("day"))
    states = changes.select("issue_key", "day", F.lit(1).alias("_changed"), F.col("_last.to_status").alias("status")).union(
        created.select("issue_key", "day", F.lit(0), F.lit(st.NEW))
    )
    # a creation time counts only until the first change
    history = Window.partitionBy("issue_key").orderBy("day", "_changed")
    before = states.withColumn("_began", F.max("_changed").over(history.rowsBetween(Window.unboundedPreceding, -1)))
    moves = before.filter((F.col("_changed") == 1) | (F.coalesce("_began", F.lit(0)) == 0)).select(
        "day", "status", F.lag("status").over(history).alias("_left"), F.lag("day").over(history).isNotNull().alias("_known")
    )
    day = F.greatest("day", F.lit(first)).alias("day")
    entered = moves.select(day, "status", F.lit(1).alias("n"))
    left = moves.filter("_known").select(day, F.col("_left").alias("status"), F.lit(-1).alias("n"))
    sums = entered.union(left).filter(F.col("day") <= F.lit(last)).groupBy("day", "status").agg(F.sum("n").alias("n"))
    days = Window.partitionBy("status").orderBy("day")
    spans = sums.select(
        "day", "status", F.sum("n").over(days).alias("n_issues"), F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last)).alias("_until")
    )
    return spans.filter(F.col("n_issues") > 0).select(F.explode(F.sequence("day", "_until")).alias("day"), "status", "n_issues")
