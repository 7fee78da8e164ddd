"""Per-date views of the working calendar over stays and transition dates.

These list or count the dates a stay touches. Listing grows with span length
by nature; counting and trimming use the closed form of ``worktime`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.timefns import iso_weekday, round_to_second, to_date
from dwell.operators.worktime import WorkCalendar, effective_overrides, is_weekday


def span_has_dates(start: str = "start_time", stop: str = "stop_time"):
    """A span has dates when both ends are set and the start date is not after the stop date."""
    s, e = F.col(start), F.col(stop)
    return s.isNotNull() & e.isNotNull() & (to_date(s) <= to_date(e))


def date_series(spans: DataFrame, start: str = "start_time", stop: str = "stop_time") -> DataFrame:
    """One row per span and calendar date it touches, both ends included."""
    days = F.when(span_has_dates(start, stop), F.sequence(to_date(start), to_date(stop)))
    return spans.select("id", F.explode(days).alias("day"))


def expand_working_days(spans: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """One row per span and working date in it; a span with none gives one row with NULL day."""
    dated = calendar.with_working_flag(date_series(spans), "day", "_working")
    hits = dated.filter(F.col("_working")).select("id", "day")
    counted = working_day_count(spans, calendar)
    empty = counted.filter(F.col("n_working_days") == 0).select("id", F.lit(None).cast("date").alias("day"))
    return hits.unionByName(empty)


def working_day_count(spans: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Number of working dates in each span, 0 when there are none; constant cost per span."""
    x = spans.select("id", "start_time", "stop_time").withColumn("_sd", to_date("start_time")).withColumn(
        "_ed_next", F.date_add(to_date("stop_time"), 1)
    )
    x = calendar.annotate(calendar.annotate(x, "_sd", "_s"), "_ed_next", "_e")
    n = F.when(span_has_dates(), F.col("_e_before") - F.col("_s_before")).otherwise(F.lit(0))
    return x.select("id", n.cast("long").alias("n_working_days"))


def working_day_bounds(spans: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """First and last working date of each span, both NULL when it has none; constant cost per span."""
    x = spans.select("id", "start_time", "stop_time").withColumn("_sd", to_date("start_time")).withColumn("_ed", to_date("stop_time"))
    x = calendar.nearest_working_day(x, "_sd", "_first", later=True)
    x = calendar.nearest_working_day(x, "_ed", "_last", later=False)
    some = span_has_dates() & (F.col("_first") <= F.col("_last"))
    return x.select("id", F.when(some, F.col("_first")).alias("first_day"), F.when(some, F.col("_last")).alias("last_day"))


def head_trim(spans: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Business seconds of the first day that passed before the stay began."""
    x = calendar.annotate(spans.withColumn("_sd", to_date("start_time")), "_sd", "_s")
    v = F.when(span_has_dates() & F.col("_s_working"), calendar.clamp_of_day(F.col("start_time"))).otherwise(0)
    return x.select("id", v.cast("long").alias("head_seconds"))


def tail_trim(spans: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Business seconds of the last day that remained after the stay ended."""
    x = calendar.annotate(spans.withColumn("_ed", to_date("stop_time")), "_ed", "_e")
    left = F.lit(calendar.length_seconds) - calendar.clamp_of_day(F.col("stop_time"))
    v = F.when(span_has_dates() & F.col("_e_working"), left).otherwise(0)
    return x.select("id", v.cast("long").alias("tail_seconds"))


def transition_dates(transitions: DataFrame) -> DataFrame:
    """Distinct dates of the non-null stop times, rounded to the second first."""
    return (
        transitions.filter(F.col("stop_time").isNotNull())
        .select(to_date(round_to_second("stop_time")).alias("day"))
        .distinct()
    )


def is_working_day(dates: DataFrame, calendar: WorkCalendar) -> DataFrame:
    return calendar.with_working_flag(dates, "day", "is_working").select("day", "is_working")


def weekday_of(dates: DataFrame) -> DataFrame:
    return dates.select("day", iso_weekday("day").alias("iso_weekday"), (~is_weekday(F.col("day"))).alias("is_weekend"))


def override_default(overrides: DataFrame) -> DataFrame:
    """Each distinct calendar entry with its effective flag, the weekday rule filling NULLs."""
    rows = overrides.select("day", "is_working").distinct()
    return rows.select("day", "is_working", F.coalesce(F.col("is_working"), is_weekday(F.col("day"))).alias("effective"))


def join_overrides(dates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each date with its non-null override, NULL when there is none."""
    eff = effective_overrides(overrides)
    return dates.join(eff, "day", "left").select("day", "is_working")
