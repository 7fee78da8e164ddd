"""Business time under a working-day calendar.

A date is working when the calendar overrides say so, else when it is Monday
to Friday. The business day opens at 09:00 and lasts nine hours. With
``before(d)`` the number of working dates earlier than ``d`` and
``c(t) = clamp(seconds_of_day(t) - open, 0, length)``::

    W(t) = length * before(date(t)) + (c(t) if date(t) is working else 0)
    business(start, stop) = W(stop) - W(start)   if both set and date(start) <= date(stop)
                          = 0                    otherwise

``before(d)`` is a closed-form Monday-to-Friday count plus a correction taken
from a dense table over the override span only, so the cost per stay is
constant whatever its length, and any date works, not just a fixed range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions.timefns import seconds_of_day, to_date

# A Monday: weekday arithmetic counts from here.
_MONDAY = dt.date(1970, 1, 5)
# The calendar table holds a row for each day that the overrides span, and every task gets it; a longer span means a wrong date.
MAX_SPAN_DAYS = 400_000


def _days(d: Column) -> Column:
    return F.datediff(d, F.lit(_MONDAY)).cast("long")


def is_weekday(d: Column) -> Column:
    """Monday to Friday, computed without locale or session time zone."""
    return F.pmod(_days(d), F.lit(7)) < 5


def weekday_near(d: Column, later: bool) -> Column:
    """``d`` if it is Monday to Friday, else the Monday after (``later``) or the Friday before."""
    past_friday = F.greatest(F.pmod(_days(d), F.lit(7)) - 4, F.lit(0)).cast("int")
    return F.date_add(d, F.when(past_friday > 0, 3 - past_friday).otherwise(0).cast("int")) if later else F.date_sub(d, past_friday)


def weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday dates from 1970-01-05 up to, not including, ``d``."""
    days = _days(d)
    rem = F.pmod(days, F.lit(7))
    return ((days - rem) / 7).cast("long") * 5 + F.least(rem, F.lit(5)).cast("long")


def weekday_after(count: Column) -> Column:
    """The Monday-to-Friday date with ``count`` others from 1970-01-05 up to it; the inverse of ``weekdays_before``."""
    return F.date_add(F.lit(_MONDAY), (F.floor(count / 5) * 7 + F.pmod(count, F.lit(5))).cast("int"))


def effective_overrides(overrides: DataFrame) -> DataFrame:
    """One ``(day, is_working)`` per day with a non-null override; repeats count once."""
    return (
        overrides.filter(F.col("day").isNotNull() & F.col("is_working").isNotNull())
        .groupBy("day")
        .agg(F.max("is_working").alias("is_working"))
    )


class WorkCalendar:
    """Working dates (Monday to Friday plus overrides) and business hours."""

    def __init__(
        self,
        spark: SparkSession,
        overrides: DataFrame | None = None,
        open_seconds: int = st.DAY_OPEN_SECONDS,
        length_seconds: int = st.DAY_LENGTH_SECONDS,
    ):
        self.spark = spark
        self.open_seconds = open_seconds
        self.length_seconds = length_seconds
        self.table = None
        self.lo = self.hi = None
        self.extra_days = 0  # working days that all overrides add, less those that they take
        if overrides is None:
            return
        eff = effective_overrides(overrides)
        extra = F.sum(F.col("is_working").cast("int") - is_weekday(F.col("day")).cast("int"))
        bounds = eff.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), extra.alias("extra")).first()
        if bounds is None or bounds["lo"] is None:
            return
        self.lo, self.hi = bounds["lo"], bounds["hi"] + dt.timedelta(days=1)
        self.extra_days = bounds["extra"]
        span = (self.hi - self.lo).days + 1
        if span > MAX_SPAN_DAYS:
            raise ValueError(f"calendar overrides span {self.lo} to {self.hi}; one of these dates must be wrong")
        days = spark.range(0, span).select(F.date_add(F.lit(self.lo), F.col("id").cast("int")).alias("day"))
        dense = days.join(F.broadcast(eff), "day", "left").select(
            "day",
            (
                F.coalesce(F.col("is_working").cast("int"), is_weekday(F.col("day")).cast("int"))
                - is_weekday(F.col("day")).cast("int")
            ).alias("delta"),
        )
        w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        working = F.when(is_weekday(F.col("day")).cast("int") + F.col("delta") == 1, F.col("day"))
        up_to, from_here = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(0, Window.unboundedFollowing)
        table = dense.select(
            F.col("day").alias("_cal_day"),
            F.coalesce(F.max(working).over(up_to), weekday_near(F.date_sub(F.lit(self.lo), 1), later=False)).alias("_cal_last"),
            F.coalesce(F.min(working).over(from_here), weekday_near(F.date_add(F.lit(self.hi), 1), later=True)).alias("_cal_next"),
            F.col("delta").alias("_cal_delta"),
            F.coalesce(F.sum("delta").over(w), F.lit(0)).cast("long").alias("_cal_corr"),
        )
        # The table covers only the override span (checked above), a few thousand rows at most
        # in practice; it is cheaper to rebuild in each plan than to write out.
        self.table = F.broadcast(table)

    def annotate(self, df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        """Add ``<prefix>_working`` (boolean) and ``<prefix>_before`` (long) for a date column."""
        d = F.col(date_col)
        wk = is_weekday(d)
        if self.table is None:
            return df.withColumn(f"{prefix}_working", F.when(d.isNotNull(), wk)).withColumn(
                f"{prefix}_before", weekdays_before(d)
            )
        key = f"_{prefix}_cal_key"
        clamped = F.least(F.greatest(d, F.lit(self.lo)), F.lit(self.hi))
        counts = self.table.select("_cal_day", "_cal_delta", "_cal_corr")
        joined = df.withColumn(key, clamped).join(counts, F.col(key) == F.col("_cal_day"), "left")
        in_span = (d >= F.lit(self.lo)) & (d <= F.lit(self.hi))
        delta = F.when(in_span, F.col("_cal_delta")).otherwise(F.lit(0))
        working = F.when(d.isNotNull(), (wk.cast("int") + delta) == 1)
        before = weekdays_before(d) + F.col("_cal_corr")
        return joined.withColumn(f"{prefix}_working", working).withColumn(f"{prefix}_before", before).drop(
            key, "_cal_day", "_cal_delta", "_cal_corr"
        )

    def nearest_working_day(self, df: DataFrame, date_col: str, out: str, later: bool) -> DataFrame:
        """Add ``out``: the date itself if it is working, else the next (``later``) or the last working day."""
        d = F.col(date_col)
        plain = weekday_near(d, later)
        if self.table is None:
            return df.withColumn(out, plain)
        found = "_cal_next" if later else "_cal_last"
        table = self.table.select("_cal_day", found)
        joined = df.withColumn("_near", F.least(F.greatest(d, F.lit(self.lo)), F.lit(self.hi))).join(table, F.col("_near") == F.col("_cal_day"), "left")
        apart = lambda day: (day < F.lit(self.lo)) | (day > F.lit(self.hi))  # from all overrides
        return joined.withColumn(out, F.when(apart(d) & apart(plain), plain).otherwise(F.col(found))).drop("_near", "_cal_day", found)

    def clamp_of_day(self, t: Column) -> Column:
        """``c(t)``: business seconds of ``t``'s own day that passed before ``t``."""
        return F.least(
            F.greatest(seconds_of_day(t) - F.lit(self.open_seconds), F.lit(0)), F.lit(self.length_seconds)
        ).cast("long")

    def with_business_seconds(self, df: DataFrame, start: str, stop: str, out: str = "business_seconds") -> DataFrame:
        """Add ``out``: business seconds from ``start`` to ``stop`` (see the module docstring)."""
        s, e = F.col(start), F.col(stop)
        x = df.withColumn("_bs_sd", to_date(s)).withColumn("_bs_ed", to_date(e))
        x = self.annotate(x, "_bs_sd", "_bs_s")
        x = self.annotate(x, "_bs_ed", "_bs_e")
        length = F.lit(self.length_seconds)

        def w_of(t: Column, p: str) -> Column:
            return length * F.col(f"{p}_before") + F.when(F.col(f"{p}_working"), self.clamp_of_day(t)).otherwise(0)

        value = F.when(
            s.isNull() | e.isNull() | (F.col("_bs_sd") > F.col("_bs_ed")), F.lit(0).cast("long")
        ).otherwise((w_of(e, "_bs_e") - w_of(s, "_bs_s")).cast("long"))
        return x.withColumn(out, value).drop(
            "_bs_sd", "_bs_ed", "_bs_s_working", "_bs_s_before", "_bs_e_working", "_bs_e_before"
        )

    def with_time_after(self, df: DataFrame, start: str, seconds: int, out: str) -> DataFrame:
        """Add ``out``: the earliest time at which ``seconds`` (above 0) of business time have passed since ``start``.

        The working day on which they run out is looked up by its number, so
        the cost does not grow with ``seconds``.
        """
        x = self.annotate(df.withColumn("_ta_day", to_date(F.col(start))), "_ta_day", "_ta")
        passed = F.when(F.col("_ta_working"), self.clamp_of_day(F.col(start))).otherwise(0)
        x = x.withColumn("_ta_sum", self.length_seconds * F.col("_ta_before") + passed + seconds)
        number = F.floor((F.col("_ta_sum") - 1) / self.length_seconds)
        x = x.withColumn("_ta_number", number)
        day = weekday_after(F.col("_ta_number"))
        if self.table is not None:
            working = is_weekday(F.col("_cal_day")).cast("int") + F.col("_cal_delta") == 1
            numbered = self.table.filter(working).select(
                F.col("_cal_day").alias("_ta_found"), (weekdays_before(F.col("_cal_day")) + F.col("_cal_corr")).alias("_ta_number")
            )
            x = x.join(F.broadcast(numbered), "_ta_number", "left")
            early = F.col("_ta_number") < weekdays_before(F.lit(self.lo))
            day = F.coalesce("_ta_found", F.when(early, day).otherwise(weekday_after(F.col("_ta_number") - self.extra_days)))
        of_day = self.open_seconds + F.col("_ta_sum") - F.col("_ta_number") * self.length_seconds
        time = day.cast("timestamp_ntz") + F.make_dt_interval(secs=of_day.cast("decimal(18,6)"))
        return x.select(*df.columns, time.alias(out))

    def with_working_flag(self, df: DataFrame, date_col: str, out: str = "is_working") -> DataFrame:
        """Add ``out``: whether the date is a working day."""
        x = self.annotate(df, date_col, "_wf")
        return x.withColumnRenamed("_wf_working", out).drop("_wf_before")
