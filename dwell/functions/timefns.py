"""Column functions for tracker times.

Timestamps are zone-less wall-clock values (``TIMESTAMP_NTZ``). Every function
here avoids the session time zone: rounding, formatting and differences are done
with interval arithmetic and casts, never ``date_format`` or ``date_trunc``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _seconds(text: str) -> Column:
    return F.expr(f"INTERVAL '{text}' SECOND")


# Tracker time text: date, 'T', time, optional fraction, then a +hhmm/-hhmm offset.
TRACKER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{4}$"


def wall_clock(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal. ``F.lit`` of a Python datetime would be a zoned
    timestamp, read in the machine's zone; text cast to ``TIMESTAMP_NTZ`` is not."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_second(c) -> Column:
    """Round to the nearest whole second, exactly half a second going up."""
    # counted from before any date, so that dropping the fraction always rounds down
    early = wall_clock("-9999-01-01 00:00:00")
    return early + seconds_between(early, _col(c) + _seconds("0.5")) * _seconds("1")


def to_date(c) -> Column:
    """Calendar date of a timestamp."""
    return _col(c).cast("date")


def seconds_between(start, stop) -> Column:
    """``stop - start`` in whole seconds, signed; NULL if either side is NULL."""
    return (_col(stop) - _col(start)).cast("long")


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 wall-clock time."""
    return seconds_between(wall_clock(EPOCH), c)


def from_epoch_seconds(c) -> Column:
    """Inverse of :func:`epoch_seconds`, giving ``TIMESTAMP_NTZ``."""
    return wall_clock(EPOCH) + _col(c) * _seconds("1")


def seconds_of_day(c) -> Column:
    """Seconds since midnight of a timestamp (fraction dropped)."""
    t = _col(c)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))).cast("long")


def parse_wall_clock(c) -> Column:
    """Parse tracker time text into wall-clock time, ignoring the UTC offset.

    ``2025-03-01T10:00:00.400+0300`` gives ``2025-03-01 10:00:00.4``. Text not in
    that form, or naming a time that does not exist, gives NULL.
    """
    text = _col(c)
    local = F.regexp_replace(text, r"[+-]\d{4}$", "")
    return F.when(text.rlike(TRACKER_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def format_timestamp(c) -> Column:
    """Report text ``YYYY-MM-DD HH:MM:SS`` of an already rounded time."""
    return _col(c).cast("string")


def format_duration(c) -> Column:
    """Print seconds as ``[-]HH:MM:SS`` with hours beyond 24 (``153:00:00``)."""
    s = _col(c).cast("long")
    a = F.abs(s)
    hours = (a / 3600).cast("long")

    def two_digits(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    return F.concat(
        F.when(s < 0, "-").otherwise(""),
        F.when(hours < 10, two_digits(hours)).otherwise(hours.cast("string")),
        F.lit(":"), two_digits(((a % 3600) / 60).cast("long")), F.lit(":"), two_digits(a % 60),
    )


def iso_weekday(c) -> Column:
    """ISO weekday of a date: Monday 1 to Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


def previous_month_bounds(as_of) -> tuple[Column, Column]:
    """``[lo, hi)``: the first day of the month before ``as_of`` and of its own month."""
    d = _col(as_of).cast("date")
    return F.trunc(F.add_months(d, -1), "month"), F.trunc(d, "month")


def monthly_table_name(as_of) -> Column:
    """``full_result_<english month>_<yyyy>`` of the month before ``as_of``."""
    lo, _ = previous_month_bounds(as_of)
    return F.concat(F.lit("full_result_"), F.lower(F.date_format(lo, "MMMM")), F.lit("_"), F.date_format(lo, "yyyy"))


_EPOCH_DATE = dt.date(1970, 1, 1)


def epoch_micros(c) -> Column:
    """Exact microseconds since 1970-01-01 00:00:00 wall-clock time."""
    t = _col(c)
    days = F.datediff(t.cast("date"), F.lit(_EPOCH_DATE)).cast("long")
    within = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (
        F.extract(F.lit("SECOND"), t) * 1_000_000
    ).cast("long")
    return days * 86_400_000_000 + within


def from_epoch_micros(c) -> Column:
    """Inverse of :func:`epoch_micros`, giving ``TIMESTAMP_NTZ``."""
    return wall_clock(EPOCH) + _col(c) * _seconds("0.000001")
