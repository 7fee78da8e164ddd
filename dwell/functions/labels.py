"""Column functions that label and flag transitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.functions.timefns import to_date


def transition_label(from_status="from_status", to_status="to_status") -> Column:
    """``'<from> - <to>'``, the key of the classification table; NULL if a side is NULL."""
    return F.concat(F.col(from_status), F.lit(" - "), F.col(to_status))


def return_flag(from_status="from_status", to_status="to_status") -> Column:
    """Text ``'1'`` for Done -> Returned, else ``'0'``, NULLs included."""
    hit = (F.col(from_status) == F.lit(st.DONE)) & (F.col(to_status) == F.lit(st.RETURNED))
    return F.when(hit, F.lit("1")).otherwise(F.lit("0"))


def close_date(to_status="to_status", rounded_stop="stop_time") -> Column:
    """Date of the rounded stop time of a transition into Closed, else NULL."""
    return F.when(F.col(to_status) == F.lit(st.CLOSED), to_date(rounded_stop))


def _encodable() -> str:
    """Regex for text that Windows-1251 can encode.

    The two longest ranges of its characters (ASCII and most Cyrillic letters)
    make up nearly all text, so they are tried before the many small ones.
    What a range has taken is never given back.
    """
    codes = sorted(map(ord, bytes(range(256)).decode("cp1251", errors="ignore")))
    first = [c for c in codes if c - 1 not in codes]
    last = [c for c in codes if c + 1 not in codes]
    ranges = [f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in sorted(zip(first, last), key=lambda r: r[0] - r[1])]
    return f"\\A(?:[{''.join(ranges[:2])}]++|[{''.join(ranges[2:])}])*+\\z"


_ENCODABLE = _encodable()


def not_windows_1251(c) -> Column:
    """True when the text holds a character Windows-1251 cannot encode; NULL never fails."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~col.rlike(_ENCODABLE), F.lit(False))
