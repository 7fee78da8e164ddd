"""Rounding and wall-clock parsing on random values, against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.functions import timefns

TIMES = st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2100, 12, 31))


def _round(t):
    return (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)


@settings(max_examples=3, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_round_to_second_matches_python(spark, times):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i long, t timestamp_ntz")
    got = {r["i"]: r["r"] for r in df.select("i", timefns.round_to_second("t").alias("r")).collect()}
    assert got == {i: _round(t) for i, t in enumerate(times)}


def _text(t, frac_digits, offset):
    frac = f".{t.microsecond:06d}"[: frac_digits + 1] if frac_digits else ""
    return t.strftime("%Y-%m-%dT%H:%M:%S") + frac + offset


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(TIMES, st.integers(0, 6), st.sampled_from(["+0300", "+0000", "+0500", "-0130"])), min_size=1, max_size=100),
       st.lists(st.text(alphabet="0123456789-T:.+ ", max_size=30), max_size=50))
def test_parse_wall_clock_matches_python(spark, good, noise):
    rows = [(_text(t, d, o), t.replace(microsecond=int(f"{t.microsecond:06d}"[:d].ljust(6, "0")) if d else 0)) for t, d, o in good]

    def plain(text):
        import re

        if not re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{4}$", text):
            return None
        body = text[:-5]
        if "." in body:
            head, frac = body.split(".")
            body = head + "." + frac[:6].ljust(6, "0")
        try:
            return dt.datetime.fromisoformat(body)
        except ValueError:
            return None

    rows += [(s, plain(s)) for s in noise]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(rows)], "i long, s string")
    got = {r["i"]: r["p"] for r in df.select("i", timefns.parse_wall_clock("s").alias("p")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(rows)}
