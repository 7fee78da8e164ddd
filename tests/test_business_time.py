import datetime as dt
import random

from pyspark.sql import functions as F

from dwell.operators.worktime import WorkCalendar
from dwell.sources.calendar import default_overrides

# Start, stop, business seconds under the built-in calendar, 09:00-18:00.
CASES = [
    ("2023-03-01 10:00:00", "2023-03-01 12:30:00", 9000),
    ("2023-03-01 07:00:00", "2023-03-01 20:00:00", 32400),
    ("2023-03-01 06:00:00", "2023-03-01 08:00:00", 0),
    ("2023-03-01 19:00:00", "2023-03-01 21:00:00", 0),
    ("2023-03-01 17:00:00", "2023-03-02 10:00:00", 7200),
    ("2023-03-01 18:00:00", "2023-03-02 09:00:00", 0),
    ("2023-03-03 17:00:00", "2023-03-06 10:00:00", 7200),
    ("2023-03-04 10:00:00", "2023-03-05 15:00:00", 0),
    ("2023-03-04 12:00:00", "2023-03-06 11:00:00", 7200),
    ("2023-03-03 16:00:00", "2023-03-05 12:00:00", 7200),
    ("2023-03-07 17:00:00", "2023-03-09 10:00:00", 7200),
    ("2022-03-04 17:00:00", "2022-03-09 10:00:00", 39600),
    ("2023-01-01 00:00:00", "2023-01-31 23:59:59", 550800),
    ("2024-01-01 09:00:00", "2024-01-01 18:00:00", 32400),
    ("2023-03-01 15:00:00", "2023-03-01 11:00:00", -14400),
    ("2023-03-02 10:00:00", "2023-03-01 10:00:00", 0),
    (None, "2023-03-01 10:00:00", 0),
]


def _spans(spark, rows):
    data = [
        (i, None if a is None else dt.datetime.fromisoformat(a), None if b is None else dt.datetime.fromisoformat(b))
        for i, (a, b) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "id long, start_time timestamp_ntz, stop_time timestamp_ntz")


def test_business_time_cases(spark):
    cal = WorkCalendar(spark, default_overrides(spark))
    got = {r["id"]: r["b"] for r in cal.with_business_seconds(_spans(spark, [c[:2] for c in CASES]), "start_time", "stop_time", "b").collect()}
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def _brute(start, stop, off, work):
    """Day-by-day business seconds: nine hours a working day, less the trims."""
    if start is None or stop is None or start.date() > stop.date():
        return 0

    def working(d):
        if d in off:
            return False
        if d in work:
            return True
        return d.weekday() < 5

    def c(t):
        s = t.hour * 3600 + t.minute * 60 + t.second
        return min(max(s - 32400, 0), 32400)

    days = [start.date() + dt.timedelta(days=k) for k in range((stop.date() - start.date()).days + 1)]
    wd = [d for d in days if working(d)]
    total = 32400 * len(wd)
    if wd and wd[0] == start.date():
        total -= c(start)
    if wd and wd[-1] == stop.date():
        total -= 32400 - c(stop)
    return total


def test_business_time_matches_day_by_day_count(spark):
    rng = random.Random(7)
    # a made-up calendar: days off on weekdays and weekends, a working Saturday, a repeated row, a NULL row
    off = {dt.date(2023, 3, 8), dt.date(2023, 3, 11), dt.date(2023, 5, 1), dt.date(2023, 5, 2)}
    work = {dt.date(2023, 3, 4)}
    overrides = spark.createDataFrame(
        [(d, False) for d in off] + [(d, True) for d in work] + [(dt.date(2023, 5, 1), False), (dt.date(2023, 6, 1), None)],
        "day date, is_working boolean",
    )
    base = dt.datetime(2023, 2, 20)
    rows = []
    for _ in range(400):
        a = base + dt.timedelta(seconds=rng.randrange(0, 120 * 86400))
        b = a + dt.timedelta(seconds=rng.randrange(-3 * 86400, 40 * 86400))
        rows.append((a.isoformat(sep=" "), b.isoformat(sep=" ")))
    cal = WorkCalendar(spark, overrides)
    got = {r["id"]: r["b"] for r in cal.with_business_seconds(_spans(spark, rows), "start_time", "stop_time", "b").collect()}
    for i, (a, b) in enumerate(rows):
        assert got[i] == _brute(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), off, work), (a, b)


def test_business_time_laws(spark):
    rng = random.Random(11)
    cal = WorkCalendar(spark, default_overrides(spark))
    rows = []
    for _ in range(200):
        a = dt.datetime(2021, 12, 20) + dt.timedelta(seconds=rng.randrange(0, 200 * 86400))
        b = a + dt.timedelta(seconds=rng.randrange(0, 20 * 86400))
        m = a + (b - a) * rng.random()
        m = m.replace(microsecond=0)
        rows += [(a, b), (a, m), (m, b)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id long, start_time timestamp_ntz, stop_time timestamp_ntz")
    out = cal.with_business_seconds(df, "start_time", "stop_time", "b").withColumn(
        "e", (F.col("stop_time") - F.col("start_time")).cast("long")
    )
    got = {r["id"]: (r["b"], r["e"]) for r in out.collect()}
    for k in range(0, len(rows), 3):
        whole, left, right = got[k][0], got[k + 1][0], got[k + 2][0]
        assert 0 <= whole <= got[k][1]
        assert whole == left + right


def test_calendar_without_overrides_is_weekdays(spark):
    cal = WorkCalendar(spark, None)
    df = _spans(spark, [("1992-01-01 00:00:00", "1998-12-01 00:00:00"), ("1998-12-01 00:00:00", "1992-01-01 00:00:00")])
    got = {r["id"]: r["b"] for r in cal.with_business_seconds(df, "start_time", "stop_time", "b").collect()}
    d0, d1 = dt.date(1992, 1, 1), dt.date(1998, 12, 1)
    weekdays = sum(1 for k in range((d1 - d0).days) if (d0 + dt.timedelta(days=k)).weekday() < 5)
    assert got == {0: 32400 * weekdays, 1: 0}


def test_business_time_plan_has_no_python_and_no_expansion(spark):
    cal = WorkCalendar(spark, default_overrides(spark))
    plan = cal.with_business_seconds(_spans(spark, [c[:2] for c in CASES[:2]]), "start_time", "stop_time", "b")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" not in plan
