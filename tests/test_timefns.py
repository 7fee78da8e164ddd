import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwell.functions import labels, timefns


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-03-01 10:00:00.5", dt.datetime(2023, 3, 1, 10, 0, 1)),
        ("2023-03-01 10:00:00.499999", dt.datetime(2023, 3, 1, 10, 0, 0)),
        ("2023-03-11 23:59:59.6", dt.datetime(2023, 3, 12, 0, 0, 0)),
        ("1970-01-01 03:00:00", dt.datetime(1970, 1, 1, 3, 0, 0)),
        ("1969-12-31 23:59:59.5", dt.datetime(1970, 1, 1, 0, 0, 0)),
    ],
)
def test_round_to_second_rounds_halves_up(spark, text, expected):
    got = spark.sql(f"SELECT timestamp_ntz'{text}' AS t").select(timefns.round_to_second("t").alias("r")).first()["r"]
    assert got == expected


def test_round_to_second_keeps_null(spark):
    assert _one(spark, timefns.round_to_second("t"), None, "t timestamp_ntz") is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-01T10:00:00.400+0300", dt.datetime(2025, 3, 1, 10, 0, 0, 400000)),
        ("2025-03-01T10:00:00.400+0000", dt.datetime(2025, 3, 1, 10, 0, 0, 400000)),
        ("2025-03-01T10:00:00+0500", dt.datetime(2025, 3, 1, 10, 0, 0)),
        ("2025-04-14T99:16:31:52.798+0300", None),
        ("2025-02-29T10:00:00.000+0300", None),
        ("2025-03-01 10:00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_wall_clock_ignores_offset_and_rejects_bad_text(spark, text, expected):
    assert _one(spark, timefns.parse_wall_clock("s"), text, "s string") == expected


@pytest.mark.parametrize(
    "seconds,text",
    [(9000, "02:30:00"), (550800, "153:00:00"), (-14400, "-04:00:00"), (0, "00:00:00"), (2678399, "743:59:59"), (None, None)],
)
def test_format_duration(spark, seconds, text):
    assert _one(spark, timefns.format_duration("s"), seconds, "s long") == text


def test_format_timestamp_does_not_follow_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00' AS t").select(timefns.format_timestamp("t").alias("r")).first()["r"]
        span = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00' AS a, timestamp_ntz'2023-03-12 04:00:00' AS b").select(
            timefns.seconds_between("a", "b").alias("r")
        ).first()["r"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2023-03-12 02:30:00"
    assert span == 5400


def test_iso_weekday(spark):
    df = spark.sql("SELECT explode(sequence(date'2023-02-27', date'2023-03-05')) AS d")
    got = [r["w"] for r in df.select(timefns.iso_weekday("d").alias("w")).collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    "as_of,name",
    [("2023-03-31", "full_result_february_2023"), ("2023-01-15", "full_result_december_2022"), ("2026-03-15", "full_result_february_2026")],
)
def test_monthly_table_name(spark, as_of, name):
    assert _one(spark, timefns.monthly_table_name("d"), dt.date.fromisoformat(as_of), "d date") == name


def test_epoch_micros_round_trip(spark):
    df = spark.sql(
        "SELECT explode(array(timestamp_ntz'1969-12-31 23:59:59.5', timestamp_ntz'2025-03-01 10:00:00.123456', timestamp_ntz'2262-06-01 00:00:00')) AS t"
    )
    rows = df.select("t", timefns.from_epoch_micros(timefns.epoch_micros("t")).alias("back")).collect()
    assert all(r["t"] == r["back"] for r in rows)


@pytest.mark.parametrize(
    "frm,to,label,flag",
    [
        ("Выполнено", "Возвращено", "Выполнено - Возвращено", "1"),
        ("Новая", None, None, "0"),
        (None, "Возвращено", None, "0"),
        ("Закрыто ", "Новая", "Закрыто  - Новая", "0"),
    ],
)
def test_label_and_return_flag(spark, frm, to, label, flag):
    df = spark.createDataFrame([(frm, to)], "from_status string, to_status string")
    row = df.select(labels.transition_label().alias("l"), labels.return_flag().alias("f")).first()
    assert row["l"] == label
    assert row["f"] == flag


def test_close_date_needs_exact_closed(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('Закрыто', timestamp_ntz'2023-03-11 23:59:59.6'), ('Закрыто ', timestamp_ntz'2023-03-11 10:00:00'),"
        " ('Закрыто', CAST(NULL AS timestamp_ntz)) AS t(to_status, stop_time)"
    )
    got = [r["c"] for r in df.select(labels.close_date("to_status", timefns.round_to_second("stop_time")).alias("c")).collect()]
    assert got == [dt.date(2023, 3, 12), None, None]


def test_windows_1251_check(spark):
    # made-up names for the test: one Cyrillic, one with an emoji, one with a CJK character
    df = spark.createDataFrame([("Жанна «Ё» №5",), ("Agent 😀",), ("名前",), (None,)], "s string")
    got = [r["b"] for r in df.select(labels.not_windows_1251("s").alias("b")).collect()]
    assert got == [False, True, True, False]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_epoch_arithmetic_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql(
            "SELECT explode(array(timestamp_ntz'2023-07-01 12:00:00.25', timestamp_ntz'2023-03-12 02:30:00', timestamp_ntz'1969-07-20 20:17:40')) AS t"
        )
        rows = df.select(
            "t",
            timefns.from_epoch_micros(timefns.epoch_micros("t")).alias("back"),
            timefns.from_epoch_seconds(timefns.epoch_seconds(timefns.round_to_second("t"))).alias("back_s"),
            timefns.epoch_seconds(F.lit("1970-01-02 00:00:00").cast("timestamp_ntz")).alias("day"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r["t"] == r["back"] for r in rows)
    assert rows[0]["back_s"] == dt.datetime(2023, 7, 1, 12, 0, 0)
    assert {r["day"] for r in rows} == {86400}


def test_wall_clock_literal_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark.range(1).select(timefns.wall_clock(dt.date(2026, 2, 1)).cast("string").alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2026-02-01 00:00:00"
