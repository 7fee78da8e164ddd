"""The end-to-end golden case: a few invented issues through the whole report."""

import datetime as dt

import pytest

from dwell.plans import jobs
from dwell import schemas
from dwell.functions.timefns import parse_wall_clock, round_to_second
from dwell.operators import report
from dwell.sources.calendar import default_overrides

CREATED = [
    ("SUPP-1", "2023-03-01T08:30:00.000+0300"),
    ("MPDOM-7", "2023-03-02T09:00:00.000+0300"),
    ("SUPP-2", "2023-03-13T09:00:00.000+0300"),
]
# "В работе" (In progress) is an invented status; names and logins are made up.
STATUS = [
    ("SUPP-1", "2023-03-01T10:00:00.400+0300", "a", "Agent A", "Новая", "В работе"),
    ("SUPP-1", "2023-03-03T17:00:00.500+0300", "a", "Agent A", "В работе", "Выполнено"),
    ("SUPP-1", "2023-03-06T10:00:00.000+0300", "b", "Agent B", "Выполнено", "Возвращено"),
    ("SUPP-1", "2023-03-09T11:00:00.000+0300", "a", "Agent A", "Возвращено", "Выполнено"),
    ("SUPP-1", "2023-03-11T23:59:59.600+0300", None, None, "Выполнено", "Закрыто"),
    ("MPDOM-7", "2023-03-02T09:05:00.000+0300", "b", "Agent B", "Новая", "Новая"),
    ("MPDOM-7", "2023-03-02T12:00:00.000+0300", "b", "Agent B", "Новая", "Закрыто"),
    ("SUPP-2", "2023-03-14T10:00:00.000+0300", "a", "Agent A", "В работе", "Закрыто"),
]
CLASSES = [
    ("Новая - Новая", "waiting", "open"),
    ("Новая - В работе", "waiting", "open"),
    ("Новая - Закрыто", "waiting", "done"),
    ("В работе - Выполнено", "active", "done"),
    ("В работе - Закрыто", "active", "done"),
    ("Выполнено - Возвращено", "waiting", "open"),
    ("Выполнено - Закрыто", "waiting", "done"),
]


def h(hh, mm=0, ss=0):
    return hh * 3600 + mm * 60 + ss


EXPECTED = [
    (1, "MPDOM-7", "Agent B", "2023-03-02 09:05:00", "Новая - Новая", "2023-03-02 09:05:00", "0", None, 0, "waiting", 0, "open"),
    (2, "MPDOM-7", "Agent B", "2023-03-02 09:00:00", "Новая - Закрыто", "2023-03-02 12:00:00", "0", dt.date(2023, 3, 2), h(3), "waiting", h(3), "done"),
    (3, "SUPP-1", "Agent A", "2023-03-01 08:30:00", "Новая - В работе", "2023-03-01 10:00:00", "0", None, h(1), "waiting", h(1, 30), "open"),
    (4, "SUPP-1", "Agent A", "2023-03-01 10:00:00", "В работе - Выполнено", "2023-03-03 17:00:01", "0", None, h(25, 0, 1), "active", h(55, 0, 1), "done"),
    (5, "SUPP-1", "Agent B", "2023-03-03 17:00:01", "Выполнено - Возвращено", "2023-03-06 10:00:00", "1", None, h(1, 59, 59), "waiting", h(64, 59, 59), "open"),
    (7, "SUPP-1", None, "2023-03-09 11:00:00", "Выполнено - Закрыто", "2023-03-12 00:00:00", "0", dt.date(2023, 3, 12), h(16), "waiting", h(61), "done"),
    (8, "SUPP-2", "Agent A", "2023-03-13 09:00:00", "В работе - Закрыто", "2023-03-14 10:00:00", "0", dt.date(2023, 3, 14), h(10), "active", h(25), "done"),
]


def _inputs(spark):
    s = spark.createDataFrame(STATUS, "issue_key string, t string, jira_login string, person_name string, from_status string, to_status string")
    transitions = s.select("issue_key", parse_wall_clock("t").alias("stop_time"), "jira_login", "person_name", "from_status", "to_status")
    c = spark.createDataFrame(CREATED, "issue_key string, t string")
    creates = c.select("issue_key", round_to_second(parse_wall_clock("t")).alias("create_date"))
    classes = spark.createDataFrame(CLASSES, schemas.STATUS_CLASSES)
    return transitions, creates, default_overrides(spark), classes


@pytest.mark.parametrize("scope", ["issue", "global"])
def test_golden_report(spark, scope):
    transitions, creates, overrides, classes = _inputs(spark)
    got = sorted(tuple(r) for r in report.status_time_report(transitions, creates, overrides, classes, scope=scope).collect())
    expected = list(EXPECTED)
    if scope == "global":
        row = list(expected[-1])
        row[3], row[10] = "2023-03-12 00:00:00", h(58)
        row[8] = h(10)
        expected[-1] = tuple(row)
    assert got == expected


def test_reloading_a_batch_leaves_the_report_unchanged(spark):
    transitions, creates, overrides, classes = _inputs(spark)
    once = report.status_time_report(transitions, creates, overrides, classes)
    twice = report.status_time_report(transitions.unionByName(transitions), creates.unionByName(creates), overrides, classes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_report_plan_keeps_python_to_the_numbering_scan(spark):
    transitions, creates, overrides, classes = _inputs(spark)
    plan = report.status_time_report(transitions, creates, overrides, classes)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    # the only windows run over the one-row-per-partition summaries, never per issue
    assert "windowspecdefinition(issue_key" not in plan
    # the numbering ran once and was written out; the report reads that cut
    assert "FileScan parquet" in plan


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_golden_report_does_not_follow_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        transitions, creates, overrides, classes = _inputs(spark)
        got = sorted(tuple(r) for r in report.status_time_report(transitions, creates, overrides, classes).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == EXPECTED


def test_ordered_report_keeps_the_numbering_order(spark, data_root):
    ids = [r["id"] for r in jobs.order_report(spark, f"{data_root}/sf0.001").select("id").collect()]
    assert len(ids) > 1000 and ids == sorted(ids)
