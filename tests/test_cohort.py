"""Cohort selection over made-up issues."""

import datetime as dt

from dwell import schemas
from dwell.operators import cohort

ISSUES = [
    (1, "SUPP-1", "SUPP", "Task", ["тест"]),
    (2, "SUPP-2", "SUPP", "Task", ["Тест", "test"]),
    (3, "MPDOM-1", "MPDOM", "Sub-task", None),
    (4, "MPDOM-2", "MPDOM", None, []),
    (5, "OPS-1", "OPS", "Task", None),
    (6, "SUPP-3", "SUPP ", "Task", None),
    (7, "SUPP-4", "SUPP", "Bug", [None, "x"]),
]
T0 = dt.datetime(2026, 2, 1)


def _issues(spark):
    rows = [(i, k, p, t, "s", "x", "r", l, [], T0 - dt.timedelta(days=i), None) for i, k, p, t, l in ISSUES]
    return spark.createDataFrame(rows, schemas.ISSUE_INDEX)


def _transitions(spark):
    rows = [
        ("SUPP-1", T0, None, None, "Новая", "Закрыто"),
        ("SUPP-2", T0, None, None, "Новая", "Закрыто"),
        ("MPDOM-2", dt.datetime(2026, 2, 28, 23, 59, 59, 999999), None, None, "Новая", "Закрыто"),
        ("MPDOM-2", dt.datetime(2026, 3, 2), None, None, "Закрыто", "Закрыто"),
        ("SUPP-4", dt.datetime(2026, 3, 1), None, None, "Новая", "Закрыто"),
        ("OPS-1", T0, None, None, "Новая", "Закрыто"),
        ("SUPP-3", T0, None, None, "Новая", "Закрыто "),
    ]
    return spark.createDataFrame(rows, schemas.TRANSITIONS)


def test_filters(spark):
    i = _issues(spark)
    assert sorted(r["issue_id"] for r in cohort.filter_projects(i).collect()) == [1, 2, 3, 4, 7]
    assert sorted(r["issue_id"] for r in cohort.filter_issue_type(i).collect()) == [1, 2, 4, 5, 6, 7]
    assert sorted(r["issue_id"] for r in cohort.filter_saved(i).collect()) == [2, 3, 4, 5, 6, 7]


def test_month_bounds_are_half_open(spark):
    got = sorted(r["issue_key"] for r in cohort.closed_in_period(_issues(spark), _transitions(spark), dt.date(2026, 3, 15)).collect())
    assert got == ["MPDOM-2", "OPS-1", "SUPP-1", "SUPP-2"]


def test_monthly_cohort_and_cap(spark):
    got = [r["issue_key"] for r in cohort.monthly_cohort(_issues(spark), _transitions(spark), dt.date(2026, 3, 15)).orderBy("created").collect()]
    assert got == ["MPDOM-2", "SUPP-2"]
    capped = cohort.monthly_cohort(_issues(spark), _transitions(spark), dt.date(2026, 3, 15), cap=1).collect()
    assert [r["issue_key"] for r in capped] == ["MPDOM-2"]


def test_many_months_match_one_month_each(spark):
    months = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    many = cohort.monthly_cohorts(_issues(spark), _transitions(spark), months)
    for m in months:
        as_of = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        one = {r["issue_key"] for r in cohort.monthly_cohort(_issues(spark), _transitions(spark), as_of).collect()}
        assert {r["issue_key"] for r in many.filter(many.report_month == m).collect()} == one
