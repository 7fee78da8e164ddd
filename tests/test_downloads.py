"""The report from response files, and the restating of late months."""

import datetime as dt
import json
import os

import pytest

from dwell import cli, schemas
from dwell.plans import downloads, jobs, monthly
from dwell.sources import search_pages, tables

AS_OF = dt.date(2026, 3, 15)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_response_files_give_the_named_report(spark, small, scratch):
    pages = tables.search_pages(spark, small)
    bodies = [r.body for r in pages.collect()]
    for n in range(3):
        os.makedirs(f"{scratch}/responses/run-{n}")
    for i, body in enumerate(bodies):  # appended, as downloads do; the last folder delivers the first one's files again
        for folder in {i % 2, i % 2 * 2}:
            with open(f"{scratch}/responses/run-{folder}/{i % 5}.json", "a", encoding="utf-8") as f:
                f.write(body + "\n")
    # a made-up response, laid out over several lines
    with open(f"{scratch}/responses/run-1/late.json", "w", encoding="utf-8") as f:
        f.write(json.dumps(json.loads(bodies[0]), ensure_ascii=False, indent=2))
    assert cli.main(["download-report", "--responses", f"{scratch}/responses", "--tables", small, "--out", f"{scratch}/out", "--as-of", "2026-03-15"]) == 0
    got = sorted(map(tuple, spark.sql("SELECT * FROM full_result_february_2026").collect()))
    transitions, creates = downloads.stage_pages(pages, f"{scratch}/direct")
    want = downloads.report.status_time_report(
        transitions.select(*schemas.TRANSITION_COLUMNS), creates, tables.day_overrides(spark, small), tables.status_classes(spark, small)
    )
    assert got == sorted(map(tuple, want.collect()))
    assert spark.table("full_result_february_2026").schema == schemas.REPORT
    unreadable = spark.read.parquet(f"{scratch}/direct/quarantine").count()
    assert spark.read.parquet(f"{scratch}/out/staging/quarantine").count() >= unreadable


def test_only_late_months_are_restated(spark, small, scratch):
    pages = tables.search_pages(spark, small)
    issues, calendar, classes = (f(spark, small) for f in (tables.issue_index, tables.day_overrides, tables.status_classes))
    late = sorted(r.stop_month for r in search_pages.late_transitions(pages).select("stop_month").distinct().collect())
    assert late
    root = f"{scratch}/tables"
    every = monthly.month_starts(min(late), max(late))
    untouched = next((m for m in every if m not in late), dt.date(2024, 1, 1))
    monthly.table_sinks.sink_monthly_table(spark.createDataFrame([], schemas.REPORT), root, (untouched + dt.timedelta(days=31)).replace(day=1))
    before = {f: os.stat(f).st_mtime_ns for d, _, names in os.walk(root) for f in (os.path.join(d, n) for n in names)}
    out = monthly.restate_late_months(pages, issues, calendar, classes, root)
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    assert len(os.listdir(root)) == len(late) + 1
    month = max(r.report_month for r in out.select("report_month").distinct().collect())
    single = jobs.monthly_status_report(spark, small, (month + dt.timedelta(days=31)).replace(day=1), f"{scratch}/run")
    assert sorted(map(tuple, out.filter(out.report_month == month).drop("report_month").collect())) == sorted(map(tuple, single.collect()))


def test_nothing_late_restates_nothing(spark, small, scratch):
    classes = tables.status_classes(spark, small)
    none = monthly.restate_late_months(spark.createDataFrame([], schemas.SEARCH_PAGES), tables.issue_index(spark, small), None, classes, f"{scratch}/tables")
    assert none.count() == 0 and none.columns == ["report_month", *schemas.REPORT.names]
    assert not os.path.exists(f"{scratch}/tables")
