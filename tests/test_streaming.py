"""The streaming ingest against its batch equivalent, with a restart in the middle."""

import datetime as dt
import json


from dwell import schemas
from dwell.sinks import tables as table_sinks
from dwell.sources import search_pages
from dwell.streaming import changelog_stream


def _page(key, hist):
    # made-up search responses
    return json.dumps(
        {"issues": [{"id": "1", "key": key, "fields": {"created": "2025-01-01T09:00:00.000+0300"},
                     "changelog": {"histories": [{"id": str(i), "created": f"2025-01-0{i + 2}T10:00:00.000+0300",
                                                  "items": [{"field": "status", "fromString": "Новая", "toString": "В работе"}]}
                                                 for i in range(hist)]}}]},
        ensure_ascii=False,
    )


PAGES = [
    (1, 1, dt.datetime(2025, 2, 1), _page("SUPP-1", 1)),
    (2, 1, dt.datetime(2025, 2, 1), _page("SUPP-2", 2)),
    (3, 2, dt.datetime(2025, 3, 1), _page("SUPP-1", 3)),
    (4, 3, dt.datetime(2025, 1, 15), _page("SUPP-2", 1)),
    (5, 3, dt.datetime(2025, 1, 15), '{"issues": ['),
]


def _cols(df):
    return sorted(tuple(r) for r in df.select("page_id", "hist_pos", "item_pos", "issue_key", "stop_time").collect())


def test_stream_with_restart_equals_batch(spark, scratch):
    pages = spark.createDataFrame(PAGES, schemas.SEARCH_PAGES)
    store, state = f"{scratch}/landed", f"{scratch}/state"
    table_sinks.land_issue_batches(pages.filter("batch_id = 1"), store)
    changelog_stream.run_changelog_stream(spark, store, state)
    table_sinks.land_issue_batches(pages.filter("batch_id = 2"), store)
    table_sinks.land_issue_batches(pages.filter("batch_id = 3"), store)
    changelog_stream.run_changelog_stream(spark, store, state)
    changelog_stream.run_changelog_stream(spark, store, state)
    current = changelog_stream.current_transitions(changelog_stream.read_current(spark, state))
    expected = search_pages.newest_transitions(pages)
    assert _cols(current) == _cols(expected)
    assert {r["issue_key"]: r["page_id"] for r in changelog_stream.read_current(spark, state).collect()} == {"SUPP-1": 3, "SUPP-2": 2}


def test_each_batch_stores_and_reports_its_own_issues_only(spark, scratch):
    def count_changes(issues):  # a small report: every change with its number
        changes = changelog_stream.current_transitions(issues).orderBy("issue_key", "hist_pos")
        rows = [(n, r["issue_key"], r["hist_pos"]) for n, r in enumerate(changes.collect(), 1)]
        return spark.createDataFrame(rows, "id long, issue_key string, hist_pos int")

    more = [(6, 4, dt.datetime(2025, 4, 1), _page("SUPP-0", 2)), (7, 5, dt.datetime(2025, 5, 1), _page("SUPP-1", 0))]
    pages = spark.createDataFrame(PAGES + more, schemas.SEARCH_PAGES)
    store, state = f"{scratch}/landed", f"{scratch}/state"
    reports = []
    for run in range(1, 6):
        table_sinks.land_issue_batches(pages.filter(f"batch_id = {run}").coalesce(1), store)
        changelog_stream.run_changelog_stream(spark, store, state, report_fn=count_changes)
        reports.append(sorted(tuple(r) for r in changelog_stream.read_current_report(spark, state).collect()))
    numbered = lambda *rows: [(n, *row) for n, row in enumerate(rows, 1)]
    first, second, none = [("SUPP-1", n) for n in range(3)], [("SUPP-2", n) for n in range(2)], [("SUPP-0", n) for n in range(2)]
    assert reports == [
        numbered(*first[:1], *second), numbered(*first, *second), numbered(*first, *second), numbered(*none, *first, *second), numbered(*none, *second)
    ]
    stored = spark.read.parquet(f"{state}/issues").groupBy("epoch").count().orderBy("epoch")
    assert [r["count"] for r in stored.collect()] == [2, 1, 1, 1, 1]


def test_stream_report_equals_batch_report(spark, data_root):
    from dwell.operators import report
    from dwell.plans import jobs
    from dwell.sources import tables

    path = f"{data_root}/sf0.001"
    streamed = jobs.stream_status_report(spark, path)
    pages = tables.search_pages(spark, path)
    t = search_pages.newest_transitions(pages).select(
        "issue_key", "stop_time", "jira_login", "person_name", "from_status", "to_status", "hist_pos", "item_pos"
    )
    batch = report.status_time_report(
        t, search_pages.newest_creates(pages), tables.day_overrides(spark, path), tables.status_classes(spark, path),
        dedupe=False, ties=("hist_pos", "item_pos"),
    )
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_many_runs_take_few_deliveries_and_batches(spark, scratch):
    from dwell.plans import jobs

    rows = [(n, n, dt.datetime(2025, 2, 1) + dt.timedelta(days=n), _page(f"SUPP-{n % 7}", n % 4)) for n in range(1, 41)]
    pages = spark.createDataFrame(rows, schemas.SEARCH_PAGES)
    pages.write.parquet(f"{scratch}/search_pages.parquet")
    got = jobs.stream_changelog_ingest(spark, scratch, f"{scratch}/run")
    assert _cols(got) == _cols(search_pages.newest_transitions(pages))
    landed = spark.read.parquet(f"{scratch}/run/landed").groupBy("delivery").agg({"page_id": "min", "*": "count"}).orderBy("delivery").collect()
    assert len(landed) == jobs.DELIVERIES and sum(r["count(1)"] for r in landed) == 40
    assert [r["min(page_id)"] for r in landed] == sorted(r["min(page_id)"] for r in landed)
    assert changelog_stream.last_committed(spark, f"{scratch}/run/state") == 0
