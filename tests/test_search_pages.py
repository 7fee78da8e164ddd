"""Parsing downloaded search pages. Every page body here is made up for the test."""

import datetime as dt
import json

from dwell import schemas
from dwell.sources import search_pages


def _history(hid, created, items, author=True):
    h = {"id": hid, "created": created, "items": items}
    if author:
        h["author"] = {"key": f"k{hid}", "displayName": f"Name {hid}", "active": True}
    return h


def _status(frm, to):
    return {"field": "status", "fieldtype": "jira", "fromString": frm, "toString": to}


ISSUE_A = {
    "id": "101",
    "key": "SUPP-1",
    "fields": {"created": "2025-03-01T09:00:00.400+0300", "summary": "x", "customfield_11120": 5, "components": [{"name": "API"}]},
    "changelog": {
        "histories": [
            _history("1", "2025-03-01T10:00:00.000+0300", [{"field": "assignee", "fromString": None, "toString": "u"}]),
            _history("2", "2025-03-02T10:00:00.500+0000", [{"field": "resolution", "fromString": None, "toString": "Done"}, _status("Новая", "В работе")]),
            _history("3", "2025-03-03T10:00:00.000+0500", [_status("В работе", "Выполнено"), _status("Выполнено", "Закрыто")], author=False),
        ]
    },
}
ISSUE_B = {"id": "102", "key": "SUPP-2", "fields": {"created": "2025-03-05T09:00:00.000+0300"}}
ISSUE_C = {"id": "103", "key": "SUPP-3", "fields": {}, "changelog": {"histories": []}}


def _pages(spark):
    good = json.dumps({"startAt": 0, "maxResults": 50, "total": 3, "issues": [ISSUE_A, ISSUE_B, ISSUE_C]}, ensure_ascii=False)
    newer = json.dumps({"issues": [dict(ISSUE_B, fields={"created": "2025-03-05T09:00:00.000+0300"}, changelog={"histories": [_history("9", "2025-03-06T10:00:00.000+0300", [_status("Новая", "Закрыто")])]})]}, ensure_ascii=False)
    rows = [
        (1, 1, dt.datetime(2025, 4, 1, 8, 0), good),
        (2, 1, dt.datetime(2025, 4, 1, 8, 0), good[: len(good) // 2]),
        (3, 2, dt.datetime(2025, 5, 1, 8, 0), newer),
        (4, 2, dt.datetime(2025, 5, 1, 8, 0), '{"total": 0}'),
    ]
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)


def test_quarantine_truncated_and_issueless_pages(spark):
    got = sorted(r["page_id"] for r in search_pages.quarantine_bad_pages(_pages(spark)).collect())
    assert got == [2, 4]


def test_issue_occurrences_and_history_counts(spark):
    got = sorted(tuple(r) for r in search_pages.scan_issue_json(_pages(spark)).collect())
    assert got == [
        (1, 0, 101, "SUPP-1", "2025-03-01T09:00:00.400+0300", 3),
        (1, 1, 102, "SUPP-2", "2025-03-05T09:00:00.000+0300", None),
        (1, 2, 103, "SUPP-3", None, 0),
        (3, 0, 102, "SUPP-2", "2025-03-05T09:00:00.000+0300", 1),
    ]


def test_status_items_keep_positions_and_missing_author(spark):
    got = sorted(tuple(r) for r in search_pages.changelog_transitions(_pages(spark)).filter("page_id = 1").collect())
    assert got == [
        (1, 0, 1, 1, "SUPP-1", dt.datetime(2025, 3, 2, 10, 0, 0, 500000), "k2", "Name 2", "Новая", "В работе"),
        (1, 0, 2, 0, "SUPP-1", dt.datetime(2025, 3, 3, 10, 0), None, None, "В работе", "Выполнено"),
        (1, 0, 2, 1, "SUPP-1", dt.datetime(2025, 3, 3, 10, 0), None, None, "Выполнено", "Закрыто"),
    ]


def test_flatten_changelog_counts_items(spark):
    got = sorted((r["hist_pos"], r["n_items"], r["n_status_items"], r["author_key"]) for r in search_pages.flatten_changelog(_pages(spark)).filter("page_id = 1").collect())
    assert got == [(0, 1, 0, "k1"), (1, 2, 1, "k2"), (2, 2, 2, None)]


def test_project_fields_as_text(spark):
    row = search_pages.project_issue_fields(_pages(spark)).filter("page_id = 1 AND issue_pos = 0").first()
    assert row["summary"] == "x"
    assert row["customfield_11120"] == "5"
    assert json.loads(row["components"]) == [{"name": "API"}]
    assert row["resolutiondate"] is None
    assert len(json.loads(row["histories_json"])) == 3


def test_newest_occurrence_wins(spark):
    got = {r["issue_key"]: r["page_id"] for r in search_pages.merge_issue_snapshots(_pages(spark)).collect()}
    assert got == {"SUPP-1": 1, "SUPP-2": 3, "SUPP-3": 1}
    newest = sorted((r["issue_key"], r["hist_pos"]) for r in search_pages.newest_transitions(_pages(spark)).collect())
    assert newest == [("SUPP-1", 1), ("SUPP-1", 2), ("SUPP-1", 2), ("SUPP-2", 0)]


def test_appended_response_files_give_one_page_each(spark, tmp_path):
    # two made-up responses appended to one file, pretty-printed as a download writes them
    first = json.dumps({"issues": [ISSUE_A]}, ensure_ascii=False, indent=2)
    second = json.dumps({"issues": [ISSUE_B, ISSUE_C]}, ensure_ascii=False, indent=2)
    path = tmp_path / "raw.json"
    path.write_text(first + "\n" + second + "\n", encoding="utf-8")
    pages = search_pages.read_response_files(spark, str(path))
    assert pages.count() == 2
    keys = sorted(r["issue_key"] for r in search_pages.scan_issue_json(pages).collect())
    assert keys == ["SUPP-1", "SUPP-2", "SUPP-3"]


def test_members_of_another_type_leave_a_page_readable(spark):
    bodies = ['{"startAt":"0","issues":[{"id":"1","key":"K-1","fields":{"created":"x"},"changelog":{"histories":[{"id":"1","author":{"active":"yes"}}]}}]}',
              '{"issues":[{"key":"K-2"}', '{"total":0}', "[]", '{"issues":[{"key":"K-3","changelog":{"histories":"none"}}]}']
    pages = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)], "page_id long, batch_id long, fetched_at timestamp, body string")
    assert sorted(r.page_id for r in search_pages.quarantine_bad_pages(pages).collect()) == [1, 2, 3]
    assert sorted(r.issue_key for r in search_pages.scan_issue_json(pages).collect()) == ["K-1", "K-3"]


def test_pages_are_read_strictly_and_issues_one_by_one(spark):
    issue = '{"id":"1","key":"K-1","changelog":{"histories":[{"id":"1"},{"id":"2","items":[{"field":"status"}]}]}}'
    good = f'{{"issues":[{issue}, 5, {{"key":7}}]}}'
    bad = [good + " x", good + "}", good + "]", good + "," + good, good.replace('"issues"', "'issues'"), good.replace("5", "NaN"), '{"issues":null}', "", None]
    pages = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate([good, f" {good}\n", *bad])], schemas.SEARCH_PAGES)
    assert sorted(r.page_id for r in search_pages.quarantine_bad_pages(pages).collect()) == list(range(2, 2 + len(bad)))
    rows = [(r.page_id, r.issue_pos, r.issue_key) for r in search_pages.scan_issue_json(pages).collect()]
    assert sorted(rows, key=str) == [(p, i, k) for p in (0, 1) for i, k in enumerate(["K-1", None, "7"])]
    merged = {r.issue_key: (r.page_id, r.n_histories, r.n_status_items) for r in search_pages.merge_issue_snapshots(pages).collect()}
    assert merged == {"K-1": (1, 2, 1), "7": (1, None, 0)}
