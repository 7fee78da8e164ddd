"""Jobs without a DuckDB statement, checked against plain Python over the same tables."""

import json
import os

import pyarrow.parquet as pq
import pytest

from dwell.plans import jobs

from .test_staged_csv_brute import parse_time, tokens


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    p = os.path.join(data_root, request.param)
    if not os.path.isdir(p):
        pytest.skip(f"no {request.param} tables")
    return p


def test_parse_wall_clock(spark, path):
    lines = pq.read_table(f"{path}/staged_csv.parquet").to_pylist()
    want = set()
    for r in lines:
        if not r["file_name"].endswith("/created.csv"):
            continue
        f = tokens(r["line"])
        text = f[1] if f is not None and len(f) >= 2 else None
        want.add((r["line_id"], text, parse_time(text)[0]))
    got = {tuple(r) for r in jobs.parse_wall_clock(spark, path).collect()}
    assert got == want


def test_append_batches_keeps_every_row(spark, path):
    staged = pq.read_table(f"{path}/status_rows.parquet").num_rows
    loaded = jobs.scan_status_csv(spark, path).count()
    out = jobs.append_batches(spark, path)
    assert out.count() == staged + loaded
    assert out.subtract(jobs.scan_table(spark, path).unionByName(
        jobs.scan_status_csv(spark, path).select(*out.columns))).count() == 0


def test_project_issue_fields(spark, path):
    from dwell import schemas

    pages = pq.read_table(f"{path}/search_pages.parquet").to_pylist()
    want = {}
    for p in pages:
        try:
            doc = json.loads(p["body"])
        except json.JSONDecodeError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("issues"), list):
            continue
        for pos, issue in enumerate(doc["issues"]):
            fields = issue.get("fields") or {}
            hist = (issue.get("changelog") or {}).get("histories")
            want[(p["page_id"], pos)] = (issue.get("key"), {f: fields.get(f) for f in schemas.REQUESTED_FIELDS}, hist)
    got = jobs.project_issue_fields(spark, path).collect()
    assert len(got) == len(want)
    for r in got:
        key, fields, hist = want[(r["page_id"], r["issue_pos"])]
        assert r["issue_key"] == key
        for f, v in fields.items():
            if v is None:
                assert r[f] is None
            elif isinstance(v, str):
                assert r[f] == v
            else:
                assert json.loads(r[f]) == v
        assert (r["histories_json"] is None) == (hist is None)
        if hist is not None:
            assert json.loads(r["histories_json"]) == hist


def test_quantiles_within_rank_error(spark, path):
    report = jobs.status_time_report(spark, path).select("status", "wrk_t_minstr").collect()
    values = {}
    for s, v in report:
        values.setdefault(s, []).append(v)
    got = {r["status"]: r for r in jobs.status_duration_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for s, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[s]["n_rows"] == n
        for q, col in ((0.5, "p50_business"), (0.9, "p90_business")):
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[s][col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
