"""Round trips of the sinks. Names are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dwell import schemas
from dwell import statuses as st
from dwell.sinks import report_export, staging
from dwell.sinks import tables as table_sinks

REPORT_DDL = (
    "id long, issue_key string, person_name string, start_time string, status string, stop_time string, "
    "return_check string, close_date date, wrk_t_minstr long, minstr_stat string, wrk_t_all long, work_stat string"
)


def _report(spark, names):
    rows = [
        (i + 1, f"SUPP-{i}", n, "2023-03-01 10:00:00", "Новая - В работе", "2023-03-01 12:30:00", "0",
         dt.date(2023, 3, 1) if i % 2 else None, 9000 * (i + 1), "waiting", 550800 if i else -14400, "open")
        for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, REPORT_DDL)


def test_report_csv_round_trip(spark, scratch):
    names = ["Мибор; Егор", 'Софья "Мар"', "  padded  ", "", None, "Ё №"]
    path = f"{scratch}/export"
    back = report_export.sink_report_csv(_report(spark, names), path).orderBy("line_no").collect()
    assert not any(r["blocked"] for r in back)
    assert [r["line_no"] for r in back] == list(range(2, 2 + len(names)))
    assert [r["person_name"] for r in back] == names
    assert back[0]["wrk_t_all"] == "-04:00:00"
    assert back[1]["wrk_t_all"] == "153:00:00"
    assert back[1]["close_date"] == "2023-03-01"
    raw = b"".join(p.read_bytes() for p in sorted(__import__("pathlib").Path(path).glob("part-*")))
    text = raw.decode("cp1251")
    assert text.splitlines()[0] == ";".join(st.REPORT_COLUMNS)
    assert '"Мибор; Егор"' in text and '"Софья ""Мар"""' in text


def test_report_csv_refuses_text_outside_the_encoding(spark, scratch):
    # a made-up name with a character Windows-1251 lacks
    rows = report_export.sink_report_csv(_report(spark, ["ok", "Agent 😀", None]), f"{scratch}/bad").orderBy("line_no").collect()
    assert [(r.line_no, r.person_name, r.blocked) for r in rows] == [(2, "ok", False), (3, "Agent 😀", True), (4, None, False)]
    assert rows[1].wrk_t_minstr == "05:00:00"
    assert not os.path.exists(f"{scratch}/bad")


def test_monthly_table_rerun_replaces_only_its_month(spark, scratch):
    r = _report(spark, ["a", "b"])
    table_sinks.sink_monthly_table(r, scratch, dt.date(2026, 3, 15))
    table_sinks.sink_monthly_table(r, scratch, dt.date(2026, 2, 15))
    path = table_sinks.sink_monthly_table(r.limit(1), scratch, dt.date(2026, 3, 15))
    assert path.endswith("full_result_february_2026")
    assert spark.read.parquet(path).count() == 1
    assert spark.sql("SELECT count(*) FROM full_result_february_2026").first()[0] == 1
    assert spark.table("full_result_january_2026").count() == 2


def test_landing_twice_keeps_one_copy(spark, scratch):
    pages = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 2, 1), '{"issues":[]}'), (2, 2, dt.datetime(2025, 3, 1), '{"issues":'), (3, 2, dt.datetime(2025, 3, 1), '{"issues":[]}')],
        schemas.SEARCH_PAGES,
    )
    store = f"{scratch}/landed"
    table_sinks.land_issue_batches(pages, store)
    table_sinks.land_issue_batches(pages.filter("batch_id = 2"), store)
    back = sorted(tuple(r) for r in table_sinks.read_landed(spark, store).collect())
    assert back == sorted(tuple(r) for r in pages.collect())


def test_staging_lines_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [(1, 0, 0, 0, "SUPP-1", "2025-01-01T10:00:00.000+0300", None, None, "Новая", "В работе"),
         (1, 0, 1, 0, "SUPP-1", "2025-01-02T10:00:00.000+0300", "a", 'Имя "Ф"', "В работе", "")],
        "page_id long, issue_pos int, hist_pos int, item_pos int, issue_key string, created string, author_key string, author_name string, from_string string, to_string string",
    )
    back = sorted(tuple(r) for r in staging.append_lines(rows, staging.STATUS_FIELDS, staging.KEY, f"{scratch}/status").collect())
    assert back == [
        (1, 0, 0, 0, '"SUPP-1","2025-01-01T10:00:00.000+0300",,,"Новая","В работе"'),
        (1, 0, 1, 0, '"SUPP-1","2025-01-02T10:00:00.000+0300","a","Имя ""Ф""","В работе",""'),
    ]


def test_a_run_landed_in_two_deliveries_is_whole(spark, scratch):
    pages = spark.createDataFrame([(i, 1, dt.datetime(2025, 2, 1), "{}") for i in range(4)], schemas.SEARCH_PAGES)
    store = f"{scratch}/landed"
    for part in ("page_id < 2", "page_id >= 2", "page_id = 1"):
        table_sinks.land_issue_batches(pages.filter(part), store)
    table_sinks.land_issue_batches(pages.filter("page_id = 3").withColumn("body", F.lit("[]")), store)
    assert sorted((r.page_id, r.body) for r in table_sinks.read_landed(spark, store).collect()) == [(0, "{}"), (1, "{}"), (2, "{}"), (3, "[]")]


def test_a_stopped_delivery_loses_no_earlier_one(spark, scratch):
    pages = spark.createDataFrame([(i, 1, dt.datetime(2025, 2, 1), "{}") for i in range(4)], schemas.SEARCH_PAGES)
    store = f"{scratch}/landed"
    table_sinks.land_issue_batches(pages.filter("page_id < 3"), store)
    broken = pages.withColumn("body", F.when(F.col("page_id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.lit("[]")))
    with pytest.raises(Exception, match="stopped"):
        table_sinks.land_issue_batches(broken, store)
    assert sorted((r.page_id, r.body) for r in table_sinks.read_landed(spark, store).collect()) == [(i, "{}") for i in range(3)]


def test_appended_lines_keep_their_keys_and_text(spark, scratch):
    # made-up names that hold line ends, marks and spaces
    names = ["a\nb", "a\rb", "a\r\nb", "\x01", " \"q\" ", "\r", "\n", "a,b", "\\", "\\\"", "", None, "é\u2028"]
    rows = [(p, 0, h, 0, f"SUPP-{p}", "t", None if h % 2 else "", name, "Новая", f"{h}") for p in range(4) for h, name in enumerate(names)]
    df = spark.createDataFrame(rows, "page_id long, issue_pos int, hist_pos int, item_pos int, issue_key string, created string, author_key string, author_name string, from_string string, to_string string")
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for part, pages in (("page_id > 2", [3]), ("page_id <= 2", [0, 1, 2])):
        got = staging.append_lines(df.filter(part), staging.STATUS_FIELDS, staging.KEY, f"{scratch}/status").collect()
        assert {tuple(r)[:4]: r.line for r in got} == {r[:4]: ",".join(map(quoted, r[4:])) for r in rows if r[0] in pages}


def test_export_text_is_checked_once_and_written_before_sorting(spark, monkeypatch):
    from dwell import statuses as st
    from dwell.sinks import report_export

    plans = []

    def written(df, name, write=report_export.runtime.write_and_reload):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(report_export.runtime, "write_and_reload", written)
    types = {"id": "long", "close_date": "date", "wrk_t_minstr": "long", "wrk_t_all": "long"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in st.REPORT_COLUMNS)
    rows = [tuple(n if c == "id" else "漢" if c == "person_name" and n == 9 else None for c in st.REPORT_COLUMNS) for n in (9, 4)]
    lines = report_export.export_lines(spark.createDataFrame(rows, schema))
    assert sorted((r["line_no"], r["id"], r["blocked"]) for r in lines.collect()) == [(2, "4", False), (3, "9", True)]
    assert plans[0].count("RLIKE") == 1 and "Sort" not in plans[0] and "RLIKE" not in plans[1]
