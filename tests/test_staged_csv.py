"""Loading staged CSV lines. The lines and names are made up for the test."""

import datetime as dt

from dwell import schemas
from dwell.sources import staged_csv

GOOD = "exp-1/status.csv"
BAD = "exp-2/status.csv"
CREATED = "exp-1/created.csv"

LINES = [
    (1, GOOD, 1, '"SUPP-1","2025-01-04T14:57:15.298+0300","a","Мибор; ""Егор""","Новая","В работе"'),
    (2, GOOD, 2, '"SUPP-1","2025-01-05T10:00:00.000+0000",,,"В работе",""'),
    (3, GOOD, 3, '"SUPP-1","2025-01-05T11:00:00.000+0300","b","  padded  ","Закрыто ","Новая"'),
    (4, BAD, 1, '"SUPP-2","2025-01-04T14:57:15.298+0300","a","A","Новая","В работе"'),
    (5, BAD, 2, '"SUPP-2","2025-01-04T14:57:15.298+0300","a","A","Новая","В работе","В работе","Закрыто"'),
    (6, BAD, 3, '"SUPP-2","2025-04-14T99:16:31:52.798+0300","a","A","Новая","В работе"'),
    (7, BAD, 4, '"SUPP-2","2025-01-04T14:57:15.298+0300","a","' + "я" * 256 + '","Новая","В работе"'),
    (8, CREATED, 1, '"SUPP-1","2025-01-04T12:20:15.500+0300"'),
    (9, CREATED, 2, '"SUPP-2",'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, schemas.STAGED_CSV)


def test_status_load_keeps_text_and_nulls(spark):
    got = sorted(tuple(r) for r in staged_csv.scan_status_csv(_lines(spark)).collect())
    assert got == [
        (GOOD, 1, "SUPP-1", dt.datetime(2025, 1, 4, 14, 57, 15, 298000), "a", 'Мибор; "Егор"', "Новая", "В работе"),
        (GOOD, 2, "SUPP-1", dt.datetime(2025, 1, 5, 10, 0), None, None, "В работе", ""),
        (GOOD, 3, "SUPP-1", dt.datetime(2025, 1, 5, 11, 0), "b", "  padded  ", "Закрыто ", "Новая"),
    ]


def test_a_bad_line_rejects_its_file(spark):
    got = [tuple(r) for r in staged_csv.rejected_staging_files(_lines(spark)).collect()]
    assert got == [(BAD, 4, 3, 2)]


def test_created_load_rounds_and_allows_null_time(spark):
    got = sorted(tuple(r) for r in staged_csv.scan_created_csv(_lines(spark)).collect())
    assert got == [(CREATED, 1, "SUPP-1", dt.datetime(2025, 1, 4, 12, 20, 16)), (CREATED, 2, "SUPP-2", None)]


def test_parse_wall_clock_lines(spark):
    got = sorted(tuple(r) for r in staged_csv.parse_wall_clock_lines(_lines(spark)).collect())
    assert got == [(8, "2025-01-04T12:20:15.500+0300", dt.datetime(2025, 1, 4, 12, 20, 15, 500000)), (9, None, None)]


def test_staged_files_read_as_numbered_lines(spark, tmp_path):
    folder = tmp_path / "exp-9"
    folder.mkdir()
    status = [line for _, name, _, line in LINES if name == GOOD]
    (folder / "status.csv").write_text("\n".join(status) + "\n", encoding="utf-8")
    lines = staged_csv.read_staged_files(spark, str(folder / "status.csv"))
    got = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    assert got == list(enumerate(status, start=1))
    loaded = staged_csv.scan_status_csv(lines)
    assert loaded.count() == 3


def test_a_very_long_field_rejects_its_file(spark):
    rows = [(1, "a/status.csv", 1, '"K-1","2025-01-01T10:00:00.000+0300","u","' + "x" * 100_000 + '","a","b"'),
            (2, "b/status.csv", 1, '"K-2","2025-01-01T10:00:00.000+0300","u","n","a","b"')]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    assert [r.issue_key for r in staged_csv.scan_status_csv(lines).collect()] == ["K-2"]
    assert [r.file_name for r in staged_csv.rejected_staging_files(lines).collect()] == ["a/status.csv"]


def test_loads_leave_a_typed_table_and_the_rejected_files(spark, scratch):
    for lines in (_lines(spark), _lines(spark).filter("file_name != 'exp-2/status.csv'")):  # a rerun replaces both
        staged_csv.scan_status_csv(lines, scratch)
        staged_csv.scan_created_csv(lines, scratch)
        rejected = [r.file_name for r in spark.read.parquet(f"{scratch}/status_rows_rejected").collect()]
        assert rejected == [r.file_name for r in staged_csv.rejected_staging_files(lines).collect()]
        assert dict(spark.read.parquet(f"{scratch}/status_rows").dtypes)["stop_time"] == "timestamp_ntz"
        assert spark.read.parquet(f"{scratch}/created_rows").count() == 2
    assert not rejected
