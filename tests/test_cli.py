import os

from dwell import cli


def test_report_command_writes_the_report(spark, data_root, scratch):
    out = os.path.join(scratch, "report")
    assert cli.main(["report", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_backfill_command_stores_month_tables(spark, data_root, scratch):
    out = os.path.join(scratch, "tables")
    assert cli.main(["backfill", "--tables", f"{data_root}/sf0.001", "--first", "2025-03", "--last", "2025-04", "--out", out]) == 0
    assert sorted(os.listdir(out)) == ["full_result_april_2025", "full_result_march_2025"]


def test_monthly_command(spark, data_root, scratch):
    run = os.path.join(scratch, "run")
    assert cli.main(["monthly", "--tables", f"{data_root}/sf0.001", "--as-of", "2026-03-15", "--run-dir", run]) == 0
    assert os.path.isdir(os.path.join(run, "tables", "full_result_february_2026"))
