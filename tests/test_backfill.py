"""Each month of the backfill equals the report over that month's cohort alone."""

import datetime as dt

from pyspark.sql import functions as F

from dwell import statuses as st
from dwell.operators import cohort, report
from dwell.plans import monthly
from dwell.sources import tables


def test_backfill_months_equal_single_month_reports(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    t, c = tables.status_rows(spark, path), tables.created_rows(spark, path)
    issues, o, k = tables.issue_index(spark, path), tables.day_overrides(spark, path), tables.status_classes(spark, path)
    months = [dt.date(2025, 3, 1), dt.date(2025, 4, 1)]
    out = monthly.backfill_monthly_reports(spark, t, c, issues, o, k, months, f"{scratch}/tables")
    for m in months:
        as_of = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        keys = cohort.monthly_cohort(issues, t, as_of).select("issue_key")
        single = report.status_time_report(t.join(keys, "issue_key", "left_semi"), c.join(keys, "issue_key", "left_semi"), o, k)
        got = out.filter(F.col("report_month") == F.lit(m)).drop("report_month")
        assert sorted(got.collect()) == sorted(single.collect())
        stored = spark.read.parquet(f"{scratch}/tables/full_result_{m.strftime('%B').lower()}_{m.year}")
        assert sorted(stored.collect()) == sorted(single.collect())
        assert stored.columns == list(st.REPORT_COLUMNS)
