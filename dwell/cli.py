"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m dwell``.

    python -m dwell download-report --responses DIR --tables DIR --out DIR [--as-of YYYY-MM-DD]
    python -m dwell restate  --tables DIR --out DIR
    python -m dwell monthly  --tables DIR [--as-of YYYY-MM-DD] [--run-dir DIR]
    python -m dwell backfill --tables DIR --first YYYY-MM --last YYYY-MM --out DIR
    python -m dwell report   --tables DIR --out DIR [--scope issue|global]
    python -m dwell export   --tables DIR --out DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) are those ``spark-submit`` passes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dwell", description="Time-in-status reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    download = sub.add_parser("download-report", help="the report over downloaded response files, stored as a named table")
    download.add_argument("--responses", required=True, help="folder of response files")
    download.add_argument("--tables", required=True, help="folder with the calendar and the status classes")
    download.add_argument("--out", required=True, help="folder of the staging tables and the result")
    download.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="run date; names the table after the month before")

    restate = sub.add_parser("restate", help="rebuild the monthly tables that late downloads changed")
    restate.add_argument("--tables", required=True)
    restate.add_argument("--out", required=True, help="folder of the monthly tables")

    monthly = sub.add_parser("monthly", help="the whole monthly run from downloaded pages")
    monthly.add_argument("--tables", required=True, help="folder of staged tables")
    monthly.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="run date; reports the month before")
    monthly.add_argument("--run-dir", default=None, help="folder for the run's steps (default under spark.checkpoint.dir)")

    backfill = sub.add_parser("backfill", help="every month's report over its own cohort")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--first", type=_month, required=True, help="first month, YYYY-MM")
    backfill.add_argument("--last", type=_month, required=True, help="last month, YYYY-MM")
    backfill.add_argument("--out", required=True, help="folder of the monthly tables")

    report = sub.add_parser("report", help="the report over all staged transitions, stored as Parquet")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--scope", choices=("issue", "global"), default="issue")

    export = sub.add_parser("export", help="the report as Windows-1251 CSV")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dwell-{args.command}").getOrCreate()
    from dwell.plans import downloads, jobs, monthly
    from dwell.sinks import report_export
    from dwell.sinks.tables import monthly_table_name
    from dwell.sources import tables

    if args.command == "download-report":
        calendar, classes = tables.day_overrides(spark, args.tables), tables.status_classes(spark, args.tables)
        out = downloads.report_from_downloads(spark, args.responses, calendar, classes, args.as_of, args.out)
        print(f"{out.count()} report rows in table {monthly_table_name(args.as_of)}")
    elif args.command == "restate":
        out = jobs.restate_late_months(spark, args.tables, args.out)
        print(f"{out.select('report_month').distinct().count()} months restated")
    elif args.command == "monthly":
        out = monthly.monthly_status_report(spark, args.tables, args.as_of, args.run_dir)
        print(f"{out.count()} report rows for the month before {args.as_of}")
    elif args.command == "backfill":
        out = monthly.backfill_monthly_reports(
            spark,
            tables.status_rows(spark, args.tables),
            tables.created_rows(spark, args.tables),
            tables.issue_index(spark, args.tables),
            tables.day_overrides(spark, args.tables),
            tables.status_classes(spark, args.tables),
            monthly.month_starts(args.first, args.last),
            args.out,
        )
        print(f"{out.count()} report rows over {args.first:%Y-%m} to {args.last:%Y-%m}")
    elif args.command == "report":
        job = jobs.status_time_report if args.scope == "issue" else jobs.status_time_report_global
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "export":
        blocked = report_export.sink_report_csv(jobs.status_time_report(spark, args.tables), args.out).filter("blocked").count()
        if blocked:
            print(f"nothing exported: {blocked} rows have text outside {report_export.ENCODING}", file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
