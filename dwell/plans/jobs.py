"""Jobs over a folder of staged tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``status_rows.parquet``,
``created_rows.parquet`` and so on). Each job reads what it needs with declared
schemas and returns a DataFrame. Nothing is collected to the driver; the
steps that need fixed partitions or a restart point (the numbering, the
monthly steps, the sinks) write their output under ``spark.checkpoint.dir``
when the job is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import runtime, schemas
from dwell import statuses as st
from dwell.functions import labels, timefns
from dwell.functions.timefns import seconds_between
from dwell.operators import analytics, calendar_views, closing, cohort, coverage, flow, intervals, people, report, sequence
from dwell.operators.worktime import WorkCalendar, effective_overrides
from dwell.plans import downloads, monthly
from dwell.sinks import report_export, staging
from dwell.sinks import tables as table_sinks
from dwell.sources import search_pages, staged_csv, tables
from dwell.streaming import changelog_stream


def _report(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    return report.status_time_report(
        tables.status_rows(spark, tables_dir),
        tables.created_rows(spark, tables_dir),
        tables.day_overrides(spark, tables_dir),
        tables.status_classes(spark, tables_dir),
        scope=scope,
    )


def status_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each staged transition's stay lasted, classified, in export columns."""
    return _report(spark, tables_dir, "issue")


def status_time_report_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the unscoped previous-row rule: a stay may start at another issue's last change."""
    return _report(spark, tables_dir, "global")


def _stays(spark: SparkSession, tables_dir: str, scope: str = "issue") -> DataFrame:
    return report.stays(tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir), scope)


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    cal = WorkCalendar(spark, tables.day_overrides(spark, tables_dir))
    return report.measured_stays(_stays(spark, tables_dir), cal)


def dedupe_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transitions without the exact repeats that reloads add."""
    return sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))


def earliest_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One creation time per issue: the earliest one given."""
    return sequence.earliest_creates(tables.created_rows(spark, tables_dir))


def transition_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged transitions numbered 1..n in issue and time order."""
    rows = sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))
    return sequence.number_transitions(rows).select("id", *rows.columns)


def status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered transitions turned into stays with a start and a stop."""
    return _stays(spark, tables_dir).select(*intervals.INTERVAL_COLUMNS)


def business_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business seconds of each stay under the staged calendar."""
    return _measured(spark, tables_dir).select("id", "business_seconds")


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))
    creates = sequence.earliest_creates(tables.created_rows(spark, tables_dir))
    return sequence.number_transitions(rows, creates)


def _calendar(spark: SparkSession, tables_dir: str) -> WorkCalendar:
    return WorkCalendar(spark, tables.day_overrides(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    rows = tables.status_rows(spark, tables_dir)
    return report.classified(
        rows if keys is None else rows.join(keys, "issue_key", "left_semi"),
        tables.created_rows(spark, tables_dir),
        tables.day_overrides(spark, tables_dir),
        tables.status_classes(spark, tables_dir),
    )


# ---- stays and their parts -------------------------------------------------


def previous_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded stop time of the previous numbered transition of the same issue."""
    n = _numbered(spark, tables_dir)
    return n.select("id", "issue_key", F.when(F.col("prev_same_issue"), F.col("prev_stop")).alias("previous_stop"))


def join_create_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numbered transition with its issue's earliest creation time."""
    return _numbered(spark, tables_dir).select("id", "issue_key", "create_date")


def interval_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each stay starts and which of the start rules applied."""
    return _stays(spark, tables_dir).select("id", "start_rule", "start_time")


def elapsed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock length of each stay in seconds, signed."""
    s = _stays(spark, tables_dir)
    return s.select("id", seconds_between("start_time", "stop_time").alias("elapsed_seconds"))


def attach_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's times with its wall-clock length."""
    s = _stays(spark, tables_dir)
    return s.select("id", "issue_key", "start_time", "stop_time", seconds_between("start_time", "stop_time").alias("elapsed_seconds"))


def format_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock and business length of each stay as ``[-]HH:MM:SS`` text."""
    m = _measured(spark, tables_dir)
    return m.select(
        "id",
        timefns.format_duration("elapsed_seconds").alias("elapsed_text"),
        timefns.format_duration("business_seconds").alias("business_text"),
    )


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay in the report's columns, before classification."""
    return report.report_columns(_measured(spark, tables_dir))


def classify_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered transitions with the two classes of their exact label."""
    rows = sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))
    n = sequence.number_transitions(rows).select("id", labels.transition_label().alias("status"))
    return report.classify(n, tables.status_classes(spark, tables_dir)).select("id", "status", "minstr_stat", "work_stat")


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in ascending transition id, as exported."""
    return status_time_report(spark, tables_dir).orderBy("id")


# ---- calendar ----------------------------------------------------------------


def _dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_views.transition_dates(tables.status_rows(spark, tables_dir))


def calendar_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar exceptions: one non-null working flag per listed day."""
    return effective_overrides(tables.day_overrides(spark, tables_dir))


def is_working_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each transition date is a working day."""
    return calendar_views.is_working_day(_dates(spark, tables_dir), _calendar(spark, tables_dir))


def iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO weekday of each transition date and whether it is a weekend."""
    return calendar_views.weekday_of(_dates(spark, tables_dir))


def override_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar entry resolved to an effective working flag."""
    return calendar_views.override_default(tables.day_overrides(spark, tables_dir))


def join_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transition date's calendar exception, if any."""
    return calendar_views.join_overrides(_dates(spark, tables_dir), tables.day_overrides(spark, tables_dir))


def date_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar date each stay touches."""
    return calendar_views.date_series(_stays(spark, tables_dir))


def expand_working_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working dates of each stay; stays without any keep one NULL row."""
    return calendar_views.expand_working_days(_stays(spark, tables_dir), _calendar(spark, tables_dir))


def working_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of working dates in each stay."""
    return calendar_views.working_day_count(_stays(spark, tables_dir), _calendar(spark, tables_dir))


def working_day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last working date of each stay."""
    return calendar_views.working_day_bounds(_stays(spark, tables_dir), _calendar(spark, tables_dir))


def head_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business seconds of each stay's first day before it began."""
    return calendar_views.head_trim(_stays(spark, tables_dir), _calendar(spark, tables_dir))


def tail_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business seconds of each stay's last day after it ended."""
    return calendar_views.tail_trim(_stays(spark, tables_dir), _calendar(spark, tables_dir))


# ---- row-level views of the staged transitions ------------------------------


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged transitions as stored."""
    return tables.status_rows(spark, tables_dir)


def round_to_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged stop time rounded to the second, halves up."""
    t = tables.status_rows(spark, tables_dir)
    return t.select("issue_key", "stop_time", timefns.round_to_second("stop_time").alias("rounded"))


def to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date of each rounded stop time."""
    t = tables.status_rows(spark, tables_dir)
    return t.select("issue_key", "stop_time", timefns.to_date(timefns.round_to_second("stop_time")).alias("stop_date"))


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rounded stop time as report text."""
    t = tables.status_rows(spark, tables_dir)
    return t.select("issue_key", "stop_time", timefns.format_timestamp(timefns.round_to_second("stop_time")).alias("stop_text"))


def transition_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged transition's ``'<from> - <to>'`` label."""
    t = tables.status_rows(spark, tables_dir)
    return t.select("issue_key", "stop_time", labels.transition_label().alias("status"))


def return_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged transition flagged '1' when it returns a done issue."""
    t = tables.status_rows(spark, tables_dir)
    return t.select("issue_key", "stop_time", "from_status", "to_status", labels.return_flag().alias("return_check"))


def close_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close date of each staged transition into Closed."""
    t = tables.status_rows(spark, tables_dir)
    rounded = timefns.round_to_second("stop_time")
    return t.select("issue_key", "stop_time", "to_status", labels.close_date("to_status", rounded).alias("close_date"))


def previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting period ``[lo, hi)`` of each run date."""
    d = _dates(spark, tables_dir).select(F.col("day").alias("as_of"))
    lo, hi = timefns.previous_month_bounds("as_of")
    return d.select("as_of", lo.alias("lo"), hi.alias("hi"))


def monthly_table_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly result table name of each run date."""
    d = _dates(spark, tables_dir).select(F.col("day").alias("as_of"))
    return d.select("as_of", timefns.monthly_table_name("as_of").alias("table_name"))


# ---- summaries and data-quality listings -----------------------------------


def issue_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business and wall-clock time per issue and status, over all stays."""
    return analytics.issue_status_totals(_measured(spark, tables_dir))


def person_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays ended, returns and time per author and month."""
    return analytics.person_month_totals(_classified(spark, tables_dir))


def status_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time per month and transition class."""
    return analytics.status_class_totals(_classified(spark, tables_dir))


def unmapped_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition labels the classification table does not know."""
    rows = sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))
    return analytics.unmapped_status_labels(rows, tables.status_classes(spark, tables_dir))


def scope_start_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays whose start differs between the per-issue and the unscoped previous-row rule."""
    n = _numbered(spark, tables_dir)
    both = n.select(
        "id",
        "issue_key",
        intervals.start_time("issue").alias("start_issue"),
        intervals.start_time("global").alias("start_global"),
    )
    return both.filter(~F.col("start_issue").eqNullSafe(F.col("start_global")))


def status_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of business time per label."""
    return analytics.status_duration_quantiles(_classified(spark, tables_dir))


def approx_distinct_issues_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct issues per author login."""
    return analytics.approx_distinct_issues_per_person(tables.status_rows(spark, tables_dir))


def reversed_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays that end before they start."""
    return analytics.reversed_stays(_measured(spark, tables_dir))


def conflicting_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues whose staged creation rows disagree."""
    return analytics.conflicting_creates(tables.created_rows(spark, tables_dir))


def transitions_without_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues with transitions but no usable creation time."""
    return analytics.transitions_without_creates(
        tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir)
    )


def check_export_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose text Windows-1251 cannot encode."""
    return analytics.export_encoding_problems(status_time_report(spark, tables_dir))


# ---- downloaded search pages ------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.search_pages(spark, tables_dir)


def scan_issue_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per issue occurrence of the readable pages."""
    return search_pages.scan_issue_json(_pages(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that cannot be read as a search response."""
    return search_pages.quarantine_bad_pages(_pages(spark, tables_dir))


def project_issue_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requested issue fields and the changelog of each occurrence, as text."""
    return search_pages.project_issue_fields(_pages(spark, tables_dir))


def extract_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and creation time text of each issue occurrence."""
    return search_pages.extract_creates(_pages(spark, tables_dir))


def flatten_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per changelog history."""
    return search_pages.flatten_changelog(_pages(spark, tables_dir))


def extract_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status items of each history."""
    return search_pages.extract_status_changes(_pages(spark, tables_dir))


def json_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested author values and time text of each history."""
    return search_pages.json_path(_pages(spark, tables_dir))


def merge_issue_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issues: one row per key from its newest fetched occurrence."""
    return search_pages.merge_issue_snapshots(_pages(spark, tables_dir))


def late_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes first downloaded after their month's report was due."""
    return search_pages.late_transitions(_pages(spark, tables_dir))


# ---- staged CSV lines -------------------------------------------------------


def scan_status_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transitions from the staged status files that load cleanly."""
    return staged_csv.scan_status_csv(tables.staged_csv(spark, tables_dir))


def scan_created_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation times from the staged created files that load cleanly."""
    return staged_csv.scan_created_csv(tables.staged_csv(spark, tables_dir))


def rejected_staging_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files whose load fails, with their bad line counts."""
    return staged_csv.rejected_staging_files(tables.staged_csv(spark, tables_dir))


def parse_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time text of each created-file line parsed as wall-clock time."""
    return staged_csv.parse_wall_clock_lines(tables.staged_csv(spark, tables_dir))


def append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transitions followed by the cleanly loaded CSV transitions, every row kept."""
    loaded = staged_csv.scan_status_csv(tables.staged_csv(spark, tables_dir))
    cols = tables.status_rows(spark, tables_dir).columns
    return tables.status_rows(spark, tables_dir).unionByName(loaded.select(*cols))


# ---- the monthly cohort -----------------------------------------------------

#: Run date the cohort jobs use when none is given.
DEFAULT_AS_OF = dt.date(2026, 3, 15)


def filter_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of the two reported projects."""
    return cohort.filter_projects(tables.issue_index(spark, tables_dir)).select("issue_id", "issue_key", "project")


def filter_issue_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues that are not sub-tasks."""
    return cohort.filter_issue_type(tables.issue_index(spark, tables_dir)).select("issue_id", "issue_key", "issuetype")


def filter_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues without the test label."""
    return cohort.filter_saved(tables.issue_index(spark, tables_dir)).select("issue_id", "issue_key")


def closed_in_period(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Issues that moved to Closed during the month before ``as_of``."""
    issues = tables.issue_index(spark, tables_dir).select("issue_id", "issue_key")
    return cohort.closed_in_period(issues, tables.status_rows(spark, tables_dir), as_of).select("issue_id", "issue_key")


def oldest_issues(spark: SparkSession, tables_dir: str, n: int = st.RESULT_CAP) -> DataFrame:
    """The oldest ``n`` issues with their rank."""
    issues = tables.issue_index(spark, tables_dir).select("issue_id", "issue_key", "created")
    return cohort.oldest_issues(issues, n).select("rank", "issue_key", "created")


def monthly_cohort(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The issues to report for the month before ``as_of``."""
    return cohort.monthly_cohort(
        tables.issue_index(spark, tables_dir), tables.status_rows(spark, tables_dir), as_of
    ).select("issue_key", "issue_id", "created")


def cohort_issue_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per cohort issue: time worked and elapsed, returns and last close date."""
    keys = monthly_cohort(spark, tables_dir, as_of).select("issue_key")
    # stays depend on their own issue alone, so the others need no numbering
    return analytics.cohort_issue_summary(_classified(spark, tables_dir, keys))


# ---- ingest, sinks and the monthly run --------------------------------------


def changelog_to_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the pages into a typed transitions table and a creates table; returns the transitions.

    Both tables, and a record of the pages that could not be read, are written under ``out_dir`` (a fresh folder under the
    checkpoint root by default) and read back.
    """
    transitions, _ = downloads.stage_pages(_pages(spark, tables_dir), out_dir or runtime.scratch_path(spark, "changelog-tables"))
    return transitions


def land_issue_batches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land the pages in a store partitioned by download run and read the store back."""
    path = store or runtime.scratch_path(spark, "landed-pages")
    table_sinks.land_issue_batches(_pages(spark, tables_dir), path)
    return table_sinks.read_landed(spark, path)


def sink_staging_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staging status and created lines and read the status lines back with their keys."""
    out = out_dir or runtime.scratch_path(spark, "staging-csv")
    pages = _pages(spark, tables_dir)
    return staging.sink_staging_csv(search_pages.extract_status_changes(pages), search_pages.extract_creates(pages), out)


def sink_monthly_table(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Store the report as the month's table (replacing it) and read the table back."""
    table_sinks.sink_monthly_table(status_time_report(spark, tables_dir), root or runtime.scratch_path(spark, "monthly-tables"), as_of)
    return spark.table(table_sinks.monthly_table_name(as_of))


def sink_report_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the report as Windows-1251 CSV; returns its lines, with those that block the export marked."""
    return report_export.sink_report_csv(status_time_report(spark, tables_dir), path or runtime.scratch_path(spark, "report-csv"))


def monthly_status_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_dir: str | None = None) -> DataFrame:
    """The whole monthly run from downloaded pages; returns the stored month's table."""
    return monthly.monthly_status_report(spark, tables_dir, as_of, run_dir)


def restate_late_months(spark: SparkSession, tables_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the stored reports of the months that late downloads changed, and no others."""
    return monthly.restate_late_months(
        _pages(spark, tables_dir),
        tables.issue_index(spark, tables_dir),
        tables.day_overrides(spark, tables_dir),
        tables.status_classes(spark, tables_dir),
        tables_root or runtime.scratch_path(spark, "monthly-tables"),
    )


#: Months the backfill covers when none are given.
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2025, 1, 1), dt.date(2026, 6, 1)


def backfill_monthly_reports(spark: SparkSession, tables_dir: str, tables_root: str | None = None) -> DataFrame:
    """Every month's report over its own cohort, each stored as the month's table."""
    return monthly.backfill_monthly_reports(
        spark,
        tables.status_rows(spark, tables_dir),
        tables.created_rows(spark, tables_dir),
        tables.issue_index(spark, tables_dir),
        tables.day_overrides(spark, tables_dir),
        tables.status_classes(spark, tables_dir),
        monthly.month_starts(BACKFILL_FIRST, BACKFILL_LAST),
        tables_root or runtime.scratch_path(spark, "backfill-tables"),
    )


# ---- streaming ---------------------------------------------------------------


#: Deliveries that the download runs are landed in.
DELIVERIES = 16


def _land_runs_in_order(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Land whole download runs in order of their first fetch, as they arrive, several in a delivery if there are many.

    The pages are first dealt into a folder per delivery, so each is read twice, however many runs there are.
    """
    pages = _pages(spark, tables_dir)
    runs = pages.groupBy("batch_id").agg(F.min("fetched_at").alias("first"))
    dealt = runs.select("batch_id", F.ntile(DELIVERIES).over(Window.orderBy("first", "batch_id")).alias("part"))
    path = runtime.scratch_path(spark, "deliveries")
    pages.join(F.broadcast(dealt), "batch_id").write.partitionBy("part").parquet(path)
    parts = spark.read.schema(T.StructType([*schemas.SEARCH_PAGES.fields, T.StructField("part", T.IntegerType())])).parquet(path)
    for part in range(1, DELIVERIES + 1):
        table_sinks.land_issue_batches(parts.filter(F.col("part") == part), store)


def stream_changelog_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed pages into the current-issues table; return its transitions."""
    base = state_dir or runtime.scratch_path(spark, "changelog-stream")
    _land_runs_in_order(spark, tables_dir, f"{base}/landed")
    changelog_stream.run_changelog_stream(spark, f"{base}/landed", f"{base}/state")
    current = changelog_stream.read_current(spark, f"{base}/state")
    return changelog_stream.current_transitions(current).select(
        "page_id", "hist_pos", "item_pos", "issue_key", "stop_time", "jira_login", "person_name", "from_status", "to_status"
    )


def _current_report(spark: SparkSession, classes: DataFrame, overrides: DataFrame | None):
    """Build the report over a table of issues, ordered by key, time and changelog position.

    The calendar is built once for the whole stream, not once per micro-batch.
    """
    calendar = WorkCalendar(spark, overrides)

    def build(current: DataFrame) -> DataFrame:
        t = changelog_stream.current_transitions(current).select(
            "issue_key", "stop_time", "jira_login", "person_name", "from_status", "to_status", "hist_pos", "item_pos"
        )
        return report.status_time_report(
            t, changelog_stream.current_creates(current), overrides, classes,
            dedupe=False, ties=("hist_pos", "item_pos"), calendar=calendar,
        )

    return build


def stream_status_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the report current while pages stream in; return the newest committed report."""
    base = state_dir or runtime.scratch_path(spark, "report-stream")
    _land_runs_in_order(spark, tables_dir, f"{base}/landed")
    build = _current_report(spark, tables.status_classes(spark, tables_dir), tables.day_overrides(spark, tables_dir))
    changelog_stream.run_changelog_stream(spark, f"{base}/landed", f"{base}/state", report_fn=build)
    return changelog_stream.read_current_report(spark, f"{base}/state")


def issue_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed issue: time from creation to its first close, in business and wall-clock seconds."""
    return analytics.issue_cycle_times(_numbered(spark, tables_dir), _calendar(spark, tables_dir))


def author_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author login and hour of day: status changes, and how many fell inside business hours."""
    return analytics.author_hour_profile(tables.status_rows(spark, tables_dir), _calendar(spark, tables_dir))


def current_status_ages(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every unfinished issue with its current status and how long it has been there."""
    changes, creates = tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir)
    return flow.current_status_ages(changes, creates, _calendar(spark, tables_dir), as_of)


def history_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in issue histories, where reported times mislead."""
    rows = sequence.drop_exact_repeats(tables.status_rows(spark, tables_dir))
    return flow.history_breaks(sequence.number_transitions(rows, carry=["to_status"]), tables.issue_index(spark, tables_dir))


def status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ways through the statuses that closed issues take, with their business time."""
    return flow.status_paths(_numbered(spark, tables_dir), _calendar(spark, tables_dir))


def daily_status_backlog(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """Issues in each status at the end of every day, to see where work piles up."""
    return flow.daily_status_backlog(tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir), first, last)


def close_deadlines(spark: SparkSession, tables_dir: str, hours: int = 27, as_of: dt.date = dt.date(2026, 6, 11)) -> DataFrame:
    """Every issue's deadline in business time, three working days by default, and whether it was kept."""
    changes, creates = tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir)
    return closing.close_deadlines(changes, creates, _calendar(spark, tables_dir), hours, as_of)


def time_to_close_curve(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """The share of each month's issues still unclosed after each number of working days."""
    changes, creates = tables.status_rows(spark, tables_dir), tables.created_rows(spark, tables_dir)
    return closing.time_to_close_curve(changes, creates, _calendar(spark, tables_dir), as_of)


def work_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Between which people issues are handed over, how often, and how much business time passes."""
    return people.work_handovers(tables.status_rows(spark, tables_dir), _calendar(spark, tables_dir))


def author_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display names of each login with their periods."""
    return people.author_name_history(tables.status_rows(spark, tables_dir))


def download_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parts of each download run's search result that arrived, and those to fetch again."""
    return coverage.download_coverage(_pages(spark, tables_dir))
