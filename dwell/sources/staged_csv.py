"""Staged CSV exports held as raw lines: parsing, validation and whole-file rejection.

A line is CSV: comma-separated fields, each either wrapped in double quotes
(a doubled quote inside stands for one quote) or bare. A quoted empty field is
an empty string, a bare empty field is NULL. Lines are split JVM-side with a
regular expression that only splits on commas outside quotes.

A file with any bad line is rejected whole, as the staging load would fail on
it: the bad-line count per file is a partial aggregation, so a file holding a
third of all lines still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell import runtime
from dwell.functions.timefns import parse_wall_clock, round_to_second
from dwell.operators.sequence import global_rank

STATUS_SUFFIX = "/status.csv"
CREATED_SUFFIX = "/created.csv"
MAX_FIELD_CHARS = 255

# Possessive groups keep the match from recursing over long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
# A comma followed by an even number of quotes up to the end lies outside quotes.
_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def field(i: int) -> Column:
    """The i-th field (0-based) of ``fields``, NULL when the line has fewer."""
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _unquote(raw: Column) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    body = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (unquoted values, NULL for bare empty fields) and ``well_formed``."""
    well = F.col("line").rlike(WELL_FORMED)
    raw = F.split(F.col("line"), _SPLIT, -1)
    fields = F.transform(raw, _unquote)
    return lines.select("*", well.alias("well_formed"), F.when(well, fields).alias("fields"))


def _time_ok(text: Column) -> Column:
    return text.isNull() | parse_wall_clock(text).isNotNull()


def _bad(n_fields: int, long_checked: Column) -> Column:
    right_count = F.col("well_formed") & (F.size(F.col("fields")) == n_fields)
    ok = right_count & long_checked & _time_ok(field(1))
    return ~F.coalesce(ok, F.lit(False))


def status_line_is_bad() -> Column:
    """Six fields, none longer than 255 characters, the second a tracker time."""
    short = F.forall(F.col("fields"), lambda x: F.coalesce(F.length(x) <= MAX_FIELD_CHARS, F.lit(True)))
    return _bad(6, short)


def created_line_is_bad() -> Column:
    """Two fields, the first at most 255 characters, the second a tracker time."""
    short = F.coalesce(F.length(field(0)) <= MAX_FIELD_CHARS, F.lit(True))
    return _bad(2, short)


def checked_lines(staged: DataFrame) -> DataFrame:
    """Lines of status and created files with ``kind`` and a ``bad`` flag."""
    name = F.col("file_name")
    kind = F.when(name.endswith(STATUS_SUFFIX), F.lit("status")).when(name.endswith(CREATED_SUFFIX), F.lit("created"))
    parsed = parse_lines(staged.withColumn("kind", kind).filter(F.col("kind").isNotNull()))
    bad = F.when(F.col("kind") == "status", status_line_is_bad()).otherwise(created_line_is_bad())
    return parsed.withColumn("bad", bad)


def _rejected(lines: DataFrame) -> DataFrame:
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("bad").cast("long")).alias("n_bad"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    return per_file.filter(F.col("n_bad") > 0)


def rejected_staging_files(staged: DataFrame) -> DataFrame:
    """Files with at least one bad line: line count, bad count and first bad line."""
    return _rejected(checked_lines(staged))


def _load(staged: DataFrame, kind: str, columns: dict[str, Column], name: str, out_dir: str | None) -> DataFrame:
    """Write the typed table ``name`` and the record of rejected files beside it; return the table."""
    spark = staged.sparkSession
    out = (out_dir or runtime.scratch_path(spark, "staging")).rstrip("/")
    typed = [c.alias(n) for n, c in columns.items()]
    # every line is parsed once, for the check and for the load
    lines = runtime.write_and_reload(checked_lines(staged).filter(F.col("kind") == kind).select("file_name", "line_no", *typed, "bad"), "staged-lines")
    _rejected(lines).write.mode("overwrite").parquet(f"{out}/{name}_rejected")
    rejected = spark.read.parquet(f"{out}/{name}_rejected").select("file_name")
    lines.join(rejected, "file_name", "left_anti").drop("bad").write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def scan_status_csv(staged: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the status files that have no bad line as typed transitions.

    Writes the staging table ``status_rows`` and, as ``status_rows_rejected``,
    the files that were left out, both under ``out_dir`` (by default a fresh
    folder under the checkpoint root). A rerun replaces both.
    """
    columns = {
        "issue_key": field(0),
        "stop_time": parse_wall_clock(field(1)),
        "jira_login": field(2),
        "person_name": field(3),
        "from_status": field(4),
        "to_status": field(5),
    }
    return _load(staged, "status", columns, "status_rows", out_dir)


def scan_created_csv(staged: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the created files that have no bad line as creation times, rounded to the second.

    Writes ``created_rows`` and ``created_rows_rejected``, as ``scan_status_csv`` does.
    """
    columns = {"issue_key": field(0), "create_date": round_to_second(parse_wall_clock(field(1)))}
    return _load(staged, "created", columns, "created_rows", out_dir)


def parse_wall_clock_lines(staged: DataFrame) -> DataFrame:
    """Every created-file line with its time text and the parsed wall-clock time."""
    lines = parse_lines(staged.filter(F.col("file_name").endswith(CREATED_SUFFIX)))
    text = field(1)
    return lines.select("line_id", text.alias("time_text"), parse_wall_clock(text).alias("parsed"))


def read_staged_files(spark, paths) -> DataFrame:
    """Staged CSV files as lines: ``line_id, file_name, line_no, line``.

    Line numbers follow each file's order: lines are ranked by file, block
    offset and position, then numbered from each file's first rank.
    """
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    ranked = global_rank(lines, [F.col("file_name"), F.col("_block"), F.col("_pos")], "line_id")
    firsts = ranked.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    numbered = ranked.join(firsts, "file_name")
    return numbered.select("line_id", "file_name", (F.col("line_id") - F.col("_first") + 1).alias("line_no"), "line")
