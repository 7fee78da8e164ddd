"""Downloaded search responses: parsing, quarantine and flattening of changelogs.

Each page body is one JSON search response. Pages are parsed strictly, but only
down to the texts of their issues; each issue is then parsed on its own with a
declared nested schema, so an element of an unexpected shape costs one issue
and never its page. A page that is not valid JSON, or has no ``issues`` array,
is quarantined. Arrays are unnested with ``posexplode``, which keeps positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import schemas
from dwell import statuses as st
from dwell.functions.timefns import parse_wall_clock, round_to_second, wall_clock

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Parsed right after each body; it is only reached if nothing but the response stands there.
_END = "end of page"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the JSON texts of their issues, NULL where the body is no search response."""
    closed = F.concat(F.lit("["), F.col("body"), F.lit(f',{{"issues":["{_END}"]}}]'))
    read = F.from_json(closed, "array<struct<issues:array<string>>>", _STRICT)
    parsed = pages.select("page_id", "batch_id", "fetched_at", "body", read.alias("_read"))
    whole = (F.size("_read") == 2) & (F.try_element_at(F.col("_read")[1]["issues"], F.lit(1)) == _END)
    return parsed.select("page_id", "batch_id", "fetched_at", "body", F.when(whole, F.col("_read")[0]["issues"]).alias("issues"))


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON object with an ``issues`` array."""
    bad = parse_pages(pages).filter(F.col("issues").isNull())
    return bad.select("page_id", "batch_id", "fetched_at", F.length("body").cast("long").alias("body_chars"))


def issue_occurrences(pages: DataFrame, schema: T.StructType = schemas.ISSUE) -> DataFrame:
    """One row per element of ``issues[]`` of every readable page, with its 0-based position.

    ``issue`` is NULL for an element that is not an object.
    """
    texts = parse_pages(pages).select("page_id", "batch_id", "fetched_at", F.posexplode("issues").alias("issue_pos", "_text"))
    return texts.select("page_id", "batch_id", "fetched_at", "issue_pos", F.from_json("_text", schema, _STRICT).alias("issue"))


def _n_histories() -> Column:
    h = F.col("issue.changelog.histories")
    return F.when(h.isNull(), F.lit(None).cast("int")).otherwise(F.size(h))


def scan_issue_json(pages: DataFrame) -> DataFrame:
    """Issue occurrences: key, numeric id, creation text and history count."""
    occ = issue_occurrences(pages)
    return occ.select(
        "page_id",
        "issue_pos",
        F.col("issue.id").try_cast("long").alias("issue_id"),
        F.col("issue.key").alias("issue_key"),
        F.col("issue.fields.created").alias("created"),
        _n_histories().alias("n_histories"),
    )


def extract_creates(pages: DataFrame) -> DataFrame:
    """Key and creation time text of every issue occurrence."""
    occ = issue_occurrences(pages)
    return occ.select("page_id", "issue_pos", F.col("issue.key").alias("issue_key"), F.col("issue.fields.created").alias("created"))


def project_issue_fields(pages: DataFrame) -> DataFrame:
    """The requested issue fields as text, plus the histories as raw JSON text."""
    occ = issue_occurrences(pages, schemas.ISSUE_RAW_FIELDS)
    return occ.select(
        "page_id",
        "issue_pos",
        F.col("issue.key").alias("issue_key"),
        *[F.col(f"issue.fields.{f}").alias(f) for f in schemas.REQUESTED_FIELDS],
        F.col("issue.changelog.histories").alias("histories_json"),
    )


def histories(pages: DataFrame) -> DataFrame:
    """One row per changelog history of every issue occurrence."""
    occ = issue_occurrences(pages)
    return occ.select(
        "page_id",
        "batch_id",
        "fetched_at",
        "issue_pos",
        F.col("issue.key").alias("issue_key"),
        F.posexplode("issue.changelog.histories").alias("hist_pos", "h"),
    )


def _is_status(item: Column) -> Column:
    return item["field"] == F.lit("status")


def flatten_changelog(pages: DataFrame) -> DataFrame:
    """Histories with positions, authorship and item counts."""
    h = histories(pages)
    items = F.col("h.items")
    return h.select(
        "page_id",
        "issue_pos",
        "hist_pos",
        "issue_key",
        F.col("h.id").alias("history_id"),
        F.col("h.created").alias("created"),
        F.col("h.author.key").alias("author_key"),
        F.col("h.author.displayName").alias("author_name"),
        F.when(items.isNull(), F.lit(None).cast("int")).otherwise(F.size(items)).alias("n_items"),
        F.coalesce(F.size(F.filter(items, _is_status)), F.lit(0)).alias("n_status_items"),
    )


def json_path(pages: DataFrame) -> DataFrame:
    """Values at a few nested paths of each history; a missing path gives NULL."""
    h = histories(pages)
    return h.select(
        "page_id",
        "issue_pos",
        "hist_pos",
        F.col("h.author.key").alias("author_key"),
        F.col("h.author.displayName").alias("author_name"),
        F.when(F.col("h.author.active") == "true", True).when(F.col("h.author.active") == "false", False).alias("author_active"),
        F.col("h.created").alias("created"),
    )


def status_items(pages: DataFrame) -> DataFrame:
    """One row per status item of every history, with page facts and positions."""
    h = histories(pages)
    items = h.select("*", F.posexplode("h.items").alias("item_pos", "item"))
    return items.filter(_is_status(F.col("item")))


def extract_status_changes(pages: DataFrame) -> DataFrame:
    """Status items with the history's time text, author and the from and to names."""
    s = status_items(pages)
    return s.select(
        "page_id",
        "issue_pos",
        "hist_pos",
        "item_pos",
        "issue_key",
        F.col("h.created").alias("created"),
        F.col("h.author.key").alias("author_key"),
        F.col("h.author.displayName").alias("author_name"),
        F.col("item.fromString").alias("from_string"),
        F.col("item.toString").alias("to_string"),
    )


def typed_transitions(status_rows: DataFrame) -> DataFrame:
    """Status items as typed transitions: wall-clock stop time (not rounded) and names."""
    return status_rows.select(
        "page_id",
        "issue_pos",
        "hist_pos",
        "item_pos",
        "issue_key",
        parse_wall_clock(F.col("h.created")).alias("stop_time"),
        F.col("h.author.key").alias("jira_login"),
        F.col("h.author.displayName").alias("person_name"),
        F.col("item.fromString").alias("from_status"),
        F.col("item.toString").alias("to_status"),
    )


def changelog_transitions(pages: DataFrame) -> DataFrame:
    """Typed transitions, one per status item of every issue occurrence."""
    return typed_transitions(status_items(pages))


def occurrence_creates(pages: DataFrame) -> DataFrame:
    """Creation time of every issue occurrence, parsed as wall-clock time and rounded."""
    occ = issue_occurrences(pages)
    return occ.select(
        "page_id",
        "issue_pos",
        F.col("issue.key").alias("issue_key"),
        round_to_second(parse_wall_clock(F.col("issue.fields.created"))).alias("create_date"),
    )


def _newest(occurrences: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each issue key's occurrence in the page with the latest fetch, then the larger page id.

    ``max_by`` keeps one occurrence per key in each task before the shuffle, so
    a key downloaded in many runs never gathers all its copies in one place.
    """
    newest = occurrences.filter("issue_key IS NOT NULL").groupBy("issue_key").agg(
        F.max_by(F.struct("page_id", "batch_id", "fetched_at", *columns), F.struct("fetched_at", "page_id")).alias("o")
    )
    return newest.select("issue_key", "o.*")


def newest_occurrences(pages: DataFrame) -> DataFrame:
    """The newest fetched occurrence of each issue key, whole; elements without a key are no issues."""
    return _newest(issue_occurrences(pages).withColumn("issue_key", F.col("issue.key")), "issue_pos", "issue")


def n_status_items() -> Column:
    """How many status items the histories of an occurrence (``issue``) hold."""
    items = F.flatten(F.transform(F.col("issue.changelog.histories"), lambda h: F.coalesce(h["items"], F.array())))
    return F.coalesce(F.size(F.filter(items, _is_status)), F.lit(0))


def merge_issue_snapshots(pages: DataFrame) -> DataFrame:
    """One row per issue key from its newest fetched occurrence.

    The histories are counted before the merge, so that only their counts are shuffled.
    """
    counted = issue_occurrences(pages).select(
        "page_id",
        "batch_id",
        "fetched_at",
        F.col("issue.key").alias("issue_key"),
        F.col("issue.id").try_cast("long").alias("issue_id"),
        F.col("issue.fields.created").alias("created"),
        _n_histories().alias("n_histories"),
        n_status_items().alias("n_status_items"),
    )
    columns = ["issue_key", "issue_id", "page_id", "batch_id", "fetched_at", "created", "n_histories", "n_status_items"]
    return _newest(counted, "issue_id", "created", "n_histories", "n_status_items").select(columns)


def closed_between(lo: dt.date, hi: dt.date) -> Column:
    """Whether an occurrence's history moves to exactly Closed at an unrounded time in ``[lo, hi)``."""

    def closes(h: Column) -> Column:
        time = parse_wall_clock(h["created"])
        to_closed = F.exists(h["items"], lambda i: _is_status(i) & (i["toString"] == F.lit(st.CLOSED)))
        return to_closed & (time >= wall_clock(lo)) & (time < wall_clock(hi))

    return F.coalesce(F.exists("issue.changelog.histories", closes), F.lit(False))


def occurrence_transitions(occurrences: DataFrame) -> DataFrame:
    """Typed transitions of chosen occurrences (``page_id, issue_pos, issue_key, issue``)."""
    h = occurrences.select("page_id", "issue_pos", "issue_key", F.posexplode("issue.changelog.histories").alias("hist_pos", "h"))
    items = h.select("*", F.posexplode("h.items").alias("item_pos", "item")).filter(_is_status(F.col("item")))
    return typed_transitions(items)


def occurrence_create_dates(occurrences: DataFrame) -> DataFrame:
    """Creation time of chosen occurrences, wall-clock and rounded."""
    created = round_to_second(parse_wall_clock(F.col("issue.fields.created")))
    return occurrences.select("issue_key", created.alias("create_date"))


def newest_transitions(pages: DataFrame) -> DataFrame:
    """Typed transitions of each key's newest occurrence only."""
    return occurrence_transitions(newest_occurrences(pages))


def newest_creates(pages: DataFrame) -> DataFrame:
    """Creation time of each key's newest occurrence, wall-clock and rounded."""
    return occurrence_create_dates(newest_occurrences(pages))


def late_transitions(pages: DataFrame) -> DataFrame:
    """Status items first downloaded on or after the first day of the second month after their change."""
    s = status_items(pages).select(
        "issue_key",
        F.col("h.id").alias("history_id"),
        "item_pos",
        parse_wall_clock(F.col("h.created")).alias("stop_time"),
        "fetched_at",
    )
    items = s.groupBy("issue_key", "history_id", "item_pos").agg(
        F.min("stop_time").alias("stop_time"), F.min("fetched_at").alias("first_fetched_at")
    )
    stop_month = F.trunc(F.col("stop_time").cast("date"), "month")
    due = F.add_months(stop_month, 2)
    due_us = F.datediff(due, F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
    late = items.filter(F.col("stop_time").isNotNull() & (F.unix_micros("first_fetched_at") >= due_us))
    return late.select("issue_key", "history_id", "item_pos", "stop_time", "first_fetched_at", stop_month.alias("stop_month"))


def read_response_files(spark: SparkSession, paths: str | list[str], batch_id: int | None = None) -> DataFrame:
    """Pages from raw search-response files in ``paths`` and the folders below.

    A file may hold several responses one after another, as downloads append
    them: each begins with a brace at the start of a line, and becomes a page.
    Large files are read in parts. ``page_id`` follows from the file's name and
    the text, ``batch_id`` from its folder unless given, and ``fetched_at`` is
    the time at which the file was last changed.
    """
    text = spark.read.option("lineSep", "\n{").option("recursiveFileLookup", "true").text(paths)
    file = F.col("_metadata.file_path")
    body = F.when(F.ltrim("value").startswith("{"), F.col("value")).otherwise(F.concat(F.lit("{"), "value"))
    batch = F.lit(batch_id).cast("long") if batch_id is not None else F.xxhash64(F.regexp_replace(file, "/[^/]*$", ""))
    return text.select(
        F.xxhash64(file, body).alias("page_id"), batch.alias("batch_id"), F.col("_metadata.file_modification_time").alias("fetched_at"), body.alias("body")
    )
