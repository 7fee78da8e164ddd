"""Streaming ingest of downloaded search pages into a current-issues table.

The landed page store (see ``sinks.tables.land_issue_batches``) is read as a
file stream in landing order, as many files per micro-batch as make up
``BATCH_BYTES``. Each micro-batch, in ``foreachBatch``:

1. sets aside the pages that do not parse (``quarantine/epoch=N``);
2. writes each key's newest occurrence in the batch (``issues/epoch=N``);
3. optionally writes the report over those issues alone (``report/epoch=N``),
   its ids counted from each issue's first change;
4. only then records ``N`` as committed.

So a micro-batch costs what its own issues cost, however many are stored.
Readers take each key's newest occurrence of all committed epochs, by
``(fetched_at, page_id)``: an older page that arrives late never replaces a
newer one. The report's ids follow from how many changes the issues before
each one have.

A restart replays an uncommitted epoch with the same files (the stream's
checkpoint records them) and writes the same rows in its place, so no page is
lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell import runtime, schemas
from dwell.operators.sequence import running_total
from dwell.sources import search_pages


#: Landed bytes that a micro-batch takes. Each one has a fixed cost besides that of its pages, so their number must not follow that of the files.
BATCH_BYTES = 64 << 20


def _epoch_path(state_dir: str, kind: str, epoch: int) -> str:
    return f"{state_dir}/{kind}/epoch={epoch:012d}"


def _commits_path(state_dir: str) -> str:
    return f"{state_dir}/commits"


def last_committed(spark: SparkSession, state_dir: str) -> int | None:
    """The newest committed epoch, or None."""
    path = _commits_path(state_dir)
    if not runtime.path_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("epoch")).first()[0]


def _committed(spark: SparkSession, state_dir: str, kind: str) -> DataFrame | None:
    """All rows of one kind in committed epochs, with their ``epoch``."""
    last = last_committed(spark, state_dir)
    if last is None:
        return None
    rows = spark.read.parquet(f"{state_dir}/{kind}")
    return rows.withColumn("epoch", F.col("epoch").cast("long")).filter(F.col("epoch") <= last)


def _newest_epochs(issues: DataFrame) -> DataFrame:
    """The epoch that holds each key's newest occurrence, and the number of status changes in it.

    Reads narrow columns only; a page delivered twice counts in its later epoch.
    """
    order = F.struct("fetched_at", "page_id", "epoch")
    return issues.groupBy("issue_key").agg(F.max_by(F.struct("epoch", "n_changes"), order).alias("o")).select("issue_key", "o.*")


def read_current(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The committed current-issues table: one newest occurrence per issue key."""
    issues = _committed(spark, state_dir, "issues")
    if issues is None:
        return None
    newest = _newest_epochs(issues).select("issue_key", "epoch")
    return issues.join(newest, ["issue_key", "epoch"], "left_semi").drop("epoch", "n_changes")


def _first_ids(issues: DataFrame) -> DataFrame:
    """How many status changes all issues before each one have, in order of their keys."""
    return running_total(issues.select("issue_key", "n_changes"), [F.col("issue_key")], "n_changes", "_before").drop("n_changes")


def read_current_report(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The report over the current issues, put together from what each epoch stored, if reports are kept."""
    rows = _committed(spark, state_dir, "report")
    if rows is None:
        return None
    newest = runtime.write_and_reload(_newest_epochs(_committed(spark, state_dir, "issues")), "newest-epochs")
    current = rows.join(newest.select("issue_key", "epoch"), ["issue_key", "epoch"], "left_semi")
    numbered = current.join(_first_ids(newest), "issue_key").withColumn("id", F.col("id") + F.col("_before"))
    return numbered.select([c for c in rows.columns if c != "epoch"])


def current_transitions(current: DataFrame) -> DataFrame:
    """Typed transitions of the current occurrences, one per status item."""
    return search_pages.occurrence_transitions(current).drop("issue_pos")


def current_creates(current: DataFrame) -> DataFrame:
    """Creation time of each current occurrence, wall-clock and rounded."""
    return search_pages.occurrence_create_dates(current)


def _store(state_dir: str, report_fn: Callable[[DataFrame], DataFrame] | None):
    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        search_pages.quarantine_bad_pages(batch).write.mode("overwrite").parquet(_epoch_path(state_dir, "quarantine", epoch))
        newest = search_pages.newest_occurrences(batch).withColumn("n_changes", search_pages.n_status_items().cast("long"))
        path = _epoch_path(state_dir, "issues", epoch)
        newest.write.mode("overwrite").parquet(path)
        if report_fn is not None:
            stored = spark.read.parquet(path)
            made = report_fn(stored)
            own = made.join(_first_ids(stored), "issue_key").withColumn("id", F.col("id") - F.col("_before"))
            own.select(*made.columns).write.mode("overwrite").parquet(_epoch_path(state_dir, "report", epoch))
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(_commits_path(state_dir))

    return apply


def run_changelog_stream(
    spark: SparkSession,
    landed_store: str,
    state_dir: str,
    report_fn: Callable[[DataFrame], DataFrame] | None = None,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
) -> None:
    """Process the landed pages that are available and stop (or keep running when not ``available_now``).

    ``report_fn`` builds a report with ``issue_key`` and ``id`` from a table of
    issues. It numbers their status changes from 1 in order of the keys, and no
    other value of a row may depend on other issues.
    """
    stream = (
        spark.readStream.schema(schemas.SEARCH_PAGES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landed_store)
    )
    writer = stream.writeStream.foreachBatch(_store(state_dir, report_fn)).option(
        "checkpointLocation", f"{state_dir}/_checkpoint"
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
