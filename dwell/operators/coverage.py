"""Which part of each download run's search result has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.sources import search_pages


def download_coverage(pages: DataFrame) -> DataFrame:
    """Stretches of each run's result positions that all arrived, or are all missing.

    A run expects as many positions as its readable pages name or deliver. A run
    without any readable page has one row with an unknown end.
    """

    def number(field: str):
        return F.coalesce(F.get_json_object("body", f"$.{field}").try_cast("long"), F.lit(0))

    parsed = search_pages.parse_pages(pages).select(
        "batch_id", number("startAt").alias("first"), (number("startAt") + F.size("issues")).alias("end"),
        F.when(F.col("issues").isNotNull(), number("total")).alias("total"),
    )
    # pages fetched again collapse here, before anything is ordered
    parts = parsed.groupBy("batch_id", "first", "end").agg(F.max("total").alias("total"))
    delivers = F.col("total").isNotNull() & (F.col("end") > F.col("first"))
    runs = parts.groupBy("batch_id").agg(F.greatest(F.max("total"), F.max(F.when(delivers, F.col("end")))).alias("expected"))
    # an empty part at the end of each run shows what is missing there
    ends = runs.filter("expected IS NOT NULL").select("batch_id", F.col("expected").alias("first"), F.col("expected").alias("end"))
    run = Window.partitionBy("batch_id").orderBy("first", "end")
    reached = F.max("end").over(run.rowsBetween(Window.unboundedPreceding, -1))
    ordered = parts.filter(delivers).select("batch_id", "first", "end").union(ends).withColumn("_reached", reached)
    apart = F.col("_reached").isNull() | (F.col("first") > F.col("_reached"))
    grouped = ordered.withColumn("_stretch", F.count_if(apart).over(run)).groupBy("batch_id", "_stretch").agg(
        F.min("first").alias("first"), F.max("end").alias("end")
    )
    before = F.lag("end", 1, 0).over(Window.partitionBy("batch_id").orderBy("_stretch"))
    both = grouped.withColumn("_before", before).select("batch_id", F.inline(F.array(
        F.struct(F.col("_before").alias("first_position"), (F.col("first") - 1).alias("last_position"), F.lit(False).alias("delivered")),
        F.struct(F.col("first").alias("first_position"), (F.col("end") - 1).alias("last_position"), F.lit(True).alias("delivered")),
    )))
    unread = runs.filter("expected IS NULL").select("batch_id", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(False))
    return both.filter("last_position >= first_position").union(unread)
