"""Laws that tie sources and sinks together, checked on made-up rows."""

import random
import string

from pyspark.sql import functions as F

from dwell import schemas
from dwell.operators import sequence
from dwell.sinks import staging
from dwell.sources import staged_csv


def _text(rng):
    alphabet = string.ascii_letters + "АБВЁЖ ;,\"'" + "  "
    if rng.random() < 0.1:
        return None
    if rng.random() < 0.05:
        return ""
    return "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 12)))


def test_staging_lines_load_back_to_the_same_values(spark, scratch):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        # made-up transitions; times carry the three offsets the tracker uses
        t = f"2025-0{rng.randrange(1, 10)}-1{rng.randrange(0, 10)}T1{rng.randrange(0, 10)}:0{rng.randrange(0, 10)}:00.{rng.randrange(0, 1000):03d}{rng.choice(['+0300', '+0000', '+0500'])}"
        rows.append((1, 0, i, 0, f"SUPP-{i % 17}", t, _text(rng), _text(rng), _text(rng), _text(rng)))
    changes = spark.createDataFrame(
        rows,
        "page_id long, issue_pos int, hist_pos int, item_pos int, issue_key string, created string, "
        "author_key string, author_name string, from_string string, to_string string",
    )
    lines = staging.append_lines(changes, staging.STATUS_FIELDS, staging.KEY, f"{scratch}/x/status.csv").select(
        F.col("hist_pos").cast("long").alias("line_id"),
        F.lit("run-1/status.csv").alias("file_name"),
        (F.col("hist_pos") + 1).cast("long").alias("line_no"),
        "line",
    )
    loaded = {r["line_no"] - 1: r for r in staged_csv.scan_status_csv(lines).collect()}
    assert len(loaded) == len(rows)
    for _, _, i, _, key, t, login, name, frm, to in rows:
        r = loaded[i]
        assert (r["issue_key"], r["jira_login"], r["person_name"], r["from_status"], r["to_status"]) == (key, login, name, frm, to)
        assert r["stop_time"].isoformat(sep=" ")[:19] == t[:19].replace("T", " ")


def test_every_staged_file_is_rejected_or_loaded_whole(spark, data_root):
    lines = spark.read.schema(schemas.STAGED_CSV).parquet(f"{data_root}/sf0.01/staged_csv.parquet")
    rejected = {r["file_name"] for r in staged_csv.rejected_staging_files(lines).collect()}
    loaded = staged_csv.scan_status_csv(lines).unionByName(
        staged_csv.scan_created_csv(lines).select("file_name", "line_no"), allowMissingColumns=True
    )
    per_file = {r["file_name"]: r["n"] for r in loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r["file_name"]: r["n"] for r in lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert rejected
    for name, n in totals.items():
        assert (name in rejected) != (name in per_file)
        if name in per_file:
            assert per_file[name] == n


def test_a_hot_issue_spans_several_range_partitions(spark):
    # made-up log: one issue holds a third of all rows
    rows = [(f"SUPP-{k % 200}", k) for k in range(6000)] + [("SUPP-HOT", k) for k in range(3000)]
    df = spark.createDataFrame(rows, "issue_key string, n long").withColumn(
        "stop_time", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz") + F.col("n") * F.expr("INTERVAL '1' SECOND")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = (
            df.orderBy(F.col("issue_key").asc_nulls_last(), F.col("stop_time").asc_nulls_last())
            .withColumn("p", F.spark_partition_id())
            .filter("issue_key = 'SUPP-HOT'")
            .select("p")
            .distinct()
            .count()
        )
        numbered = sequence.number_transitions(df.drop("n").withColumn("jira_login", F.lit(None).cast("string"))
                                               .withColumn("person_name", F.lit(None).cast("string"))
                                               .withColumn("from_status", F.lit(None).cast("string"))
                                               .withColumn("to_status", F.lit(None).cast("string")))
        hot = numbered.filter("issue_key = 'SUPP-HOT'").agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    assert hot[1] - hot[0] + 1 == hot[2] == 3000
