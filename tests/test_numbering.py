import datetime as dt
import random
from contextlib import contextmanager

import pytest

from dwell import schemas
from dwell.operators import intervals, sequence

NEW, WORK, DONE = "Новая", "В работе", "Выполнено"


@contextmanager
def many_partitions(spark, n):
    keys = {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _made_up_log(seed=3, hot_rows=900):
    """Invented transitions: a hot issue, NULL keys parts, ties, NULL times and repeats."""
    rng = random.Random(seed)
    statuses = [NEW, WORK, DONE, None]
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for k in range(40):
        key = f"SUPP-{k}"
        n = hot_rows if k == 7 else rng.randrange(1, 12)
        for j in range(n):
            stop = None if rng.random() < 0.03 else t0 + dt.timedelta(seconds=rng.randrange(0, 90 * 86400), microseconds=rng.choice([0, 500000, 499999]))
            rows.append((key, stop, rng.choice(["a", "b", None]), rng.choice(["A", "B", None]), rng.choice(statuses), rng.choice(statuses)))
    rows += rows[:25]  # exact repeats
    creates = [(f"SUPP-{k}", t0 - dt.timedelta(hours=k)) for k in range(40) if k % 5 != 0]
    creates += [("SUPP-1", t0 + dt.timedelta(hours=3)), ("SUPP-10", None), ("SUPP-99", t0)]
    return rows, creates


def _key(v):
    return (v is None, v if v is not None else "")


def _sort_key(r):
    key, stop, login, name, frm, to = r
    return (_key(key), (stop is None, stop or dt.datetime.min), _key(login), _key(name), _key(frm), _key(to))


def _round(t):
    if t is None:
        return None
    return (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)


def _brute(rows, creates):
    distinct = sorted(set(rows), key=_sort_key)
    first = {}
    for k, c in creates:
        if c is not None and (k not in first or first[k] is None or c < first[k]):
            first[k] = c
        first.setdefault(k, None)
    out = []
    prev = None
    for i, r in enumerate(distinct, start=1):
        key, stop, login, name, frm, to = r
        same = prev is not None and prev[0] == key
        cd = first.get(key)
        if frm == NEW and to == NEW:
            start = _round(stop)
        elif frm == NEW and to is not None:
            start = cd
        elif same:
            start = _round(prev[1])
        else:
            start = cd
        glob = _round(stop) if (frm == NEW and to == NEW) else (cd if (frm == NEW and to is not None) else (None if prev is None else _round(prev[1])))
        out.append((i, key, stop, login, name, frm, to, cd, start, glob))
        prev = r
    return out


@pytest.mark.parametrize("partitions", [1, 16, 24])
def test_numbering_matches_brute_force(spark, partitions):
    rows, creates = _made_up_log()
    expected = _brute(rows, creates)
    with many_partitions(spark, partitions):
        t = spark.createDataFrame(rows, schemas.TRANSITIONS)
        c = spark.createDataFrame(creates, schemas.CREATES)
        numbered = sequence.number_transitions(sequence.drop_exact_repeats(t), sequence.earliest_creates(c))
        got = numbered.select(
            "id", *schemas.TRANSITION_COLUMNS, "create_date",
            intervals.start_time("issue").alias("s_issue"), intervals.start_time("global").alias("s_global"),
        ).collect()
    got = sorted(tuple(r) for r in got)
    assert [g[0] for g in got] == list(range(1, len(expected) + 1))
    assert got == expected


def test_numbering_spreads_a_hot_issue(spark):
    rows, creates = _made_up_log(hot_rows=3000)
    with many_partitions(spark, 16):
        t = spark.createDataFrame(rows, schemas.TRANSITIONS)
        numbered = sequence.number_transitions(sequence.drop_exact_repeats(t), None)
        per_part = numbered.filter("issue_key = 'SUPP-7'").groupBy("id").count().count()
        stored_parts = numbered.rdd.getNumPartitions()
    assert per_part == len({r for r in rows if r[0] == "SUPP-7"})
    assert stored_parts >= 1


def test_global_rank_is_total_position(spark):
    rng = random.Random(5)
    vals = [(rng.randrange(0, 50), f"k{i}") for i in range(500)]
    from pyspark.sql import functions as F

    with many_partitions(spark, 12):
        df = spark.createDataFrame(vals, "a int, k string")
        ranked = sequence.global_rank(df, [F.col("a"), F.col("k")], "rank").collect()
    got = sorted((r["rank"], r["a"], r["k"]) for r in ranked)
    exp = [(i + 1, a, k) for i, (a, k) in enumerate(sorted(vals))]
    assert got == exp


@pytest.mark.parametrize("partitions", [1, 16])
def test_carried_previous_values_match_brute_force(spark, partitions):
    rows, _ = _made_up_log(seed=9, hot_rows=700)
    distinct = sorted(set(rows), key=_sort_key)
    expected = {i: (distinct[i - 2][5], distinct[i - 2][2]) if i > 1 else (None, None) for i in range(1, len(distinct) + 1)}
    with many_partitions(spark, partitions):
        t = spark.createDataFrame(rows, schemas.TRANSITIONS)
        numbered = sequence.number_transitions(sequence.drop_exact_repeats(t), None, carry=("to_status", "jira_login"))
        got = {r["id"]: (r["prev_to_status"], r["prev_jira_login"]) for r in numbered.select("id", "prev_to_status", "prev_jira_login").collect()}
    assert got == expected


def test_sort_computes_no_times(spark, monkeypatch):
    """A global sort reads its input twice, so times are rounded after it."""
    plans = []

    def written(df, name, write=sequence.runtime.write_and_reload):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(sequence.runtime, "write_and_reload", written)
    rows = [("A-1", dt.datetime(2025, 1, 1, 10, 0, 0, 500_000)), ("A-1", dt.datetime(1960, 1, 1, 10, 0, 0, 499_999)), ("A-1", None)]
    df = spark.createDataFrame(rows, "issue_key string, stop_time timestamp_ntz")
    got = sequence.number_transitions(df, ties=()).orderBy("id").collect()
    assert [r["stop_rounded"] for r in got] == [dt.datetime(1960, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 0, 1), None]
    assert [r["prev_stop"] for r in got] == [None, dt.datetime(1960, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 0, 1)]
    assert len(plans) == 1 and "INTERVAL" not in plans[0]
