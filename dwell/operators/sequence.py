"""Global numbering of transitions and the previous-row lookups built on it.

The report numbers every transition from 1 in issue and time order over the
whole table, and each stay starts at the previous transition of its issue (or,
in the unscoped variant, at the previous row of the whole numbering). A plain
``row_number()`` over an unpartitioned window would run in one task, and a
window partitioned by issue would put a hot issue in one task. Instead:

1. Sort globally on the full, unique sort key (``orderBy``): Spark's range
   partitioner splits even the largest issue over many tasks.
2. Scan each sorted partition once with Arrow batches, numbering its rows
   locally, finding each row's previous transition and its issue's creation
   time (creation rows are sorted in as headers just before their issue), and
   emitting one summary row per partition.
3. Write the scan to the shared checkpoint folder, which fixes the partitioning
   and survives executor loss.
4. Resolve offsets and carries from the summary rows, one per partition, and
   broadcast them back (their size is the partition count).

Every task touches a bounded slice of rows; nothing passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import runtime

# The per-partition scan runs in Python workers; ship this module's code with it
# so that executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIES = ("jira_login", "person_name", "from_status", "to_status")

_KIND_HEADER, _KIND_TRANSITION, _KIND_SUMMARY = 0, 1, 2

_SCAN_FIELDS = [
    ("_kind", T.IntegerType()),
    ("_pid", T.IntegerType()),
    ("_lpos", T.LongType()),
    ("_hs", T.IntegerType()),
    ("_stop", T.TimestampNTZType()),
    ("_cd", T.TimestampNTZType()),
    ("_has_prev", T.BooleanType()),
    ("_pk", T.StringType()),
    ("_ps", T.TimestampNTZType()),
    ("_first_key", T.StringType()),
    ("_last_key", T.StringType()),
    ("_kind0", T.IntegerType()),
    ("_cd0", T.TimestampNTZType()),
    ("_end_known", T.BooleanType()),
    ("_end_has_hdr", T.BooleanType()),
    ("_end_cd", T.TimestampNTZType()),
    ("_n_t", T.LongType()),
    ("_lt_key", T.StringType()),
    ("_lt_stop", T.TimestampNTZType()),
]


def drop_exact_repeats(transitions: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULLs equal to NULLs.

    Planned as a partial aggregation before the shuffle, so a row repeated many
    times collapses on the map side.
    """
    return transitions.dropDuplicates()


def earliest_creates(creates: DataFrame) -> DataFrame:
    """One creation time per issue key: the earliest non-null one, else NULL."""
    return creates.groupBy("issue_key").agg(F.min("create_date").alias("create_date"))


def _same_as_previous(keys: pa.Array, carry_key, has_carry: bool) -> np.ndarray:
    """``same[i]``: key i equals key i-1 (NULL-safe); row 0 is compared with the carry."""
    n = len(keys)
    same = np.zeros(n, dtype=bool)
    if n == 0:
        return same
    enc = pc.dictionary_encode(keys)
    idx = pc.fill_null(enc.indices, -1).to_numpy(zero_copy_only=False)
    if n > 1:
        same[1:] = idx[1:] == idx[:-1]
    if has_carry:
        same[0] = keys[0].as_py() == carry_key
    return same


def _micros(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A time column as microseconds, and where it is set."""
    arr = batch.column(batch.schema.get_field_index(name)).cast(pa.int64())
    valid = ~arr.is_null().to_numpy(zero_copy_only=False)
    return pc.fill_null(arr, 0).to_numpy(zero_copy_only=False), valid


def _make_scan(pass_columns: Sequence[str], out_schema: pa.Schema, carry: Sequence[str] = ()):
    """Build the per-partition scan over sorted batches (see the module docstring).

    For each column in ``carry`` the scan also emits the previous transition's
    value (``_pv_<c>``) and, in the summary row, the partition's last one.
    """

    def scan(batches):
        last_vals = {c: None for c in carry}  # one-element arrays: last transition's values
        first_batch = True
        carry_key = None  # key of the last row seen in this partition
        run_initial = True  # the run in progress is the partition's first run
        run_hs, run_cd = 2, None  # header state and creation time of the run in progress
        n_t = 0
        lt_key, lt_us, has_lt = None, None, False
        first_key, kind0, cd0 = None, None, None
        pid = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(batch.schema.get_field_index("issue_key"))
            kind = batch.column(batch.schema.get_field_index("_kind")).to_numpy(zero_copy_only=False)
            stop_us, stop_valid = _micros(batch, "stop_time")
            stop_us = (stop_us + 500_000) // 1_000_000 * 1_000_000  # whole seconds, halves up
            cd_us, cd_valid = _micros(batch, "_hdr_cd")
            pid = int(batch.column(batch.schema.get_field_index("_pid"))[0].as_py())
            if first_batch:
                first_key = keys[0].as_py()
                kind0 = int(kind[0])
                cd0 = int(cd_us[0]) if cd_valid[0] else None

            same = _same_as_previous(keys, carry_key, not first_batch)
            new_run = ~same
            if first_batch:
                new_run[0] = False  # the partition's first run may continue a previous partition
            starts = np.maximum.accumulate(np.where(new_run, np.arange(n), -1))
            in_carried = starts < 0

            is_hdr = kind == _KIND_HEADER
            start_idx = np.where(in_carried, 0, starts)
            hs = np.where(is_hdr[start_idx], 1, 0).astype(np.int32)
            cdv = np.where(is_hdr[start_idx], cd_us[start_idx], 0)
            cd_ok = is_hdr[start_idx] & cd_valid[start_idx]
            if run_initial:
                initial_hs = 2
                initial_cd = cd0 if kind0 == _KIND_HEADER else None
            else:
                initial_hs, initial_cd = run_hs, run_cd
            hs = np.where(in_carried, initial_hs, hs)
            cdv = np.where(in_carried, 0 if initial_cd is None else initial_cd, cdv)
            cd_ok = np.where(in_carried, initial_cd is not None, cd_ok)

            tr = kind == _KIND_TRANSITION
            tr_idx = np.nonzero(tr)[0]
            lpos = n_t + np.arange(1, len(tr_idx) + 1, dtype=np.int64)
            tkeys = keys.take(pa.array(tr_idx, type=pa.int64()))
            prev_keys = pa.concat_arrays(
                [pa.array([lt_key], type=pa.string()), tkeys.slice(0, max(len(tr_idx) - 1, 0))]
            ) if len(tr_idx) else pa.array([], type=pa.string())
            t_stop = stop_us[tr_idx]
            t_stop_ok = stop_valid[tr_idx]
            prev_stop = np.concatenate([[lt_us if lt_us is not None else 0], t_stop[:-1]]) if len(tr_idx) else t_stop
            prev_stop_ok = np.concatenate([[lt_us is not None], t_stop_ok[:-1]]) if len(tr_idx) else t_stop_ok
            has_prev = np.ones(len(tr_idx), dtype=bool)
            if len(tr_idx):
                has_prev[0] = has_lt

            cols = {c: batch.column(batch.schema.get_field_index(c)).take(pa.array(tr_idx, type=pa.int64()))
                    for c in pass_columns}
            m = len(tr_idx)
            cols.update(
                _kind=pa.array(np.full(m, _KIND_TRANSITION, dtype=np.int32)),
                _pid=pa.array(np.full(m, pid, dtype=np.int32)),
                _lpos=pa.array(lpos),
                _hs=pa.array(hs[tr_idx]),
                _cd=pa.array(cdv[tr_idx], mask=~cd_ok[tr_idx].astype(bool)),
                _has_prev=pa.array(has_prev),
                _pk=prev_keys,
                _stop=pa.array(t_stop, mask=~t_stop_ok),
                _ps=pa.array(prev_stop, mask=~prev_stop_ok.astype(bool)),
            )
            for c in carry:
                values = cols[c]
                head = last_vals[c] if last_vals[c] is not None else pa.nulls(1, type=values.type)
                cols[f"_pv_{c}"] = pa.concat_arrays([head, values.slice(0, max(m - 1, 0))]) if m else values
                if m:
                    last_vals[c] = values.slice(m - 1, 1)
            if m:
                yield _batch(cols, out_schema, m)

            # carry state to the next batch of this partition
            last_start = starts[-1]
            if last_start >= 0:
                run_initial = False
                run_hs = 1 if is_hdr[last_start] else 0
                run_cd = int(cd_us[last_start]) if (is_hdr[last_start] and cd_valid[last_start]) else None
            carry_key = keys[n - 1].as_py()
            n_t += m
            if m:
                lt_key = tkeys[m - 1].as_py()
                lt_us = int(t_stop[-1]) if t_stop_ok[-1] else None
                has_lt = True
            first_batch = False

        if pid is None:
            return
        summary = {
            "_kind": pa.array([_KIND_SUMMARY], type=pa.int32()),
            "_pid": pa.array([pid], type=pa.int32()),
            "_first_key": pa.array([first_key], type=pa.string()),
            "_last_key": pa.array([carry_key], type=pa.string()),
            "_kind0": pa.array([kind0], type=pa.int32()),
            "_cd0": pa.array([cd0], type=pa.int64()),
            "_end_known": pa.array([not run_initial]),
            "_end_has_hdr": pa.array([None if run_initial else run_hs == 1], type=pa.bool_()),
            "_end_cd": pa.array([None if run_initial else run_cd], type=pa.int64()),
            "_n_t": pa.array([n_t], type=pa.int64()),
            "_lt_key": pa.array([lt_key], type=pa.string()),
            "_lt_stop": pa.array([lt_us if has_lt else None], type=pa.int64()),
        }
        for c in carry:
            if last_vals[c] is not None:
                summary[f"_lt_{c}"] = last_vals[c]
        yield _batch(summary, out_schema, 1)

    return scan


def _batch(cols: dict, schema: pa.Schema, n: int) -> pa.RecordBatch:
    arrays = []
    for field in schema:
        if field.name in cols:
            arr = cols[field.name]
            if arr.type != field.type:
                arr = arr.cast(field.type)
            arrays.append(arr)
        else:
            arrays.append(pa.nulls(n, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def number_transitions(
    transitions: DataFrame,
    creates: DataFrame | None = None,
    ties: Sequence[str] = DEFAULT_TIES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number transitions 1..n over the whole table and attach previous-row facts.

    ``transitions`` needs ``issue_key`` and ``stop_time``; rows are ordered by
    issue key, unrounded stop time and then ``ties``, each ascending with NULLs
    last and text in code-point order. The sort key should be unique (drop
    exact repeats first, or pass tie columns that make it so).

    ``creates`` holds at most one ``(issue_key, create_date)`` row per key.

    Adds: ``id``; ``stop_rounded``; ``create_date``; ``prev_issue_key`` and
    ``prev_stop`` (rounded) of the row with the next lower id, whatever its
    issue; ``prev_same_issue``; and ``prev_<c>``, that row's value of each
    column ``c`` in ``carry`` (a lag without a window per issue).
    """
    spark = transitions.sparkSession
    pass_columns = list(transitions.columns)
    ntz = T.TimestampNTZType()

    body = transitions.select(
        F.lit(_KIND_TRANSITION).alias("_kind"),
        *pass_columns,
        F.lit(None).cast(ntz).alias("_hdr_cd"),
    )
    if creates is not None:
        types = dict(transitions.dtypes)
        headers = creates.select(
            F.lit(_KIND_HEADER).alias("_kind"),
            *[
                F.col("issue_key") if c == "issue_key" else F.lit(None).cast(types[c]).alias(c)
                for c in pass_columns
            ],
            F.col("create_date").cast(ntz).alias("_hdr_cd"),
        )
        body = body.unionByName(headers)

    order = [F.col("issue_key").asc_nulls_last(), F.col("_kind").asc(), F.col("stop_time").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ties]
    ranged = body.orderBy(*order).withColumn("_pid", F.spark_partition_id())

    pass_schema = [f for f in transitions.schema.fields]
    types = {f.name: f.dataType for f in pass_schema}
    out_struct = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in pass_schema]
        + [T.StructField(n, t, True) for n, t in _SCAN_FIELDS]
        + [T.StructField(f"_pv_{c}", types[c], True) for c in carry]
        + [T.StructField(f"_lt_{c}", types[c], True) for c in carry]
    )
    arrow_schema = _arrow_schema(out_struct)
    scanned = ranged.mapInArrow(_make_scan(pass_columns, arrow_schema, tuple(carry)), out_struct)
    stored = runtime.write_and_reload(scanned, "numbering")

    summaries = stored.filter(F.col("_kind") == _KIND_SUMMARY).select(
        "_pid", "_first_key", "_last_key", "_kind0", "_cd0", "_end_known", "_end_has_hdr",
        "_end_cd", "_n_t", "_lt_key", "_lt_stop", *[f"_lt_{c}" for c in carry],
    )
    carries = _resolve_carries(summaries, carry)
    # One carry row per sorted partition: the partition count bounds its size.
    rows = stored.filter(F.col("_kind") == _KIND_TRANSITION).join(F.broadcast(carries), "_pid", "left")

    carried_hdr = F.col("_carry_hdr")
    create_date = (
        F.when(F.col("_hs") == 0, F.lit(None).cast(ntz))
        .when(F.col("_hs") == 1, F.col("_cd"))
        .when(
            carried_hdr.isNotNull() & carried_hdr["key"].eqNullSafe(F.col("issue_key")),
            F.when(carried_hdr["has"], carried_hdr["cd"]),
        )
        .otherwise(F.col("_cd"))
    )
    prev_key = F.when(F.col("_has_prev"), F.col("_pk")).otherwise(F.col("_carry_t")["key"])
    prev_stop = F.when(F.col("_has_prev"), F.col("_ps")).otherwise(F.col("_carry_t")["stop"])
    prev_exists = F.col("_has_prev") | F.col("_carry_t").isNotNull()

    carried = [
        F.when(prev_exists, F.when(F.col("_has_prev"), F.col(f"_pv_{c}")).otherwise(F.col("_carry_t")[c])).alias(f"prev_{c}")
        for c in carry
    ]
    return rows.select(
        (F.col("_offset") + F.col("_lpos")).alias("id"),
        *pass_columns,
        F.col("_stop").alias("stop_rounded"),
        create_date.alias("create_date"),
        F.when(prev_exists, prev_key).alias("prev_issue_key"),
        F.when(prev_exists, prev_stop).alias("prev_stop"),
        (prev_exists & prev_key.eqNullSafe(F.col("issue_key"))).alias("prev_same_issue"),
        *carried,
    )


def _resolve_carries(summaries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per partition: id offset, previous transition and the header of a continuing run.

    Runs over one summary row per partition, so the unpartitioned windows here
    see at most the partition count of rows.
    """
    w = Window.orderBy("_pid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    s = summaries.select(
        "*",
        F.lag(F.struct(F.col("_last_key").alias("k"))).over(w).alias("_prev_last"),
        F.coalesce(F.sum("_n_t").over(before), F.lit(0)).alias("_offset"),
        F.last(
            F.when(
                F.col("_n_t") > 0,
                F.struct(
                    F.col("_lt_key").alias("key"),
                    F.col("_lt_stop").alias("stop"),
                    *[F.col(f"_lt_{c}").alias(c) for c in carry],
                ),
            ),
            ignorenulls=True,
        ).over(before).alias("_carry_t"),
    )
    row0_starts_run = F.col("_prev_last").isNull() | ~F.col("_prev_last")["k"].eqNullSafe(F.col("_first_key"))
    end_hdr = (
        F.when(
            F.col("_end_known"),
            F.struct(
                F.col("_last_key").alias("key"),
                F.col("_end_has_hdr").alias("has"),
                F.col("_end_cd").alias("cd"),
            ),
        ).when(
            row0_starts_run,
            F.struct(
                F.col("_first_key").alias("key"),
                (F.col("_kind0") == _KIND_HEADER).alias("has"),
                F.col("_cd0").alias("cd"),
            ),
        )
    )
    s = s.select("_pid", "_offset", "_carry_t", F.last(end_hdr, ignorenulls=True).over(upto).alias("_end_hdr"))
    return s.select("_pid", "_offset", "_carry_t", F.lag("_end_hdr").over(w).alias("_carry_hdr"))


def _arrow_schema(struct: T.StructType) -> pa.Schema:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.BooleanType: pa.bool_(),
        T.DoubleType: pa.float64(),
        T.DateType: pa.date32(),
        T.TimestampNTZType: pa.timestamp("us"),
    }
    fields = []
    for f in struct.fields:
        t = mapping.get(type(f.dataType))
        if t is None:
            raise TypeError(f"unsupported column type for numbering: {f.name} {f.dataType}")
        fields.append(pa.field(f.name, t, nullable=True))
    return pa.schema(fields)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position ``name`` in a global sort order without a single-task window.

    Range-sorts, records each row's partition and local position, writes the
    result to the shared folder, then adds per-partition offsets computed from
    one count per partition. The order should be total (unique keys) for the
    positions to be reproducible.
    """
    ranged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    stored = runtime.write_and_reload(ranged, "rank")
    w = Window.orderBy("_pid")
    offsets = (
        stored.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = stored.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + local + 1
    )
    return out.drop("_pid", "_mono", "_offset")


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows before each one in a global sort order.

    As in ``global_rank``, no task sees more than one range of the order.
    """
    ranged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
    stored = runtime.write_and_reload(ranged, "running-total")

    def before(window: Window, column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # one row per range
    sums = stored.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_pid", before(Window.orderBy("_pid"), "_sum").alias("_offset"))
    local = before(Window.partitionBy("_pid").orderBy("_mono"), value)
    return stored.withColumn(name, local).join(F.broadcast(offsets), "_pid").withColumn(name, F.col(name) + F.col("_offset")).drop("_pid", "_mono", "_offset")
