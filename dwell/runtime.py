"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every lineage cut and scratch table of the library lives under it, so that
    a lost executor never takes the only copy of an intermediate result. A
    session in local mode without the setting gets a fresh temporary folder; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        root = tempfile.mkdtemp(prefix="run-dwell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/dwell-{name}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet to the shared folder and reading it back.

    Unlike an RDD checkpoint the result is columnar, so later passes that need a
    few columns read only those.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand Python ``rows`` rows at a time at most.

    Spark's default of 10,000 whole texts takes tens of megabytes in every
    task, both in Spark and in Python.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def step_done(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` committed (Spark leaves ``_SUCCESS`` on commit)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
