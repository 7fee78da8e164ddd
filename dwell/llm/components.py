"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a join and an aggregation over links, so no node's neighbours
ever meet in one place, and each round is written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.runtime import write_and_reload


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("lower", "upper")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("upper"), F.col("least").alias("lower"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("upper").agg(F.min("lower").alias("least"))
    moved = links.join(least, "upper").where("lower != least").select(F.col("lower").alias("upper"), F.col("least").alias("lower"))
    return moved.union(least).where("upper != lower").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links``: two columns of 64-bit ids, in either order, repeats and self-links allowed.

    Returns ``node`` and ``component_id`` (the smallest id that it reaches) for
    every linked node but the smallest of each component, which has none below it.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower")).where("upper != lower").distinct()
    state = None
    while True:
        links = write_and_reload(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("upper", "lower").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("upper").alias("node"), F.col("lower").alias("component_id"))
        state = now
        links = _small_star(_large_star(links))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest index that each of ``n`` nodes reaches over the pairs."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root
