"""Near-duplicate embeddings, found with binary codes of randomly rotated vectors.

A unit vector is rotated at random and stored as the signs of its coordinates
(one bit each) with a correction factor: its cosine with the corner of the
cube that the signs name. The inner product of a code with another vector,
divided by the factor, estimates the true cosine without bias. The part of the
vector that its code misses has a known length, which bounds the estimate's
error; only pairs whose bound reaches the threshold are computed exactly.
The bound is certain, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.components import connected_components, local_roots
from dwell.runtime import write_and_reload

MIN_COSINE = 0.93
#: Vectors per block; a task compares two blocks.
BLOCK = 4096
#: Bits that a rotated coordinate is rounded to on the side that is not coded.
LEVEL_BITS = 4


@cache
def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _bits(rows: np.ndarray) -> np.ndarray:
    """Packs a boolean matrix into 64-bit words per row."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 64) * 64), bool)
    padded[:, : rows.shape[1]] = rows
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of unit vectors and their correction factors."""
    turned = unit @ rotation(unit.shape[1])
    return _bits(turned > 0), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


class Probe:
    """Unit vectors rounded to a few levels per rotated coordinate, to be held against codes bit by bit."""

    def __init__(self, unit: np.ndarray):
        turned = unit @ rotation(unit.shape[1])
        self.size = unit.shape[1]
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-12) / (2**LEVEL_BITS - 1)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.miss = np.linalg.norm(turned - self.low[:, None] - level * self.step[:, None], axis=1)
        self.planes = [_bits(level >> k & 1 == 1) for k in range(LEVEL_BITS)]
        self.total = level.sum(1)

    def shared(self, rows: slice, codes: np.ndarray) -> np.ndarray:
        """Sums of the rounded levels where a code has its bit set."""
        out = np.zeros((len(self.total[rows]), len(codes)), np.uint16 if self.size < 4096 else np.uint32)
        for word in range(codes.shape[1]):
            held = np.ascontiguousarray(codes[:, word])
            for k, plane in enumerate(self.planes):
                out += np.bitwise_count(plane[rows, word, None] & held).astype(out.dtype) << k
        return out

    def inner(self, codes: np.ndarray) -> np.ndarray:
        """Inner products of the rounded vectors with the cube corners that the codes name."""
        ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
        levels = 2.0 * self.shared(slice(None), codes) - self.total[:, None]
        return (self.step[:, None] * levels + self.low[:, None] * (2 * ones - self.size)) / np.sqrt(self.size)


def close_pairs(
    left: np.ndarray, right: np.ndarray, codes: np.ndarray, factors: np.ndarray, least: float = MIN_COSINE
) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs with a cosine of at least ``least``; codes and factors belong to ``right``.

    A vector at angle A from its corner (cos A is its factor) can only be within
    angle G of another one if that one is within A + G of the corner. So each
    code has a least inner product, and with the rounding's error a least count
    of shared levels, below which the pair is certainly apart.
    """
    norms, others = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    probe, found = Probe(left / norms[:, None]), []
    angle = np.arccos(np.clip(factors, -1, 1)) + np.arccos(least)
    needed = np.sqrt(probe.size) * np.cos(np.minimum(np.pi, angle)) - 1e-3
    lean = 2.0 * np.bitwise_count(codes).sum(1, dtype=np.int64) - probe.size
    scale = 0.5 / probe.step
    fixed = 0.5 * probe.total - np.sqrt(probe.size) * probe.miss * scale - 1e-2
    tilt = (probe.low * scale).astype(np.float32)
    needed, lean, scale, fixed = (x.astype(np.float32) for x in (needed, lean, scale, fixed))
    for low in range(0, len(left), 128):
        rows = slice(low, low + 128)
        bar = scale[rows, None] * needed
        bar -= tilt[rows, None] * lean
        bar += fixed[rows, None]
        a, b = np.nonzero(probe.shared(rows, codes) >= bar)
        a += low
        for at in range(0, len(a), 1 << 16):
            i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            close = np.einsum("ij,ij->i", left[i], right[j]) / (norms[i] * others[j]) >= least
            found.append((i[close], j[close]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links within one pair of blocks: per vector how many, and the smallest id it reaches here."""
    table = table.sort_by("node")
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    size = table["dims"][0].as_py()
    vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(1)[:, None]
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), "<u8").reshape(len(ids), -1)
    factors = table["factor"].to_numpy()
    first, second = key[2].as_py(), key[3].as_py()
    own = table["block"].to_numpy()
    x, y = np.flatnonzero(own == first), np.flatnonzero(own == second)
    i, j = close_pairs(vectors[x], vectors[y], codes[y], factors[y]) if len(x) and len(y) else (x[:0], y[:0])
    i, j = x[i], y[j]
    if first == second:
        keep = i < j
        i, j = i[keep], j[keep]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    linked = links > 0
    root = ids[local_roots(len(ids), i, j)]
    return pa.table({"node": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, factors = [], []
        for v in batch.column("embedding"):
            unit = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            unit = unit / np.abs(unit).max()
            code, factor = encode(unit[None] / np.linalg.norm(unit))
            codes.append(code.tobytes())
            factors.append(float(factor[0]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.binary()), pa.array(factors, pa.float64())],
            names=[*batch.schema.names, "code", "factor"],
        )


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links vectors of equal label with a cosine of at least ``MIN_COSINE``.

    ``vectors``: ``vec_id``, ``embedding`` (array of float) and ``label``. Returns
    per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (whether it
    is that one). A vector without an id or label, or that is null, empty, all
    zeros, or holds nulls or non-finite numbers links with nothing, nor do vectors
    of different lengths. Equal vectors are compared once and counted as often as
    they occur.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = write_and_reload(
        rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "vector-classes",
    )
    sizes = classes.groupBy("label", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    coded = classes.mapInArrow(
        _coded, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema) + ", code binary, factor double"
    )
    dealt = (
        coded.join(sizes, ["label", "dims"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = write_and_reload(
        dealt.groupBy("label", "dims", "first", "second").applyInArrow(_compare, "node long, links long, root long"),
        "vector-links",
    )
    components = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(links, "node", "left").join(components, "node", "left")
        .select("label", "embedding", F.lit(True).alias("sound"), F.coalesce("component_id", "node").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return rows.join(classes, ["label", "embedding", "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
