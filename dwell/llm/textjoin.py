"""Near-duplicate texts: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

Every set is ordered from rare to frequent shingles. If two sets are similar
enough, the first ``size // 5 + k`` shingles of each share at least ``k``. A
document whose first shingles are frequent gets a longer prefix and must then
share more of it before it is compared; each document picks the k from 1 to
``MOST_MATCHES`` with the least estimated cost. The order only needs to be the
same everywhere, so an estimate of the frequencies is enough and the result is
exact whatever it says.

Equal sets are joined first and take part once. Documents that share a shingle
with few others are paired by a join. Those that share one with many, as near
copies do, never become rows of pairs: they are cut into blocks, and a task
counts what two blocks share and returns only which documents hang together.

Every set also has a bitmap of about one bit per shingle. Two bitmaps differ in
at most as many bits as there are shingles that only one of the sets has, so
most pairs that merely share a passage are ruled out without their texts.

Whole texts are only sent for pairs that are compared: first one pair of each
document, then the pairs whose documents these comparisons leave apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm import shingles
from dwell.llm.components import connected_components, local_roots
from dwell.runtime import write_and_reload

#: Two sets are similar when 100 * shared >= 80 * union; the prefix lengths follow from it.
PERCENT = 80
MOST_MATCHES = 4
#: What comparing two documents costs, in steps through a shingle's documents.
COMPARE_COST = 20
#: The most frequent shingles whose counts every task knows; rarer ones count as unique.
KNOWN_SHINGLES = 1 << 19
#: A shingle in more documents than this has them compared in blocks of ``BLOCK``.
GROUP = 64
BLOCK = 512
#: Shingles that a task counts together. A shingle in m documents meets itself in one of w such windows once m is about sqrt(2w).
WINDOW = 1 << 21
#: Lists of up to so many documents go to every task; longer ones are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def parities(own: np.ndarray) -> np.ndarray:
    """A bit for each bucket of shingles, set if it holds an odd number of them, in words of 64.

    There are at least as many buckets as shingles, and a power of two of them,
    so the halves of a bitmap combined by XOR are the bitmap of half the size.
    """
    buckets = max(64, 1 << (len(own) - 1).bit_length()) if len(own) else 64
    odd = np.bincount((own & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with a digest and a bitmap of its set, and rows for shingles seen more than once."""
    names = ["doc_id", "n_shingles", "digest_a", "digest_b", "parities", "shingle", "seen"]
    held, size = [], 0

    def repeated() -> pa.RecordBatch:
        found, seen = np.unique(np.concatenate(held), return_counts=True)
        found, seen = found[seen > 1].view(np.int64), seen[seen > 1]
        none = pa.nulls(len(found), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(found), pa.list_(pa.int64())), pa.array(found), pa.array(seen)], names=names)

    for batch in batches:
        for row, data, ends in shingles.grouped(batch.column(1)):
            sets = shingles.shingle_sets(data, ends)
            a = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            b = np.array([shingles.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            bits = [parities(s) for s in sets]
            bits = pa.ListArray.from_arrays(np.cumsum([0, *map(len, bits)], dtype=np.int32), np.concatenate(bits))
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), bits, none, none],
                names=names,
            )
            held += sets
            size += sum(map(len, sets))
            if size >= WINDOW:
                yield repeated()
                held, size = [], 0
    if held:
        yield repeated()


def prefix(own: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set and how much of it a similar set shares; ``seen``: the shingles' estimated counts."""
    order = np.lexsort((own, seen))
    least, most = len(own) // 5 + 1, min(MOST_MATCHES, -(-len(own) * 4 // 5))
    lists = np.cumsum(seen[order[: least + most - 1]])
    matches = np.arange(1, most + 1)
    length = least + matches - 1
    cost = lists[length - 1] + COMPARE_COST * (lists[length - 1] - length) / matches
    best = int(np.argmin(cost))
    return own[order[: length[best]]], best + 1


def _prefixes(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``shingle``, ``doc_id``, set size and matches needed for every document's prefix."""
    steps = [(r["seen"], r["n"]) for r in frequent.groupBy("seen").agg(F.count("*").alias("n")).orderBy(F.desc("seen")).limit(10_000).collect()]
    total = np.cumsum([n for _, n in steps])
    least = min([s for (s, _), t in zip(steps, total) if t <= KNOWN_SHINGLES], default=2**62)
    known = frequent.where(F.col("seen") >= least).toArrow()
    hashes = known["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], known["seen"].to_numpy()[order]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, ends in shingles.grouped(batch.column(1)):
                parts, met = [], set()
                for doc, own in zip(ids[row:].tolist(), shingles.shingle_sets(data, ends)):
                    digest = (len(own), int(own.sum(dtype=np.uint64)))
                    if not len(own) or digest in met:
                        continue
                    met.add(digest)
                    seen = np.ones(len(own), np.int64)
                    if len(hashes):
                        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                        held = hashes[at] == own
                        seen[held] = counts[at[held]]
                    first, matches = prefix(own, seen)
                    parts.append((first, doc, len(own) * 8 + matches))
                if parts:
                    sizes = [len(p[0]) for p in parts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                         pa.array(np.repeat(np.array([p[1] for p in parts], np.int64), sizes)),
                         pa.array(np.repeat(np.array([p[2] for p in parts], np.int64), sizes))],
                        names=["shingle", "doc_id", "shape"],
                    )

    return docs.mapInArrow(cut, "shingle long, doc_id long, shape long")


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sets' bitmaps differ, the longer one folded to the length of the other."""
    length = F.least(F.size(a), F.size(b))
    either = lambda x, y: x.bitwiseXOR(y)
    fold = lambda bits: F.when(F.size(bits) > length, F.zip_with(F.slice(bits, 1, length), F.slice(bits, length + 1, length), either)).otherwise(bits)
    return F.aggregate(F.zip_with(fold(a), fold(b), lambda x, y: F.bit_count(either(x, y))), F.lit(0), lambda total, n: total + n)


def plausible(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` that may be similar by their bitmaps; all similar ones are among them.

    ``sizes``: ``doc_id``, ``n_shingles`` and ``parities``. The set sizes of a pair must be within 4 : 5.
    """
    sizes = sizes.select("doc_id", "n_shingles", "parities").repartition("doc_id").distinct()
    both = pairs.join(sizes.toDF("a", "size_a", "bits_a"), "a").join(sizes.toDF("b", "size_b", "bits_b"), "b")
    most = (F.col("size_a") + F.col("size_b")) * (100 - PERCENT)
    return both.where(_differing(F.col("bits_a"), F.col("bits_b")) * (100 + PERCENT) <= most).select("a", "b").distinct()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar."""
    for batch in batches:
        sides = []
        for column in (2, 3):
            groups = shingles.grouped(batch.column(column))
            sides.append(s for _, data, ends in groups for s in shingles.shingle_sets(data, ends))
        keep = []
        for a, b in zip(*sides):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays(
            [c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"]
        )


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links between two blocks of documents, as the smallest id that each one reaches here."""
    table = table.sort_by("node")
    ids, block = table["node"].to_numpy(), table["block"].to_numpy()
    sets = [s for _, data, ends in shingles.grouped(table["text"].combine_chunks()) for s in shingles.shingle_sets(data, ends)]
    left, right = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
    if not len(left) or not len(right):
        return pa.table({"a": ids[:0], "b": ids[:0]})
    # for every shingle of the right block, where its documents are listed
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate([sets[j] for j in right])
    order = np.argsort(every, kind="stable")
    owner = np.repeat(np.arange(len(right)), sizes[right])[order]
    known, first, count = np.unique(every[order], return_index=True, return_counts=True)
    a, b = [], []
    for i in left.tolist():
        at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
        at = at[known[at] == sets[i]]
        stops = np.cumsum(count[at])
        listed = np.repeat(first[at] - stops + count[at], count[at]) + np.arange(stops[-1] if len(at) else 0)
        both = np.bincount(owner[listed], minlength=len(right))
        close = right[100 * both >= PERCENT * (sizes[i] + sizes[right] - both)]
        a.append(np.full(len(close), i))
        b.append(close)
    root = local_roots(len(ids), np.concatenate(a), np.concatenate(b))
    joined = root != np.arange(len(ids))
    return pa.table({"a": ids[joined], "b": ids[root[joined]]})


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Groups documents by links between sets of five-word shingles with a Jaccard similarity of 0.8 or more.

    ``docs``: ``doc_id`` and ``text``. Returns a row per document: ``doc_id``,
    ``n_shingles`` (its set's size) and ``component_id`` (the smallest doc_id
    that links reach, itself included). Null texts and texts without words have
    an empty set and link with nothing, nor do documents without an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = write_and_reload(
        docs.mapInArrow(_sizes, "doc_id long, n_shingles long, digest_a long, digest_b long, parities array<long>, shingle long, seen long"),
        "shingle-counts",
    )
    digest = ["n_shingles", "digest_a", "digest_b"]
    sizes = measured.where("shingle is null").select("doc_id", *digest)
    classes = sizes.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    nodes = sizes.where("n_shingles > 0").join(classes, digest).select("doc_id", "node")

    frequent = measured.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen")).where("seen > 3")
    by_shingle = Window.partitionBy("shingle").orderBy("doc_id")
    shared = (
        _prefixes(docs.where("doc_id is not null"), frequent)
        .withColumn("alone", F.lag("doc_id").over(by_shingle).isNull() & F.lead("doc_id").over(by_shingle).isNull())
        .where("not alone").drop("alone")
    )
    shared = write_and_reload(
        write_and_reload(shared, "shared-shingles").join(nodes, "doc_id").select("shingle", "node", "shape").distinct(), "shared-prefixes"
    )
    groups = shared.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1")

    # few documents: pairs with enough of their prefixes in common; sizes must be within 4 : 5 for a similarity of 0.8
    few = shared.join(groups.where(F.col("n") <= GROUP), "shingle").select("shingle", "node", "shape")
    near = (F.shiftright("shape", 3) * 5 >= F.shiftright("other_shape", 3) * 4) & (F.shiftright("other_shape", 3) * 5 >= F.shiftright("shape", 3) * 4)
    pairs = (
        few.join(few.toDF("shingle", "other", "other_shape"), "shingle").where(near & (F.col("node") < F.col("other")))
        .groupBy(F.col("node").alias("a"), F.col("other").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least(F.col("shape") % 8, F.col("other_shape") % 8)).alias("needed"))
        .where("shared >= needed").select("a", "b")
    )
    pairs = write_and_reload(plausible(pairs, measured.where("n_shingles > 0 and doc_id is not null")), "text-pairs")

    # many documents: all that such shingles connect, in blocks
    many = write_and_reload(shared.join(groups.where(F.col("n") > GROUP), "shingle").select("node", "hub").distinct(), "crowded-shingles")
    crowd = many.select("node").union(many.select("hub")).distinct().join(connected_components(many), "node", "left")
    crowd = crowd.select("node", F.coalesce("component_id", "node").alias("crowd"))
    blocks = crowd.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    crowd = write_and_reload(
        crowd.join(blocks, "crowd").select("crowd", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "crowds"
    )

    members = pairs.select("a").union(pairs.select("b")).union(crowd.select("node")).distinct().toDF("doc_id")
    members = F.broadcast(members) if members.count() <= BROADCAST_IDS else members
    texts = write_and_reload(docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shared-texts")

    def similar(some: DataFrame) -> DataFrame:
        paired = some.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return write_and_reload(paired.mapInArrow(_similar, "a long, b long"), "similar-texts")

    dealt = (
        crowd.join(texts.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("crowd", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node", "block", "text")
    )
    # one pair of each document first; then only those pairs that this leaves apart
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = similar(nearest).union(write_and_reload(dealt.groupBy("crowd", "first", "second").applyInArrow(_compare, "a long, b long"), "crowd-links"))
    joined = connected_components(links)
    part = lambda side: joined.toDF(side, f"part_{side}")
    apart = pairs.join(nearest, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
    apart = apart.where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
    final = connected_components(joined.toDF("a", "b").union(similar(apart)))
    grouped = sizes.join(classes, digest, "left").join(final, "node", "left")
    return grouped.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "node", "doc_id")).alias("component_id"))
