"""Raw token-id files with keyed access, written and read by Spark on any file system.

A file holds segments, each followed by one line feed. A segment is a header of
eight little-endian 64-bit numbers (mark, bytes, documents, documents without a
key, distinct keys, index levels, index words, bytes per id) and then, back to
back: the level sizes and bits of a minimal perfect hash over its keys; by hash
slot a 32-bit fingerprint and the row of the key's first document; by row the
key and where the document's ids end; and the ids themselves. A lookup hashes
the key to its slot, compares the fingerprint and reads the ids at the offset.
Files and segments are in ascending key order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.llm import tokens
from dwell.llm.hashindex import HashIndex, fingerprints
from dwell.runtime import write_and_reload

MARK = 0x3130534449_4B54  # "TKIDS01"
END_ID = 2
#: Text per file, and ids per segment: what a task holds at once follows these and the longest text.
FILE_TEXT_BYTES = 32 << 20
SEGMENT_IDS = 1 << 19


def segment(keys: pa.Array, ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One segment of documents in ascending key order, those without a key first."""
    bare = keys.null_count
    own = keys.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8")
    distinct, first = np.unique(own[bare:], return_index=True)
    index = HashIndex.build(distinct.view("<u8"))
    slots = index.slots(distinct.view("<u8"))
    marks, rows = np.empty(len(distinct), "<u4"), np.empty(len(distinct), "<u4")
    marks[slots], rows[slots] = fingerprints(distinct.view("<u8")), first + bare
    ids = ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4")
    parts = [index.sizes, index.bits, marks, rows, own, ends.astype("<i8"), ids]
    head = [MARK, 64 + sum(p.nbytes for p in parts), len(own), bare, len(distinct), len(index.sizes), len(index.bits), ids.itemsize]
    return b"".join([np.array(head, "<i8").tobytes(), *(p.tobytes() for p in parts)])


class Segment:
    """Reads one segment."""

    def __init__(self, raw: memoryview):
        mark, _, docs, self.bare, distinct, levels, words, width = np.frombuffer(raw, "<i8", 8).tolist()
        if mark != MARK:
            raise ValueError("not a token-id segment")
        at = 64

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(raw, kind, count, at)
            at += out.nbytes
            return out

        self._index = HashIndex(take("<i8", levels), take("<u8", words))
        self._marks, self._rows = take("<u4", distinct), take("<u4", distinct)
        self.keys, self._ends = take("<i8", docs), take("<i8", docs)
        self.n_ids = int(self._ends[-1]) if docs else 0
        self._ids = take(f"<u{width}", self.n_ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document, or -1 where the key is absent."""
        keys = keys.astype("<i8").view("<u8")
        slots = self._index.slots(keys)
        rows = np.full(len(keys), -1, np.int64)
        held = slots >= 0
        held[held] = self._marks[slots[held]] == fingerprints(keys[held])
        rows[held] = self._rows[slots[held]]
        return rows

    def bounds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these documents start and end in the payload."""
        return np.where(rows > 0, self._ends[rows - 1], 0), self._ends[rows]

    def ids(self, start: int, end: int) -> np.ndarray:
        return self._ids[start:end]


def segments(content: bytes) -> Iterator[Segment]:
    raw, at = memoryview(content), 0
    while at < len(raw):
        size = int(np.frombuffer(raw, "<i8", 1, at + 8)[0])
        yield Segment(raw[at : at + size])
        at += size + 1


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Writes every document's ids, with ``end_id`` after them, as files in ascending ``id_col`` order.

    A null text is the end id alone. Documents without a key come first and
    have no index entry; repeated keys keep all their documents, side by side.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.worker_tokenizer(tokenizer)
        keys, ids, ends, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            made = segment(pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(ends))
            sizes = pa.py_buffer(np.array([0, len(made)], np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.string(), 1, [None, sizes, pa.py_buffer(made)])], names=["value"]
            )

        for batch in batches:
            if not len(batch):
                continue
            own, stops = encoder.encode(batch.column(1))
            keys.append(batch.column(0))
            ids.append(np.insert(own, stops, end_id))
            ends.append(held + stops + np.arange(1, len(stops) + 1))
            held += len(ids[-1])
            if held >= SEGMENT_IDS:
                yield flush()
                keys, ids, ends, held = [], [], [], 0
        if keys:
            yield flush()

    dealt = docs.repartitionByRange(max(1, -(-size // FILE_TEXT_BYTES)), "key").sortWithinPartitions("key", "text")
    # the segments are no text, so no compression set for text files may touch them
    dealt.mapInArrow(encode, "value string").write.option("compression", "none").text(path)


def file_number(path: Column) -> Column:
    """The place of a written file among all: names sort as text only up to 99,999."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("long")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document, found through the index of its file.

    Returns the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` over the ids as little-endian unsigned 32-bit numbers.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for part in segments(content.as_buffer()):
                    keys = part.keys[part.bare :]
                    rows = part.find(keys)
                    again = np.arange(len(keys)) - np.searchsorted(keys, keys)
                    rows = np.concatenate((np.arange(part.bare), rows + again))
                    start, end = part.bounds(rows)
                    checks = [zlib.crc32(part.ids(a, b).astype("<u4")) for a, b in zip(start.tolist(), end.tolist())]
                    empty = np.arange(len(rows)) < part.bare
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows)), pa.array(part.keys, mask=empty), pa.array(before + start),
                         pa.array(end - start), pa.array(checks, pa.int64())],
                        names=["file", id_col, "start", "n_tokens", "ids_crc32"],
                    )
                    before += part.n_ids

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = files.mapInArrow(look_up, f"file string, `{id_col}` long, start long, n_tokens long, ids_crc32 long")
    found = write_and_reload(found.withColumn("file", file_number(F.col("file"))), "found-tokens")
    # one row per file: a few numbers for every 32 MB of text
    sizes = found.groupBy("file").agg(F.max(F.col("start") + F.col("n_tokens")).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(starts, "file").select(
        id_col, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )

