"""Packs tokenized documents into fixed-length training sequences, best fit decreasing.

Spark sorts the pieces of each packing partition from long to short; one pass
puts every piece into the open sequence that it fills best. A segment tree over
the free room finds that sequence in logarithmic time, and only the open
sequences are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm import tokens

SEQUENCE_TOKENS = 2048
END_ID = 0


class OpenSequences:
    """Open sequences by free room, with a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._base = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._base)
        self._open: dict[int, list[int]] = {}
        self._made = 0

    def _add(self, room: int, change: int) -> None:
        node = self._base + room
        while node:
            self._count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The least free room that holds ``size`` tokens, if any sequence has it."""
        node = self._base + size
        if self._count[node]:
            return size
        while node > 1:
            if not node & 1 and self._count[node + 1]:
                node += 1
                while node < self._base:
                    node = 2 * node if self._count[2 * node] else 2 * node + 1
                return node - self._base
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens and the piece's offset there."""
        room = self.tightest(size)
        if room is None:
            room, sequence = self.capacity, self._made
            self._made += 1
        else:
            sequence = self._open[room].pop()
            self._add(room, -1)
        if room > size:
            self._open.setdefault(room - size, []).append(sequence)
            self._add(room - size, 1)
        return sequence, self.capacity - room


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces only where longer than ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    A null text is a document of the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.worker_tokenizer(tokenizer)
        for batch in batches:
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(ends)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            stops = np.append(0, np.cumsum(length)) * 4
            for low in range(0, len(row), 1024):
                part = slice(low, low + 1024)
                own = stops[low : low + len(row[part]) + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row[part])),
                        pa.array(piece[part], pa.int32()),
                        pa.array(start[part], pa.int64()),
                        pa.array(length[part], pa.int64()),
                        pa.Array.from_buffers(
                            pa.binary(), len(own) - 1,
                            [None, pa.py_buffer((own - own[0]).astype(np.int32)),
                             pa.py_buffer(ids[own[0] // 4 : own[-1] // 4].tobytes())],
                        ),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    The pieces of a sequence lie without gaps from offset 0. Every packing
    partition leaves at most a few sequences part full; Spark merges small
    partitions, so their number follows the data.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            found = [sequences.place(n) for n in batch.column("length").to_pylist()]
            first = batch.column("sequence_id").to_numpy() << 33
            number = np.array([s for s, _ in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + number), pa.array([at for _, at in found], pa.int64())],
                names=[*batch.schema.names, "offset"],
            )

    dealt = pieces.repartition(F.xxhash64(id_col, "piece"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), id_col, "piece", "ids")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.withColumn("sequence_id", F.spark_partition_id().cast("long")).mapInArrow(
        place, f"{columns}, sequence_id long, offset long"
    )
