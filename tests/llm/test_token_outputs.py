import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import packing, tokenfiles
from dwell.llm.hashindex import HashIndex
from dwell.llm.tokens import tokenizer_path


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_token_and_leaves_no_gaps(spark, odd_documents, token_ids):
    pieces = packing.token_pieces(odd_documents, tokenizer_path(), capacity=512)
    rows = packing.pack(pieces, capacity=512).collect()
    held = {}
    for r in rows:
        held.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4 and r.start == 512 * r.piece
    for d in odd_documents.collect():
        assert sum((v for _, v in sorted(held[d.doc_id].items())), []) == token_ids(d.text) + [0]
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(1)
    sizes = sorted(rng.integers(1, 101, 800).tolist(), reverse=True)
    sequences, rooms = packing.OpenSequences(100), []
    for size in sizes:
        fits = [r for r in rooms if r >= size]
        sequence, offset = sequences.place(size)
        if sequence == len(rooms):
            assert not fits
            rooms.append(100)
        assert rooms[sequence] == (min(fits) if fits else 100) and offset == 100 - rooms[sequence]
        rooms[sequence] -= size
    assert len(rooms) <= -(-sum(sizes) // 100) * 1.02


def test_token_files_return_every_document(spark, odd_documents, token_ids, scratch):
    # a repeated key and documents without one
    docs = odd_documents.union(spark.createDataFrame([(3, "again"), (None, "no key")], "a long, b string").selectExpr("a", "b", "b"))
    tokenfiles.write_token_files(docs, f"{scratch}/ids", tokenizer_path())
    got = [tuple(r) for r in tokenfiles.read_token_files(spark, f"{scratch}/ids").collect()]
    want, at = [], 0
    for d in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = token_ids(d.text) + [2]
        want.append((d.doc_id, at, len(ids), crc(ids)))
        at += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want


def test_empty_tables(spark, odd_documents, scratch):
    none = odd_documents.limit(0)
    assert packing.pack(packing.token_pieces(none, tokenizer_path())).count() == 0
    tokenfiles.write_token_files(none, f"{scratch}/ids", tokenizer_path())
    assert tokenfiles.read_token_files(spark, f"{scratch}/ids").count() == 0


@pytest.mark.parametrize("n", [0, 1, 5_000])
def test_hash_index_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    keys = np.unique(keys)
    index = HashIndex.build(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))


def test_absent_keys_are_told_by_fingerprint():
    import pyarrow as pa

    raw = tokenfiles.segment(pa.array(range(0, 4000, 2)), np.arange(2000, dtype=np.uint32), np.arange(1, 2001))
    part = tokenfiles.Segment(memoryview(raw))
    assert part.find(np.arange(0, 4000, 2)).tolist() == list(range(2000))
    assert (part.find(np.arange(1, 4000, 2)) == -1).mean() > 0.999


def test_files_are_ordered_by_number(spark):
    names = [f"file:/part-1/ids/part-{n:05}-ab-12-c000.txt" for n in (7, 99_999, 100_000, 10_001)]
    rows = spark.createDataFrame([(n,) for n in names], "path string").select(tokenfiles.file_number(F.col("path"))).collect()
    assert [r[0] for r in rows] == [7, 99_999, 100_000, 10_001]
