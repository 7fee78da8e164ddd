"""Phrases whose words occur together more often than apart, mined from whole corpora.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
Each word starts one window: itself and the words after it in lead columns, up
to ``LONGEST`` words, padded where the piece ends. Only these windows are
counted; a ROLLUP over the lead columns sums them to the counts of all shorter
phrases.

No phrase is more frequent than any phrase within it. Earlier passes therefore
count hashed pairs, then the triples of frequent pairs, and windows end where
all longer phrases are too rare. Tasks know the frequent ones by bit filters of
fixed size. What only seems frequent to a filter makes a window longer than
needed, never a count wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm import shingles
from dwell.runtime import write_and_reload

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A longer phrase hides the phrases in it that occur this often (in percent) within it.
COVERED_PERCENT = 80
#: Size of each filter of frequent phrases, 16 MiB.
FILTER_BITS = 1 << 27
#: Texts are cut into words in groups of this many bytes.
GROUP_BYTES = 1 << 21

_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BYTE = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_ENDS_PIECE] = 0
_BYTE[[9, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups of texts (``lang``, ``text``): bytes, and each word's start, row, piece (from 1) and hash within its language."""
    langs = batch.column(0).dictionary_encode()
    salt = np.array([int.from_bytes(v.encode()[-8:].rjust(8, b"\0")) for v in langs.dictionary.to_pylist()], np.uint64)
    salt = shingles.mix(salt + np.uint64(1))[langs.indices.to_numpy()]
    for first, data, ends in shingles.grouped(batch.column(1), GROUP_BYTES):
        data = _LOWER[data]
        hashes, starts, counts = shingles.words(_BYTE[data], ends)
        row = np.repeat(np.arange(len(ends)), counts)
        piece = np.cumsum(_ENDS_PIECE[data])[starts] + row + 1
        yield data, starts, first + row, piece, hashes + salt[first + row]


def _ahead(values: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` places further on, 0 past the end."""
    out = np.zeros_like(values)
    out[: max(0, len(values) - k)] = values[k:]
    return out


def _phrases(hashes: np.ndarray, piece: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For two words, then three and so on: the hash of the phrase from each word on, and whether it can be frequent."""
    phrase, open_ = hashes, np.ones(len(hashes), bool)
    for k in range(1, LONGEST):
        phrase = shingles.mix(phrase * np.uint64(3) + _ahead(hashes, k))
        open_ = open_ & _ahead(open_, 1) & (_ahead(piece, k) == piece)
        if k <= len(filters):
            known = filters[k - 1]
            bits = known[(phrase >> np.uint64(6)) % np.uint64(len(known))] >> (phrase & np.uint64(63))
            open_ &= bits & np.uint64(1) != 0
        yield phrase, open_


def _with_frequent(docs: DataFrame, least: int, filters: list[np.ndarray]) -> list[np.ndarray]:
    """``filters``, and one more for phrases that are a word longer."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for *_, piece, hashes in _words(batch):
                phrase, open_ = next(islice(_phrases(hashes, piece, known), len(known), None))
                found, seen = np.unique(phrase[open_], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(seen)], names=["phrase", "seen"])

    counted = docs.mapInArrow(count, "phrase long, seen long").groupBy("phrase").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least)
    place = F.pmod(F.shiftrightunsigned("phrase", 6), F.lit(FILTER_BITS // 64)).alias("place")
    bits = counted.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, cast(phrase & 63 AS int)))").alias("bits")).toArrow()
    new = np.zeros(FILTER_BITS // 64, np.uint64)
    new[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return [*filters, new]


def _windows(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, the lead columns ``w1`` to ``w4`` ('' where the window has ended) and ``n``."""
    filters: list[np.ndarray] = []
    while len(filters) < LONGEST - 2:
        filters = _with_frequent(docs, least, filters)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for data, starts, row, piece, hashes in _words(batch):
                if not len(starts):
                    continue
                inside = _BYTE[data] != 0
                sizes = np.add.reduceat(inside, starts, dtype=np.int64)
                stops = np.append(0, np.cumsum(sizes)).astype(np.int32)
                words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(stops), pa.py_buffer(data[inside].tobytes())])
                words = words.dictionary_encode()
                code = words.indices.to_numpy().astype(np.int64) + 1
                leads = [code, *(np.where(open_, _ahead(code, k), 0) for k, (_, open_) in enumerate(_phrases(hashes, piece, known), 1))]
                low = leads[0] << 32 | leads[1]
                high = leads[2] << 32 | leads[3]
                lang = langs.indices.to_numpy()[row]
                order = np.lexsort((high, low, lang))
                new = np.append(True, (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0) | (np.diff(lang[order]) != 0))
                example, first = order[new], np.flatnonzero(new)
                names = pa.concat_arrays([pa.array([""]), words.dictionary])
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[example])), *(names.take(pa.array(c[example])) for c in leads), pa.array(np.diff(first, append=len(order)))],
                    names=["lang", *_WORDS, "n"],
                )

    return docs.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Counts of all phrases of up to four words that occur ``least`` times or more in a language.

    Returns ``lang``, ``words`` (an array) and ``n``; a row without words holds
    the number of words of the whole language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    windows = _windows(docs, least).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"))
    words = F.array_compact(F.array(*_WORDS))
    return summed.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "n").where(
        ~F.array_contains("words", "") & ((F.col("n") >= least) | (F.size("words") == 0))
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two to four words that hold together best, per language.

    ``docs``: ``lang`` (null counts as ``und``) and ``text`` (null or empty:
    no words). A phrase that occurs a times, cut into two parts that occur l
    and r times, scores floor(2000000 * a / (l + r)) at its weakest cut. A
    phrase that mostly occurs within a longer one is left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; the first ``top`` of each language, ties by a and phrase.
    """
    counted = write_and_reload(phrase_counts(docs, least), "phrase-counts")
    totals = counted.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    phrases = counted.where(F.size("words") > 0).select("lang", F.array_join("words", " ").alias("phrase"), "words", F.col("n").alias("a"))
    candidates = phrases.where(F.size("words") > 1)
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))

    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.expr("CAST(a AS decimal(20,0)) * 2000000BD DIV (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0)))")
    scored = (
        cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " ")),
    ))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    apart = F.col("within").isNull() | (100 * exact("within") < COVERED_PERCENT * exact("a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left").where(apart)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long").alias("score"))
    )
