"""Rates documents by perplexity under an interpolated modified Kneser-Ney bigram model of trusted text.

Each language has its own words, all that its training text holds a few times;
any other word stands for its shape (which kinds of characters it has) and shares
the shape's probability with the other rare words of that shape. A word that
repeats the one before it stands for that. Words whose beginning marks text
labelled as toxic share one more number, and a document with more of them than
trusted text has is rejected whatever its perplexity: a few insults hardly
change the mean of a long text.

Words are numbered by hashing, so every task can hold what the model says about
single words in tables of fixed size. What it says about pairs grows with the
corpus: pairs above a fixed share of the text go to every task, and the others stay
spread over the cluster, where documents are joined with them. A bit filter of fixed
size keeps pairs that the model has never seen out of that join.

Half of the trusted documents train the model. The other half give each
language's limits, high quantiles of their perplexities and of their toxic
words. The fewer such documents a language has, the more its limits follow those
of all languages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm import shingles
from dwell.runtime import small_batches, write_and_reload

#: Times that a language's training text must hold a word for it to stand for itself.
OFTEN = 3
#: Shapes are sums of: small letters 1, capitals 2, digits 4, marks 8, other characters 16.
SHAPES = 32
#: A word twice in a row, three times and more, one that marks toxic text, and a text's start.
AGAIN, STILL, TOXIC, START = range(SHAPES, SHAPES + 4)
#: Numbers from here on are words, by their hash.
TOKENS = 64
BUCKETS = 1 << 22
#: The special numbers of a language have one of so many places.
PLACES = 1024
#: Pairs that the training text holds less often are left to the lower order.
OFTEN_TOGETHER = 2
#: Every task knows the pairs that make up at least one in so many of all pairs in the training text, so there are no more of them and they take 100 MB at most; the others are joined.
KNOWN_PAIRS = 1 << 23
#: Bits of the filter of the joined pairs: the largest prime under 2^27, as pairs are numbered regularly.
FILTER_BITS = 134_217_689
#: Lists of up to so many documents, and tables of so many words, go to every task; longer ones are joined by a shuffle.
BROADCAST_IDS, BROADCAST_WORDS = 4_000_000, 250_000
#: Share of the held-out trusted documents that the limit lets through, and how many of a language's own weigh as much as all languages.
QUANTILE = 0.995
POOLED = 30
#: Letters that inflected forms of a word share.
STEM = 5
#: A beginning marks toxic text if it is this many times as frequent there as in trusted text, after this many different words.
TIMES, CONTEXTS = 20, 8
#: Texts are scored in groups of about so many bytes, since every byte of a group takes about sixty bytes of memory.
SCORED_BYTES = 1 << 18
#: Texts that a task holds at a time.
BATCH_ROWS = 1_000
#: Labelled documents that are compared at most.
LABELLED = 200_000

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[[*range(9, 14), 32]] = 0
_SMALL = _BYTE.copy()
_SMALL[65:91] = _BYTE[97:123]
_KIND = np.full(256, 8, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 4, 16
_KIND[[*range(9, 14), 32]] = 0


def stems(data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the first letters of every word, A-Z as a-z; ``starts``: where the words begin."""
    letter = np.cumsum((data & 0xC0) != 0x80)
    place = letter[starts[0] :] - np.repeat(letter[starts], np.diff(np.append(starts, len(data))))
    values = _SMALL[data]
    values[starts[0] :][place >= STEM] = 0
    return shingles.words(values, ends)[0]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each beginning occurs in toxic and in trusted texts, and 64 flags for the words before it in toxic ones."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, ends in shingles.grouped(batch.column("text")):
            _, starts, counts = shingles.words(_BYTE[data], ends)
            if not len(starts):
                continue
            own = stems(data, ends, starts)
            bad = np.repeat(toxic[row : row + len(counts)], counts)
            stem, back = np.unique(own, return_inverse=True)
            flags = np.zeros(len(stem), np.uint64)
            before = np.append(np.uint64(0), own[:-1])
            first = (np.cumsum(counts) - counts)[counts > 0]
            before[first] = 0
            np.bitwise_or.at(flags, back[bad], np.uint64(1) << (before[bad] >> np.uint64(58)))
            n_bad = np.bincount(back[bad], minlength=len(stem))
            n_good = np.bincount(back, minlength=len(stem)) - n_bad
            yield pa.RecordBatch.from_arrays(
                [pa.array(stem.view(np.int64)), pa.array(n_bad), pa.array(n_good), pa.array(flags.view(np.int64))],
                names=["stem", "bad", "good", "before"],
            )


def toxic_stems(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the word beginnings that mark toxic text; ``labelled``: ``doc_id`` and ``toxic``.

    At most ``LABELLED`` documents, picked by a hash of their id, are compared.
    Copies of a text repeat the words before a beginning, so they alone never
    make it a mark.
    """
    some = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    texts = docs.join(F.broadcast(some), "doc_id").select("text", "toxic")
    counts = texts.mapInArrow(_count_stems, "stem long, bad long, good long, before long").groupBy("stem")
    counts = write_and_reload(counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.bit_or("before").alias("before")), "word-beginnings")
    whole = counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    often = F.col("bad") * F.col("all_good") >= TIMES * (F.col("good") + 0.5) * F.col("all_bad")
    marks = counts.where(F.bit_count("before") >= CONTEXTS).join(F.broadcast(whole), often)
    return np.sort(marks.select("stem").toArrow()["stem"].to_numpy().view(np.uint64))


def _among(hashes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash would be in the sorted ones, and whether it is there."""
    at = np.minimum(np.searchsorted(held, hashes), max(len(held) - 1, 0))
    return at, held[at] == hashes if len(held) else np.zeros(len(hashes), bool)


def _salt(lang: str) -> int:
    return zlib.crc32(lang.encode())


def token_numbers(data: np.ndarray, ends: np.ndarray, salt: np.ndarray, toxic: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Number and shape of every word, and how many words each text has.

    ``salt``: a number for each text's language; ``toxic``: sorted hashes of the
    beginnings that mark toxic text; ``known``: which numbers stand for
    themselves, by default all. Other words get their shape as number.
    """
    hashes, starts, counts = shingles.words(_BYTE[data], ends)
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64), counts
    shape = np.bitwise_or.reduceat(_KIND[data], starts).astype(np.int64)
    own = shingles.mix(hashes + np.repeat(salt, counts).astype(np.uint64))
    numbers = (own % np.uint64(BUCKETS)).astype(np.int64) + TOKENS
    if known is not None:
        numbers = np.where(known[numbers], numbers, shape)
    again = np.append(False, hashes[1:] == hashes[:-1])
    first = np.cumsum(counts)[:-1]
    again[first[first < len(again)]] = False
    still = again & np.append(False, again[:-1])
    numbers = np.where(still, STILL, np.where(again, AGAIN, numbers))
    if len(toxic):
        numbers[_among(stems(data, ends, starts), toxic)[1]] = TOXIC
    return numbers, shape, counts


def _before(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number before each word, START at the beginning of a text."""
    out = np.append(START, numbers[:-1])
    out[(np.cumsum(counts) - counts)[counts > 0]] = START
    return out


def _by_language(batch: pa.RecordBatch, size: int = shingles.GROUP_BYTES) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts in one language: the language, its salt, the rows, and the texts' bytes and ends."""
    langs = batch.column("lang").dictionary_encode()
    lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        rows = np.flatnonzero(langs.indices.to_numpy() == code)
        group = np.cumsum(lengths[rows]) // size
        for own in np.split(rows, np.flatnonzero(np.diff(group)) + 1):  # copies one group of texts at a time
            for row, data, ends in shingles.grouped(batch.column("text").take(pa.array(own)), size):
                yield lang, _salt(lang), own[row : row + len(ends)], data, ends


def _count_words(docs: DataFrame, toxic: np.ndarray) -> DataFrame:
    """``lang``, ``word``, ``shape`` and ``n`` of all words that have a number of their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, salt, rows, data, ends in _by_language(batch):
                numbers, shape, _ = token_numbers(data, ends, np.full(len(rows), salt), toxic)
                word, at, n = np.unique(numbers[numbers >= TOKENS], return_index=True, return_counts=True)
                shape = shape[numbers >= TOKENS][at]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(word), pa.string()), *map(pa.array, (word, shape, n))], names=["lang", "word", "shape", "n"])

    return docs.mapInArrow(count, "lang string, word long, shape long, n long").groupBy("lang", "word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, toxic: np.ndarray, known: np.ndarray) -> DataFrame:
    """``lang``, ``before``, ``word`` and ``n`` of all pairs of neighbours."""
    shared = docs.sparkSession.sparkContext.broadcast((toxic, known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, salt, rows, data, ends in _by_language(batch):
                numbers, _, counts = token_numbers(data, ends, np.full(len(rows), salt), *shared.value)
                pair, n = np.unique(_before(numbers, counts) << 32 | numbers, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pair), pa.string()), *map(pa.array, (pair >> 32, pair & 0xFFFFFFFF, n))], names=["lang", "before", "word", "n"])

    return docs.mapInArrow(count, "lang string, before long, word long, n long").groupBy("lang", "before", "word").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame, n: str) -> DataFrame:
    """The three discounts of each language, from how many entries were seen one to four times."""
    seen = counts.groupBy("lang").agg(*(F.greatest(F.count_if(F.col(n) == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    # small samples can leave the range in which a discount makes sense
    cut = [F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"))).alias(f"d{k}") for k in (1, 2, 3)]
    return seen.select("lang", *cut)


def _discount(n: str) -> Column:
    return F.when(F.col(n) == 1, F.col("d1")).when(F.col(n) == 2, F.col("d2")).otherwise(F.col("d3"))


def _to_all(table: DataFrame, most: int) -> DataFrame:
    return F.broadcast(table) if table.count() <= most else table


def kneser_ney(counts: DataFrame, least: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model tables from ``lang``, ``before``, ``word`` and ``n``.

    Returns the discounted probability ``p`` of each pair, the weight ``back``
    of the lower order after each word, and that order's probability ``low``
    of each word, which counts the words it follows. Pairs seen fewer than
    ``least`` times have no entry, and their share goes to the lower order.
    """
    pairs = counts.join(F.broadcast(_discounts(counts, "n")), "lang").withColumn("cut", _discount("n"))
    after = pairs.groupBy("lang", "before").agg(F.sum("n").alias("total"), (F.sum(F.when(F.col("n") < least, F.col("n")).otherwise(F.col("cut"))) / F.sum("n")).alias("back"))
    after = write_and_reload(after, "words-before")
    high = pairs.where(F.col("n") >= least).join(_to_all(after, BROADCAST_WORDS), ["lang", "before"]).select("lang", "before", "word", "n", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"))
    follows = counts.groupBy("lang", "word").agg(F.count("*").alias("n"))
    follows = follows.join(F.broadcast(_discounts(follows, "n")), "lang").withColumn("cut", _discount("n"))
    whole = follows.groupBy("lang").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n") / (F.count_if(F.col("word") >= TOKENS) + TOKENS)).alias("least"))
    low = follows.join(F.broadcast(whole), "lang").select("lang", "word", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("least")).alias("low"))
    return high, after.select("lang", "before", "back"), low.union(whole.select("lang", F.lit(-1).cast("long"), "least"))


def _spread(number: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Numbers in one range for all languages: special ones differ by language, words do so anyway."""
    return np.where(number < TOKENS, salt % PLACES * TOKENS + number, number + PLACES * TOKENS)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before << 31 | word


def _fetched(table: DataFrame, number: str, value: str) -> list[np.ndarray]:
    """Two columns of a table after a number for each row's language."""
    return [c.to_numpy() for c in table.select(F.crc32("lang"), number, value).toArrow().columns]


def _word_bits(after: DataFrame, low: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each number costs as a word of the lower order, NaN in languages without a model, and as the one before it."""
    size = (PLACES + 1) * TOKENS + BUCKETS
    word, before = np.full(size, np.nan, np.float32), np.zeros(size, np.float32)
    salt, number, chance = _fetched(low, "word", "low")
    for lang, least in zip(salt[number < 0], chance[number < 0]):  # numbers that training text lacks
        word[_spread(np.arange(TOKENS), lang)] = -np.log2(least)
    word[_spread(number, salt)[number >= 0]] = -np.log2(chance[number >= 0])
    salt, number, chance = _fetched(after, "before", "back")
    before[_spread(number, salt)] = -np.log2(chance)
    return word, before


def _spelling_bits(rare: DataFrame) -> np.ndarray:
    """Bits that each shape costs on top, since its rare words share its probability."""
    out = np.zeros(PLACES * TOKENS, np.float32)
    salt, shape, spellings = _fetched(rare, "shape", "spellings")
    out[_spread(shape, salt)] = np.log2(spellings + 1)
    return out


def _pair_savings(high: DataFrame, alone: Broadcast) -> DataFrame:
    """``pair``, ``n`` and ``bits``: how much less each known pair costs than its words ``alone``."""

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_bits, before_bits = alone.value
        for batch in batches:
            salt, before, word, n, p = (c.to_numpy() for c in batch.columns)
            before, word = _spread(before, salt), _spread(word, salt)
            bits = np.log2(1 + p * np.exp2(word_bits[word].astype(float) + before_bits[before]))
            yield pa.RecordBatch.from_arrays([pa.array(_pair(before, word)), pa.array(n), pa.array(bits.astype(np.float32))], names=["pair", "n", "bits"])

    return high.select(F.crc32("lang"), "before", "word", "n", "p").mapInArrow(price, "pair long, n long, bits float")


def _rated(docs: DataFrame, toxic: np.ndarray, known: np.ndarray, alone: Broadcast, spelling: np.ndarray, pairs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_words``, ``n_toxic`` and ``perplexity`` of every document."""
    least = (pairs.agg(F.sum("n")).first()[0] or 0) / KNOWN_PAIRS
    frequent, others = pairs.where(F.col("n") >= least).select("pair", "bits").toArrow(), pairs.where(F.col("n") < least)
    order = np.argsort(frequent["pair"].to_numpy())
    place = F.pmod("pair", F.lit(FILTER_BITS))
    bits = others.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {FILTER_BITS}) & 63 AS int))")).alias("bits")).toArrow()
    rest = np.zeros(FILTER_BITS // 64 + 1 if len(bits) else 0, np.uint64)  # mostly the frequent pairs are all
    rest[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    model = docs.sparkSession.sparkContext.broadcast(
        (toxic, known, spelling, frequent["pair"].to_numpy()[order], frequent["bits"].to_numpy()[order], rest)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, known, spelling, frequent, saved, rest = model.value
        word_bits, before_bits = alone.value
        names = ["row", "doc_id", "lang", "n_words", "n_toxic", "bits", "pairs"]
        for batch in batches:
            for _, salt, rows, data, ends in _by_language(batch, SCORED_BYTES):
                numbers, _, counts = token_numbers(data, ends, np.full(len(rows), salt), toxic, known)
                text = np.repeat(np.arange(len(rows)), counts)
                own, before = _spread(numbers, salt), _spread(_before(numbers, counts), salt)
                pair = _pair(before, own)
                order = np.argsort(pair)  # a long list is searched faster in order
                at, held = np.empty(len(pair), np.int64), np.empty(len(pair), bool)
                at[order], held[order] = _among(pair[order], frequent)
                cost = word_bits[own] + before_bits[before]
                special = own < len(spelling)
                cost[special] += spelling[own[special]]
                cost[held] -= saved[at[held]]
                total = np.bincount(text, cost, len(rows))
                asked = np.zeros(len(pair), bool)
                if len(rest):
                    place = pair % FILTER_BITS
                    asked = ~held & (rest[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) != 0)
                ends = np.append(0, np.cumsum(np.bincount(text[asked], minlength=len(rows)))).astype(np.int32)
                some = lambda c: batch.column(c).take(pa.array(rows))
                toxic_words = np.bincount(text, numbers == TOXIC, len(rows)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some("row"), some("doc_id"), some("lang"), *map(pa.array, (counts, toxic_words, total)), pa.ListArray.from_arrays(ends, pair[asked])], names=names
                )

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    scored = write_and_reload(
        numbered.mapInArrow(score, "row long, doc_id long, lang string, n_words long, n_toxic long, bits double, pairs array<long>"), "scores"
    )
    model.destroy()  # the scores are written
    alone.destroy()
    asked = scored.select("row", F.explode("pairs").alias("pair")).join(others.select("pair", F.col("bits").alias("saved")), "pair")
    whole = scored.drop("pairs").join(asked.groupBy("row").agg(F.sum("saved").alias("saved")), "row", "left")
    mean = (F.col("bits") - F.coalesce("saved", F.lit(0.0))) / F.col("n_words")
    return whole.select("doc_id", "lang", "n_words", "n_toxic", F.when((F.col("n_words") > 0) & ~F.isnan("bits"), F.pow(F.lit(2.0), mean)).alias("perplexity"))


def _limits(rated: DataFrame, held_out: DataFrame) -> DataFrame:
    """``limit`` and ``toxic_limit`` of every language.

    Languages differ in their usual perplexity, so what they share is how far
    the quantile lies above the median, in bits.
    """
    bits = F.log2("perplexity")
    usual = rated.groupBy("lang").agg(F.percentile_approx(bits, 0.5).alias("usual"))
    own = held_out.groupBy("lang").agg(
        F.percentile_approx(bits, 0.5).alias("middle"), F.percentile_approx(bits, QUANTILE).alias("most"), F.count("perplexity").alias("n"),
        F.percentile_approx("n_toxic", QUANTILE).alias("most_toxic"), F.count("*").alias("n_toxic"),
    )
    pooled = held_out.select("lang", "n_toxic", bits.alias("bits")).join(F.broadcast(own.select("lang", "middle")), "lang").agg(
        F.percentile_approx(F.col("bits") - F.col("middle"), QUANTILE).alias("above"), F.percentile_approx("n_toxic", QUANTILE).alias("all_toxic")
    )

    def drawn(value: str, n: str, towards: Column) -> Column:
        count = F.coalesce(n, F.lit(0))
        return (F.coalesce(value, F.lit(0)) * count + towards * POOLED) / (count + POOLED)

    return usual.join(own, "lang", "left").crossJoin(F.broadcast(pooled)).select(  # one row
        "lang", F.pow(F.lit(2.0), drawn("most", "n", F.coalesce("middle", "usual") + F.col("above"))).alias("limit"),
        F.round(drawn("most_toxic", "n_toxic", F.col("all_toxic"))).alias("toxic_limit"),
    )


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every document and whether its language's limits let it through.

    ``docs``: ``doc_id``, ``text`` and ``lang``; ``labels``: ``doc_id``,
    ``quality`` and ``toxic`` for some of them. Documents of quality 1 that are
    not toxic are trusted. Returns ``doc_id``, ``lang``, ``n_words``,
    ``n_toxic`` (words that mark toxic text), ``perplexity``, ``limit``,
    ``toxic_limit``, ``fluent`` (by perplexity alone) and ``kept``. Without words, or in a language
    without trusted text, a document has no perplexity, and only its toxic words
    count. A null language counts as one of its own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    toxic = labels.where("toxic = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    labelled = toxic.withColumn("toxic", F.lit(True)).union(trusted.where(trains).withColumn("toxic", F.lit(False)))
    with small_batches(docs.sparkSession, BATCH_ROWS):
        marks = toxic_stems(docs, labelled)
        training = docs.join(_to_all(trusted.where(trains), BROADCAST_IDS), "doc_id", "left_semi")

        words = write_and_reload(_count_words(training, marks), "words")
        known = np.zeros(TOKENS + BUCKETS, bool)
        known[words.where(F.col("n") >= OFTEN).select("word").toArrow()["word"].to_numpy()] = True
        rare = words.where(F.col("n") < OFTEN).groupBy("lang", "shape").agg(F.count("*").alias("spellings"))
        counts = write_and_reload(_count_pairs(training, marks, known), "pair-counts")
    high, after, low = kneser_ney(counts, OFTEN_TOGETHER)
    alone = docs.sparkSession.sparkContext.broadcast(_word_bits(after, write_and_reload(low, "word-chances")))
    pairs = write_and_reload(_pair_savings(high, alone), "pair-savings")
    with small_batches(docs.sparkSession, BATCH_ROWS):
        rated = write_and_reload(_rated(docs, marks, known, alone, _spelling_bits(rare), pairs), "perplexities")

    held_out = rated.join(trusted.where(~trains), "doc_id", "left_semi").where("n_words > 0")
    fluent, mild = (F.coalesce(F.col(value) <= F.col(limit), F.lit(True)) for value, limit in (("perplexity", "limit"), ("n_toxic", "toxic_limit")))
    return rated.join(F.broadcast(_limits(rated, held_out)), "lang", "left").select(
        "doc_id", "lang", "n_words", "n_toxic", "perplexity", "limit", "toxic_limit", fluent.alias("fluent"), (fluent & mild).alias("kept")
    )
