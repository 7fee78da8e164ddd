"""Finds documents that quote benchmark items, also with other numbers, names or units, in Spark SQL alone.

Texts become templates: amounts with a unit, other numbers, and capitalised
names inside a sentence turn into one typed placeholder each. Windows of
``WINDOW`` template words are hashed and joined with those of the benchmark.
Every window holds one of a text's evenly spaced runs of half its length, so only
windows around runs that the benchmark has too are hashed.
Where windows have placeholders, what fills them must map one to one between
an occurrence in the document and the item, as it does when a question only got
new values. A capital at the start of a sentence may or may not begin a name, so
every text has a second template, in which all capitalised words are names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.runtime import write_and_reload

WINDOW = 10
#: Items with fewer words are quoted only by a whole sentence or line that is equal to them.
LEAST_WORDS = 5
#: Up to this many benchmark windows go to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

_NAME = r"(?<=[\p{Ll},;])(?: \p{Lu}[\p{L}'-]*+)++"
_CAPITALISED = r"(?<![\p{L}\p{N}'-])\p{Lu}[\p{L}'-]*+(?: \p{Lu}[\p{L}'-]*+)*+"
_NUMBER = r"[0-9]++(?:[.,:/][0-9]++)*+"
# Units that may follow a number.
_UNIT = (
    r" ?(?:%|(?:mm|cm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|inch(?:es)?|feet|g|kg|mg|lbs?|oz|pounds?|grams?|tons?"
    r"|s|sec(?:ond)?s?|min(?:ute)?s?|h|hours?|days?|weeks?|months?|years?|l|ml|lit(?:er|re)s?|gallons?|mph|percent"
    r"|dollars?|euros?|cents?|usd|eur|gbp|degrees?|kw|w|v|hz|kcal|cal)(?![\p{L}\p{N}]))"
)
_MARK = ""


def template_words(text: Column, names: str = _NAME) -> Column:
    """The template's words in order; placeholders start with a private-use character."""
    named = F.regexp_replace(text, names, f" {_MARK}name ")
    measured = F.regexp_replace(F.regexp_replace(named, _NUMBER + _UNIT, f" {_MARK}amount "), _NUMBER, f" {_MARK}number ")
    marked = F.when(text.rlike("[0-9]"), measured).otherwise(named)
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{_MARK}]++"), "")


def fillers(text: Column, names: str = _NAME) -> Column:
    """What the placeholders stand for, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{names}|{_NUMBER}(?:{_UNIT})?"), F.lit(0))


def _templates(text: str) -> Column:
    """Both templates, as rows of ``capitals`` (whether all capitalised words are names) and ``words``."""
    each = [F.struct(F.lit(c).alias("capitals"), template_words(F.col(text), names).alias("words")) for c, names in ((False, _NAME), (True, _CAPITALISED))]
    return F.inline(F.array(*each))


def _plain(text: Column) -> Column:
    """The text's words in small letters, one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))


def _by_template(make, text: str) -> Column:
    return F.when(F.col("capitals"), make(F.col(text), _CAPITALISED)).otherwise(make(F.col(text), _NAME))


def _windows(words: str, length: int | str) -> Column:
    """Hash and place (from 1) of every run of ``length`` words, a number or a column."""
    return F.expr(
        f"CASE WHEN size({words}) >= {length} THEN transform(sequence(1, size({words}) - {length} + 1),"
        f" i -> struct(xxhash64({length}, slice({words}, i, {length})) AS hash, i AS at)) END"
    )


def _part(length: int) -> tuple[int, int]:
    """Length and distance of runs of which every window of ``length`` words holds exactly one."""
    part = (length + 1) // 2
    return part, length - part + 1


def _stretches(words: str, length: int) -> Column:
    """Hash of every run that ``_part`` describes, with the words of all windows that hold it and the place (from 1) of the first."""
    part, step = _part(length)
    return F.expr(
        f"CASE WHEN size({words}) >= {length} THEN transform(sequence(1, size({words}) - {part - 1}, {step}), i -> struct({length} AS length,"
        f" xxhash64({length}, slice({words}, i, {part})) AS part, greatest(i - {step - 1}, 1) AS first,"
        f" slice({words}, greatest(i - {step - 1}, 1), least(i, {step}) + {length - 1}) AS words)) ELSE array() END"
    )


def shared_stretches(templates: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """The stretches of ``templates`` in which windows of ``items`` may lie.

    ``templates``: ``doc_id``, ``capitals`` and ``words``; ``items``:
    ``capitals``, ``item_words`` and ``length``, one of ``lengths``. Returns
    ``doc_id``, ``capitals``, ``length``, ``first`` and ``words``. Each window
    of a text lies in one stretch at most.
    """
    parts = [
        items.where(F.col("length") == n).select("capitals", F.explode(F.expr(
            f"transform(sequence(1, size(item_words) - {_part(n)[0] - 1}), i -> xxhash64({n}, slice(item_words, i, {_part(n)[0]})))"
        )).alias("part"))
        for n in lengths
    ]
    parts = write_and_reload(reduce(DataFrame.union, parts).distinct(), "benchmark-parts")
    if parts.count() <= BROADCAST_WINDOWS:
        parts = F.broadcast(parts)
    stretches = templates.select("doc_id", "capitals", F.explode(F.concat(*(_stretches("words", n) for n in lengths))).alias("s"))
    return stretches.select("doc_id", "capitals", "s.*").join(parts, ["capitals", "part"], "left_semi").drop("part")


def _filled(words: str, values: str, at: str, length: Column) -> Column:
    """The fillers within the window at ``at``."""
    count = lambda part: F.size(F.filter(part, lambda w: w.startswith(_MARK)))
    return F.slice(values, count(F.slice(words, F.lit(1), F.col(at) - 1)) + 1, count(F.slice(words, F.col(at), length)))


def quoted_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``: ``doc_id`` and ``text``; ``benchmark``: ``item_id`` and ``text``.

    Returns a row for every document and item that share a window: ``doc_id``,
    ``item_id``, ``n_windows`` (the item's windows found in the document) and
    ``share`` (their part of the item's), by the template that finds more. An item shorter than a window counts
    as one, and one under ``LEAST_WORDS`` words must be a whole sentence or line
    of the document. Windows in which placeholders prevail need unchanged values.
    Null texts and texts without words match nothing.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", F.col("text").alias("item_text")).where("item_id is not null").dropDuplicates()
    short = items.select("item_id", _plain(F.col("item_text")).alias("sentence")).where(F.size(F.split("sentence", " ")) < LEAST_WORDS).where("sentence != ''")
    items = items.select("*", _templates("item_text")).withColumnRenamed("words", "item_words").where(F.size("item_words") >= LEAST_WORDS)
    items = items.withColumn("length", F.least(F.lit(WINDOW), F.size("item_words")))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [WINDOW]

    def every(words: str) -> Column:
        return F.concat(*(F.coalesce(_windows(words, n), F.array().cast("array<struct<hash:bigint,at:int>>")) for n in lengths))

    window = F.slice("item_words", F.col("w.at"), F.col("length"))
    # lists of names or numbers fit each other by chance, so half of a window's words must be literal to take other values
    literal = F.size(F.filter(window, lambda w: ~w.startswith(_MARK))) * 2 >= F.col("length")
    searched = items.withColumn("w", F.explode(every("item_words"))).where(~F.col("capitals") | literal).select(
        "item_id", "capitals", "length", (F.size("item_words") - F.col("length") + 1).alias("of"), F.col("w.hash").alias("hash"), F.col("w.at").alias("item_at"),
        F.exists(window, lambda w: w.startswith(_MARK)).alias("open"), literal.alias("literal"),
        F.expr("w.hash = xxhash64(length, slice(item_words, w.at, length))").alias("own"),
    ).where("own").drop("own")
    searched = write_and_reload(searched, "benchmark-windows")
    if searched.count() <= BROADCAST_WINDOWS:
        searched = F.broadcast(searched)
    seen = shared_stretches(docs.select("doc_id", _templates("text")), items, lengths).withColumn("w", F.explode(_windows("words", "length")))
    found = write_and_reload(
        seen.select("doc_id", "capitals", F.col("w.hash").alias("hash"), (F.col("w.at") + F.col("first") - 1).alias("at")).join(searched, ["hash", "capitals"]).drop("hash"),
        "shared-windows",
    )

    # only windows with placeholders need their texts again
    open_ = write_and_reload(found.where("open").withColumn("start", F.col("at") - F.col("item_at")), "open-windows")
    occurrence = ["doc_id", "item_id", "capitals", "start"]
    # a text with many such windows is made into a template once
    filled = docs.join(open_.select("doc_id", "capitals").distinct(), "doc_id").select(
        "doc_id", "capitals", _by_template(template_words, "text").alias("words"), _by_template(fillers, "text").alias("values")
    )
    wanted = items.select("item_id", "capitals", "item_words", _by_template(fillers, "item_text").alias("item_values"))
    sides = filled.join(open_, ["doc_id", "capitals"]).join(wanted, ["item_id", "capitals"])
    pairs = sides.select(
        *occurrence, "literal",
        F.explode(F.arrays_zip(_filled("words", "values", "at", F.col("length")).alias("new"),
                               _filled("item_words", "item_values", "item_at", F.col("length")).alias("old"))).alias("p"),
    ).select(*occurrence, "literal", F.lower("p.new").alias("new"), F.lower("p.old").alias("old")).distinct()
    pairs = write_and_reload(pairs, "changed-values")
    changed = pairs.where("not literal and not (new <=> old)").select(occurrence)
    pairs = pairs.drop("literal").distinct()
    twice = [pairs.groupBy(*occurrence, side).count().where("count > 1").select(occurrence) for side in ("new", "old")]
    mixed = twice[0].union(twice[1]).union(changed).distinct()
    kept = found.where("not open").union(open_.join(mixed, occurrence, "left_anti").select(found.columns))
    shares = kept.groupBy("doc_id", "item_id", "capitals").agg(F.count_distinct("item_at").alias("n_windows"), F.max("of").alias("of"))
    best = F.max(F.struct((F.col("n_windows") / F.col("of")).alias("share"), "n_windows")).alias("best")
    quoted = shares.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_windows", "best.share")
    if short.isEmpty():
        return quoted
    sentences = docs.select("doc_id", F.explode(F.split("text", r"[.!?]+\s|[\r\n]+")).alias("sentence")).select("doc_id", _plain(F.col("sentence")).alias("sentence"))
    whole = sentences.join(short, "sentence").select("doc_id", "item_id", F.lit(1).cast("long").alias("n_windows"), F.lit(1.0).alias("share"))
    return quoted.union(whole.distinct())


def without_quotations(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item."""
    return docs.join(quoted_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
