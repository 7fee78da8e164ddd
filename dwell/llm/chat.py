"""Formats reply trees as conversations for training, one per chosen path from root to leaf.

Joins double the distance they look up a thread, so one of n messages takes
log2(n) rounds. They add up the scores on the way: branches are ranked before any
path is listed, and then only the chosen ones are. Each turn becomes ``### Role: text</turn>``
and a line feed. Backslashes and the template's own marks inside roles and
texts get a backslash, which makes the format reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.runtime import write_and_reload

_CONTROL = re.compile(r"\\|###|: |</turn>")
_ESCAPED = re.compile(r"\\(\\|###|: |</turn>)")
# A part runs up to the next mark that no backslash precedes.
_TURN = re.compile(r"### ((?:\\(?:\\|###|: |</turn>)|(?!: )[^\\])*+): ((?:\\(?:\\|###|: |</turn>)|(?!</turn>)[^\\])*+)</turn>\n")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation, and where the assistant's texts lie in it (code points, end exclusive)."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role)}: ", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    out, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at {at}")
        out.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return out


def jumps(messages: DataFrame) -> list[DataFrame]:
    """Ways up the threads over 1, 2, 4, ... replies, one table for each distance.

    ``messages``: ``node``, ``parent`` (null or unknown for a root) and
    ``score``. A table has ``node``, ``above``, the message that far up, and
    ``total``, the scores from ``node`` up to below it.
    """
    known = messages.select(F.col("node").alias("above"))
    up = messages.select("node", F.col("parent").alias("above"), F.col("score").alias("total")).join(known, "above")
    found, most = [], messages.count()
    while True:
        up = write_and_reload(up.select("node", "above", "total"), "replies")
        if up.isEmpty():
            return found
        if 2 ** len(found) > most:
            raise ValueError("some messages reply to each other in a circle")
        found.append(up)
        further = up.select(F.col("node").alias("above"), F.col("above").alias("top"), F.col("total").alias("more"))
        up = up.join(further, "above").select("node", F.col("top").alias("above"), (F.col("total") + F.col("more")).alias("total"))


def branch_scores(messages: DataFrame, ups: list[DataFrame]) -> DataFrame:
    """``leaf``, ``root`` and mean ``score`` of every branch, a row for each message without replies."""
    leaves = messages.select("node").join(messages.select(F.col("parent").alias("node")), "node", "left_anti")
    at = leaves.select(F.col("node").alias("leaf"), F.col("node").alias("root"), F.lit(0.0).alias("total"), F.lit(1).cast("long").alias("n"))
    for level in reversed(range(len(ups))):
        up = ups[level].select(F.col("node").alias("root"), "above", F.col("total").alias("more"))
        at = at.join(up, "root", "left").select(
            "leaf", F.coalesce("above", "root").alias("root"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n") + F.when(F.col("above").isNull(), 0).otherwise(2**level)).alias("n"),
        )
    own = messages.select(F.col("node").alias("root"), F.col("score").alias("last"))
    return at.join(own, "root").select("leaf", "root", ((F.col("total") + F.col("last")) / F.col("n")).alias("score"))


def paths(leaves: DataFrame, ups: list[DataFrame]) -> DataFrame:
    """The messages from each ``leaf`` up to its root: ``leaf``, ``node`` and ``back``, the replies between them."""
    found = leaves.select("leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("back"))
    for level, up in enumerate(ups):
        further = found.join(up, "node").select("leaf", F.col("above").alias("node"), (F.col("back") + 2**level).alias("back"))
        found = write_and_reload(found.union(further), "paths")
    return found


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best conversations of every reply tree.

    ``messages``: ``node`` (unique), ``parent``, ``role``, ``text`` and
    ``score``. A branch's score is the mean over its messages (null counts as
    0); ties go to the lower leaf. Returns ``root``, ``leaf``, ``score``,
    ``text`` and ``loss``, the spans of the assistant's texts. Null roles and
    texts are empty. A whole conversation is one row, so it must fit in memory.
    """
    turns = messages.select("node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    scored = messages.select("node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    ups = jumps(scored)
    best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    ranked = branch_scores(scored, ups).withColumn("rank", F.row_number().over(best))
    chosen = write_and_reload(ranked.where(F.col("rank") <= branches).drop("rank"), "branches")
    whole = (
        paths(chosen, ups).join(chosen, "leaf").join(turns, "node")
        .groupBy("root", "leaf", "score").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "role", "text"))).alias("turns"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            loss = [[{"start": a, "end": b} for a, b in spans] for _, spans in made]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([text for text, _ in made], pa.string()), pa.array(loss, kind)],
                names=["root", "leaf", "score", "text", "loss"],
            )

    node = messages.schema["node"].dataType.simpleString()
    return whole.select("root", "leaf", "score", "turns").mapInArrow(
        write, f"root {node}, leaf {node}, score double, text string, loss array<struct<start:bigint,end:bigint>>"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for conversation, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
            turns = read_turns(text)
            learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            rows.append((conversation, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back from the result.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``; each turn replies
    to the one before it. Repeated turns stay, in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", "role", "text").withColumn("at", F.row_number().over(order).cast("long"))
    node = lambda at: F.struct("conv_id", at.alias("at"))
    messages = write_and_reload(
        placed.select(node(F.col("at")).alias("node"), F.when(F.col("at") > 1, node(F.col("at") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score")),
        "messages",
    )
    made = format_trees(messages).select(F.col("root.conv_id").alias("conv_id"), "text", "loss")
    return made.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
