import hashlib
import itertools
import random
import re

import pytest

from dwell.llm import repair

ALLOWED = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def fault(rows, i):
    role, text = rows[i]
    said = text.strip(" \t\n\x0b\x0c\r")
    if not said:
        return "blank"
    return "duplicate" if rows[i] in rows[:i] else "truncated" if said[-1] not in ".!?" else ""


def cheapest(rows):
    """The least (cost, audit) of all edits, with the repaired turns, by trying everything."""
    between = [[("I", r, 3) for r in run] for run in ("", "u", "a", "ua", "au")]
    choices = [between]
    for i, (role, text) in enumerate(rows):
        found, extra = fault(rows, i), 3 * (fault(rows, i) == "truncated")
        own = [[("D", None, 4)]]
        if found not in ("blank", "duplicate"):
            own += [[("K", (role, text), extra)]] + [[("R", (NAMES[r], text), 3 + extra)] for r in "ua"]
        choices += [own, between]
    best = None
    for picked in itertools.product(*choices):
        edits = [e for part in picked for e in part]
        left = [(NAMES[r], "") if e == "I" else r for e, r, _ in edits if e != "D"]
        if ALLOWED.fullmatch("".join(r[:1] or "-" for r, _ in left)):
            one = (sum(c for *_, c in edits), "".join(e for e, *_ in edits), left)
            best = min(best or one, one)
    return best


def report_of(rows):
    cost, audit, left = cheapest(rows)
    faults = [fault(rows, i) for i in range(len(rows))]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    text = "\n".join(f"{r}:{t}" for r, t in left)
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), left


@pytest.fixture(scope="module")
def conversations():
    # made-up turns: too few kinds of text, so that many are blank, repeated or cut off
    rng = random.Random(11)
    return [
        [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "Cut", "", " \n", "a b. "])) for _ in range(rng.randint(1, 3))]
        for _ in range(60)
    ]


@pytest.mark.parametrize("held", [repair.HELD_CHARS, 100])
def test_repairs_equal_trying_everything(spark, conversations, monkeypatch, held):
    monkeypatch.setattr(repair, "HELD_CHARS", held)
    for rows in conversations:
        one = repair.Conversation("x")
        for i in reversed(range(len(rows))):
            one.add(i, *rows[i], fault(rows, i))
        want, left = report_of(rows)
        edits = list(one.edits())
        assert (*(one.faults[f] for f in repair.FAULTS[1:]), one.illegal, one.cost, "".join(e for e, *_ in edits)) == want[:-1]
        assert [(r, t) for e, r, t in edits if e != "D"] == left


def test_reports_and_turns_of_a_table(spark, conversations):
    rows = [(c, t if t else None, role, text, 0) for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(5)
    got = {r.conv_id: tuple(r)[2:] for r in repair.repair_report(df).collect()}
    want = {c: report_of(turns) for c, turns in enumerate(conversations)}
    assert got == {c: w for c, (w, _) in want.items()}
    turns = sorted(map(tuple, repair.repaired_turns(df).drop("edit").collect()))
    assert turns == [(c, i, *t) for c, (_, left) in sorted(want.items()) for i, t in enumerate(left)]


def test_odd_conversations(spark):
    long = [(1, t, "user" if t % 2 else "assistant", f"Line {t}.") for t in range(1, 25_001)]
    rows = [*long, (None, 3, None, None), (None, None, "user", "Hm."), (None, 9, "user", "Hm."), (2, 2**60 + 1, "user", "A."), (2, 2**60 + 4, "assistant", "B.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair.repair_report(df).collect()}
    assert got[1].audit == "K" * 25_000 and got[1].cost == 0
    assert (got[None].audit, got[None].cost, got[None].gaps, got[None].blank, got[None].duplicate) == ("KDDI", 11, 5, 1, 1)
    assert got[2].gaps == 2 and got[2].audit == "KK"
    assert repair.repair_report(df.limit(0)).count() == repair.repaired_turns(df.limit(0)).count() == 0
