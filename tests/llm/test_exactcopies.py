import hashlib
import string
from collections import defaultdict

import pytest

from dwell.llm import exactcopies

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# made-up texts: equal but for A-Z, for other letters or for white space, null, empty and long
TEXTS = ["Same text", "same TEXT", "same text ", "É", "é", None, "", " ", "x" * 100_000, "X" * 100_000, "alone"]


def brute(rows, best):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    return sorted(
        (i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    )


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("fan_in", [2, 16])
def test_groups_equal_brute_force(spark, monkeypatch, keep, best, fan_in):
    monkeypatch.setattr(exactcopies, "FAN_IN", fan_in)
    rows = [(i * 7 % 300, TEXTS[i % len(TEXTS)] if i % 3 else "a third of all") for i in range(300)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, keep int").repartition(13)
    assert sorted(map(tuple, exactcopies.equal_texts(df, keep).collect())) == brute(rows, best)


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "B")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for keep in ("smallest", "largest"):
        got = exactcopies.equal_texts(df, keep).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept and r.doc_id) == [(1, 1, 3)]
        assert [r.keep_id for r in got if r.kept and not r.doc_id] == [None]
    assert exactcopies.equal_texts(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exactcopies.equal_texts(df, "newest")
