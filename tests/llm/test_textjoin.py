import itertools
import random
import re

import pytest

from dwell.llm import textjoin


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = [i for i, _ in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return sorted((i, len(s), r) for (i, _), s, r in zip(rows, sets, root))


@pytest.fixture(scope="module")
def texts():
    # made-up words; copies with a few words changed, so that many pairs lie near the threshold
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(40)]
    out = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 30, 80, 200]))]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8]) * len(base) // 100 + rng.randint(0, 1)):
                own[rng.randrange(len(own))] = rng.choice(words)
            out.append(" ".join((passage if group % 3 == 0 else []) + own))
    out += [None, "", " \n", "a b", "A  b", "a b c", "a b c d e", "é É", "a b c", "x" * 20_000, *out[:9]]
    order = list(range(len(out)))
    rng.shuffle(order)
    return list(zip(order, out))


@pytest.mark.parametrize("known, group, block", [(1 << 19, 64, 512), (0, 4, 7)])
def test_groups_equal_brute_force(spark, texts, monkeypatch, known, group, block):
    monkeypatch.setattr(textjoin, "KNOWN_SHINGLES", known)
    monkeypatch.setattr(textjoin, "GROUP", group)
    monkeypatch.setattr(textjoin, "BLOCK", block)
    df = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_shingles int")
    got = sorted(map(tuple, textjoin.near_duplicate_texts(df).collect()))
    assert got == brute(texts)


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, textjoin.near_duplicate_texts(df).collect()), key=str) == [(4, 2, 4), (4, 2, 4), (None, 2, None)]
    assert textjoin.near_duplicate_texts(df.limit(0)).count() == 0


def test_texts_that_only_share_a_passage_are_ruled_out_by_their_bitmaps(spark):
    # made-up words: 0 is the text, 1 and 2 near copies, 3 to 8 texts of all lengths that share a passage with it
    rng = random.Random(7)
    new = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    base = new(260)
    rows = [base, base[:200] + new(1) + base[201:], base[:-20], *(base[:90] + new(n) for n in (130, 150, 166, 170, 190, 210))]
    df = spark.createDataFrame(list(enumerate(map(" ".join, rows))), "doc_id long, text string")
    sizes = df.mapInArrow(textjoin._sizes, "doc_id long, n_shingles long, digest_a long, digest_b long, parities array<long>, shingle long, seen long")
    pairs = spark.createDataFrame([(0, b) for b in range(1, 9)], "a long, b long")
    assert sorted(map(tuple, textjoin.plausible(pairs, sizes.where("n_shingles > 0")).collect())) == [(0, 1), (0, 2)]
