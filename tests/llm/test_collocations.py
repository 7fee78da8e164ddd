import random
import re
from collections import Counter

import pytest

from dwell.llm import collocations


def brute(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    found = {}
    for (lang, words), a in candidates.items():
        inner = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(m == lang and len(longer) > len(words) and inner(longer) and 100 * n >= 80 * a for (m, longer), n in candidates.items()):
            continue
        score, _, l, r = min(
            (2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        )
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    # made-up words, few of them, so that phrases repeat
    rng = random.Random(12)
    words = ["of", "the", "The", "new", "york", "times", "é", "É", "a-b", "\u0085", *(f"w{i}" for i in range(30))]
    fixed = ["new york times", "of the", "in spite of the", "york times new york"]
    out = [None, "", " ", ". , ;", "one", "one two", "one two three", "x" * 50_000 + " y"]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(1, 40))]
        out.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ","]) for p in parts))
    return [(rng.choice(["en", "en", "de", None, "und", ""]), text) for text in out]


@pytest.mark.parametrize("bits, group", [(1 << 27, 1 << 22), (64, 500)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, bits, group):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "GROUP_BYTES", group)
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "lang string, text string, w1 string, n int").repartition(3)
    got = sorted(map(tuple, collocations.collocations(df, least=5, top=40).collect()))
    assert got == brute(rows, 5, 40)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
