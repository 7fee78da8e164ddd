import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dwell.llm import perplexity
from dwell.runtime import write_and_reload


@pytest.mark.parametrize("least", [1, 3])
def test_probabilities_of_every_context_add_up(spark, least):
    rng = random.Random(2)
    seen = {}
    for _ in range(3000):
        pair = (min(int(rng.expovariate(0.2)), 30), min(int(rng.expovariate(0.1)), 40))
        seen[pair] = seen.get(pair, 0) + 1
    counts = spark.createDataFrame([("en", a, b, n) for (a, b), n in seen.items()], "lang string, before long, word long, n long")
    high, after, low = (t.collect() for t in perplexity.kneser_ney(counts, least))
    high, after, low = {(r.before, r.word): r.p for r in high}, {r.before: r.back for r in after}, {r.word: r.low for r in low}
    for before, back in after.items():
        total = sum(high.get((before, w), 0) + back * low.get(w, low[-1]) for w in range(perplexity.TOKENS))
        assert total == pytest.approx(1, abs=1e-9)


def test_held_out_quality_and_odd_rows(spark):
    # made-up good texts, shouted ones and ones that repeat themselves; some labelled
    rng = random.Random(3)
    common, rare = ["the", "of", "and", "a", "to", "in"], ["stone", "river", "Light", "paper", "cloud", "tree", "winter"]
    good = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randint(40, 120)))
    rows = [(i, good(), "en", 1) for i in range(400)]
    rows += [(i, good().upper().replace(" ", "!! "), "en", 0) for i in range(400, 430)]
    rows += [(i, " ".join(w for w in good().split()[:6] for _ in range(15)), "en", 0) for i in range(430, 460)]
    rows += [(500, None, "en", 1), (501, "", "en", 1), (502, "der die das", "de", 1), (503, rows[0][1], None, 1), (0, rows[0][1], "en", 1), (None, "a the", "en", 1)]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, lang string, quality int, perplexity double")
    labels = spark.createDataFrame([(i, q, None if i % 5 else 0) for i, _, _, q in rows if i is not None and i % 3], "doc_id long, quality int, toxic int")
    got = perplexity.rate(docs, labels).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert np.mean([kept[i] for i in range(400)]) > 0.97
    assert np.mean([kept[i] for i in range(400, 460)]) < 0.1
    assert all(kept[i] for i in (500, 501, 502, 503))
    assert perplexity.rate(docs.limit(0), labels).count() == 0
    assert all(r.kept for r in perplexity.rate(docs, labels.limit(0)).collect())


def test_insults_in_long_texts_are_caught(spark):
    # made-up texts; the toxic ones hold a few forms of two invented insults
    rng = random.Random(4)
    words = ["the", "of", "and", "stone", "river", "light", "paper", "cloud", "tree", "winter", "glass", "field"]
    text = lambda: [rng.choice(words) for _ in range(rng.randint(100, 300))]

    def insulting():
        out = text()
        for at in rng.sample(range(len(out)), 4):
            out[at] = rng.choice(["Grumbol", "grumbolix", "snarvel", "snarvelä"])
        return out

    rows = [(i, " ".join(insulting() if i % 4 == 0 else text()), "en") for i in range(400)]
    # copies of one toxic text must not turn its harmless rare word into a mark
    copied = " ".join(["harbour", *insulting()])
    rows += [(i, copied, "en") for i in range(400, 420)] + [(420, " ".join(["harbour", *text()]), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0 or i >= 400)) for i in range(420) if i % 8 < 6], "doc_id long, quality int, toxic int")
    got = perplexity.rate(docs, labels).collect()
    kept = {r.doc_id: r.kept for r in got}
    unlabelled = [i for i in range(400) if i % 8 >= 6]
    assert not any(kept[i] for i in range(0, 400, 4))
    assert np.mean([kept[i] for i in unlabelled]) > 0.95
    assert {r.doc_id: r.n_toxic for r in got}[420] == 0


def test_small_languages_have_limits(spark):
    # made-up texts with an invented insult; "fi" has few trusted texts, "sv" none
    rng = random.Random(5)
    words = ["the", "of", "and", "stone", "river", "light", "paper", "cloud", "tree", "winter", "glass", "field"]
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(100, 300)))
    insulting = lambda: " ".join(w if i % 40 else "grumbol" for i, w in enumerate(text().split()))
    rows = [(i, insulting() if i % 4 == 0 else text(), "en") for i in range(400)] + [(i, text(), "fi") for i in range(400, 424)]
    rows += [(i, insulting(), "fi" if i % 2 else "sv") for i in range(430, 440)] + [(i, text().upper(), "fi") for i in range(440, 445)] + [(450, text(), "sv")]
    labels = spark.createDataFrame([(i, 1, int(i < 400 and i % 4 == 0)) for i in range(424)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.rate(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not any(kept[i] for i in range(430, 445))
    assert kept[450] and np.mean([kept[i] for i in range(400, 424)]) > 0.9


def test_every_language_has_its_own_words(spark):
    # made-up words; "fi" has far fewer texts than "en", and its junk is of words that no text holds
    rng = random.Random(6)
    made = lambda n: ["".join(rng.choice("aeioubdlmnrst") for _ in range(9)) for _ in range(n)]
    english, finnish = made(2500), made(600)
    rows = [(i, " ".join(rng.choices(english, k=250)), "en") for i in range(300)] + [(i, " ".join(rng.choices(finnish, k=100)), "fi") for i in range(300, 400)]
    rows += [(i, " ".join(made(100)), "fi") for i in range(400, 410)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.rate(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not any(kept[i] for i in range(400, 410))
    assert np.mean([kept[i] for i in range(400)]) > 0.95


def test_few_pairs_are_looked_up(spark, monkeypatch):
    # made-up texts with many different pairs, most of them rare
    rng = np.random.default_rng(7)
    words = np.array([f"{a}{b}" for a in "bdfgklmnprst" for b in ("ako", "elu", "ire", "omi", "una")] * 7) + np.repeat([f"n{i}" for i in range(7)], 60).astype(object)
    docs = [(i, " ".join(rng.choice(words, 300)), "en") for i in range(4000)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    written = {}

    def keep(df, name):
        written[name] = write_and_reload(df, name)
        return written[name]

    monkeypatch.setattr(perplexity, "write_and_reload", keep)
    known = {r.doc_id: r.perplexity for r in perplexity.rate(docs, labels).collect()}
    assert written["scores"].selectExpr("sum(size(pairs))").first()[0] < 4000
    monkeypatch.setattr(perplexity, "KNOWN_PAIRS", 1 << 10)
    joined = {r.doc_id: r.perplexity for r in perplexity.rate(docs, labels).collect()}
    assert written["scores"].selectExpr("sum(size(pairs))").first()[0] > 100_000
    assert joined == pytest.approx(known, rel=1e-5)


def test_beginnings_of_words():
    texts = ["Grumbolix grumöbl", "", "grumb x", "  überall überaus"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    _, starts, counts = perplexity.shingles.words(perplexity._BYTE[data], ends)
    stems = perplexity.stems(data, ends, starts)
    assert counts.tolist() == [2, 0, 2, 2] and len(stems) == 6
    assert stems[0] == stems[2] != stems[1]
    assert stems[4] == stems[5]


def test_scoring_takes_little_memory():
    # made-up texts of 4 MB in all
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 2000, "lang": ["en"] * 2000})
    marks, n_rows = np.arange(1, 50, dtype=np.uint64), 0
    tracemalloc.start()
    for _, salt, rows, data, ends in perplexity._by_language(batch, perplexity.SCORED_BYTES):
        perplexity.token_numbers(data, ends, np.full(len(rows), salt), marks)
        n_rows += len(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == 2000 and peak < 25_000_000


def test_tasks_hold_few_texts_at_a_time(spark, monkeypatch):
    # made-up texts; the sizes of all batches that reach Python are noted
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('some words of text ', id % 7) AS text", "'en' AS lang").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen, write = {}, perplexity.write_and_reload

    def noted(df, name):
        seen[name] = max(r.n for r in docs.mapInArrow(sizes, "n long").collect())
        return write(df, name)

    monkeypatch.setattr(perplexity, "write_and_reload", noted)
    assert perplexity.rate(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")).count() == 5_000
    assert max(seen[step] for step in ("word-beginnings", "words", "pair-counts", "scores")) <= 1_000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
