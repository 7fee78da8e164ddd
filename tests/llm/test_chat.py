import random

import pytest

from dwell.llm import chat

# made-up chat turns that hold the template's own marks
HARD = ["", "\\", "\\\\", "###", "####", "\\### Assistant: </turn> ok", "</turn>\n### user: x", ": ", "a:\n b", "</turn", "é😀", "x" * 50_000]


def test_every_text_reads_back():
    turns = [(role, text) for text in HARD for role in ("user", "assistant", "a: b", "###", "")]
    formatted, loss = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in loss] == HARD


def test_trees_give_their_best_branches(spark):
    # 1 - 2 - 3, 1 - 4 - 5 - 6, and 7 alone; the reply to an unknown message is a root
    rows = [(1, None, 1.0), (2, 1, 0.0), (3, 2, 0.0), (4, 1, 1.0), (5, 4, 1.0), (6, 5, None), (7, None, None), (8, 99, 1.0)]
    messages = spark.createDataFrame([(n, p, "user", f"t{n}", s, 0) for n, p, s in rows], "node long, parent long, role string, text string, score double, leaf int")
    best = {r.leaf: [t for _, t in chat.read_turns(r.text)] for r in chat.format_trees(messages).collect()}
    assert best == {6: ["t1", "t4", "t5", "t6"], 7: ["t7"], 8: ["t8"]}
    assert {r.leaf for r in chat.format_trees(messages, branches=2).collect()} == {3, 6, 7, 8}
    circle = spark.createDataFrame([(1, 2, 0.0), (2, 1, 0.0), (3, 1, 0.0)], "node long, parent long, score double")
    with pytest.raises(ValueError, match="circle"):
        chat.jumps(circle)


def test_branches_equal_a_walk_up_every_thread(spark):
    draw = random.Random(5)
    # replies go to one of the last few messages, so threads are deep; whole scores add up exactly
    parent = {n: None if n % 97 == 0 else max(n - draw.randint(1, 4), n - n % 97) for n in range(400)}
    score = {n: float(draw.randint(0, 3)) for n in parent}
    rows = [(n, p, "user", f"t{n}", score[n]) for n, p in parent.items()]
    messages = spark.createDataFrame(rows, "node long, parent long, role string, text string, score double")
    best = {}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        best.setdefault(path[-1], []).append((-sum(map(score.get, path)) / len(path), leaf, path[::-1]))
    expected = {leaf: (root, -mean, [f"t{n}" for n in path]) for root, found in best.items() for mean, leaf, path in sorted(found)[:2]}
    made = chat.format_trees(messages, branches=2).collect()
    assert {r.leaf: (r.root, r.score, [t for _, t in chat.read_turns(r.text)]) for r in made} == expected


def test_conversations_with_odd_rows(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"text {t}") for t in range(100)] + [(2, 0, None, None), (2, 0, None, None), (2, None, "user", "x"), (None, 1, "user", "y")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, node int")
    assert {r.conv_id: r.n_turns for r in chat.formatted_conversations(df).collect()} == {1: 100, 2: 3, None: 1}
    assert chat.formatted_conversations(df.limit(0)).count() == 0
