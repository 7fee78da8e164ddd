import numpy as np
import pytest

from dwell.llm import vectors


def brute(rows):
    """Components and link counts by comparing all pairs."""
    ids = [r[0] for r in rows]
    sound = [
        r[0] is not None and r[2] is not None and r[1] is not None and None not in r[1]
        and np.isfinite(r[1]).all() and np.any(r[1]) for r in rows
    ]
    links, root = [0] * len(rows), list(ids)
    pairs = []
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if sound[i] and sound[j] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= vectors.MIN_COSINE:
                    pairs.append((i, j))
                    links[i] += 1
                    links[j] += 1
    for _ in rows:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    return sorted(((i, n, r, i == r) for i, n, r in zip(ids, links, root)))


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 32))
    rows = []
    for i in range(300):
        v = base[i % 20] + rng.standard_normal(32) * rng.choice([0.05, 0.3, 0.4])
        rows.append((i * 7 % 300, v.astype(np.float32).tolist(), i % 3))
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(12)]
    rows += [(400, None, 1), (401, [0.0] * 32, 1), (402, [], 1), (403, rows[0][1], None), (404, [None] + rows[0][1][1:], 0),
             (405, [float("nan")] * 32, 0), (406, [float("inf")] * 32, 0), (407, rows[0][1][:16], 0), (408, [1e-30] * 32, 0)]
    return rows


def test_links_equal_brute_force(spark, odd_vectors, monkeypatch):
    df = spark.createDataFrame([(*r, 1) for r in odd_vectors], "vec_id long, embedding array<float>, label int, n_links int")
    for block in (4096, 32):
        monkeypatch.setattr(vectors, "BLOCK", block)
        assert sorted(map(tuple, vectors.near_duplicate_vectors(df).collect())) == brute(odd_vectors)
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_codes_estimate_cosines_without_bias_and_skip_far_pairs():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    codes, factors = vectors.encode(x)
    seen = vectors.Probe(x).inner(codes) / factors
    off = ~np.eye(400, dtype=bool)
    assert abs((seen - x @ x.T)[off].mean()) < 0.002
    assert np.abs((seen - x @ x.T)[off]).max() < 0.6
