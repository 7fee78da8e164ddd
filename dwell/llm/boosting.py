"""Gradient-boosted trees for small labelled samples, as numpy scores or as one SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Tree = float | tuple  # a leaf's value, or (feature, threshold, below, otherwise)


@dataclass
class Boosted:
    base: float
    trees: list[Tree]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds per row."""
        out = np.full(len(x), self.base)
        for tree in self.trees:
            _add(tree, x, np.arange(len(x)), out)
        return out

    def sql(self, names: list[str]) -> str:
        """The log-odds over columns or struct fields of these names."""
        return " + ".join([repr(float(self.base)), *(_sql(t, names) for t in self.trees)])


def _add(tree: Tree, x: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if not isinstance(tree, tuple):
        out[rows] += tree
        return
    feature, threshold, below, otherwise = tree
    low = x[rows, feature] < threshold
    _add(below, x, rows[low], out)
    _add(otherwise, x, rows[~low], out)


def _sql(tree: Tree, names: list[str]) -> str:
    if not isinstance(tree, tuple):
        return f"{float(tree)!r}D"
    feature, threshold, below, otherwise = tree
    return f"CASE WHEN {names[feature]} < {float(threshold)!r}D THEN {_sql(below, names)} ELSE {_sql(otherwise, names)} END"


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Boosted:
    """Trees on the gradients of the logistic loss, split at quantiles."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:])) for c in x.T]
    codes = np.stack([np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)], 1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Boosted(float(np.log(mean / (1 - mean))), [])
    odds = np.full(len(y), model.base)

    def grow(rows: np.ndarray, level: int) -> Tree:
        g, h = slope[rows], curve[rows]
        leaf = rate * g.sum() / (h.sum() + 1)
        best = (1e-6, None, None)
        for j in range(x.shape[1] if level else 0):
            left_g = np.cumsum(np.bincount(codes[rows, j], g, len(edges[j]) + 1))[:-1]
            left_h = np.cumsum(np.bincount(codes[rows, j], h, len(edges[j]) + 1))[:-1]
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], j, k)
        _, j, k = best
        if j is None:
            return leaf
        low = codes[rows, j] <= k
        if low.all() or not low.any():
            return leaf
        return (j, edges[j][k], grow(rows[low], level - 1), grow(rows[~low], level - 1))

    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance)
        tree = grow(np.arange(len(y)), depth)
        model.trees.append(tree)
        _add(tree, x, np.arange(len(y)), odds)
    return model


def threshold(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score of a positive held-out example from which on ``precision`` of them are positive."""
    levels, at = np.unique(-scores, return_inverse=True)
    positive = np.bincount(at, y, len(levels))
    right = np.cumsum(positive) / np.cumsum(np.bincount(at, minlength=len(levels)))
    good = np.flatnonzero((right >= precision) & (positive > 0))
    return float(-levels[good[-1]]) if len(good) else float("inf")
