"""Gradient-boosted regression trees over a few numeric features, with monotonic constraints.

``fit`` works on a bounded sample of rows in one process. The trees are flattened into node arrays,
which score a whole batch of rows level by level in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees: a node's children are ``left`` and ``left + 1``; a leaf has feature -1."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of ``x``."""
        node = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            f = self.feature[node]
            right = x[rows, np.maximum(f, 0)] > self.cut[node]
            node = np.where(f < 0, node, self.left[node] + right)
        return self.base + self.value[node].sum(1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _best_split(codes, grad, hess, bins, signs, low, high, least, ridge):
    """(gain, feature, bin, left value, right value) of the best split that keeps the constraints."""
    total_g, total_h, best = grad.sum(), hess.sum(), (1e-6, -1, 0, 0.0, 0.0)
    value = lambda g, h: np.clip(-g / (h + ridge), low, high)
    gain = lambda g, h, v: -(g * v + 0.5 * (h + ridge) * v * v)
    own = gain(total_g, total_h, value(total_g, total_h))
    for f, sign in enumerate(signs):
        g = np.cumsum(np.bincount(codes[:, f], grad, bins))[:-1]
        h = np.cumsum(np.bincount(codes[:, f], hess, bins))[:-1]
        n = np.cumsum(np.bincount(codes[:, f], minlength=bins))[:-1]
        a, b = value(g, h), value(total_g - g, total_h - h)
        won = gain(g, h, a) + gain(total_g - g, total_h - h, b) - own
        won[(n < least) | (len(codes) - n < least) | (sign * (b - a) < 0)] = 0
        k = int(won.argmax())
        if won[k] > best[0]:
            best = (won[k], f, k, a[k], b[k])
    return best


def fit(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 64, least: int = 10, ridge: float = 1.0) -> Trees:
    """Boosts log-loss. ``signs`` holds 1, -1 or 0 per feature: the score may only rise or only fall with it.

    Where a split uses a constrained feature, the middle between its sides bounds all leaves below.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin, feature, cut, left, value, roots = np.full(len(y), base), [], [], [], [], []

    def node() -> int:
        for column, empty in ((feature, -1), (cut, 0.0), (left, 0), (value, 0.0)):
            column.append(empty)
        return len(feature) - 1

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        roots.append(node())
        work = [(roots[-1], np.arange(len(y)), -4.0, 4.0, depth)]
        while work:
            at, rows, low, high, levels = work.pop()
            g, h = grad[rows], hess[rows]
            gain, f, k, a, b = _best_split(codes[rows], g, h, bins, signs, low, high, least, ridge) if levels else (0, -1, 0, 0, 0)
            if f < 0:
                value[at] = rate * float(np.clip(-g.sum() / (h.sum() + ridge), low, high))
                margin[rows] += value[at]
                continue
            feature[at], cut[at], left[at] = f, float(cuts[f][k]), node()
            node()
            middle, goes = (a + b) / 2, codes[rows, f] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(signs[f], ((low, high),) * 2)
            work += [(left[at], rows[~goes], *bounds[0], levels - 1), (left[at] + 1, rows[goes], *bounds[1], levels - 1)]
    return Trees(base, np.array(roots), np.array(feature), np.array(cut), np.array(left), np.array(value), depth)
