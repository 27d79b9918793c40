"""A linear-chain conditional random field with two tags (0 ordinary, 1 marked) over words.

With two tags, forward and backward messages are odds, and a step from one word to the next is a
fraction of linear terms in them. Steps chain by 2 x 2 matrix products, so a long stream of words is
cut into columns that numpy advances side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def chain_odds(p: np.ndarray, q: np.ndarray, r: np.ndarray, s: np.ndarray) -> np.ndarray:
    """x[t] = (p[t] x[t-1] + q[t]) / (r[t] x[t-1] + s[t]), from x[-1] = 1."""
    n = len(p)
    steps = max(1, int(np.sqrt(n)))
    width = -(-n // steps)
    # Steps that change nothing fill the last column.
    p, q, r, s = (np.pad(x, (0, steps * width - n), constant_values=c).reshape(width, steps).T.copy() for x, c in ((p, 1), (q, 0), (r, 0), (s, 1)))
    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for t in range(steps):
        a, b, c, d = p[t] * a + q[t] * c, p[t] * b + q[t] * d, r[t] * a + s[t] * c, r[t] * b + s[t] * d
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    x, first = 1.0, np.empty(width)
    for k, (e, f, g, h) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        first[k] = x
        x = (e * x + f) / (g * x + h)
    x, out = first, np.empty((steps, width))
    for t in range(steps):
        x = (p[t] * x + q[t]) / (r[t] * x + s[t])
        out[t] = x
    return out.T.ravel()[:n]


@dataclass
class ChainField:
    """``words`` maps a word to its score for tag 1; ``other`` is that of all other words, ``moves`` holds
    the scores of going from one tag (row) to the next (column)."""

    words: dict[bytes, float] = field(default_factory=dict)
    other: float = -5.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of tag 1 for every word, with the forward and backward odds behind it.

        ``starts`` marks the first word of each text; texts don't influence each other.
        """
        e, m = np.exp(np.clip(scores, -20, 20)), np.exp(self.moves)
        ahead = chain_odds(np.where(starts, 0, e * m[1, 1]), np.where(starts, e, e * m[0, 1]),
                           np.where(starts, 0, m[1, 0]), np.where(starts, 1, m[0, 0]))
        ends, next_e = np.append(starts[1:], True), np.append(e[1:], 1.0)
        back = chain_odds(*(x[::-1] for x in (np.where(ends, 0, next_e * m[1, 1]), np.where(ends, 1, m[1, 0]),
                                             np.where(ends, 0, next_e * m[0, 1]), np.where(ends, 1, m[0, 0]))))[::-1]
        odds = ahead * back
        return odds / (1 + odds), ahead, back


def fit_chain(texts: list[list[bytes]], tags: list[np.ndarray], rounds: int = 60, rate: float = 0.3, ridge: float = 1e-4) -> ChainField:
    """Maximises the tags' conditional likelihood by gradient steps over all texts at once."""
    names = {w: k + 1 for k, w in enumerate(sorted({w for t in texts for w in t}))}
    ids = np.array([names[w] for t in texts for w in t], np.int64)
    y = np.concatenate(tags).astype(float) if tags else np.empty(0)
    if not len(ids):
        return ChainField()
    starts = np.zeros(len(ids), bool)
    starts[np.cumsum([0, *map(len, texts)])[:-1][[len(t) > 0 for t in texts]]] = True
    # Words take a common score (place 0) and one of their own, which stays near 0 for rare words.
    weights, model = np.zeros(len(names) + 1), ChainField()
    weights[0] = model.other
    inner = np.flatnonzero(~starts)
    last = inner - 1
    seen = np.array([[((1 - y[last]) * (1 - y[inner])).sum(), ((1 - y[last]) * y[inner]).sum()],
                     [(y[last] * (1 - y[inner])).sum(), (y[last] * y[inner]).sum()]])
    square, move_square = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        scores = weights[0] + weights[ids]
        p, ahead, back = model.marginals(scores, starts)
        step = np.bincount(ids, y - p, len(weights))
        step[0] = step.sum()
        step = step / np.sqrt(len(ids)) - ridge * weights
        m, e = np.exp(model.moves), np.exp(np.clip(scores, -20, 20))
        right = e[inner] * back[inner]
        joint = np.array([[np.full(len(inner), m[0, 0]), m[0, 1] * right], [m[1, 0] * ahead[last], m[1, 1] * ahead[last] * right]])
        moved = (seen - (joint / joint.sum((0, 1))).sum(2)) / np.sqrt(len(ids))
        square, move_square = square + step ** 2, move_square + moved ** 2
        weights += rate * 3 * step / np.sqrt(square)
        model.moves = np.clip(model.moves + rate * moved / np.sqrt(move_square), -6, 6)
    model.other = float(weights[0])
    model.words = {w: float(weights[0] + weights[k]) for w, k in names.items() if abs(weights[k]) > 0.5}
    return model
