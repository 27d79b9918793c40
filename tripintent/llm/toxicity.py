"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a whole document is toxic. Words that occur far more often in documents of
that kind give its tokens their labels; the field learns from them, tags every word of a text, and a
small logistic model turns a document's tags into its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent.llm.annotate import Measure, annotate
from tripintent.llm.chain_field import ChainField, fit_chain
from tripintent.llm.contamination import fold, word_places
from tripintent.llm.encode import in_slices


#: Lengths in bytes of word beginnings that may tell as much as whole words do, whatever ending follows.
STEMS = (8, 7, 6, 5, 4)
#: Odd factors that put hashes in a different order each.
_ORDERS = np.random.default_rng(1).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def forms(word: bytes) -> list[bytes]:
    """The word and its beginnings, longest first; a dash marks a beginning."""
    return [word, *(word[:k] + b"-" for k in STEMS if len(word) > k)]


class WordScores(dict):
    """Scores by word; a word without one takes that of its longest known beginning and is remembered."""

    def __init__(self, field: ChainField, limit: int = 500_000):
        super().__init__(field.words)
        self.field, self.limit = field, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) > self.limit:
            self.clear()
            self.update(self.field.words)
        known = self.field.words
        self[word] = score = next((known[f] for f in forms(word) if f in known), self.field.other)
        return score


@dataclass(frozen=True)
class ToxicityModel:
    field: ChainField
    weights: np.ndarray

    def scorer(self) -> WordScores:
        return WordScores(self.field)

    def tag(self, texts: list[list[bytes]], known: WordScores) -> list[np.ndarray]:
        """Chance of each word to be part of a toxic span."""
        sizes = np.array([len(t) for t in texts])
        if not sizes.sum():
            return [np.empty(0)] * len(texts)
        scores = np.concatenate([np.fromiter(map(known.__getitem__, t), float, len(t)) for t in texts])
        ends = np.cumsum(sizes)
        starts = np.zeros(len(scores), bool)
        starts[(ends - sizes)[sizes > 0]] = True
        return np.split(self.field.marginals(scores, starts)[0], ends[:-1])

    def score(self, chances: list[np.ndarray]) -> np.ndarray:
        """Chance of each document to be toxic."""
        return 1 / (1 + np.exp(-np.clip(summary(chances) @ self.weights, -30, 30)))


def summary(chances: list[np.ndarray]) -> np.ndarray:
    """What a document's tags say: a constant, the highest chance, the expected toxic words and their share."""
    return np.array([(1.0, p.max(initial=0.0), np.log1p(p.sum()), np.log1p(100 * p.sum() / max(1, len(p)))) for p in chances])


def telling_words(texts: list[list[bytes]], toxic: np.ndarray, share: float = 0.6, spread: float = 5.0) -> set[bytes]:
    """Words, and beginnings of words, that toxic texts hold far more often than chance would have it.

    At least ``share`` of the texts with the word must be toxic, and their number must lie ``spread``
    standard deviations above what the share of toxic texts leads one to expect.
    """
    inside, around, usual = Counter(), Counter(), float(np.mean(toxic)) if len(toxic) else 0.0
    for words in (t for t, bad in zip(texts, toxic) if bad):
        inside.update({f for w in set(words) for f in forms(w)})
    # One or two texts never tell, and other texts matter only for what toxic ones hold.
    inside = Counter({f: n for f, n in inside.items() if n > 2})
    for words in (t for t, bad in zip(texts, toxic) if not bad):
        around.update({f for w in set(words) for f in forms(w) if f in inside})
    out = set()
    for w, n in inside.items():
        total = n + around[w]
        if n >= share * total and n - total * usual >= spread * np.sqrt(total * usual * (1 - usual)) > 0:
            out.add(w)
    return out


def sketch(words: list[bytes]) -> np.ndarray:
    """MinHash over all runs of three words: the share of equal places is about the share of runs two texts have in common."""
    if not words:
        return np.zeros(len(_ORDERS), np.uint32)
    x = np.pad(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), (0, 2))
    runs = x[:-2] * _ORDERS[0] + x[1:-1] * _ORDERS[1] + x[2:]
    return np.array([(runs * k).min() >> np.uint64(16) for k in _ORDERS]).astype(np.uint32)


def without_copies(texts: Iterable[list[bytes]], alike: float = 0.5) -> Iterator[tuple[int, list[bytes]]]:
    """Number and words of each text that shares less than ``alike`` of its runs of words with every one before it."""
    seen, n = np.empty((256, len(_ORDERS)), np.uint32), 0
    for i, words in enumerate(texts):
        own = sketch(words)
        if n and np.count_nonzero(seen[:n] == own, axis=1).max() >= alike * len(own):
            continue
        if n == len(seen):
            seen = np.concatenate([seen, np.empty_like(seen)])
        seen[n], n = own, n + 1
        yield i, words


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25, ridge: float = 1.0) -> np.ndarray:
    """Newton's method; the constant isn't held back."""
    w, hold = np.zeros(x.shape[1]), ridge * np.diag([1e-6, *[1.0] * (x.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + hold, x.T @ (y - p) - hold @ w)
    return w


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, tagged: int = 1500) -> ToxicityModel:
    """Learns from at most ``sample`` labelled documents that aren't held out, taken by a hash of doc_id.

    ``tagged`` of them train the field. Without labels of both kinds every document scores the share of 1s.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(sample).select("toxic", "text").collect()
    # Copies, changed a little or not, would make any rare word of a toxic text look telling.
    one: dict[bytes, bytes] = {}  # equal words share one object, which keeps the sample small in memory
    apart = {i: [one.setdefault(w, w) for w in words] for i, words in without_copies(fold(r.text or "") for r in rows)}
    texts, y = list(apart.values()), np.array([float(rows[i].toxic) for i in apart])
    marks = telling_words(texts, y > 0)
    # Words with a telling beginning are one word to the field, so it knows endings it never saw.
    stem = {w: next((f for f in reversed(forms(w)) if f in marks), w) for t in texts[:tagged] for w in t}
    stemmed = [[stem[w] for w in t] for t in texts[:tagged]]
    tags = [np.fromiter((bad and w in marks for w in t), bool, len(t)) for t, bad in zip(stemmed, y > 0)]
    field = fit_chain(stemmed, tags) if marks else ChainField()
    model = ToxicityModel(field, np.zeros(4))
    known = model.scorer()
    found = [summary(model.tag(texts[k:k + 500], known)) for k in range(0, len(texts), 500)]
    return ToxicityModel(field, _logistic(np.concatenate(found), y)) if len(y) else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Returns row (all of a document's columns), score (0 to 1) and spans.

    ``spans`` are the UTF-8 byte offsets (begin, end) of runs of words that are likelier toxic than not.
    A text without words, a null one included, has no spans and the score of a text without toxic words.
    """
    def start() -> Measure:
        known = model.scorer()

        def measure(texts: list[str]) -> list[pa.Array]:
            scores, spans = [], []
            for _, part in in_slices(texts):
                chances = model.tag([fold(t) for t in part], known)
                scores.append(model.score(chances))
                for text, p in zip(part, chances):
                    edges = np.flatnonzero(np.diff(p >= 0.5, prepend=False, append=False)) if len(p) else []
                    begin, end = word_places(text) if len(edges) else ([], [])
                    spans.append([{"begin": int(begin[a]), "end": int(end[b - 1])} for a, b in zip(edges[::2], edges[1::2])])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            return [pa.array(np.concatenate(scores) if scores else []), pa.array(spans, kind)]
        return measure

    return annotate(docs, start, "score double, spans array<struct<begin:bigint,end:bigint>>").drop("row_id")
