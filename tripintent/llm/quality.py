"""Quality rules: fixed limits on document statistics, then boosted trees learned from labelled documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.annotate import Measure, annotate
from tripintent.llm.boosting import Trees, fit

#: Characters that menus, markup remains and decoration are made of.
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the trees, and how the chance of low quality may move with each: up (1) or freely (0).
FEATURES = {"words": 0, "word_length": 0, "symbols": 1, "dup_lines": 1, "repeat_words": 1,
            "capitals": 1, "marks": 0, "distinct_words": 0, "words_per_line": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur twice or more in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    again = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(runs)] |= again
    return int(inside.sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """Counts in the order of COUNTS and features in the order of FEATURES."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # at the bytes of SPACES
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeats = repeated_words(words)
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeats]
    n, per_char = max(1, len(words)), max(1, len(raw))
    capitals = per_char - len(raw.translate(None, bytes(range(65, 91))))
    marks = sum(map(raw.count, (b"!", b"?", b".", b",", b";", b":")))
    return counts, [np.log1p(len(words)), chars / n, symbols / n, counts[3] / max(1, len(lines)), repeats / n,
                    capitals / per_char, marks / n, len(set(words)) / n, n / max(1, len(lines))]


def _columns(texts: list[str]) -> tuple[list[pa.Array], np.ndarray]:
    found = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    return [pa.array(c) for c in counts.T], np.array([f for _, f in found], float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 5000, trees: int = 60) -> Trees | None:
    """Learns the chance of low quality from at most ``sample`` labelled documents, taken by a hash of doc_id.

    Rows without a label or doc_id don't count. Without both kinds of label there is nothing to learn: None.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start() -> Measure:
        return lambda texts: [pa.array(list(_columns(texts)[1]), pa.list_(pa.float64()))]

    # Repeated doc_ids may bring more rows, so the bound is applied again to what reaches the driver.
    found = annotate(rows, start, "features array<double>").select("row.quality", "features").limit(sample).collect()
    y = np.array([1.0 - r.quality for r in found])
    if not 0 < y.sum() < len(y):
        return None
    return fit(np.array([r.features for r in found]), y, list(FEATURES.values()), trees)


def judge_quality(docs: DataFrame, model: Trees | None, reject_at: float = 0.5, min_words: int = 50,
                  max_repeats: float = 0.5) -> DataFrame:
    """Returns row (all of a document's columns), its COUNTS, base_failed, low_quality and kept.

    A document fails the base rules with fewer than ``min_words`` words or more than ``max_repeats`` of
    them in repeated runs of three. Others are kept if the model's chance of low quality is below
    ``reject_at``, or if there is no model. A null text is an empty one; equal rows get equal verdicts.
    """
    def start() -> Measure:
        def measure(texts: list[str]) -> list[pa.Array]:
            counts, features = _columns(texts)
            chance = model.probability(features) if model and len(features) else np.zeros(len(features))
            return [*counts, pa.array(chance)]
        return measure

    found = annotate(docs, start, ", ".join(f"{c} long" for c in COUNTS) + ", low_quality double")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeats) * F.col("n_words"))
    return found.select("row", *COUNTS, failed.alias("base_failed"), "low_quality",
                        (~failed & (F.col("low_quality") < reject_at)).alias("kept"))
