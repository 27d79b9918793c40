"""Removal of repeats, near-duplicates and benchmark passages against brute force on small made-up texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripintent.llm import repeated_strings, simhash
from tripintent.llm.contamination import find_passages, fold
from tripintent.llm.graph import components
from tripintent.llm.line_runs import drop_repeated_lines

WORDS = ["ab", "c", "de é", "ffff", "a a a a a", "gh"]


def made_up(seed, n, longest=40):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, longest)))) for i in range(n)]


@pytest.mark.parametrize("group", [500, 1])
def test_repeated_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_strings, "GROUP", group)
    rows, size = [*made_up(1, 50), (90, None), (91, ""), (92, "xy" * 60), (93, "xyz" * 9 + "q"), (94, "twice " * 9), (94, "twice " * 9)], 20
    data = [(t or "").encode() for _, t in rows]
    counts = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    expected = Counter()
    for (name, _), t in zip(rows, data):
        gone = {k for i in range(len(t) - size + 1) if counts[t[i:i + size]] > 1 for k in range(i, i + size)}
        expected[name, bytes(b for k, b in enumerate(t) if k not in gone)] += 1
    found = repeated_strings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), size, gram=8)
    assert Counter((r.doc_id, bytes(r.kept)) for r in found.collect()) == expected


@pytest.mark.parametrize("least", [1, 4])
def test_repeated_lines(spark, least):
    rng, lines = random.Random(3), ["a", "b b", "c c c", "d d d d", "", " ", "e\te\te\te", "    }", "f  f\u00a0\r", "\t\u3000"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(40)] + [(50, None)]
    first, runs = {}, []
    texts = [[(k, x) for k, x in enumerate((t or "").split("\n")) if x.strip()] for _, t in rows]
    for d, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                run = tuple(x for _, x in text[i:j])
                if sum(len(x.split()) for x in run) >= least:
                    runs.append((d, text[i:j], first.setdefault(run, (d, i)) != (d, i)))
    gone = {(d, k) for d, run, later in runs if later for k, _ in run}
    expected = {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone) for d, (i, t) in enumerate(rows)}
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least)
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_columns_of_any_name_stay(spark):
    line = "word " * 50
    names = ["doc_id", "text", "_doc", "_gone", "doc_hash", "text_hash", "row", "gone", "lines_removed", "a.b"]
    docs = spark.createDataFrame([(i, f"{line}\n{i}", *range(i, i + 8)) for i in range(3)], names)
    found = {r["doc_id"]: tuple(r) for r in drop_repeated_lines(docs).select(*[f"`{n}`" for n in names]).collect()}
    assert found == {i: (i, str(i) if i else f"{line}\n0", *range(i, i + 6), int(i > 0), i + 7) for i in range(3)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance, parts, bucket", [(2, 3, 128), (2, 3, 3), (1, 2, 3), (3, 2, 128)])
def test_fingerprint_links(spark, monkeypatch, distance, parts, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(5)
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in [rng.getrandbits(64) for _ in range(8)] for _ in range(15)}
    x = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= distance
    for _ in range(7):  # closes paths of up to 128 links
        near = (near.astype(int) @ near) > 0
    expected = {frozenset(x[row].tolist()) for row in near if row.sum() > 1}
    prints = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "fingerprint long")
    groups = defaultdict(set)
    for r in components(simhash.links(prints, distance, parts)).collect():
        groups[r.root].add(int(np.int64(r.node).view(np.uint64)))
    assert {frozenset(g) for g in groups.values()} == expected


def test_one_document_of_each_near_duplicate_group_is_first(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    firsts = [r.component_id for r in rows if r.first]
    assert len(firsts) == len(set(firsts)) == len({r.component_id for r in rows})


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, odd_docs, block_bytes):
    items = [(1, "in two lines"), (2, "one"), (3, None), (4, ""), (5, "same old text in"), (5, "same old text in")]
    found = find_passages(odd_docs, spark.createDataFrame(items, "item_id long, text string"), window=3, block_bytes=block_bytes)
    patterns = {tuple(w[i:i + 3]) for _, t in items for w in [fold(t or "")] for i in range(max(1, len(w) - 2)) if w}
    for r in found.collect():
        words = fold(r.row.text or "")
        hit = {k for p in patterns for i in range(len(words)) if tuple(words[i:i + len(p)]) == p for k in range(i, i + len(p))}
        assert (r.n_words, r.n_hit) == (len(words), len(hit))
