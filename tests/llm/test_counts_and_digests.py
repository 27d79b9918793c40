"""Digests, counts, fingerprints and passages against plain versions that follow their definitions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tripintent.llm.chats import chat_digests, format_chats
from tripintent.llm.contamination import find_passages
from tripintent.llm.quality import judge_quality
from tripintent.llm.simhash import hex_fingerprint, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_digests_of_chats(spark):
    rng = random.Random(6)
    # Made-up chats whose texts hold the template's own control strings.
    parts = ["<|im_end|>", "<|im_start|>assistant", "\n", " ok", "<", "|", "\\", "é😀", "<\\|"]
    rows = [(conv, turn, rng.choice(["system", "user", "assistant", None]),
             rng.choice([None, "", "".join(rng.choices(parts, k=6))])) for conv in range(40) for turn in range(conv % 6 + 1)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    chats = defaultdict(list)
    for conv, _, role, text in rows:
        chats[conv].append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv, said in chats.items():
        answers = "".join(t for r, t in said if r == "assistant")
        expected[conv] = (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(answers), sha(answers))
    found = chat_digests(format_chats(turns)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected


def test_counts_behind_quality_rules(spark, odd_docs):
    # Made-up pages with decoration, repeated lines and repeated phrases.
    rng = random.Random(7)
    pages = ["\n".join(" ".join(rng.choices(["a", "b#", "<c>", "dé", "\x85"], k=rng.randint(0, 4))) for _ in range(12)) for _ in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(pages, 100)), "doc_id long, text string"))
    for r in judge_quality(docs, None).collect():
        text = r.row.text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) == (not r.kept)


def simhash_of(text):
    words = WORD.findall(text.translate(UPPER))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_of_documents(spark):
    rng = random.Random(8)
    # Made-up texts and copies of them with one word changed.
    texts = [" ".join(rng.choices(["Ab", "c", "DÉ", "e\t", "ff", "g"], k=rng.choice([0, 1, 2, 3, 200]))) for _ in range(60)]
    texts += [t.replace("ff", "FF", 1) + " end" * rng.randint(0, 1) for t in texts]
    prints = [simhash_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(group)
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(docs).select("row.doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_benchmark_items_found_in_documents(spark, odd_docs):
    items = [(1, "In two lines"), (2, "one"), (3, None), (4, "..."), (5, "same OLD text in"), (6, "old text in three lines"), (7, "漢字 １２ 😀")]
    found = find_passages(odd_docs, spark.createDataFrame(items, "item_id long, text string"), window=3)
    fold = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    inside = lambda part, words: any(words[k:k + len(part)] == part for k in range(len(words) - len(part) + 1))
    hits = 0
    for r in found.collect():
        words = fold(r.row.text)
        expected = {str(i) for i, t in items for w in [fold(t)] if w and any(inside(w[k:k + 3], words) for k in range(max(1, len(w) - 2)))}
        assert set(r["items"]) == expected
        hits += len(expected)
    assert hits
