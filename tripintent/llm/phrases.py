"""Mining phrases of two and three words that come up together more often than their parts suggest.

Counting goes level by level, and a longer phrase is a candidate only if the shorter ones in it are frequent.
The phrases that a sample shows to be the most frequent go to all tasks as a double-array trie of bounded
size. Numpy moves the states of all text positions through it, one word at a time, and counts the states they
reach, so common phrases are never shuffled one by one. All other phrases are counted as keys of word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripintent.llm.encode import in_slices
from tripintent.llm.workers import ship_package
from tripintent.sources.storage import materialize

#: Documents in the sample that the trie is made from, and phrases in the trie.
SAMPLE, TRIE = 5_000, 50_000
#: Bits of the table that tells which phrases may be frequent: 4 MB, whatever the number of phrases.
BITS = 25
_KINDS = np.full(256, 0, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of many texts of one language: hashes of each, and how many more follow in its piece."""

    def __init__(self, lang: str, texts: list[str]):
        data = "\n".join(texts).encode("utf-8", "surrogatepass").translate(_LOWER) + b"\n"
        kinds = _KINDS[np.frombuffer(data, np.uint8)]
        word = kinds == 0
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        edges = edges if not word[0] else np.append(0, edges)
        count = len(edges) // 2
        # Words and the gaps between them, as parts of one buffer.
        parts = pa.Array.from_buffers(pa.large_binary(), max(0, 2 * count - 1), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        self.index = coded.indices.to_numpy()[::2]
        seed = xxhash.xxh64_intdigest(lang)
        self.names = coded.dictionary
        self.known = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.names.to_numpy(zero_copy_only=False)], np.uint64)
        self.hashes = self.known[self.index]
        breaks = np.cumsum(kinds == 2, dtype=np.int32)[edges[::2]]
        same = breaks[1:] == breaks[:-1]
        self.follow = np.zeros(count, np.int8)
        self.follow[:-1] = same
        self.follow[:-2] += same[:-1] & same[1:]

    def counts(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct words, their hashes and how often each is there."""
        n = np.bincount(self.index, minlength=len(self.known))
        used = np.flatnonzero(n)
        return self.names.take(pa.array(used)), self.known[used], n[used]


class Trie:
    """Phrases as paths of word hashes in a double array: state t follows s by word c if t = base[s] + c and check[t] = s."""

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row of three hashes for each, zeros after its end; all beginnings of a phrase are there too."""
        self.symbols = np.unique(phrases[phrases > 0])
        codes = np.where(phrases > 0, np.searchsorted(self.symbols, phrases) + 1, 0)
        size = 4 * len(phrases) + len(self.symbols) + 2
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        rng, places = np.random.default_rng(0), {(): 0}
        for level in range(3):
            rows = codes[(codes[:, level] > 0) & ((codes[:, level + 1:] == 0).all(1))]
            families: dict[tuple, list[int]] = {}
            for row in rows.tolist():
                families.setdefault(tuple(row[:level]), []).append(row[level])
            for parent, children in sorted(families.items(), key=lambda f: -len(f[1])):
                state, wanted = places[parent], np.array(children)
                base = 0 if level == 0 else self._room(wanted, rng)
                self.base[state] = base
                self.check[base + wanted] = state
                places.update(((*parent, c), base + c) for c in children)
        self.paths = np.zeros((len(self.base), 3), np.uint64)
        for path, state in places.items():
            self.paths[state, :len(path)] = self.symbols[np.array(path, np.int64) - 1]
        # Room behind every base, and a last state that nothing follows.
        self.base = np.append(self.base, 0)
        self.check = np.append(self.check, np.full(len(self.symbols) + 2, -1))
        self.dead = len(self.base) - 1

    def _room(self, codes: np.ndarray, rng: np.random.Generator) -> int:
        """A base from which the places of all codes are free."""
        while True:
            for _ in range(50):
                bases = rng.integers(1, len(self.check) - codes.max(), 64)
                free = (self.check[bases[:, None] + codes] < 0).all(1)
                if free.any():
                    return int(bases[free.argmax()])
            more = len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1, np.int64))

    def codes(self, words: Words) -> np.ndarray:
        """The symbol of each word in the text, 0 for words that no phrase has."""
        if not len(self.symbols):
            return np.zeros(len(words.index), np.int64)
        at = np.minimum(np.searchsorted(self.symbols, words.known), len(self.symbols) - 1)
        return np.where(self.symbols[at] == words.known, at + 1, 0)[words.index]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        to = self.base[states] + codes
        return np.where((codes > 0) & (states != self.dead) & (self.check[to] == states), to, self.dead)


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase of word hashes."""
    out = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        out = (out ^ c) * _MIX
        out ^= out >> np.uint64(32)
    return out


def _languages(batch: pa.RecordBatch) -> Iterator[Words]:
    """Words of a batch, language by language, in slices that fit in memory."""
    langs = batch["lang"].dictionary_encode()
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        mine = batch["text"].filter(pc.equal(langs.indices, k)).to_pylist()
        for _, texts in in_slices(mine):
            words = Words(lang, texts)
            if len(words.index):
                yield words


def _phrases(docs: DataFrame, lengths: tuple[int, ...], trie: Trie | None = None, maybe: np.ndarray | None = None) -> DataFrame:
    """Counts (a, b, c, n) of phrases with the given numbers of words; those of one phrase are still to be summed.

    ``maybe`` has a bit for each hash of a shorter phrase that may be frequent: phrases with others inside don't count.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((trie, maybe))

    def rows(columns: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        columns = [*columns, *[np.zeros(len(n), np.uint64)] * (3 - len(columns))]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns] + [pa.array(n.astype(np.int64))], ["a", "b", "c", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, maybe = sent.value
        reached = None if trie is None else np.zeros(trie.dead + 1, np.int64)
        for words in (w for b in batches for w in _languages(b)):
            at = np.arange(len(words.hashes))
            states, codes = (None, None) if trie is None else (np.zeros(len(at), np.int64), trie.codes(words))
            for length in range(1, max(lengths) + 1):
                on = words.follow[at] >= length - 1
                at = at[on]
                if trie is not None:
                    states = trie.step(states[on], codes[at + length - 1])
                if length not in lengths:
                    continue
                rest = at
                if trie is not None:
                    reached += np.bincount(states, minlength=len(reached))
                    rest = at[states == trie.dead]
                columns = [words.hashes[rest + k] for k in range(length)]
                if maybe is not None:
                    good = np.ones(len(rest), bool)
                    for part in (columns[:-1], columns[1:]):
                        bit = _key(part) >> np.uint64(64 - BITS)
                        good &= (maybe[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    columns = [c[good] for c in columns]
                _, first, n = np.unique(_key(columns), return_index=True, return_counts=True)
                yield rows([c[first] for c in columns], n)
        if trie is not None:
            found = np.flatnonzero(reached[:-1])
            yield rows(list(trie.paths[found].T.copy()), reached[found])

    return docs.mapInArrow(run, "a long, b long, c long, n long")


def common_phrases(docs: DataFrame) -> Trie:
    """A trie of the most frequent phrases in a sample of about ``SAMPLE`` documents; any phrase's beginnings are at least
    as frequent. What the trie holds changes the work, not the result."""
    sample = docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    size = F.when(F.col("b") == 0, 1).when(F.col("c") == 0, 2).otherwise(3)
    rows = (_phrases(sample, (1, 2, 3)).groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where("n > 2")
            .orderBy(F.desc("n"), size, "a", "b", "c").limit(TRIE).select("a", "b", "c").collect())
    return Trie(np.array(rows, np.int64).reshape(-1, 3).view(np.uint64))


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, word, hash and n of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                for _, texts in in_slices(batch["text"].filter(pc.equal(langs.indices, k)).to_pylist()):
                    names, hashes, n = Words(lang, texts).counts()
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), names.cast(pa.string()),
                                                      pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["lang", "word", "hash", "n"])

    return docs.mapInArrow(run, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _may_be_frequent(phrases: DataFrame, columns: list[str]) -> np.ndarray:
    """A table of ``2 ** BITS`` bits with those set that belong to the phrases; its size does not depend on theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bit": pa.array((_key([batch[c].to_numpy().view(np.uint64) for c in columns])
                                                               >> np.uint64(64 - BITS)).astype(np.int64))})

    bits = phrases.select(*columns).mapInArrow(run, "bit long").select((F.col("bit") + 1).alias("bit"))
    blocks = bits.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(1 << BITS - 3, np.uint8)
    for row in blocks.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        table[(row.block - 1) * len(part):][:len(part)] = part
    return table


def _score(whole: str, left: Column, right: Column) -> Column:
    """1,000,000 times the square of the phrase's count over its parts' counts, rounded down; exact, whatever their size."""
    big = lambda c: c.cast("decimal(19,0)")
    top = (big(F.col(whole)) * big(F.col(whole))).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", top, big(left) * big(right))


def collocations(docs: DataFrame, min_count: int = 10, per_lang: int = 2000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts fall into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs; A-Z count as
    a-z. A phrase has two or three words of one piece and comes up ``min_count`` times or more: ``a`` times, with
    overlaps. Its score is 1,000,000 * a² / (l * r), rounded down, for the counts l and r of its two parts where it
    is cut worst. Phrases that lie inside a longer one at least half as frequent are left out. n counts all words
    of the language. Ties go by a, then by the phrase's bytes. A null lang is ``und``, null texts are empty,
    repeated rows count each, and other columns are ignored. Words are known by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    trie = common_phrases(docs)
    counts = _word_counts(docs)
    # Words below the threshold only matter for their language's total.
    rare = F.col("n") < min_count
    counts = materialize(counts.groupBy("lang", F.when(~rare, F.col("word")).alias("word"), F.when(~rare, F.col("hash")).alias("hash"))
                         .agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.where("hash is not null")
    many = F.sum("n").alias("n")
    pairs = materialize(_phrases(docs, (2,), trie, _may_be_frequent(words, ["hash"])).groupBy("a", "b").agg(many).where(F.col("n") >= min_count))
    triples = materialize(_phrases(docs, (3,), trie, _may_be_frequent(pairs, ["a", "b"])).groupBy("a", "b", "c").agg(many).where(F.col("n") >= min_count))

    named = lambda k: words.select(F.col("hash").alias(k), F.col("word").alias(f"word_{k}"), F.col("n").alias(f"n_{k}"), *(["lang"] if k == "a" else []))
    two = materialize(pairs.join(named("a"), "a").join(named("b"), "b"))
    longer = triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    covered = materialize(longer.groupBy("a", "b").agg(F.max("n").alias("longer")))
    short = (two.join(covered, ["a", "b"], "left").where("longer is null or 100 * longer < 50 * n")
             .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r"))
             .withColumn("score", _score("a", F.col("l"), F.col("r"))))

    left = two.select("a", "b", "lang", "word_a", "word_b", "n_a", F.col("n").alias("n_ab"))
    right = two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"), F.col("n").alias("n_bc"))
    cut = lambda k, l, r: F.struct(_score("n", F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    long = (triples.join(left, ["a", "b"]).join(right, ["b", "c"])
            .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
                    F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda rows, *by: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= per_lang)
    # The best of each partition first, so that a language never meets whole in one task.
    found = ranked(short.unionByName(long).withColumn("part", F.spark_partition_id()), "lang", "part").drop("rank")
    return (ranked(found, "lang").join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
