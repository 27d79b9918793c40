"""Finding passages of benchmark items in documents with Wu-Manber multi-pattern search.

Every run of ``window`` words of an item is a pattern. Texts are scanned by blocks of bytes: a shift
table tells how far the search may jump because no pattern can end its first bytes before; only
where the jump is 0 does the bucket of that place name patterns, which are compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.annotate import Measure, annotate

#: Words are digits, letters and anything beyond ASCII; letters A-Z count as a-z.
_FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Bytes of a block. Long blocks are rare in other texts, so jumps stay long with many patterns.
BLOCK = 8


def fold(text: str) -> list[bytes]:
    """The words of a text."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte offset (exclusive) of each word in the UTF-8 text."""
    inside = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def patterns(items: list[tuple[str, str]], window: int) -> dict[bytes, set[str]]:
    """Each window of the items' words, with a space around every word, and the items that hold it."""
    out = defaultdict(set)
    for name, text in items:
        words = fold(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            out[b" %s " % b" ".join(words[i:i + window])].add(name)
    return dict(out)


class PatternTable:
    """Shift table and buckets for patterns whose lengths lie within a factor of two."""

    def __init__(self, found: list[bytes]):
        self.least = min(map(len, found))
        self.block = min(BLOCK, self.least)
        self.far = self.least - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for p in found:
            for end in range(self.block, self.least + 1):
                key = p[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), self.least - end)
            self.buckets[p[:self.least]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(byte offset, pattern) of every occurrence."""
        end, size, block, least, far, jump = self.least, len(text), self.block, self.least, self.far, self.shift.get
        while end <= size:
            if step := jump(text[end - block:end], far):
                end += step
                continue
            for p in self.buckets.get(text[end - least:end], ()):
                if text.startswith(p, end - least):
                    yield end - least, p
            end += 1


def search_tables(found: dict[bytes, set[str]]) -> list[PatternTable]:
    """One table per doubling of the length, so that a few short patterns don't shorten all jumps."""
    by_length = defaultdict(list)
    for p in found:
        by_length[len(p).bit_length()].append(p)
    return [PatternTable(group) for group in by_length.values()]


def _measure(items: list[tuple[str, str]], window: int) -> Measure:
    found = patterns(items, window)
    tables = search_tables(found)

    def one(text: str) -> tuple[int, list[dict], list[str]]:
        words = fold(text)
        flat, names, hits = b" %s " % b" ".join(words), set(), []
        for table in tables:
            for at, p in table.find(flat):
                hits.append((at, p.count(b" ") - 1))
                names |= found[p]
        if not hits:
            return len(words), [], []
        gaps = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
        begin = np.searchsorted(gaps, [at for at, _ in hits])
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, begin, 1)
        np.add.at(marks, begin + [n for _, n in hits], -1)
        edge = np.diff(np.cumsum(marks) > 0, prepend=False)
        ends = np.flatnonzero(edge).tolist()
        return len(words), [{"begin": a, "end": b} for a, b in zip(ends[::2], ends[1::2])], sorted(names)

    def measure(texts: list[str]) -> list[pa.Array]:
        counts, spans, names = zip(*map(one, texts)) if texts else ((), (), ())
        return [pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                pa.array(names, pa.list_(pa.string()))]

    return measure


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """Benchmark passages in each document: row (all its columns), n_words, spans, n_hit and items.

    ``spans`` are the runs of words inside any occurrence of a window, ``n_hit`` their words and ``items``
    the ids (as strings) of the items they come from. An item of fewer words than ``window`` is one
    window; an item or document without words, null ones included, matches nothing; a null item_id
    counts as an empty name; repeated items count once.

    Executors hold the search tables of about ``block_bytes`` of item text at a time. A larger benchmark
    is split by hash into as many blocks, and each block is one more pass over the documents' batches.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    span = "array<struct<begin:bigint,end:bigint>>"
    rows = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        table = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        found = annotate(docs if rows is None else rows.select("row.*", F.struct("spans", "items").alias("_earlier")),
                         lambda table=table: _measure(table.value, window), f"n_words long, spans {span}, items array<string>")
        if rows is not None:
            found = found.select(
                F.col("row").dropFields("_earlier").alias("row"), "n_words",
                merge_spans(F.concat("row._earlier.spans", "spans")).alias("spans"),
                F.array_union("row._earlier.items", "items").alias("items"))
        rows = found
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return rows.select("row", "n_words", "spans", n_hit.alias("n_hit"), "items")


def merge_spans(spans):
    """Joins spans that touch or overlap."""
    empty = F.array().cast("array<struct<begin:bigint,end:bigint>>")

    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], s["end"]).alias("end"))
        return (F.when((F.size(done) == 0) | (last["end"] < s["begin"]), F.concat(done, F.array(s)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))))

    return F.aggregate(F.array_sort(spans), empty, add)


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` of a document lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
