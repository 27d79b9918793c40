"""Removing long byte strings that occur more than once, with a sparse suffix array.

All suffixes that start within a repeated string of ``length`` bytes also repeat, so most need no
sorting. Every window of that length picks its smallest inner gram, by hash; windows next to each
other mostly pick the same one and form a run. Equal windows pick equal grams, so

1. runs whose gram is unique hold no repeat,
2. runs with equal text (the bytes under all their windows) repeat as a whole,
3. only the distinct texts left over, around the edges of repeats, have their suffixes sorted: sampled
   splitters deal them out by their gram, each task sorts its suffixes and compares neighbours.
   Suffixes of a gram with many texts are dealt out one by one instead, so no gram fills a task.

Grams, runs and windows are known by 64-bit hashes, two of them wherever a match removes text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.workers import ship_package
from tripintent.sources.storage import materialize

_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE = (1 << 20) - 1
#: Bytes that are hashed at once; longer texts go in overlapping slices.
SLICE = 1 << 19
#: Texts with the same gram that one task sorts together.
GROUP = 500


class Rolling:
    """Hashes of all windows of a text, from sums of its bytes' codes times powers of an odd number."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(0, 1 << 64, 256, np.uint64)
        base = int(rng.integers(1 << 62, 1 << 63)) | 1
        self.up, self.down = (self._powers(b) for b in (base, pow(base, -1, 1 << 64)))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        steps = np.full(SLICE + 2, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (sums[end] - sums[begin]) * self.down[begin]
        h ^= h >> np.uint64(32)
        h *= _MIX
        return h ^ (h >> np.uint64(29))


_rolling: list[Rolling] = []


def rolling() -> list[Rolling]:
    """The two hashes, made once in each worker."""
    if not _rolling:
        _rolling.extend(Rolling(seed) for seed in (11, 12))
    return _rolling


def runs(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Rows (gram, text hash, text hash, first window, windows, times) of a slice's runs.

    Runs that follow each other with equal text, as in one word over and over, are one row of several times.
    """
    one, two = rolling()
    sums = one.sums(data)
    starts = np.arange(len(data) - gram + 1)
    grams = one.between(sums, starts, starts + gram)
    # The place in the low bits makes the first of equal grams the smallest.
    low = (grams & np.uint64(~_PLACE & (1 << 64) - 1)) | starts.astype(np.uint64)
    width, reach = length - gram + 1, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    if width > reach:
        low = np.minimum(low[:len(low) - width + reach], low[width - reach:])
    begin = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    end = np.append(begin[1:], len(low))
    hashes = [h.between(s, begin, end - 1 + length) for h, s in ((one, sums), (two, two.sums(data)))]
    picked = grams[(low[begin] & np.uint64(_PLACE)).astype(np.int64)]
    table = np.stack([*(x.view(np.int64) for x in (picked, *hashes)), begin, end - begin])
    new = np.concatenate([[True], (table[:3, 1:] != table[:3, :-1]).any(0)])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(begin)))
    table = table[:, first]
    table[4] = np.append(begin[first][1:], len(low)) - table[3]
    return np.vstack([table, times])


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    begin = np.arange(len(data) - length + 1)
    one, two = (h.between(h.sums(data), begin, begin + length) for h in rolling())
    return one, two


def spans_of(repeats: np.ndarray, length: int) -> list[dict]:
    """Bytes (begin, end) under the windows that repeat."""
    at = np.flatnonzero(repeats)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > length)
    return [{"begin": int(a), "end": int(b) + length} for a, b in zip(at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)])]


def _slices(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    flat = np.frombuffer(data, np.uint8)
    for at in range(0, len(flat) - length + 1, SLICE - length + 1):
        yield at, flat[at:at + SLICE]


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _over(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, pa.Array]]], schema: str) -> DataFrame:
    return rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict(x) for x in work(batches)), schema)


def _find_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    names = ("gram", "a", "b", "first", "windows", "times")

    def work(batches):
        for batch in batches:
            found, owner = [np.empty((6, 0), np.int64)], []
            for k, text in enumerate(batch["text"].to_pylist()):
                for at, data in _slices(text.encode("utf-8", "surrogatepass"), length):
                    table = runs(data, length, gram)
                    table[3] += at
                    found.append(table)
                    owner += [k] * table.shape[1]
            yield {"doc": batch["doc"].take(pa.array(owner, pa.int64())), **dict(zip(names, map(pa.array, np.hstack(found))))}

    return _over(texts, work, "doc long, " + ", ".join(f"{n} long" for n in names))


def _cut_texts(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes under each wanted run: gram, texts, a, b, text."""
    wanted = places.groupBy("doc").agg(F.collect_list(F.struct("gram", "texts", "a", "b", "first", "windows")).alias("wanted"))

    def work(batches):
        for batch in batches:
            unpack, out = zstandard.ZstdDecompressor().decompress, []
            for packed, places in zip(batch["packed"].to_pylist(), batch["wanted"].to_pylist()):
                data = unpack(packed)
                out += [(p["gram"], p["texts"], p["a"], p["b"], data[p["first"]:p["first"] + p["windows"] - 1 + length]) for p in places]
            kinds = (pa.int64(),) * 4 + (pa.binary(),)
            yield dict(zip(("gram", "texts", "a", "b", "text"), (pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds))))

    found = _over(texts.join(wanted, "doc").select("packed", "wanted"), work, "gram long, texts long, a long, b long, text binary")
    return found.dropDuplicates(["gram", "a", "b"])  # copies of a document have all given the same


def _sort_suffixes(cut: DataFrame, length: int) -> DataFrame:
    """Repeated bytes within texts: a, b, spans. Texts with the same gram are sorted together in one task."""
    def compare(rows: list[dict]) -> dict[str, pa.Array]:
        hashes = [window_hashes(np.frombuffer(r["text"], np.uint8), length) for r in rows]
        one, two = (np.concatenate([h[k] for h in hashes]) for k in (0, 1))
        order = np.argsort(one)
        same = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        repeats = np.zeros(len(one), bool)
        repeats[order[1:][same]] = repeats[order[:-1][same]] = True
        parts = np.split(repeats, np.cumsum([len(h[0]) for h in hashes])[:-1])
        return {"a": pa.array([r["a"] for r in rows], pa.int64()), "b": pa.array([r["b"] for r in rows], pa.int64()),
                "spans": pa.array([spans_of(p, length) for p in parts], _SPANS)}

    def work(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > 1 << 20 and row["gram"] != held[-1]["gram"]:
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["text"])
        if held:
            yield compare(held)

    dealt = cut.repartitionByRange("gram").sortWithinPartitions("gram")
    return _over(dealt, work, "a long, b long, spans array<struct<begin:bigint,end:bigint>>")


def _deal_suffixes(cut: DataFrame, length: int) -> DataFrame:
    """The same result for grams with many texts: equal suffixes meet by their hashes and are counted."""
    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                one, two = window_hashes(np.frombuffer(row["text"], np.uint8), length)
                n = len(one)
                yield {"a": pa.array([row["a"]] * n, pa.int64()), "b": pa.array([row["b"]] * n, pa.int64()), "at": pa.array(range(n), pa.int64()),
                       "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64))}

    suffixes = materialize(_over(cut, work, "a long, b long, at long, one long, two long"))
    again = suffixes.groupBy("one", "two").count().where("count > 1")
    found = suffixes.join(again, ["one", "two"]).groupBy("a", "b").agg(F.collect_list("at").alias("at"))
    return found.select("a", "b", F.transform("at", lambda i: F.struct(i.alias("begin"), (i + length).alias("end"))).alias("spans"))


def repeated_spans(found: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """(doc, spans) for each text with bytes under repeated strings; spans may overlap.

    ``found`` holds the runs of all texts and ``packed`` the compressed texts.
    """
    twice = found.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram")
    met = materialize(found.join(twice, "gram"))
    kinds = met.groupBy("gram", "a", "b").agg(F.sum("times").alias("copies"), F.min(F.struct("doc", "first", "windows")).alias("one"))
    kinds = materialize(kinds.join(kinds.groupBy("gram").agg(F.count("*").alias("texts")), "gram")
                        .select("gram", "a", "b", "copies", "texts", "one.*"))
    cut = materialize(_cut_texts(packed, kinds.where("texts > 1"), length))
    edges = (_sort_suffixes(cut.where(F.col("texts") <= GROUP), length)
             .unionByName(_deal_suffixes(cut.where(F.col("texts") > GROUP), length)))
    span = F.struct(F.col("first").alias("begin"), (F.col("first") + F.col("windows") - 1 + length).alias("end"))
    full = met.join(kinds.where("copies > 1").select("gram", "a", "b"), ["gram", "a", "b"]).select("doc", span.alias("span"))
    single = kinds.where("copies = 1 and texts > 1").select("a", "b", "doc", "first").join(edges, ["a", "b"])
    part = single.select("doc", F.explode(F.transform("spans", lambda s: F.struct(
        (s["begin"] + F.col("first")).alias("begin"), (s["end"] + F.col("first")).alias("end")))).alias("span"))
    return full.unionByName(part).groupBy("doc").agg(F.collect_set("span").alias("spans"))


def without(data: bytes, spans: list[dict]) -> tuple[list[dict], bytes]:
    """The spans joined where they touch, and the bytes outside them."""
    joined: list[dict] = []
    for s in sorted(spans, key=lambda s: s["begin"]):
        if joined and s["begin"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], s["end"])
        else:
            joined.append(dict(s))
    edges = [0, *(x for s in joined for x in (s["begin"], s["end"])), len(data)]
    return joined, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 160) -> DataFrame:
    """Returns doc_id, n_bytes, spans (removed runs of bytes, begin and end) and kept (the other bytes).

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the same text or
    another; strings never cross texts and are judged on the input. Texts are UTF-8, null ones empty;
    ``kept`` may begin or end inside a character. Repeated rows each get their row, and their whole text
    repeats if it is long enough. Other columns are ignored. ``gram`` changes only the work, not the result.
    """
    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text", F.octet_length("text")).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))

    def pack(batches):
        for batch in batches:
            squeeze = zstandard.ZstdCompressor(1).compress
            yield {"doc_id": batch["doc_id"], "doc": batch["doc"],
                   "packed": pa.array([squeeze(t.encode("utf-8", "surrogatepass")) for t in batch["text"].to_pylist()], pa.binary())}

    def remove(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = [unpack(x) for x in batch["packed"].to_pylist()]
            found = [without(t, s or []) for t, s in zip(texts, batch["spans"].to_pylist())]
            yield {"doc_id": batch["doc_id"], "n_bytes": pa.array(map(len, texts), pa.int64()),
                   "spans": pa.array([s for s, _ in found], _SPANS), "kept": pa.array([k for _, k in found], pa.binary())}

    packed = _over(texts, pack, f"doc_id {key}, doc long, packed binary")
    found = materialize(_find_runs(texts.where(F.octet_length("text") >= length), length, gram))
    spans = repeated_spans(found, packed.select("doc", "packed"), length)
    return _over(packed.join(spans, "doc", "left").select("doc_id", "packed", "spans"), remove,
                 f"doc_id {key}, n_bytes long, spans array<struct<begin:bigint,end:bigint>>, kept binary")
