"""Near-duplicate documents by 64-bit SimHash fingerprints and generalised pigeonhole search.

Fingerprints within a few bits of each other agree nearly everywhere, so their bits are cut into parts
and each part gets its own number of bits that may differ there. Bits that go together share a part,
and a dynamic programme picks the parts' allowances for the fewest expected candidates. Fingerprints
that meet in some part are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent.llm.annotate import Measure, annotate
from tripintent.llm.graph import components
from tripintent.llm.workers import ship_package
from tripintent.sources.storage import materialize, new_folder

BITS = 64
#: Fingerprints that one task compares directly; larger buckets are linked by shared neighbours.
BUCKET = 128
_LANES = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """A fingerprint whose bits are those set in over half of the 64-bit hashes."""
    counts = np.zeros((8, 8), np.int64)
    for begin in range(0, len(hashes), 255 * 256):
        part = hashes[begin:begin + 255 * 256]
        part = np.pad(part, (0, -len(part) % 255)).reshape(-1, 255)
        for bit in range(8):  # eight counters of 8 bits add up in one word, at most 255 times
            sums = ((part >> np.uint64(bit)) & _LANES).sum(1, dtype=np.uint64)
            counts[bit] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if 2 * counts[bit, byte] > len(hashes))


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash over all runs of ``shingle`` words, repeats included; 0 without words.

    Letters A-Z count as a-z, words end at ASCII white space, and fewer words make one run.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    return majority(np.array([digest(r, 42) for r in runs], np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Adds each document's fingerprint (as a signed long) to its row; null texts have none of the words."""
    def start() -> Measure:
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return annotate(docs, start, "fingerprint long")


def correlated_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Cuts the bits into ``parts`` groups; each next bit is the one that goes most with its group so far."""
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            raw = batch[0].to_numpy().astype("<i8")
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += (bits.T @ bits).astype(np.int64)
            total[BITS] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    table = np.zeros((BITS + 1) * BITS)
    for cell, n in cells:
        table[cell] = n
    both, n = table[:BITS * BITS].reshape(BITS, BITS), max(1.0, table[-1])
    ones = np.diag(both) / n
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    bond = np.abs(both / n - np.outer(ones, ones)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS * (k + 1)) // parts - (BITS * k) // parts
        group = [max(sorted(left), key=lambda b: bond[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: bond[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks that change up to ``radius`` of the bits."""
    return [_mask(list(c)) for r in range(radius + 1) for c in combinations(bits, r)]


def allowances(prints: DataFrame, groups: list[list[int]], distance: int) -> list[int]:
    """Bits that may differ in each part (-1: the part isn't searched), for the fewest expected candidates.

    If the allowances add up to ``distance`` - parts + 1, two fingerprints within ``distance`` must meet
    in some part. Pairs that agree in a whole part are counted over all fingerprints; each more allowed
    bit multiplies them by the ways to change it, and adds as many probes.
    """
    keys = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("key")) for i, g in enumerate(groups)]
    sizes = prints.select(F.explode(F.array(*keys)).alias("k")).groupBy("k.part", "k.key").count()
    found = {r.part: (float(r.pairs), float(r.n)) for r in sizes.groupBy("part").agg(
        F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs"), F.sum("count").alias("n")).collect()}

    def cost(part: int, allowed: int) -> float:
        pairs, n = found.get(part, (0.0, 0.0))
        return 0.0 if allowed < 0 else (pairs + n) * len(_flips(groups[part], allowed))

    best = {0: (0.0, [])}  # by what is allowed so far, each part counted from -1
    for part in range(len(groups)):
        step = {}
        for spent, (total, chosen) in best.items():
            for allowed in range(-1, distance + 1 - spent):
                now = (total + cost(part, allowed), [*chosen, allowed])
                at = spent + allowed + 1
                step[at] = min(step.get(at, now), now)
        best = step
    return best[distance + 1][1]


def _forest(prints: list[int], distance: int) -> list[tuple[int, int]]:
    """Edges that connect what lies within ``distance``: one fewer than fingerprints at most."""
    x = np.array(prints, np.int64).view(np.uint64)
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= distance
    left, edges = np.ones(len(x), bool), []
    for first in range(len(x)):
        work = [first] if left[first] else []
        left[first] = False
        while work:
            at = work.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            edges += [(prints[at], prints[k]) for k in new]
            work += new.tolist()
    return edges


def _by_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links without comparing pairs: two fingerprints within ``distance`` change into a common value.

    Each one reaches the values within half the distance; for an odd distance one of the two must go one
    bit further. All that reach a value are linked to the smallest of those that reach it by the shorter way.
    """
    bits, short = list(range(BITS)), distance // 2
    close = len(_flips(bits, short))
    flips = F.array(*[F.lit(m) for m in _flips(bits, distance - short)])
    reach = prints.select("fingerprint", F.posexplode(flips).alias("way", "flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), (F.col("way") < close).alias("close"))
    least = (reach.groupBy("value").agg(F.min(F.when(F.col("close"), F.col("fingerprint"))).alias("b"), F.count("*").alias("n"))
             .where("n > 1 and b is not null").drop("n"))
    return reach.join(least, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def links(prints: DataFrame, distance: int = 2, parts: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    Within a bucket only a spanning forest of the links is returned. Buckets of up to BUCKET
    fingerprints are compared in one task each; members of larger ones are linked by neighbours.
    """
    groups = correlated_parts(prints, parts)
    allowed = allowances(prints, groups, distance)
    probes = []
    for i, (bits, most) in enumerate(zip(groups, allowed)):
        # Two that differ in `most` bits of a part both reach a value in the middle.
        for flip in _flips(bits, -(-most // 2)) if most >= 0 else []:
            key = F.col("fingerprint").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(_mask(bits)))
            probes.append(F.struct(F.lit(i).alias("part"), key.alias("key")))
    probed = prints.select("fingerprint", F.explode(F.array(*probes)).alias("k")).select("fingerprint", "k.part", "k.key")
    sizes = probed.groupBy("part", "key").count().where("count > 1")
    met = materialize(probed.join(sizes, ["part", "key"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for bucket in batch[0].to_pylist() for e in _forest(bucket, distance)]
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    small = (met.where(F.col("count") <= BUCKET).groupBy("part", "key").agg(F.collect_list("fingerprint").alias("prints"))
             .select("prints").mapInArrow(run, "a long, b long"))
    large = met.where(F.col("count") > BUCKET).select("fingerprint").distinct()
    return small.unionByName(_by_neighbours(large, distance))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, columns: list[str] | None = None) -> DataFrame:
    """Groups documents whose fingerprints are linked within ``distance`` bits, directly or over others.

    Returns row (the document's ``columns``, which must include doc_id; by default all), row_id, fingerprint (signed long), component_id (smallest
    doc_id of the group; null if it has none) and first (true for one document of each group: that with
    the smallest doc_id and, among equal ones, row_id). Documents without words, null ones included,
    form a group with fingerprint 0. The fingerprints are written to the shared folder once.
    """
    folder = new_folder(docs.sparkSession, "fingerprints")
    kept = F.struct(*[F.col("row").getField(c).alias(c) for c in columns or docs.columns])
    fingerprints(docs, shingle).withColumn("row", kept).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "row_id")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(order).alias("least")))
    found = components(links(prints.select("fingerprint"), distance))
    groups = (prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = groups.groupBy("root").agg(F.min("least").alias("least"))
    by_print = materialize(groups.select("fingerprint", "root").join(least, "root").select(
        "fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.row_id").alias("first_id")))
    return rows.join(by_print, "fingerprint").select(
        "row", "row_id", "fingerprint", "component_id", (F.col("row_id") == F.col("first_id")).alias("first"))


def hex_fingerprint(value: Column) -> Column:
    """16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
