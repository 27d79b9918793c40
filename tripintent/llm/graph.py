"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.sources.storage import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); root is the smallest node reachable.

    Each round hangs every node's larger neighbours on its smallest one, then does the same towards the
    smaller ones. Chains shrink by halves, so rounds grow with the logarithm of the longest chain. Every
    round is checkpointed in the shared folder; per-node minima are combined before they are shuffled.
    """
    def pairs(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def star(rows: DataFrame, both: bool) -> DataFrame:
        """Hangs neighbours on the smallest node around them; ``both``: only larger ones, else only smaller ones."""
        near = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else rows
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        linked = near.join(least, "a")
        out = linked.where("b > a" if both else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return out if both else out.unionByName(least.select("a", F.col("m").alias("b")))

    now, before = materialize(pairs(edges)), None
    while True:
        # Equal sums of hashes mean equal sets of edges, as no edge is there twice.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        now = materialize(pairs(star(pairs(star(now, True)), False)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
