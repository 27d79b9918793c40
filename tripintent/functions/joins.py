"""Join helpers that keep placeholder and NULL keys from piling onto one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def left_join_spread(fact: DataFrame, dim: DataFrame, keys: Sequence[str],
                     unmatched: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Left equi-join in which rows that can never match are spread over many tasks.

    Rows with a NULL key (or for which ``unmatched`` holds, such as a placeholder id 0) hash to a
    single shuffle partition in a plain sort-merge join. Here they get a salt in 1..buckets taken
    from a hash of the row's ids, while matching rows and every dimension row use salt 0, so the join
    result is unchanged and the placeholder rows are shared out. The join is always a sort-merge join: files
    of flags are so small that Spark would take dimensions of any length for small ones and collect their rows,
    many times the size of the files, on the driver. The salt comes from up to three id or
    time columns, so that other columns can be pruned; its range follows the session's shuffle partitions.
    """
    never = None
    for k in keys:
        c = F.col(k).isNull()
        never = c if never is None else (never | c)
    if unmatched is not None:
        never = never | unmatched
    buckets = buckets or max(64, 2 * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    others = [c for c in fact.columns if c not in keys]
    row_hash = F.xxhash64(*([c for c in others if c.endswith(("_id", "_time"))][:3] or others or list(keys)))
    fact = fact.withColumn(SALT, F.when(never, F.lit(1) + F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    dim = dim.withColumn(SALT, F.lit(0)).hint("merge")
    return fact.join(dim, [*keys, SALT], "left").drop(SALT)
