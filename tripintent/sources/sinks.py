"""Day-partitioned Parquet tables whose changes readers see all at once.

A write puts new versions of its partitions beside the old ones, and a small manifest then names the
partition versions that make up the table. Manifests are numbered and never change, so a stop between any
two steps leaves the whole old table or the whole new one, running jobs keep reading the table that they
began with, and every earlier state can still be opened. Rows are conformed to the schema by column name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripintent.sources import storage

#: Names the folder of a partition's version; Spark reads it as one more partition column.
VERSION = "__version"


@dataclass(frozen=True)
class Manifest:
    """State of a table: ``partitions`` maps a partition, as ``day=2026-05-31``, to its version; ``note`` is the writer's."""

    number: int
    schema: dict
    partition_by: list[str]
    partitions: dict[str, str] = field(default_factory=dict)
    note: str | None = None


def history(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all states of a table, oldest first; empty if there is no such table."""
    return sorted(int(name.removesuffix(".json")) for name in storage.names(spark, f"{path}/_manifests") if name.endswith(".json"))


def manifest(spark: SparkSession, path: str, number: int | None = None) -> Manifest | None:
    """A table's newest manifest, or that with the given number; None if there is no such table."""
    numbers = history(spark, path)
    if not numbers:
        return None
    return Manifest(**json.loads(storage.read_text(spark, f"{path}/_manifests/{numbers[-1] if number is None else number:08d}.json")))


def _publish(spark: SparkSession, path: str, state: Manifest) -> bool:
    """Makes a manifest the newest; false if another writer was faster."""
    return storage.write_new_text(spark, f"{path}/_manifests/{state.number:08d}.json", json.dumps(vars(state)))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Declares an empty table with its column types, comments and partition columns, unless it exists."""
    if not history(spark, path):
        _publish(spark, path, Manifest(0, schema.jsonValue(), list(partition_by)))


def _read(spark: SparkSession, path: str, schema: T.StructType, partitions: dict[str, str]) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{name}/{VERSION}={version}" for name, version in sorted(partitions.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*[F.col(f"`{c}`") for c in schema.fieldNames()])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, number: int | None = None) -> DataFrame:
    """A table as it is now, or as of the manifest ``number``, with its own schema or the given one."""
    state = manifest(spark, path, number)
    if state is None:
        raise FileNotFoundError(f"no table at {path}")
    return _read(spark, path, schema or T.StructType.fromJson(state.schema), state.partitions)


def _sums(rows: DataFrame, partition_by: Sequence[str]) -> dict[str, tuple]:
    """Count and sum of row hashes of each partition, which don't depend on the rows' order."""
    each = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(20,0)")
    name = lambda row: "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in partition_by)
    return {name(r): tuple(r[-2:]) for r in rows.groupBy(*partition_by).agg(F.count("*"), F.sum(each)).collect()}


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], schema: T.StructType | None = None,
                         replaces: Iterable[date] = (), only_changed: bool = False, note: str | None = None,
                         regroup: bool = True) -> None:
    """Replaces the partitions that ``df`` has rows for, and empties days in ``replaces`` without any; others stay.

    ``df`` may read the table itself. With ``only_changed`` partitions whose rows are the same as before keep
    their old version, and if all are, no new state is made (not for tables with map columns). ``note`` is kept
    in the manifest. ``regroup`` shuffles the rows by partition first, so that tasks don't write a file for each. Writers of different partitions may follow each other closely: each adds its changes to the newest state.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    schema = schema or df.schema
    df = df.to(schema)
    ensure_table(spark, path, schema, partition_by)
    rows = df.hint("rebalance", *partition_by) if regroup else df
    (rows.withColumn(VERSION, F.lit(version))
     .write.mode("append").partitionBy(*partition_by, VERSION).parquet(path))
    storage.release_memory(spark)
    new = dict.fromkeys(storage.parents(spark, path, len(partition_by), f"{VERSION}={version}"), version)
    gone = {f"{partition_by[0]}={day.isoformat()}" for day in replaces} - {name.split("/")[0] for name in new}
    if only_changed:
        old = {k: v for k, v in manifest(spark, path).partitions.items() if k in new}
        before, after = (_sums(_read(spark, path, df.schema, p), partition_by) for p in (old, new))
        for name in [n for n in new if n in before and before[n] == after.get(n)]:
            storage.remove_own_folder(spark, f"{path}/{name}/{VERSION}={new.pop(name)}")
    while True:
        now = manifest(spark, path)
        kept = {k: v for k, v in now.partitions.items() if k.split("/")[0] not in gone}
        if only_changed and kept | new == now.partitions:
            return
        if _publish(spark, path, Manifest(now.number + 1, schema.jsonValue(), list(partition_by), kept | new, note)):
            return


def overwrite_day(df: DataFrame, path: str, column: str, day: date, schema: T.StructType) -> None:
    """Replaces one day's partition with that day's rows of ``df``, also when there are none."""
    overwrite_partitions(df.to(schema).where(F.col(column) == F.lit(day)), path, [column], schema, [day], regroup=False)


def snapshot(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Freezes a DataFrame as Parquet and returns it read back with its declared schema.

    Later reads see exactly the stored rows, so work built on a snapshot is repeatable.
    """
    df.to(schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
