"""Loading raw event files: declared schemas, quarantine of bad rows, replay removal, day partitions.

Each loader checks the files' schema against the declared one (a footer read, failing on any
mismatch), splits rows into accepted and quarantined, drops exact replays, replaces the day
partitions it wrote, and returns a per-day report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripintent.functions.columns import valid_id
from tripintent.sources import sinks
from tripintent.sources.tables import SCHEMAS


class SchemaMismatch(ValueError):
    """The files do not have the declared columns and types."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet files with a declared schema after checking the files carry exactly it."""
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType.simpleString() for f in schema.fields}
    have = {f.name: f.dataType.simpleString() for f in found.fields}
    if want != have:
        diff = sorted(set(want.items()) ^ set(have.items()))
        raise SchemaMismatch(f"{path}: declared and stored schemas differ: {diff}")
    return spark.read.schema(schema).parquet(path)


def _report(total: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    out = total.groupBy("day").agg(F.count(F.lit(1)).alias("rows_in"))
    for name, df in parts.items():
        out = out.join(df.groupBy("day").agg(F.count(F.lit(1)).alias(name)), "day", "left")
    return out.fillna(0, subset=list(parts))


def _replace_days(raw: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Replaces every day of the source, also those that have none of these rows any more; returns the stored table."""
    days = [r.day for r in raw.select("day").distinct().collect() if r.day is not None]
    sinks.overwrite_partitions(rows, path, ["day"], replaces=days)
    return sinks.read_table(raw.sparkSession, path)


def ingest_page_views(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Loads page views: bad event ids to quarantine (with the reason), domestic rows de-duplicated by day.

    Event attributes are compared as sets of entries, so two replays whose maps list the same
    entries in another order are one row.
    """
    schema = SCHEMAS["page_views"]
    raw = read_declared(spark, source, schema)
    bad = raw.where(~valid_id("event_id")).withColumn(
        "reason", F.when(F.col("event_id").isNull(), "null_event_id")
        .when(F.col("event_id") == "", "empty_event_id").otherwise("null_text_event_id"))
    good = raw.where(valid_id("event_id"))
    scope = good.where(F.col("location_type") == 1)
    out_of_scope = good.where(~F.coalesce(F.col("location_type") == 1, F.lit(False)))
    others = [c for c in schema.fieldNames() if c != "attrs"]
    accepted = (scope.withColumn("_attrs", F.array_sort(F.map_entries("attrs")))
                .groupBy(*others, "_attrs").agg(F.lit(1).alias("_one"))
                .withColumn("attrs", F.when(F.col("_attrs").isNotNull(), F.map_from_entries("_attrs")))
                .select(*schema.fieldNames()))
    accepted = _replace_days(raw, accepted, target)
    _replace_days(raw, bad, quarantine)
    rep = _report(raw, {"quarantined": bad, "out_of_scope": out_of_scope, "accepted": accepted})
    return rep.select("day", "rows_in", "quarantined", "out_of_scope", "accepted",
                      (F.col("rows_in") - F.col("quarantined") - F.col("out_of_scope") - F.col("accepted"))
                      .alias("replays"))


def ingest_order_events(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Loads trade events: rows without an order id or with a negative amount go to quarantine."""
    schema = SCHEMAS["order_events"]
    raw = read_declared(spark, source, schema)
    negative = (F.col("order_amt") < 0) | (F.col("pay_amt") < 0) | (F.col("consume_amt") < 0)
    is_bad = F.col("order_id").isNull() | F.coalesce(negative, F.lit(False))
    bad = raw.where(is_bad).withColumn(
        "reason", F.when(F.col("order_id").isNull(), "null_order_id").otherwise("negative_amount"))
    accepted = _replace_days(raw, raw.where(~is_bad).distinct(), target)
    _replace_days(raw, bad, quarantine)
    rep = _report(raw, {"quarantined": bad, "accepted": accepted})
    amount = accepted.groupBy("day").agg(F.sum("order_amt").cast("decimal(30,4)").alias("amount"))
    rep = rep.join(amount, "day", "left")
    return rep.select("day", "rows_in", "quarantined", "accepted",
                      (F.col("rows_in") - F.col("quarantined") - F.col("accepted")).alias("replays"),
                      F.coalesce(F.col("amount"), F.lit(0).cast("decimal(30,4)")).alias("amount"))
