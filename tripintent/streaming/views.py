"""Structured Streaming over page views: de-duplicated deliveries, daily hotel counts, sessions.

Each job reads page view files as a stream, reduces every micro-batch and writes it to a folder named after
the batch. A restarted query rewrites the folder of its unfinished batch, so output is neither lost nor
repeated. The streams keep no state: late and repeated deliveries can come at any time, and the final
answer, a batch read over the sink, merges what different batches hold of the same event.
``trigger(availableNow=True)`` processes everything present and stops, which is how backfills and tests
drive them; a scheduler or a processing-time trigger keeps them running on live data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripintent.functions.columns import valid_id
from tripintent.sources.tables import SCHEMAS, table_path

SESSION_GAP_MINUTES = 30


def page_view_stream(spark: SparkSession, base: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Page view files under ``base`` as a stream with the declared schema.

    A folder of files is read as it is; a single file is read through its parent folder with a
    file-name filter.
    """
    path = table_path(base, "page_views")
    reader = spark.readStream.schema(SCHEMAS["page_views"]).option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", fs_path.getName()).parquet(str(fs_path.getParent()))


def _write_batches(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], checkpoint: str, sink: str) -> None:
    """Writes each micro-batch of ``rows``, reduced, to its own folder under ``sink``, which a replay overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def earliest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event id: the smallest (event_time, day, session, page type, device) of its deliveries."""
    return rows.groupBy("event_id").agg(F.min("r").alias("r"))


def dedup_views(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Streams the earliest delivery of each valid event id in every micro-batch."""
    rows = stream.where(valid_id("event_id")).select(
        "event_id", F.struct("event_time", "day", "session_id", "page_type", "device_id").alias("r"))
    _write_batches(rows, earliest_deliveries, checkpoint, sink)


def dedup_result(spark: SparkSession, sink: str) -> DataFrame:
    """One row per event id from the rows the de-duplication stream wrote."""
    best = earliest_deliveries(spark.read.parquet(sink))
    return best.select("event_id", "r.event_time", "r.session_id", "r.device_id", "r.day", "r.page_type")


HOTEL_DAY_KEY = ("event_day", "poi_id", "kind", "key")


def daily_hotel_keys(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Streams the distinct (event day, hotel, event id) and (event day, hotel, device) keys of every micro-batch.

    Event day is the date of event_time, so late deliveries count on their own day.
    """
    rows = stream.where((F.col("line") == "hotel") & (F.col("location_type") == 1) & valid_id("event_id")
                        & F.col("poi_id").isNotNull())
    keys = F.array(F.struct(F.lit("event").alias("kind"), F.col("event_id").alias("key")),
                   F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("key")))
    kv = (rows.select(F.to_date("event_time").alias("event_day"), "poi_id", F.explode(keys).alias("k"))
          .select("event_day", "poi_id", "k.kind", "k.key").where(F.col("key").isNotNull()))
    _write_batches(kv, DataFrame.distinct, checkpoint, sink)


def daily_hotel_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per (event day, hotel): distinct event ids and distinct devices from the streamed keys."""
    keys = spark.read.parquet(sink).select(*HOTEL_DAY_KEY).distinct()
    return keys.groupBy("event_day", "poi_id").agg(
        F.count(F.when(F.col("kind") == "event", F.lit(1))).alias("views"),
        F.count(F.when(F.col("kind") == "device", F.lit(1))).alias("devices"))


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per device, event id and time, with the smallest session id of its copies."""
    return rows.groupBy("device_id", "event_id", "event_time").agg(F.min("session_id").alias("session_id"))


def session_events(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Streams each device's distinct hotel events (device, event id, time) of every micro-batch."""
    rows = stream.where((F.col("line") == "hotel") & valid_id("event_id") & F.col("device_id").isNotNull()
                        & F.col("event_time").isNotNull()).select("device_id", "event_id", "event_time", "session_id")
    _write_batches(rows, distinct_events, checkpoint, sink)


def session_windows(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Gap-based windows per device, exact, without putting a busy device on one task.

    Time is cut into buckets one gap wide. An event starts a window when the previous event of
    its device is more than a gap earlier; that previous event is in the same bucket or in the
    one before, so it is found with a window over (device, bucket) and a join to the previous
    bucket's latest time. Each event's window starts at the latest start at or before it: inside
    its bucket from a running maximum, otherwise from a running maximum over the device's bucket
    summaries (one row per active bucket, not per event). Running maxima go by time, not by row, so
    events at the same moment always share a window.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    us = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    ev = events.withColumn("us", us).withColumn("b", F.floor(F.col("us") / gap_us))
    in_bucket = Window.partitionBy("device_id", "b").orderBy("us")
    ev = ev.withColumn("prev_us", F.lag("us").over(in_bucket))
    last_of_bucket = ev.groupBy("device_id", "b").agg(F.max("us").alias("prev_bucket_us"))
    ev = ev.join(last_of_bucket.withColumn("b", F.col("b") + 1), ["device_id", "b"], "left")
    prev = F.coalesce(F.col("prev_us"), F.col("prev_bucket_us"))
    ev = ev.withColumn("start_us", F.when(prev.isNull() | (F.col("us") - prev > gap_us), F.col("us")))
    ev = ev.withColumn("start_so_far", F.max("start_us").over(in_bucket.rangeBetween(Window.unboundedPreceding, 0)))
    buckets = ev.groupBy("device_id", "b").agg(F.max("start_us").alias("last_start"))
    # One row per active bucket of a device: the running maximum is over buckets, not events.
    earlier = Window.partitionBy("device_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("inherited", F.max("last_start").over(earlier)).select("device_id", "b", "inherited")
    ev = ev.join(buckets, ["device_id", "b"]).withColumn(
        "window_us", F.coalesce(F.col("start_so_far"), F.col("inherited")))
    out = ev.groupBy("device_id", "window_us").agg(
        F.min("event_time").alias("window_start"), F.max("event_time").alias("window_end"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("source_sessions"))
    return out.select("device_id", "window_start", "window_end", "events", "source_sessions")


def sessions(spark: SparkSession, sink: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Session windows per device from the streamed events: a gap over ``gap_minutes`` starts a new one."""
    return session_windows(distinct_events(spark.read.parquet(sink)), gap_minutes)
