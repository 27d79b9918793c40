"""Cleaning and scoping of the raw fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import contains_any, event_attribute, valid_id

# Columns of a cleaned page view; a cleaned view is one distinct record over all of them.
CLEAN_VIEW_COLUMNS = (
    "day", "user_id", "checkin_day", "session_id", "user_key", "device_id", "poi_id",
    "checkin_city", "goods_id", "page_type", "stay_ms", "event_id", "query_id", "event_time",
)


def hotel_views(page_views: DataFrame) -> DataFrame:
    """Hotel-line, domestic page views with a valid event id (repeats kept)."""
    return page_views.where(
        (F.col("line") == "hotel") & (F.col("location_type") == 1) & valid_id("event_id")
    )


def clean_page_views(page_views: DataFrame) -> DataFrame:
    """Cleaned hotel page views: valid event ids, domestic only, one row per distinct record.

    The caller limits the days; the day filter and the column selection reach the Parquet scan.
    An exact replay collapses into one row, while a replay under a new event id stays separate
    because the event id is part of the record.
    """
    return (
        hotel_views(page_views)
        .withColumn("query_id", event_attribute("attrs", "query_id"))
        .select(*CLEAN_VIEW_COLUMNS)
        .distinct()
    )


def in_scope_traffic(page_views: DataFrame) -> DataFrame:
    """Page views that get an intent label: domestic and intent-eligible (NULL fails)."""
    return page_views.where((F.col("location_type") == 1) & (F.col("intent_eligible") == 1))


def in_scope_trades(order_events: DataFrame) -> DataFrame:
    """Trade events that get an intent label: domestic and not a bill (NULL fails)."""
    return order_events.where((F.col("location_type") == 1) & (F.col("biz_type") != "bill"))


def order_scope(stays: DataFrame, consumed_counts: bool = True) -> DataFrame:
    """Orders that count as domestic hotel stays.

    Hotel type, not a bill, normal performance, not excluded, and ordered (or consumed, unless
    ``consumed_counts`` is off). A NULL in any tested column fails its test.
    """
    placed = F.col("is_ordered") == 1
    if consumed_counts:
        placed = placed | (F.col("is_consumed") == 1)
    return stays.where(
        (F.col("type") == 1) & (F.col("biz_type") != "bill") & (F.col("performance_type") == 1)
        & (F.col("is_excluded") == 0) & F.coalesce(placed, F.lit(False))
    )


def in_scope_orders(stays: DataFrame) -> DataFrame:
    """Distinct in-scope stay orders (exact repeats collapse)."""
    return order_scope(stays).distinct()


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews usable for weak labels, with the source that makes them usable.

    Genuine and not risky; source 'tags' when the tag text carries one of the trip types, source
    'body' when the body has 10 to 500 characters. A review can be in both sources.
    """
    base = reviews.where((F.col("is_real") == 1) & (F.col("is_risky") == 0))
    tag_texts = [f'"TravelType","values":["{scene}"' for scene in spec.TRIP_TAG_SCENES]
    cols = ["review_id", "order_id", "body", "tags"]
    by_tags = base.where(contains_any("tags", tag_texts)).select(F.lit("tags").alias("source"), *cols)
    length = F.char_length("body")
    by_body = base.where(length.between(spec.TEXT_MIN_CHARS, spec.TEXT_MAX_CHARS)).select(
        F.lit("body").alias("source"), *cols
    )
    return by_tags.unionByName(by_body).distinct()


def event_id_quality(sources: dict[str, DataFrame]) -> DataFrame:
    """Daily audit of event ids per source table.

    Counts NULL, empty and 'NULL'-text ids, valid ids, and valid ids that occur more than once in
    the same source and day. One pass per source: rows are first reduced to (day, event_id)
    counts, then to per-day figures, so no id list ever reaches one task.
    """
    out = None
    for name, df in sources.items():
        e = F.col("event_id")
        per_id = df.groupBy("day", "event_id").agg(F.count(F.lit(1)).alias("n"))
        per_day = per_id.groupBy("day").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(e.isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
            F.sum(F.when(e == "", F.col("n")).otherwise(0)).alias("empty_ids"),
            F.sum(F.when(e == "NULL", F.col("n")).otherwise(0)).alias("null_text_ids"),
            F.sum(F.when(valid_id(e), F.col("n")).otherwise(0)).alias("valid_ids"),
            F.count(F.when(valid_id(e) & (F.col("n") > 1), F.lit(1))).alias("duplicate_ids"),
        )
        part = per_day.select(F.lit(name).alias("source"), "day", *[
            F.col(c).cast("long").alias(c)
            for c in ("rows", "null_ids", "empty_ids", "null_text_ids", "valid_ids", "duplicate_ids")
        ])
        out = part if out is None else out.unionByName(part)
    return out
