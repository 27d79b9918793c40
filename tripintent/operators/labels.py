"""Weak labels from reviews: leisure (1) or necessary (0) trips, with the scene that decided it.

Reviews are tied to the booking session of their order, then labelled by their trip-type tag
(checked against the review text) or by the text alone. Sessions whose labels disagree are
dropped, and each remaining session keeps one label by a fixed priority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import contains_any, trip_tag, valid_id
from tripintent.operators.cleaning import order_scope

LABEL_COLUMNS = ("source", "session_id", "order_id", "review_id", "order_day", "checkin_day", "scene", "label")


def review_trip_tags(reviews: DataFrame) -> DataFrame:
    """The first trip type written in each distinct review tag text."""
    return (reviews.where(F.col("tags").isNotNull()).select("review_id", "order_id", "tags").distinct()
            .withColumn("trip_tag", trip_tag("tags")))


def reviews_to_sessions(reviews: DataFrame, stays: DataFrame, order_events: DataFrame) -> DataFrame:
    """Ties each genuine review to the booking session(s) of its placed hotel order."""
    orders = order_scope(stays, consumed_counts=False).select(
        "order_id", F.col("day").alias("order_day"), "checkin_day").distinct()
    sessions = order_events.where(
        (F.col("is_order") == 1) & valid_id("event_id") & F.col("session_id").isNotNull()
    ).select("order_id", "session_id").distinct()
    genuine = reviews.where((F.col("is_real") == 1) & (F.col("is_risky") == 0)).select(
        "review_id", "order_id", "body", "tags")
    return (genuine.join(orders, "order_id").join(sessions, "order_id")
            .select("review_id", "order_id", "session_id", "order_day", "checkin_day", "body", "tags")
            .distinct())


def _emit(rows: DataFrame, source: str, scene, label) -> DataFrame:
    out = rows.select(F.lit(source).alias("source"), "session_id", "order_id", "review_id", "order_day",
                      "checkin_day", scene.alias("scene"), label.alias("label"))
    return out.where(F.col("label").isNotNull()).distinct()


def label_from_tags(rows: DataFrame) -> DataFrame:
    """Broad tag labels: the tag decides unless the text contradicts it."""
    scene = trip_tag("tags")
    body = F.col("body")
    label = (F.when(body.isNull(), F.lit(None))
             .when((scene == "business") & ~contains_any(body, spec.BROAD_LEISURE_WORDS), F.lit(0))
             .when(scene.isin(*spec.LEISURE_SCENES) & ~contains_any(body, spec.DUTY_WORDS), F.lit(1)))
    return _emit(rows, "reviewtags", scene, label.cast("int"))


def label_from_tags_strict(rows: DataFrame) -> DataFrame:
    """Narrow tag labels: the text must confirm the tag."""
    scene = trip_tag("tags")
    body = F.col("body")
    work = contains_any(body, spec.STRICT_WORK_WORDS) & ~contains_any(body, spec.STRICT_WORK_VETO)
    leisure = contains_any(body, spec.STRICT_LEISURE_WORDS) & ~contains_any(body, spec.DUTY_WORDS)
    label = (F.when(body.isNull(), F.lit(None))
             .when((scene == "business") & work, F.lit(0))
             .when(scene.isin(*spec.LEISURE_SCENES) & leisure, F.lit(1)))
    return _emit(rows, "reviewtags", scene, label.cast("int"))


def label_from_text(rows: DataFrame, rules=spec.TEXT_RULES) -> DataFrame:
    """Text labels: exam and medical trips are necessary, concerts leisure; first match wins."""
    body = F.col("body")
    rows = rows.where(F.char_length(body).between(spec.TEXT_MIN_CHARS, spec.TEXT_MAX_CHARS))
    decided = None
    for scene, label, words, vetoes in rules:
        cond = contains_any(body, words)
        if vetoes:
            cond = cond & ~contains_any(body, vetoes)
        pick = F.struct(F.lit(scene).alias("scene"), F.lit(label).alias("label"))
        decided = F.when(cond, pick) if decided is None else decided.when(cond, pick)
    rows = rows.withColumn("_d", decided)
    return _emit(rows, "reviewbody", F.col("_d.scene"), F.col("_d.label").cast("int"))


def label_conflicts(samples: DataFrame) -> DataFrame:
    """Sessions that carry both labels, with their row counts per label."""
    per = samples.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("necessary_rows"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("leisure_rows"),
    )
    return per.where((F.col("necessary_rows") > 0) & (F.col("leisure_rows") > 0))


def resolve_labels(samples: DataFrame) -> DataFrame:
    """Drops conflicting sessions and keeps one label per session.

    Priority: tag-sourced before text-sourced, then the lowest order id, review id and scene. The
    choice is a grouped minimum over a struct, so it is partially aggregated and a session with
    many rows never sorts on one task.
    """
    conflicts = label_conflicts(samples).select("session_id")
    base = samples.join(conflicts, "session_id", "left_anti")
    prio = F.when(F.col("source") == "reviewtags", F.lit(0)).otherwise(F.lit(1))
    best = F.min(F.struct(prio.alias("p"), "order_id", "review_id", "scene", "source", "label",
                          "order_day", "checkin_day")).alias("b")
    return base.groupBy("session_id").agg(best).select("session_id", "b.*").drop("p")


def day_types(calendar: DataFrame) -> DataFrame:
    """Per calendar day: 'Holiday', 'Weekend' (Friday or Saturday night) or 'Weekday'."""
    per_day = calendar.groupBy("day").agg(
        F.max(((F.col("is_holiday") == 1) | (F.col("is_festival") == 1)).cast("int")).alias("h"),
        F.max(F.col("day_of_week").isin(*spec.WEEKEND_NIGHTS).cast("int")).alias("w"),
    )
    return per_day.select("day", F.when(F.col("h") == 1, "Holiday").when(F.col("w") == 1, "Weekend")
                          .otherwise("Weekday").alias("date_type"))


def with_date_types(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds checkin_date_type and order_date_type; days missing from the calendar are weekdays."""
    types = F.broadcast(day_types(calendar))
    out = rows.join(types.withColumnRenamed("day", "checkin_day").withColumnRenamed("date_type", "checkin_date_type"),
                    "checkin_day", "left")
    out = out.join(types.withColumnRenamed("day", "order_day").withColumnRenamed("date_type", "order_date_type"),
                   "order_day", "left")
    return out.fillna("Weekday", subset=["checkin_date_type", "order_date_type"])


def sample_date_types(strict_tags: DataFrame, text: DataFrame, calendar: DataFrame) -> DataFrame:
    """The resolved label of each session with the day types of its check-in and order days."""
    resolved = resolve_labels(strict_tags.unionByName(text))
    return with_date_types(resolved, calendar).select(
        "session_id", "source", "scene", "label", "order_id", "review_id", "checkin_date_type", "order_date_type")

