"""Bundle roll-ups: everything a device browsed for one trip, summed up per anchor session.

A bundle is the set of sessions an anchor links to; its events are those sessions' cleaned views
of the 31 days up to the run day. Copying every event once per linking anchor (the direct form)
multiplies the event table by the average bundle size. Instead the roll-up has two levels:

1. events are reduced to one row per (session, day) with sums, maxima and counts, and to the
   distinct (session, day, kind, value) tuples that distinct counts need;
2. those rows are joined to the links and merged per (run day, anchor).

Both levels are ordinary grouped aggregations with map-side partial aggregation, so a hot anchor
or a hot session never sends its raw rows to one task. Distinct counts stay exact: values are
de-duplicated per (anchor, kind, value) in a shuffle keyed by the value, then counted. Event ids, which
nearly all occur once, are counted per session instead; only repeated ones are compared within a bundle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import lead_days, page_group
from tripintent.sources import storage

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def anchors_of(links: DataFrame) -> DataFrame:
    """(day, session_id) of every anchor that has at least one link."""
    return links.select("day", "session_id").distinct()


def linked_only(events: DataFrame, links: DataFrame) -> DataFrame:
    """Events of sessions that some anchor links to; the others never reach a roll-up."""
    linked = links.select(F.col("related_session_id").alias("session_id")).distinct()
    return events.join(linked, "session_id", "left_semi")


def join_window(links: DataFrame, per_session: DataFrame, window_days: int = spec.WINDOW_DAYS) -> DataFrame:
    """Links joined to per-(session, day) rows of the related session inside the run day's window."""
    rows = per_session.withColumnRenamed("session_id", "related_session_id").withColumnRenamed("day", "event_day")
    return links.join(rows, "related_session_id").where(
        F.col("event_day").between(F.date_sub("day", window_days - 1), F.col("day")))


def session_measures(events: DataFrame, measures: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Partial aggregates of each session's events of one day; see ``rollup_measures``."""
    return events.groupBy("session_id", "day").agg(*[expr.alias(name) for name, (_, expr) in measures.items()])


def merge_measures(links: DataFrame, partial: DataFrame, kinds: Mapping[str, str],
                   window_days: int = spec.WINDOW_DAYS) -> DataFrame:
    """Merges rows of ``session_measures`` into one per (day, anchor); ``kinds`` maps a column to its kind."""
    return join_window(links, partial, window_days).groupBy("day", "session_id").agg(
        *[_AGG[kind](name).alias(name) for name, kind in kinds.items()])


def rollup_measures(links: DataFrame, events: DataFrame, measures: Mapping[str, tuple[str, Column]],
                    window_days: int = spec.WINDOW_DAYS) -> DataFrame:
    """Merges per-session partial aggregates into one row per (day, anchor).

    ``measures`` maps an output name to (kind, aggregate): the aggregate runs over one session's
    events of one day, and kind ('sum', 'max' or 'min') merges those partial values per anchor.
    """
    kinds = {name: kind for name, (kind, _) in measures.items()}
    return merge_measures(links, session_measures(events, measures), kinds, window_days)


def distinct_values(events: DataFrame, kinds: Mapping[str, Column]) -> DataFrame:
    """Distinct (session_id, day, kind, value) tuples; a NULL value is left out."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("string").alias("value")) for k, v in kinds.items()])
    return (events.select("session_id", "day", F.explode(pairs).alias("kv"))
            .select("session_id", "day", "kv.kind", "kv.value")
            .where(F.col("value").isNotNull())
            .distinct())


def rollup_distinct(links: DataFrame, values: DataFrame, kinds: list[str],
                    window_days: int = spec.WINDOW_DAYS) -> DataFrame:
    """Exact distinct counts per (day, anchor) for each kind of value."""
    joined = join_window(links, values, window_days)
    uniq = joined.select("day", "session_id", "kind", "value").distinct()
    return uniq.groupBy("day", "session_id").agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in kinds])


def with_anchors(links: DataFrame, *parts: DataFrame, zero: list[str] = ()) -> DataFrame:
    """Every anchor with its roll-up parts; anchors without events get 0 in the ``zero`` columns."""
    out = anchors_of(links)
    for p in parts:
        out = out.join(p, ["day", "session_id"], "left")
    return out.fillna(0, subset=list(zero)) if zero else out


def bundle_activity(links: DataFrame, events: DataFrame) -> DataFrame:
    """Per anchor: linked sessions with events, distinct hotels, events and total dwell in seconds."""
    m = rollup_measures(links, events, {
        "event_cnt": ("sum", F.count(F.lit(1))),
        "stay_ms_sum": ("sum", F.coalesce(F.sum("stay_ms"), F.lit(0.0))),
    })
    kinds = {"poi_cnt": F.col("poi_id"), "session_cnt": F.col("session_id")}
    counts = rollup_distinct(links, distinct_values(events, kinds), list(kinds))
    out = with_anchors(links, m, counts, zero=["session_cnt", "event_cnt", "poi_cnt", "stay_ms_sum"])
    return out.select("day", "session_id", F.col("session_cnt").cast("long"), F.col("poi_cnt").cast("long"),
                      F.col("event_cnt").cast("long"), (F.col("stay_ms_sum") / 1000.0).alias("stay_time"))


DISTINCT_COUNT_KINDS = ("checkin_day_cnt", "goods_cnt", "poi_cnt", "aoi_cnt", "city_cnt", "session_cnt", "event_cnt")


def distinct_count_values(events: DataFrame, hotel_city: DataFrame, hotel_areas: DataFrame) -> DataFrame:
    """Value tuples for the distinct counts but that of event ids; a hotel in several areas contributes each area."""
    ev = events if "city" in events.columns else events.join(hotel_city, "poi_id", "left")
    vals = distinct_values(ev, {
        "checkin_day_cnt": F.col("checkin_day"), "goods_cnt": F.col("goods_id"), "poi_cnt": F.col("poi_id"),
        "city_cnt": F.col("city"), "session_cnt": F.col("session_id"),
    })
    areas = hotel_areas.where(F.col("aoi_id").isNotNull()).select("poi_id", "aoi_id").distinct()
    aoi_vals = (events.select("session_id", "day", "poi_id").where(F.col("poi_id").isNotNull()).distinct()
                .join(areas, "poi_id")
                .select("session_id", "day", F.lit("aoi_cnt").alias("kind"), F.col("aoi_id").alias("value"))
                .distinct())
    return vals.unionByName(aoi_vals)


def session_event_ids(events: DataFrame) -> DataFrame:
    """Distinct event ids per session and day."""
    return events.where(F.col("event_id").isNotNull()).select("session_id", "day", "event_id").distinct()


def event_counts(links: DataFrame, ids: DataFrame, window_days: int = spec.WINDOW_DAYS) -> DataFrame:
    """Distinct event ids per (day, anchor), from the rows of ``session_event_ids``.

    Ids that one session has on one day only are counted there, and bundles add up the counts. Ids that
    occur again elsewhere are few; they alone are copied to each anchor and de-duplicated.
    """
    ids = linked_only(ids, links)
    repeated = storage.stored(ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("event_id"))
    single = ids.join(repeated, "event_id", "left_anti").groupBy("session_id", "day").agg(F.count(F.lit(1)).alias("n"))
    again = join_window(links, ids.join(repeated, "event_id", "left_semi"), window_days).select("day", "session_id", "event_id")
    counts = join_window(links, single, window_days).select("day", "session_id", "n").unionByName(
        again.distinct().select("day", "session_id", F.lit(1).cast("long").alias("n")))
    return counts.groupBy("day", "session_id").agg(F.sum("n").alias("event_cnt"))


def _counts(links: DataFrame, values: DataFrame, kinds, ids: DataFrame | None = None) -> DataFrame:
    parts = [rollup_distinct(links, values, [k for k in kinds if ids is None or k != "event_cnt"])]
    if ids is not None:
        parts.append(event_counts(links, ids))
    out = with_anchors(links, *parts, zero=list(kinds))
    return out.select("day", "session_id", *[F.col(k).cast("long") for k in kinds])


def bundle_distinct_counts(links: DataFrame, events: DataFrame, hotel_city: DataFrame,
                           hotel_areas: DataFrame) -> DataFrame:
    """Per anchor: distinct check-in days, goods, hotels, areas, cities, sessions and event ids.

    The placeholder goods id 0 counts as a value. A hotel in several areas contributes each area.
    """
    return _counts(links, distinct_count_values(events, hotel_city, hotel_areas), DISTINCT_COUNT_KINDS, session_event_ids(events))


DATE_TYPE_KINDS = ("holiday_checkin_cnt", "weekend_checkin_cnt", "vacation_checkin_cnt", "off_checkin_cnt")


def date_type_values(events: DataFrame, checkin_cal: DataFrame) -> DataFrame:
    """Value tuples of check-in days under each calendar flag."""
    ev = events.where(F.col("checkin_day").isNotNull())
    if "is_holiday_weekend_vacation" not in ev.columns:
        cal = checkin_cal.withColumnRenamed("day", "checkin_day")
        ev = ev.join(F.broadcast(cal), "checkin_day", "left")
    c = F.col("checkin_day")
    return distinct_values(ev, {
        "holiday_checkin_cnt": F.when(F.col("is_holiday") == 1, c),
        "weekend_checkin_cnt": F.when(F.col("is_weekend") == 1, c),
        "vacation_checkin_cnt": F.when(F.col("is_vacation") == 1, c),
        "off_checkin_cnt": F.when(F.col("is_holiday_weekend_vacation") == 1, c),
    })


def bundle_date_type_counts(links: DataFrame, events: DataFrame, checkin_cal: DataFrame) -> DataFrame:
    """Per anchor: distinct check-in days on holidays, weekends, vacations, or any of these."""
    return _counts(links, date_type_values(events, checkin_cal), DATE_TYPE_KINDS)


LEAD_KINDS = ("ahead_checkin_cnt", "sameday_checkin_cnt", "past_checkin_cnt")


def lead_values(events: DataFrame) -> DataFrame:
    """Value tuples of check-in days by the sign of the lead time."""
    lead = lead_days("checkin_day", "day")
    c = F.col("checkin_day")
    return distinct_values(events, {
        "ahead_checkin_cnt": F.when(lead > 0, c),
        "sameday_checkin_cnt": F.when(lead == 0, c),
        "past_checkin_cnt": F.when(lead < 0, c),
    })


def bundle_lead_counts(links: DataFrame, events: DataFrame) -> DataFrame:
    """Per anchor: distinct check-in days browsed ahead of, on, and after the check-in."""
    return _counts(links, lead_values(events), LEAD_KINDS)


COUNT_KINDS = DISTINCT_COUNT_KINDS + DATE_TYPE_KINDS + LEAD_KINDS


def all_distinct_values(events: DataFrame, hotel_city: DataFrame, hotel_areas: DataFrame,
                        checkin_cal: DataFrame) -> DataFrame:
    """Value tuples for the distinct, date-type and lead counts together."""
    return (distinct_count_values(events, hotel_city, hotel_areas)
            .unionByName(date_type_values(events, checkin_cal)).unionByName(lead_values(events)))


def all_distinct_counts(links: DataFrame, values: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct, date-type and lead counts of each anchor; all but the event ids' share one join and aggregation."""
    return _counts(links, values, COUNT_KINDS, ids)


def page_stat_columns() -> list[str]:
    cols = ["stay_time"]
    for g in spec.PAGE_GROUPS:
        cols += [f"{g}_cnt", f"{g}_time"]
    return cols


def page_stat_measures() -> dict[str, tuple[str, Column]]:
    dwell = F.coalesce(F.col("stay_ms"), F.lit(0.0))
    grp = page_group("page_type")
    measures = {"stay_ms_all": ("sum", F.sum(dwell))}
    for g in spec.PAGE_GROUPS:
        measures[f"{g}_cnt"] = ("sum", F.count(F.when(grp == g, F.lit(1))))
        measures[f"{g}_ms"] = ("sum", F.sum(F.when(grp == g, dwell).otherwise(F.lit(0.0))))
    return measures


def page_stat_outputs() -> list[Column]:
    out = [(F.coalesce(F.col("stay_ms_all"), F.lit(0.0)) / 1000.0).alias("stay_time")]
    for g in spec.PAGE_GROUPS:
        out.append(F.coalesce(F.col(f"{g}_cnt"), F.lit(0)).cast("long").alias(f"{g}_cnt"))
        out.append((F.coalesce(F.col(f"{g}_ms"), F.lit(0.0)) / 1000.0).alias(f"{g}_time"))
    return out


def bundle_page_stats(links: DataFrame, events: DataFrame) -> DataFrame:
    """Per anchor: total dwell, and rows and dwell per page group, in seconds."""
    m = rollup_measures(links, events, page_stat_measures())
    return with_anchors(links, m).select("day", "session_id", *page_stat_outputs())


def approx_bundle_distinct_counts(links: DataFrame, events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per anchor: exact event count and sketch-based estimates of distinct hotels, goods and sessions.

    Each (session, day) gets mergeable HyperLogLog sketches; anchors union the sketches of their
    related sessions, so no value list is ever shipped or de-duplicated per anchor.
    """
    partial = events.groupBy("session_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("poi_id", lg_k).alias("poi"),
        F.hll_sketch_agg("goods_id", lg_k).alias("goods"),
        F.hll_sketch_agg("session_id", lg_k).alias("sess"))
    joined = join_window(links, partial, spec.WINDOW_DAYS)
    merged = joined.groupBy("day", "session_id").agg(
        F.sum("n").alias("event_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("poi", True)).alias("poi_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("goods", True)).alias("goods_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("sess", True)).alias("session_cnt"))
    out = with_anchors(links, merged, zero=["event_cnt", "poi_cnt", "goods_cnt", "session_cnt"])
    return out.select("day", "session_id", *[F.col(c).cast("long") for c in ("event_cnt", "poi_cnt", "goods_cnt", "session_cnt")])
