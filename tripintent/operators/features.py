"""The enriched event table, the 166 bundle features per anchor, and the derived model features.

``event_features`` is one row per cleaned view with calendar, hotel, city, area, room, search,
channel, order, user, distance and stay-history columns. Every value depends only on the view's own
day, so a table written day by day equals one written for a range in one job. ``bundle_features``
rolls those rows up per (run day, anchor) with the two-level roll-up of ``bundles``;
``derive_model_features`` adds ratios, bands and crosses that the model reads.

In a bundle, ``star5_cnt`` sums the event flag ``is_star5`` and ``is_star5`` is its maximum over
ordered views. The page group of search pages is ``search_page``, as ``search_cnt`` counts the views
that came from a search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import (
    code_flags, flag, lead_days, safe_ratio,
)
from tripintent.functions.joins import left_join_spread
from tripintent.operators import bundles, dimensions, enrich
from tripintent.sources import storage


@dataclass(frozen=True)
class Dimensions:
    """Input tables the enrichment reads besides the page views."""

    hotels: DataFrame
    hotel_areas: DataFrame
    rooms: DataFrame
    calendar: DataFrame
    searches: DataFrame
    channel_touches: DataFrame
    order_events: DataFrame
    stays: DataFrame
    user_snapshots: DataFrame
    page_views: DataFrame


HOTEL_FAMILY = list(spec.HOTEL_FLAG_NAMES)
CITY_FAMILY = list(spec.CITY_FLAG_NAMES)
AOI_FAMILY = list(spec.AOI_FLAG_NAMES)
ROOM_FAMILY = list(spec.ROOM_FLAG_NAMES)
SEARCH_FAMILY = list(spec.SEARCH_FLAG_NAMES)
CHANNEL_FAMILY = list(spec.CHANNEL_FLAG_NAMES)
CROSS_FAMILY = list(spec.CROSS_FLAG_NAMES)
CHECKIN_FAMILY = list(spec.CHECKIN_FLAG_NAMES)
USER_FAMILY = list(spec.USER_FLAG_NAMES)

# Flags summed per bundle as <name>_cnt.
COUNTED_FLAGS = HOTEL_FAMILY + CITY_FAMILY + AOI_FAMILY + ROOM_FAMILY + SEARCH_FAMILY + CHANNEL_FAMILY \
    + ["is_order"] + CROSS_FAMILY
# Flags whose maximum over ordered views becomes order_<name>.
ORDER_ROW_FLAGS = CHECKIN_FAMILY + HOTEL_FAMILY + CITY_FAMILY + AOI_FAMILY + ROOM_FAMILY + SEARCH_FAMILY \
    + CHANNEL_FAMILY + CROSS_FAMILY


def hotel_enrichment(hotels: DataFrame, hotel_areas: DataFrame) -> DataFrame:
    """One row per hotel: city, hotel flags, city flags and any-area flags."""
    prof = dimensions.hotel_profile(hotels).groupBy("poi_id").agg(
        F.max("city").alias("city"),
        *[F.max(n).alias(n) for n in HOTEL_FAMILY])
    city = dimensions.city_profile(hotels)
    prof = prof.join(city, "city", "left").fillna(0, subset=CITY_FAMILY)
    areas = dimensions.hotel_aoi_summary(hotel_areas)
    return prof.join(areas, "poi_id", "left")


def user_day_flags(user_snapshots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Same-day profile and value flags by user key; floored membership by user id and segment by key."""
    same_day = user_snapshots.select(
        "day", "user_key",
        *code_flags("life_stage", spec.LIFE_STAGE_FLAGS), *code_flags("age_range", spec.AGE_FLAGS),
        *code_flags("value_level", spec.USER_VALUE_FLAGS),
    ).groupBy("day", "user_key").agg(
        *[F.max(n).alias(n) for n in list(spec.LIFE_STAGE_FLAGS) + list(spec.AGE_FLAGS) + list(spec.USER_VALUE_FLAGS)])
    members = user_snapshots.select(
        F.col("day").alias("floor_day"), "user_id", *code_flags("member_level", spec.MEMBERSHIP_FLAGS)
    ).groupBy("floor_day", "user_id").agg(*[F.max(n).alias(n) for n in spec.MEMBERSHIP_FLAGS])
    segments = user_snapshots.select(
        F.col("day").alias("floor_day"), "user_key",
        *[flag(F.col("segment") == v).alias(n) for n, v in spec.SEGMENT_FLAGS.items()]
    ).groupBy("floor_day", "user_key").agg(*[F.max(n).alias(n) for n in spec.SEGMENT_FLAGS])
    return same_day, members, segments


# What event_features can add to a view; a job that needs few columns names only those parts.
EVENT_PARTS = ("calendar", "hotel", "room", "search", "channel", "order", "cross", "user", "distance", "history")
# The parts that bundles read: first those that look a view up by its long ids and add few columns, then those that
# add the wide flag families. The roll-up takes each user's stay history as of the run day, not of the view's day.
NARROW_PARTS = ("search", "channel", "order", "cross")
WIDE_PARTS = ("calendar", "hotel", "room", "user", "distance")
# What bundles don't read once the narrow parts are known.
LOOKUP_COLUMNS = ("device_id", "query_id", "event_time", "checkin_city", "order_key")
# What names a viewer: profiles are found by the key, memberships by the id.
VIEWER = ("user_key", "user_id")


def viewer_profiles(views: DataFrame, dims: Dimensions, first: date, last: date, parts: Sequence[str],
                    member_floor: date) -> DataFrame:
    """All that the user's snapshots and stays add to a view, once per ``day`` and ``viewer`` of the views.

    ``viewer`` is a struct of the ``VIEWER`` columns, either of which may be NULL in it.
    """
    out = views.select("day", *VIEWER).distinct().withColumn("floor_day", F.greatest(F.col("day"), F.lit(member_floor)))
    if "distance" in parts:
        out = left_join_spread(out, enrich.user_home(dims.user_snapshots), ["day", "user_key"])
    if "history" in parts:
        out = left_join_spread(out, dimensions.stay_history_by_day(dims.stays, dims.calendar, first, last), ["day", "user_key"])
    if "user" in parts:
        same_day, members, segments = user_day_flags(dims.user_snapshots)
        out = left_join_spread(out, segments, ["floor_day", "user_key"])
        out = left_join_spread(out, members, ["floor_day", "user_id"])
        out = left_join_spread(out, same_day, ["day", "user_key"])
    return out.withColumn("viewer", F.struct(*VIEWER)).drop("floor_day", *VIEWER)


def attach_viewers(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds the columns of ``viewer_profiles`` to the views, which are shuffled once for all of them."""
    unknown = F.col("viewer.user_key").isNull() & F.col("viewer.user_id").isNull()
    keyed = views.withColumn("viewer", F.struct(*VIEWER)).drop(*VIEWER)
    return left_join_spread(keyed, profiles, ["day", "viewer"], unmatched=unknown).select("*", "viewer.*").drop("viewer")


def hotel_columns(dims: Dimensions, parts: Sequence[str]) -> DataFrame:
    """All that the hotel parts add to a view, one row per hotel."""
    location = enrich.hotel_location(dims.hotels)
    if "hotel" not in parts:
        return location
    flags = hotel_enrichment(dims.hotels, dims.hotel_areas)
    return flags.join(location, "poi_id", "left") if "distance" in parts else flags


def event_features(views: DataFrame, dims: Dimensions, first: date, last: date,
                   parts: Sequence[str] = EVENT_PARTS, member_floor: date = spec.MEMBER_FLOOR) -> DataFrame:
    """Cleaned views of [first, last] with the columns of the chosen ``parts``; one row per view.

    ``member_floor`` is the first day from which membership and persona snapshots exist; earlier
    views read that day's snapshot.
    """
    # Each join shuffles all columns added so far, so the parts with few columns come first, and all that is found by
    # the same key is joined at once. Inputs that take several steps are stored, which keeps the plan of the wide rows small.
    ev = views
    if "search" in parts:
        landmarks = dimensions.scenic_landmarks(dims.hotel_areas)
        ev = enrich.view_search_flags(ev, storage.stored(enrich.scenic_searches(dims.searches, landmarks, first, last)))
    if "channel" in parts:
        ev = enrich.attach_channel(ev, enrich.channel_flags(dims.channel_touches))
    if "cross" in parts:
        ev = enrich.cross_business_views(ev, dims.page_views, first, last)
    if "order" in parts:
        orders = enrich.day_orders(dims.order_events, first, last)
        ev = enrich.view_order_flags(ev, orders, dimensions.hotel_city(dims.hotels), dims.hotel_areas)
    of_viewers = {"distance", "history", "user"} & set(parts)
    if of_viewers and set(NARROW_PARTS) & set(parts):
        ev = storage.stored(ev)  # read twice: for the viewers and for the views
    profiles = storage.stored(viewer_profiles(ev, dims, first, last, parts, member_floor)) if of_viewers else None
    if "room" in parts:
        ev = left_join_spread(ev, dimensions.room_profile(dims.rooms), ["goods_id"],
                              unmatched=F.coalesce(F.col("goods_id") <= 0, F.lit(True)))
        ev = ev.fillna(0, subset=ROOM_FAMILY)
    if of_viewers:
        ev = attach_viewers(ev, profiles)
    if {"hotel", "distance"} & set(parts):
        ev = left_join_spread(ev, storage.stored(hotel_columns(dims, parts)), ["poi_id"])
    if "distance" in parts:
        ev = ev.withColumn("distance_km", enrich.home_distance()).drop("hotel_lat", "hotel_lon")
    if "calendar" in parts:
        ev = enrich.checkin_calendar_flags(ev, dims.calendar)
    return ev


def counted(flag_name: str) -> str:
    """Bundle column that sums an event flag."""
    return f"{flag_name.removeprefix('is_')}_cnt"


def page_column(group: str, what: str) -> str:
    """Bundle column with the views ('cnt') or dwell ('time') of a page group."""
    return f"{'search_page' if group == 'search' else group}_{what}"


def flag_counts() -> dict[str, tuple[str, Column]]:
    return {counted(n): ("sum", F.sum(n)) for n in COUNTED_FLAGS}


def user_flags() -> dict[str, tuple[str, Column]]:
    return {n: ("max", F.max(n)) for n in USER_FAMILY}


def order_flags() -> dict[str, tuple[str, Column]]:
    ordered = F.col("is_order") == 1
    return {n: ("max", F.max(F.when(ordered, F.coalesce(n, F.lit(0))).otherwise(F.lit(0)))) for n in ORDER_ROW_FLAGS}


def travel_measures() -> dict[str, tuple[str, Column]]:
    """Partial sums behind the mean lead and distance, over all views and over ordered ones."""
    ordered = F.col("is_order") == 1
    lead = lead_days("checkin_day", "day")
    return {
        "lead_sum": ("sum", F.sum(lead)), "lead_n": ("sum", F.count(lead)),
        "dist_sum": ("sum", F.sum("distance_km")), "dist_n": ("sum", F.count("distance_km")),
        "order_lead_sum": ("sum", F.sum(F.when(ordered, lead))), "order_lead_n": ("sum", F.count(F.when(ordered, lead))),
        "order_dist_max": ("max", F.max(F.when(ordered, F.col("distance_km")))),
    }


def session_viewers(events: DataFrame) -> DataFrame:
    """Views per session, day and known viewer."""
    return (events.where(F.col("user_key").isNotNull())
            .groupBy("session_id", "day", "user_key").agg(F.count(F.lit(1)).alias("views")))


def bundle_nights(links: DataFrame, viewers: DataFrame, history: DataFrame) -> DataFrame:
    """Per anchor: stay nights of the viewers as of the run day, summed over the bundle's events.

    ``viewers`` comes from ``session_viewers`` and ``history`` from ``dimensions.stay_history_by_day`` for
    the run days. Events are counted per viewer first, so the history joins one row per anchor and viewer.
    """
    viewers = bundles.join_window(links, viewers).groupBy("day", "session_id", "user_key").agg(F.sum("views").alias("views"))
    return viewers.join(history, ["day", "user_key"]).groupBy("day", "session_id").agg(
        F.sum(F.col("views") * F.col("holiday_nights")).alias("hol_nights"),
        F.sum(F.col("views") * F.col("nights")).alias("nights"))


@dataclass(frozen=True)
class SessionDays:
    """All that bundles need of the events, reduced per session and day.

    A day's rows depend on that day's events alone, so they can be stored once and merged into the bundles
    of every later run day whose window covers them.
    """

    viewers: DataFrame
    event_ids: DataFrame
    values: DataFrame
    measures: DataFrame


def bundle_measures() -> dict[str, tuple[str, Column]]:
    pages = {f"page_{k}": v for k, v in bundles.page_stat_measures().items()}
    return pages | flag_counts() | user_flags() | order_flags() | travel_measures()


def session_days(events: DataFrame, hotel_areas: DataFrame, checkin_cal: DataFrame, hotel_city: DataFrame,
                 ids: DataFrame | None = None) -> SessionDays:
    """Reduces enriched events; several aggregations read them, so pass a stored or checkpointed table.

    ``ids`` holds the same views with their event ids when ``events`` lacks these.
    """
    return SessionDays(session_viewers(events), bundles.session_event_ids(events if ids is None else ids),
                       bundles.all_distinct_values(events, hotel_city, hotel_areas, checkin_cal),
                       bundles.session_measures(events, bundle_measures()))


def bundle_features(links: DataFrame, parts: SessionDays, history: DataFrame) -> DataFrame:
    """The 166 features of each (run day, anchor) bundle, merged from its sessions' days.

    Counts and measures are stored first: planned together, their wide aggregations fill the driver's memory.
    """
    counts = storage.stored(bundles.all_distinct_counts(links, parts.values, parts.event_ids))
    kinds = {name: kind for name, (kind, _) in bundle_measures().items()}
    m = storage.stored(bundles.merge_measures(links, parts.measures, kinds))
    out = bundles.with_anchors(links, counts, m, bundle_nights(links, parts.viewers, history))
    return out.select("day", "session_id", *bundles.COUNT_KINDS, *page_outputs(), *flag_counts(), *user_flags(),
                      *measure_outputs(), *[F.coalesce(n, F.lit(0)).alias(n) for n in order_flags()])


def page_outputs() -> list[Column]:
    def seconds(ms: str) -> Column:
        return F.coalesce(F.col(ms), F.lit(0.0)) / 1000.0

    out = [seconds("page_stay_ms_all").alias("stay_time")]
    for g in spec.PAGE_GROUPS:
        out.append(F.coalesce(F.col(f"page_{g}_cnt"), F.lit(0)).cast("long").alias(page_column(g, "cnt")))
        out.append(seconds(f"page_{g}_ms").alias(page_column(g, "time")))
    return out


def measure_outputs() -> list[Column]:
    return [
        (F.col("lead_sum") / F.when(F.col("lead_n") > 0, F.col("lead_n"))).alias("avg_lead"),
        (F.col("dist_sum") / F.when(F.col("dist_n") > 0, F.col("dist_n"))).alias("avg_distance"),
        F.when(F.col("nights") != 0, F.col("hol_nights") / F.col("nights")).alias("holiday_share"),
        (F.col("order_lead_sum") / F.when(F.col("order_lead_n") > 0, F.col("order_lead_n"))).alias("order_avg_lead"),
        F.coalesce(F.col("order_dist_max"), F.lit(0.0)).alias("order_max_distance"),
    ]


def bundle_order_measures(links: DataFrame, events: DataFrame, history: DataFrame) -> DataFrame:
    """Per anchor: mean lead and distance, holiday-night share, and lead and distance of ordered views."""
    m = bundles.rollup_measures(links, events, travel_measures())
    nights = bundle_nights(links, session_viewers(events), history)
    return bundles.with_anchors(links, m, nights).select("day", "session_id", *measure_outputs())


# ---------------------------------------------------------------- derived model features

DISTANCE_BANDS = (("short", None, 50), ("nearby", 51, 300), ("mid", 301, 1000), ("long", 1000, None))
HIGH_TIERS = ("is_tier1_city", "is_new_tier1_city", "is_tier2_city")
LOW_TIERS = ("is_tier3_city", "is_tier4_city", "is_tier5_city")
HIGH_STARS = ("is_star3", "is_star4", "is_star5")
LOW_STAR_NUMERATOR = ("is_star3",)


def _band(c: Column, lo, hi) -> Column:
    """Above ``lo`` and up to ``hi``."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return flag(c.isNotNull() & cond)


def derive_model_features(b: DataFrame) -> DataFrame:
    """Adds the 98 derived features: timing, crosses, distance bands and ratios.

    Ratios are 0 unless their denominator is positive; a NULL numerator stays NULL.
    """
    c = F.col
    workday = c("checkin_day_cnt") - c("off_checkin_cnt")
    layer1 = {
        "workday_checkin_cnt": workday,
        "is_workday": F.lit(1) - c("is_holiday_weekend_vacation"),
        "is_order_advance": flag(c("order_avg_lead") > 0),
        "is_order_sameday": flag(c("order_avg_lead") == 0),
        "is_order_overnight": flag(c("order_avg_lead") < 0),
    }
    b = b.withColumns(layer1)
    layer2 = {}
    browse_timing = {"advance": c("ahead_checkin_cnt") > 0, "sameday": c("sameday_checkin_cnt") > 0,
                     "overnight": c("past_checkin_cnt") > 0}
    order_timing = {"advance": c("is_order_advance") == 1, "sameday": c("is_order_sameday") == 1,
                    "overnight": c("is_order_overnight") == 1}
    browse_day = {"offday": c("off_checkin_cnt") > 0, "workday": c("workday_checkin_cnt") > 0}
    order_day = {"offday": c("is_holiday_weekend_vacation") == 1,
                 "workday": c("is_holiday_weekend_vacation") != 1}
    for d, dc in browse_day.items():
        for t, tc in browse_timing.items():
            layer2[f"browse_{d}_{t}"] = flag(dc & tc)
    for d, dc in order_day.items():
        for t, tc in order_timing.items():
            layer2[f"order_{d}_{t}"] = flag(dc & tc)
    for src in ("avg_distance", "order_max_distance"):
        for name, lo, hi in DISTANCE_BANDS:
            layer2[f"{src}_{name}"] = _band(c(src), lo, hi)
    high = sum((c(counted(n)) for n in HIGH_TIERS[1:]), c(counted(HIGH_TIERS[0])))
    low = sum((c(counted(n)) for n in LOW_TIERS[1:]), c(counted(LOW_TIERS[0])))
    layer2.update({
        "high_tier_city_cnt": high, "high_tier_city_ratio": safe_ratio(high, c("city_cnt")),
        "order_high_tier_city": F.greatest(*[c(n) for n in HIGH_TIERS]),
        "low_tier_city_cnt": low, "low_tier_city_ratio": safe_ratio(low, c("city_cnt")),
        "order_low_tier_city": F.greatest(*[c(n) for n in LOW_TIERS]),
    })
    for n in spec.CITY_TOURISM_FLAGS:
        layer2[f"{n}_ratio"] = safe_ratio(c(counted(n)), c("city_cnt"))
    for n in AOI_FAMILY:
        layer2[f"{n}_ratio"] = safe_ratio(c(counted(n)), c("aoi_cnt"))
    high_star = sum((c(counted(n)) for n in HIGH_STARS[1:]), c(counted(HIGH_STARS[0])))
    low_star = sum((c(counted(n)) for n in LOW_STAR_NUMERATOR[1:]), c(counted(LOW_STAR_NUMERATOR[0])))
    layer2.update({
        "high_star_cnt": high_star, "is_high_star": flag(F.greatest(*[c(n) for n in HIGH_STARS]) == 1),
        "high_star_ratio": safe_ratio(high_star, c("poi_cnt")), "low_star_ratio": safe_ratio(low_star, c("poi_cnt")),
    })
    for n in list(spec.HOTEL_TYPE_FLAGS) + list(spec.TAG_FLAGS) + list(spec.VALUE_FLAGS) + list(spec.QUALITY_FLAGS):
        layer2[f"{n}_ratio"] = safe_ratio(c(counted(n)), c("poi_cnt"))
    for n in ROOM_FAMILY:
        layer2[f"{n}_ratio"] = safe_ratio(c(counted(n)), c("goods_cnt"))
    for n in ("checkin_day_cnt", "city_cnt", "aoi_cnt", "poi_cnt", "goods_cnt", "stay_time",
              "order_cnt", "search_cnt", "travel_session_cnt"):
        layer2[f"{n}_per_session"] = safe_ratio(c(n), c("session_cnt"))
    for g in spec.PAGE_GROUPS:
        layer2[f"{g}_time_share"] = safe_ratio(c(page_column(g, "time")), c("stay_time"))
        layer2[f"{g}_cnt_share"] = safe_ratio(c(page_column(g, "cnt")), c("event_cnt"))
    plain = c("search_cnt") - c("search_scenic_cnt")
    layer2.update({
        "plain_search_cnt": plain,
        "scenic_search_share": safe_ratio(c("search_scenic_cnt"), c("search_cnt")),
        "plain_search_share": safe_ratio(plain, c("search_cnt")),
    })
    return b.withColumns(layer2)


DERIVED_COUNT = 98
