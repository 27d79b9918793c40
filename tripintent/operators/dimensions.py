"""Dimension profiles: the calendar, hotels, cities, areas, rooms, users and stay history.

Each profile collapses a dimension to one row per key with ``groupBy(...).agg(max(...))`` before
it is joined to facts, so a repeated or contradicting dimension row can never multiply fact rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import flag
from tripintent.operators.cleaning import order_scope

CALENDAR_COLUMNS = ("holiday_name", "holiday_type", "is_holiday", "is_weekend", "is_vacation",
                    "day_of_week", "is_festival")


def collapse_calendar(calendar: DataFrame) -> DataFrame:
    """One row per day; each column is its own maximum, so a row may mix values of several rows."""
    return calendar.groupBy("day").agg(*[F.max(c).alias(c) for c in CALENDAR_COLUMNS])


def calendar_holidays(calendar: DataFrame) -> DataFrame:
    """Per day: is_holiday (any row says so) and the largest holiday type."""
    return calendar.groupBy("day").agg(
        F.max(flag(F.col("is_holiday") == 1)).alias("is_holiday"),
        F.max("holiday_type").alias("holiday_type"),
    )


def checkin_calendar(calendar: DataFrame) -> DataFrame:
    """Per day: holiday, weekend, vacation and any-off-day flags from the collapsed calendar."""
    cal = collapse_calendar(calendar)
    return cal.select(
        "day",
        F.coalesce(F.col("is_holiday"), F.lit(0)).alias("is_holiday"),
        F.coalesce(F.col("is_weekend"), F.lit(0)).alias("is_weekend"),
        F.coalesce(F.col("is_vacation"), F.lit(0)).alias("is_vacation"),
        flag((F.col("is_holiday") == 1) | (F.col("is_weekend") == 1) | (F.col("is_vacation") == 1))
        .alias("is_holiday_weekend_vacation"),
    )


def hotel_city(hotels: DataFrame) -> DataFrame:
    """City of each hotel (type-1 rows; the largest name when rows disagree)."""
    return hotels.where(F.col("poi_type") == 1).groupBy("poi_id").agg(F.max("city").alias("city"))


def hotel_profile(hotels: DataFrame) -> DataFrame:
    """One row per (hotel, city, coordinates) of type-1 hotels with star, type, tag and value flags."""
    flags = []
    for name, codes in spec.STAR_FLAGS.items():
        flags.append(flag(F.col("star_level").isin(*codes)).alias(name))
    for name, code in spec.HOTEL_TYPE_FLAGS.items():
        flags.append(flag(F.col("hotel_type") == code).alias(name))
    for name, tags in spec.TAG_FLAGS.items():
        wanted = F.array(*[F.lit(t) for t in tags])
        flags.append(flag(F.exists("tags", lambda t: F.array_contains(wanted, t))).alias(name))
    for name, code in spec.VALUE_FLAGS.items():
        flags.append(flag(F.col("value_level") == code).alias(name))
    for name, code in spec.QUALITY_FLAGS.items():
        flags.append(flag(F.col("quality_type") == code).alias(name))
    keys = ["poi_id", "city", "lat_e6", "lon_e6"]
    rows = hotels.where(F.col("poi_type") == 1).select(*keys, *flags)
    return rows.groupBy(*keys).agg(*[F.max(n).alias(n) for n in spec.HOTEL_FLAG_NAMES])


def city_flag_columns() -> list:
    tourism = [flag(F.array_contains("city_tourism", v)).alias(n) for n, v in spec.CITY_TOURISM_FLAGS.items()]
    tiers = [flag(F.col("city_tier") == v).alias(n) for n, v in spec.CITY_TIER_FLAGS.items()]
    return tourism + tiers


def city_profile(hotels: DataFrame) -> DataFrame:
    """Tier and tourism flags of every city that has a tier, each the max over the city's rows."""
    rows = hotels.select("city", F.col("city_tier").isNotNull().cast("int").alias("has_tier"), *city_flag_columns())
    return (rows.groupBy("city")
            .agg(F.max("has_tier").alias("has_tier"), *[F.max(n).alias(n) for n in spec.CITY_FLAG_NAMES])
            .where(F.col("has_tier") == 1)
            .select("city", *spec.CITY_FLAG_NAMES))


def hotel_aoi_flags(hotel_areas: DataFrame) -> DataFrame:
    """Area flags per (hotel, area); a flag that is NULL on every row stays NULL."""
    return hotel_areas.groupBy("poi_id", "aoi_id").agg(*[F.max(c).alias(c) for c in spec.AOI_FLAG_NAMES])


def hotel_aoi_summary(hotel_areas: DataFrame) -> DataFrame:
    """One row per hotel: any-area flags (max over its areas) and whether it has an area id.

    A hotel in several areas gets one row, not one per area, so attaching areas never repeats a view and sums
    over views stay counts of views. The number of distinct areas is counted apart, with all areas of a hotel.
    """
    return hotel_areas.groupBy("poi_id").agg(
        F.max(F.col("aoi_id").isNotNull().cast("int")).alias("has_aoi"),
        *[F.max(c).alias(c) for c in spec.AOI_FLAG_NAMES],
    )


def room_profile(rooms: DataFrame) -> DataFrame:
    """Room-type flags per goods id above 0; one goods id can carry several types."""
    return rooms.where(F.col("goods_id") > 0).groupBy("goods_id").agg(
        *[F.max(flag(F.col("room_type") == code)).alias(name) for name, code in spec.ROOM_FLAGS.items()]
    )


def user_flag_columns() -> list:
    out = []
    for col_name, family in (("life_stage", spec.LIFE_STAGE_FLAGS), ("age_range", spec.AGE_FLAGS),
                             ("value_level", spec.USER_VALUE_FLAGS), ("member_level", spec.MEMBERSHIP_FLAGS)):
        out += [flag(F.col(col_name).isin(*codes)).alias(name) for name, codes in family.items()]
    out += [flag(F.col("segment") == seg).alias(name) for name, seg in spec.SEGMENT_FLAGS.items()]
    return out


def user_profile_flags(user_snapshots: DataFrame) -> DataFrame:
    """One row per (day, user_key): home location and life-stage, age, value, membership and persona flags."""
    rows = user_snapshots.select("day", "user_key", "home_location", *user_flag_columns())
    return rows.groupBy("day", "user_key").agg(
        F.max("home_location").alias("home_location"),
        *[F.max(n).alias(n) for n in spec.USER_FLAG_NAMES],
    )


def stay_history_by_day(stays: DataFrame, calendar: DataFrame, first: date, last: date, days: int = 365) -> DataFrame:
    """For each day of [first, last] and user: room nights of the year up to that day, in total and on holidays.

    An order counts from its own day on for ``days`` days, so no day ever sees later stays.
    """
    start = spec.days_before(first, days - 1)
    orders = order_scope(stays.where(F.col("day").between(F.lit(start), F.lit(last)))).distinct()
    hol = calendar_holidays(calendar).select(F.col("day").alias("checkin_day"), "is_holiday")
    orders = orders.where(F.col("user_key").isNotNull()).join(F.broadcast(hol), "checkin_day", "left")
    counts_on = F.sequence(F.greatest("day", F.lit(first)), F.least(F.date_add("day", days - 1), F.lit(last)))
    return orders.select("user_key", "room_nights", "is_holiday", F.explode(counts_on).alias("day")) \
        .groupBy("day", "user_key").agg(
            F.sum("room_nights").alias("nights"),
            F.coalesce(F.sum(F.when(F.col("is_holiday") == 1, F.col("room_nights"))), F.lit(0.0)).alias("holiday_nights"))


def stay_history(stays: DataFrame, calendar: DataFrame, day: date) -> DataFrame:
    """Room nights each user stayed in the year up to ``day``, in total and on holiday check-ins."""
    return stay_history_by_day(stays, calendar, day, day).drop("day")


def scenic_landmarks(hotel_areas: DataFrame) -> DataFrame:
    """Distinct scenic landmark names listed for scenic areas.

    The landmark list is written with single quotes. Each object is cut out, its quotes are
    turned into double quotes and it is parsed as JSON on its own; an object that is not valid
    JSON with text fields is skipped. Names are kept exactly as written, braces included.
    """
    # An object ends at the brace before the next object or the end of the list.
    objects = F.regexp_extract_all(F.col("landmarks"), F.lit(r"(?s)(\{.*?\})\s*(?=,\s*\{|\]|$)"), 1)
    parsed = (hotel_areas.where(F.col("is_scenic_area") == 1)
              .select(F.explode(objects).alias("obj"))
              .select(F.try_parse_json(F.regexp_replace("obj", "'", '"')).alias("lm")))

    def text(field: str) -> Column:
        value = F.try_variant_get("lm", f"$.{field}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("lm", f"$.{field}", "string"))

    names = parsed.select(text("landmark_name").alias("landmark_name"), text("landmark_type").alias("landmark_type"))
    return names.where("landmark_type = 'scenic' AND landmark_name <> ''").select("landmark_name").distinct()
