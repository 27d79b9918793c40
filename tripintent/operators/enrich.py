"""Enrichment of cleaned page views with calendar, search, order, channel, user and distance data.

Each ``*_flags`` function takes cleaned views and returns them with a few more columns; the
daily feature job chains them. Every dimension is first collapsed to one row per join key, so
enrichment never multiplies view rows, and placeholder keys (NULL, short query ids, goods 0) are
spread over tasks instead of piling onto one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import (
    code_flags, flag, iso_weekday, lead_days, parse_point, travel_distance_km, valid_id,
)
from tripintent.functions.joins import left_join_spread
from tripintent.operators import dimensions


def checkin_calendar_flags(views: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds check-in holiday, weekend, vacation and off-day flags, weekend browsing and lead time."""
    cal = dimensions.checkin_calendar(calendar).withColumnRenamed("day", "checkin_day")
    out = views.join(F.broadcast(cal), "checkin_day", "left")
    return out.select(
        *views.columns,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in spec.CHECKIN_FLAG_NAMES],
        flag(iso_weekday("day").isin(*spec.BOOKING_WEEKEND_DAYS)).alias("is_booking_weekend"),
        lead_days("checkin_day", "day").alias("lead_time"),
    )


#: Length of the pieces that landmark names are filed under.
GRAM = 4


def _grams(text: str, size: int) -> Column:
    """The distinct pieces of ``size`` characters of a text; none if it is shorter."""
    last = F.char_length(text) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(size))))


def text_mentions(texts: DataFrame, landmarks: DataFrame, text_col: str = "keywords") -> DataFrame:
    """Flags each distinct text that contains any landmark name as a literal, case-sensitive substring.

    Each name is filed under that piece of ``GRAM`` characters which the fewest names share, shorter names
    under themselves. A text looks up each of its pieces once and is compared only with the names found there.
    """
    names = landmarks.select("landmark_name").distinct()
    length = F.char_length("landmark_name")
    pieces = names.where(length >= GRAM).select("landmark_name", F.explode(_grams("landmark_name", GRAM)).alias("gram"))
    shared = pieces.groupBy("gram").agg(F.count("*").alias("names"))
    index = (pieces.join(shared, "gram").groupBy("landmark_name").agg(F.min(F.struct("names", "gram")).alias("rarest"))
             .select(F.col("rarest.gram").alias("gram"), "landmark_name"))
    short = names.where(length < GRAM)
    sizes = sorted(r[0] for r in short.select(length).distinct().collect() if r[0])  # fewer than GRAM
    index = index.unionByName(short.select(F.col("landmark_name").alias("gram"), "landmark_name"))
    distinct_texts = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    probes = distinct_texts.select(text_col, F.explode(F.concat(*[_grams(text_col, n) for n in [*sizes, GRAM]])).alias("gram"))
    hits = probes.join(index, "gram").where(F.contains(F.col(text_col), F.col("landmark_name"))).select(text_col).distinct()
    return distinct_texts.join(hits.withColumn("mentions", F.lit(1)), text_col, "left").select(
        text_col, F.coalesce(F.col("mentions"), F.lit(0)).alias("mentions"))


def scenic_searches(searches: DataFrame, landmarks: DataFrame, first: date, last: date) -> DataFrame:
    """Per (day, query id) of 5 or more characters: whether its text names a scenic landmark.

    Landmark matching runs once per distinct keyword text, then joins back to the queries.
    """
    s = searches.where(F.col("day").between(F.lit(first), F.lit(last))
                       & (F.char_length("query_id") >= spec.MIN_QUERY_ID_LENGTH))
    s = s.select("day", "query_id", "keywords")
    flags = text_mentions(s, landmarks)
    return (left_join_spread(s, flags, ["keywords"])
            .groupBy("day", "query_id")
            .agg(F.max(F.coalesce(F.col("mentions"), F.lit(0))).alias("is_search_scenic")))


def view_search_flags(views: DataFrame, scenic: DataFrame) -> DataFrame:
    """Adds is_search (the view came from a logged search of its day) and is_search_scenic."""
    s = scenic.select("day", "query_id", F.lit(1).alias("found"), F.col("is_search_scenic").alias("scenic"))
    short = F.char_length("query_id") < spec.MIN_QUERY_ID_LENGTH
    out = left_join_spread(views, s, ["day", "query_id"], unmatched=short)
    return out.select(
        *views.columns,
        F.coalesce(F.col("found"), F.lit(0)).alias("is_search"),
        F.coalesce(F.col("scenic"), F.lit(0)).alias("is_search_scenic"),
    )


def day_orders(order_events: DataFrame, first: date, last: date) -> DataFrame:
    """Orders placed per day, one row per (day, session, hotel, goods) with the lowest order key."""
    o = order_events.where(
        F.col("day").between(F.lit(first), F.lit(last)) & (F.col("is_order") == 1) & valid_id("event_id")
        & (F.col("goods_id") > 0))
    return o.groupBy("day", "session_id", "poi_id", "goods_id").agg(F.min("order_key").alias("order_key"))


def view_order_flags(views: DataFrame, orders: DataFrame, hotel_city: DataFrame, hotel_areas: DataFrame) -> DataFrame:
    """Adds order flags: the view's session ordered the same hotel and goods that day.

    ``orders`` comes from ``day_orders``. Same-city and same-area flags also need the hotel's
    city and an area id.
    """
    keys = ["day", "session_id", "poi_id", "goods_id"]
    aoi = hotel_areas.where(F.col("aoi_id").isNotNull()).select("poi_id").distinct().withColumn("order_has_aoi", F.lit(1))
    hotel = hotel_city.join(aoi, "poi_id", "full").select("poi_id", F.col("city").alias("order_city"), "order_has_aoi")
    # A matched view has the order's hotel, so the hotel is looked up for the few orders instead of for every view.
    o = left_join_spread(orders.select(*keys, "order_key", F.lit(1).alias("matched")), hotel, ["poi_id"])
    no_goods = F.coalesce(F.col("goods_id") <= 0, F.lit(True))
    out = left_join_spread(views, o, keys, unmatched=no_goods)
    m = F.col("matched") == 1
    return out.select(
        *views.columns, "order_key",
        flag(m).alias("is_order"),
        flag(m & F.col("order_city").isNotNull()).alias("is_order_city"),
        flag(m & (F.col("order_has_aoi") == 1)).alias("is_order_aoi"),
        flag(m).alias("is_order_poi"),
        flag(m).alias("is_order_goods"),
    )


def channel_flags(channel_touches: DataFrame) -> DataFrame:
    """Per event id: came through external paid advertising, or through the social platform."""
    kept = channel_touches.where(
        (F.col("location_type") == 1) & (F.col("is_offline") == 0)
        & (F.col("date_range") == spec.CHANNEL_ATTRIBUTION_DAYS)
        & ~F.col("placement").isin(*spec.EXCLUDED_PLACEMENTS)
        & ~F.col("channel").isin(*spec.EXCLUDED_CHANNELS))
    return kept.groupBy("event_id").agg(
        F.max(flag(F.col("channel") == spec.PAID_AD_CHANNEL)).alias("is_paid_ad"),
        F.max(flag((F.col("platform") == spec.SOCIAL_PLATFORM) & F.col("channel").isin(*spec.SOCIAL_CHANNELS)))
        .alias("is_social"),
    )


def attach_channel(views: DataFrame, channels: DataFrame) -> DataFrame:
    out = left_join_spread(views, channels, ["event_id"])
    return out.select(*views.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in spec.CHANNEL_FLAG_NAMES])


def cross_business_views(views: DataFrame, page_views: DataFrame, first: date, last: date) -> DataFrame:
    """Adds is_travel_session: the device browsed tickets or packages for the same city that day."""
    travel = (page_views.where(F.col("day").between(F.lit(first), F.lit(last))
                               & F.col("line").isin(*spec.TRAVEL_LINES)
                               & F.col("device_id").isNotNull() & F.col("checkin_city").isNotNull())
              .select("day", "device_id", "checkin_city").distinct().withColumn("travel", F.lit(1)))
    out = left_join_spread(views, travel, ["day", "device_id", "checkin_city"])
    return out.select(*views.columns, F.coalesce(F.col("travel"), F.lit(0)).alias("is_travel_session"))


def attach_user_flags(views: DataFrame, user_snapshots: DataFrame, member_floor: date,
                      families: tuple[str, ...] = ("value", "membership")) -> DataFrame:
    """Adds value tiers from the same day's snapshot and membership bands from a floored snapshot.

    Membership is read from the snapshot of max(view day, ``member_floor``) by user id. A flag is
    0 when its code is NULL or unmatched, and NULL when no snapshot row is found.
    """
    out = views
    if "value" in families:
        value = (user_snapshots.select("day", "user_key", *code_flags("value_level", spec.USER_VALUE_FLAGS))
                 .groupBy("day", "user_key").agg(*[F.max(n).alias(n) for n in spec.USER_VALUE_FLAGS]))
        out = left_join_spread(out, value, ["day", "user_key"])
    if "membership" in families:
        members = (user_snapshots.select(F.col("day").alias("member_day"), "user_id",
                                         *code_flags("member_level", spec.MEMBERSHIP_FLAGS))
                   .groupBy("member_day", "user_id").agg(*[F.max(n).alias(n) for n in spec.MEMBERSHIP_FLAGS]))
        out = out.withColumn("member_day", F.greatest(F.col("day"), F.lit(member_floor)))
        out = left_join_spread(out, members, ["member_day", "user_id"]).drop("member_day")
    added = [c for c in out.columns if c not in views.columns]
    return out.select(*views.columns, *added)


def hotel_location(hotels: DataFrame) -> DataFrame:
    """Hotel coordinates in degrees (type-1 rows; the largest value when rows disagree)."""
    return hotels.where(F.col("poi_type") == 1).groupBy("poi_id").agg(
        (F.max("lat_e6") / 1e6).alias("hotel_lat"), (F.max("lon_e6") / 1e6).alias("hotel_lon"))


def user_home(user_snapshots: DataFrame) -> DataFrame:
    """Home location per (day, user_key): the largest stored text of that day."""
    return user_snapshots.groupBy("day", "user_key").agg(F.max("home_location").alias("home_location"))


def home_distance() -> Column:
    """Distance in km from ``home_location`` to the hotel at ``hotel_lat`` and ``hotel_lon``."""
    home = parse_point("home_location")
    return travel_distance_km(home["lat"], home["lon"], F.col("hotel_lat"), F.col("hotel_lon"))


def travel_distance(views: DataFrame, homes: DataFrame, hotel_loc: DataFrame) -> DataFrame:
    """Adds distance_km from the viewer's home (the snapshot of the view's day) to the hotel."""
    out = left_join_spread(views, homes, ["day", "user_key"])
    out = left_join_spread(out, hotel_loc, ["poi_id"])
    return out.select(*views.columns, "home_location", home_distance().alias("distance_km"))
