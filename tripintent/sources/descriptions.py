"""What the columns of the output tables hold, stored with each table as column comments.

Most columns are flags of one of a few families, or sums and maxima of them, so their comments are made from
the family's wording. A column that nothing describes is an error, so no table gets one without a comment.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tripintent import spec

#: What a flag of each family says; {} stands for the flag's name in words.
FAMILIES = (
    (spec.CHECKIN_FLAG_NAMES, "the check-in day is marked {}"),
    (spec.HOTEL_FLAG_NAMES, "the hotel is marked {}"),
    (spec.CITY_FLAG_NAMES, "the hotel's city is marked {}"),
    (spec.AOI_FLAG_NAMES, "one of the hotel's areas is marked {}"),
    (spec.ROOM_FLAG_NAMES, "the room product has the type {}"),
    (("is_search",), "the view came from a logged search"),
    (("is_search_scenic",), "the view came from a search that names a scenic landmark"),
    (("is_paid_ad",), "the view came from external advertising"),
    (("is_social",), "the view came from the social platform"),
    (("is_order",), "the user ordered the viewed hotel and room that day"),
    (("is_order_city",), "the order is in the same city"),
    (("is_order_aoi",), "the order is in the same area"),
    (("is_order_poi",), "the order is for the same hotel"),
    (("is_order_goods",), "the order is for the same room product"),
    (spec.CROSS_FLAG_NAMES, "the session also viewed tickets or holidays"),
    (spec.USER_FLAG_NAMES, "the user belongs to the group {}"),
    (("is_booking_weekend",), "the view was on a weekend"),
    (("has_aoi",), "the hotel lies in a known area"),
)
FLAGS = {name: text.format(name.removeprefix("is_").replace("_", " ")) for names, text in FAMILIES for name in names}

COLUMNS = {
    "day": "Day of the row: of the event, or of the run that wrote it",
    "score_day": "Run day that scored the session",
    "session_id": "Browsing session; in links and bundles the anchor that is scored",
    "related_session_id": "Earlier or same session of the device that plans the same trip",
    "intention": "1 leisure, 0 necessary purpose, NULL without a score",
    "intention_prob": "Mean probability of leisure over the anchors that link to the session",
    "event_id": "Page view, or for trade events the view of the booking", "event_time": "Time of the event",
    "device_id": "Device", "user_id": "Account number", "user_key": "Account key", "query_id": "Search that led to the view",
    "poi_id": "Hotel", "goods_id": "Room product, 0 on pages without one", "page_type": "Type of the page",
    "checkin_day": "Chosen check-in day", "checkin_city": "Chosen destination", "city": "City of the hotel",
    "stay_ms": "Dwell on the page in milliseconds", "lead_time": "Days from the view to the check-in day",
    "home_location": "Home of the user as latitude and longitude", "distance_km": "Kilometres from home to the hotel",
    "nights": "Hotel nights of the user in the past year", "holiday_nights": "Those of them on holidays or weekends",
    "order_key": "Order as text", "order_id": "Order as number", "is_pay": "1 on the payment of an order, else 0",
    "is_consume": "1 on the stay of an order, else 0", "order_nights": "Ordered room nights", "pay_nights": "Paid room nights",
    "consume_nights": "Stayed room nights", "order_amt": "Ordered amount",
}

BUNDLE_COLUMNS = {
    "checkin_day_cnt": "Distinct check-in days", "goods_cnt": "Distinct room products", "poi_cnt": "Distinct hotels",
    "aoi_cnt": "Distinct areas", "city_cnt": "Distinct cities", "session_cnt": "Linked sessions", "event_cnt": "Distinct views",
    "holiday_checkin_cnt": "Distinct check-in days on holidays", "weekend_checkin_cnt": "Distinct check-in days on weekends",
    "vacation_checkin_cnt": "Distinct check-in days in school vacations", "off_checkin_cnt": "Distinct check-in days of any of these kinds",
    "ahead_checkin_cnt": "Distinct check-in days after the view", "sameday_checkin_cnt": "Distinct check-in days on the day of the view",
    "past_checkin_cnt": "Distinct check-in days before the view", "stay_time": "Seconds spent on all pages",
    "avg_lead": "Mean days from view to check-in", "avg_distance": "Mean kilometres from home to the hotels",
    "holiday_share": "Share of the viewers' past hotel nights on holidays or weekends",
    "order_avg_lead": "Mean days from view to check-in over ordered views", "order_max_distance": "Most kilometres from home to an ordered hotel",
}


def event_column(name: str) -> str:
    """Comment of a column in a table of events, links or scores."""
    return COLUMNS[name] if name in COLUMNS else f"1 if {FLAGS[name]}, else 0"


def bundle_column(name: str) -> str:
    """Comment of a column in the table of bundle features."""
    if name in BUNDLE_COLUMNS:
        return BUNDLE_COLUMNS[name]
    stem, _, kind = name.rpartition("_")
    group = stem.removesuffix("_page")
    if group in spec.PAGE_GROUPS and (stem != "search" or kind != "cnt"):
        return f"{'Views of' if kind == 'cnt' else 'Seconds spent on'} {group.replace('_', ' ')} pages"
    if kind == "cnt":
        return f"Views for which {FLAGS[f'is_{stem}']}"
    if name in spec.USER_FLAG_NAMES:
        return f"1 if for any view {FLAGS[name]}, else 0"
    return f"1 if for an ordered view {FLAGS[name]}, else 0" if name in FLAGS else COLUMNS[name]


def described(schema: T.StructType, comment=event_column) -> T.StructType:
    """The schema with a comment for each column; raises KeyError for a column that nothing describes."""
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"comment": comment(f.name)}) for f in schema])
