"""Declarative settings shared by the operators: flag families, page groups and word lists.

Every flag column in the pipeline is generated from the tables below, so enrichment, roll-up and
derived-feature code never spells out flag names one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Default run day of the example daily job; every job also accepts its own day.
RUN_DAY = date(2026, 5, 31)

# Length of the linking, roll-up and restatement window in days (the run day and the 30 before it).
WINDOW_DAYS = 31

# First day whose user snapshots carry membership and persona; earlier views read this day's snapshot.
MEMBER_FLOOR = date(2026, 5, 28)


def days_before(day: date, n: int) -> date:
    return day - timedelta(days=n)


def days(first: date, last: date) -> list[date]:
    """All days of [first, last]."""
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


# Invalid spellings of an event id, besides NULL.
INVALID_IDS = ("", "NULL")

# Star levels: flag name -> star_level codes.
STAR_FLAGS = {
    "is_star2": (0, 1, 2),
    "is_star3": (3,),
    "is_star4": (4,),
    "is_star5": (5,),
}

# Hotel types: exact hotel_type strings '[0]' .. '[13]', in this order.
HOTEL_TYPE_NAMES = (
    "budget", "express", "business", "theme", "couple", "apartment", "inn",
    "homestay", "hostel", "farmstay", "family_guesthouse", "guesthouse", "resort_hotel", "villa",
)
HOTEL_TYPE_FLAGS = {f"is_{name}": f"[{i}]" for i, name in enumerate(HOTEL_TYPE_NAMES)}

# Hotel tags: a flag is set when the hotel carries any of these tag names.
FAMILY_TAGS = (
    "kids_club", "family_suite", "parent_child", "kids_pool",
    "baby_cot", "playground", "family_friendly", "kids_meal",
)
ESPORTS_TAGS = (
    "esports_room", "gaming_pc", "pro_keyboard", "high_refresh_screen",
    "gigabit_net", "gaming_chair", "esports_hotel", "lan_party",
)
TAG_FLAGS = {"is_family": FAMILY_TAGS, "is_esports": ESPORTS_TAGS}

# Hotel value: value_level codes 1, 2, 3 and quality_type 1.
VALUE_FLAGS = {"is_scarce": 1, "is_unique": 2, "is_lowprice": 3}
QUALITY_FLAGS = {"is_good_quality": 1}

HOTEL_FLAG_NAMES = (
    list(STAR_FLAGS) + list(HOTEL_TYPE_FLAGS) + list(TAG_FLAGS) + list(VALUE_FLAGS) + list(QUALITY_FLAGS)
)

# City flags: tourism categories held in city_tourism and tiers held in city_tier.
CITY_TOURISM_FLAGS = {
    "is_tourism_core_city": "tourism_core",
    "is_tourism_big_city": "tourism_big",
    "is_tourism_seasonal_city": "tourism_seasonal",
}
CITY_TIER_FLAGS = {
    "is_tier1_city": "tier1",
    "is_new_tier1_city": "new_tier1",
    "is_tier2_city": "tier2",
    "is_tier3_city": "tier3",
    "is_tier4_city": "tier4",
    "is_tier5_city": "tier5",
}
CITY_FLAG_NAMES = list(CITY_TOURISM_FLAGS) + list(CITY_TIER_FLAGS)

# Area flags: columns of hotel_areas.
AOI_FLAG_NAMES = (
    "is_university", "is_transportation_hub", "is_scenic_area", "is_hospital",
    "is_performance_sports_venue", "is_convention_center", "is_industrial_park",
)

# Room types: room_type codes 0 .. 6, in this order.
ROOM_TYPE_NAMES = ("king_room", "single_room", "double_room", "triple_room", "suite", "standalone", "dorm")
ROOM_FLAGS = {f"is_{name}": i for i, name in enumerate(ROOM_TYPE_NAMES)}
ROOM_FLAG_NAMES = list(ROOM_FLAGS)

# User flags.
LIFE_STAGE_FLAGS = {
    "is_college_student": (0,),
    "is_adult_single": (1,),
    "is_adult_married_no_kids": (2,),
    "is_adult_married_with_kids": (3,),
    "is_over_60": (4,),
}
AGE_FLAGS = {
    "is_senior": (1,),
    "is_middle_age": (2, 3, 4),
    "is_young": (5, 6, 7),
    "is_minor": (8,),
}
USER_VALUE_FLAGS = {
    "is_high_value": (6, 7, 9),
    "is_mid_value": (5, 8),
    "is_low_value": (1, 2, 3, 4),
}
MEMBERSHIP_FLAGS = {
    "is_l4": (4, 5, 6),
    "is_l1_3": (1, 2, 3),
}
SEGMENT_NAMES = (
    "youth_campus", "business_elite", "self_social", "practical_life", "family_guardian",
    "vital_soldier", "quality_visitor", "kid_explorer", "occasional_traveler",
)
SEGMENT_FLAGS = {f"is_{name}": name for name in SEGMENT_NAMES}
USER_FLAG_NAMES = (
    list(LIFE_STAGE_FLAGS) + list(AGE_FLAGS) + list(USER_VALUE_FLAGS)
    + list(MEMBERSHIP_FLAGS) + list(SEGMENT_FLAGS)
)

# Calendar flags of the check-in day, and of the browsing day.
CHECKIN_FLAG_NAMES = ("is_holiday", "is_weekend", "is_vacation", "is_holiday_weekend_vacation")
# Browsing on these ISO weekdays (1 Monday .. 7 Sunday) counts as weekend browsing.
BOOKING_WEEKEND_DAYS = (5, 6)

SEARCH_FLAG_NAMES = ("is_search", "is_search_scenic")
CHANNEL_FLAG_NAMES = ("is_paid_ad", "is_social")
ORDER_FLAG_NAMES = ("is_order", "is_order_city", "is_order_aoi", "is_order_poi", "is_order_goods")
CROSS_FLAG_NAMES = ("is_travel_session",)

# Page groups: group name -> exact page types.
PAGE_GROUPS = {
    "search": ("search_home", "search_suggest"),
    "poi_list": ("poi_list", "poi_list_map"),
    "poi_info": ("poi_detail", "poi_album"),
    "room_list": ("room_list",),
    "room_info": ("room_detail", "room_policy"),
    "create_order": ("order_fill", "order_pay"),
    "evaluate": ("review_list", "review_detail"),
}

# Channel attribution rules.
CHANNEL_ATTRIBUTION_DAYS = 7
EXCLUDED_PLACEMENTS = ("organic_result", "cross_sell_card")
EXCLUDED_CHANNELS = ("private_domain", "offline_store")
PAID_AD_CHANNEL = "ad_external"
SOCIAL_PLATFORM = "lumo"
SOCIAL_CHANNELS = ("ad_external", "content")

# Cross-business lines that mark a trip being planned alongside the hotel.
TRAVEL_LINES = ("ticket", "vacation")

# Queries shorter than this are placeholders and never join to a search.
MIN_QUERY_ID_LENGTH = 5

# Earth radius in kilometres used by the travel distance.
EARTH_RADIUS_KM = 6371.004


@dataclass(frozen=True)
class LinkRules:
    """Session linking: check-in bands and look-back limits, in days."""

    city_band: int = 1
    poi_band: int = 3
    recent_days: int = 6
    normal_lookback: int = 14
    holiday_lookback: int = 30
    window_days: int = WINDOW_DAYS


# Weak labelling word lists (case-sensitive substrings of the review body).
TRIP_TAG_PREFIX = '"name":"TravelType","values":["'
TRIP_TAG_SCENES = ("business", "couple", "family_kids", "friends")
LEISURE_SCENES = ("couple", "family_kids", "friends")

# Broad tag rules: a business tag is vetoed by a leisure word; a leisure tag by a duty word.
BROAD_LEISURE_WORDS = ("sightseeing", "getaway", "day trip", "vacation", "scenic", "holiday")
DUTY_WORDS = (
    "business trip", "client", "meeting", "conference", "exam", "test center",
    "interview", "hospital", "clinic", "checkup", "wedding",
)

# Narrow tag rules: the body must confirm the tag.
STRICT_WORK_WORDS = ("business trip", "client", "meeting", "conference", "working")
STRICT_WORK_VETO = ("vacation",)
STRICT_LEISURE_WORDS = ("sightseeing", "getaway", "day trip", "vacation", "scenic")

# Text rules: first match wins; (scene, label, words, vetoes).
TEXT_RULES = (
    ("exam", 0, ("exam", "test center", "interview"), ("sightseeing", "vacation", "getaway")),
    ("medical", 0, ("hospital", "clinic", "checkup", "medical"), ()),
    ("concert", 1, ("concert", "live show"), ()),
)
# Broad text rules: more kinds of exams; stays after an exam don't count as exam trips.
BROAD_TEXT_RULES = (
    ("exam", 0,
     ("exam", "graduate admission", "civil service test", "provincial test", "college entrance", "test taker",
      "test center", "written test", "test admission", "interview"),
     ("college entrance is over", "finished the college entrance", "exam is over", "finished the exam",
      "done with the exam", "after the exam", "sightseeing", "vacation", "getaway")),
    *TEXT_RULES[1:],
)
TEXT_MIN_CHARS = 10
TEXT_MAX_CHARS = 500

# Sampling: target leisure share per check-in day type, in hundredths.
LEISURE_SHARE_PCT = {"Holiday": 68, "Weekend": 60, "Weekday": 32}
# Narrow sampling: quotas relative to the business count, as (numerator, denominator).
SCENE_QUOTA_RATIOS = {"exam": (1, 5), "medical": (1, 8), "concert": (0, 1)}
# Second round: cap on leisure rows per order day type, in hundredths of the type's total.
LEISURE_CAP_PCT = {"Holiday": 75, "Weekend": 65, "Weekday": 40}
# Day types: ISO weekdays that count as weekend nights.
WEEKEND_NIGHTS = (5, 6)

# Search intent lexicons (matched in lower-cased, space-normalised keywords).
SEARCH_LEISURE_TERMS = ("beach", "resort", "lake", "falls", "gardens", "temple", "family room")
SEARCH_DUTY_TERMS = ("hospital", "exam center", "conference", "business district", "station")

# Threshold grid for choosing a decision threshold: i / 100 for i in this range.
THRESHOLD_GRID = tuple(range(10, 90))
BLEND_THRESHOLD_GRID = tuple(range(10, 91))
BLEND_WEIGHT_STEPS = 20
