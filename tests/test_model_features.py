"""The derived model features of one made-up bundle, worked out by hand, and of bundles at the edges."""

import pytest

from tripintent.operators import features

BUNDLE = {
    "session_cnt": 10, "event_cnt": 50, "checkin_day_cnt": 5, "off_checkin_cnt": 2, "ahead_checkin_cnt": 4,
    "sameday_checkin_cnt": 0, "past_checkin_cnt": 1, "city_cnt": 4, "aoi_cnt": 8, "poi_cnt": 16, "goods_cnt": 5,
    "order_cnt": 3, "search_cnt": 20, "search_scenic_cnt": 5, "travel_session_cnt": 7,
    "is_holiday_weekend_vacation": 1, "order_avg_lead": 2.5, "avg_distance": 120.0, "order_max_distance": 1000.0,
    "tier1_city_cnt": 1, "new_tier1_city_cnt": 2, "tier2_city_cnt": 3, "tier3_city_cnt": 4, "tier4_city_cnt": 0, "tier5_city_cnt": 7,
    "is_tier1_city": 0, "is_new_tier1_city": 0, "is_tier2_city": 1, "is_tier3_city": 0, "is_tier4_city": 0, "is_tier5_city": 0,
    "tourism_core_city_cnt": 1, "tourism_big_city_cnt": 2, "tourism_seasonal_city_cnt": 3,
    "university_cnt": 1, "transportation_hub_cnt": 2, "scenic_area_cnt": 3, "hospital_cnt": 4,
    "performance_sports_venue_cnt": 5, "convention_center_cnt": 6, "industrial_park_cnt": 7,
    "star3_cnt": 2, "star4_cnt": 3, "star5_cnt": 6, "is_star3": 0, "is_star4": 1, "is_star5": 0,
    "budget_cnt": 1, "express_cnt": 2, "business_cnt": 3, "theme_cnt": 4, "couple_cnt": 5, "apartment_cnt": 6, "inn_cnt": 7,
    "homestay_cnt": 8, "hostel_cnt": 9, "farmstay_cnt": 10, "family_guesthouse_cnt": 11, "guesthouse_cnt": 12,
    "resort_hotel_cnt": 13, "villa_cnt": 14, "family_cnt": 15, "esports_cnt": 16, "scarce_cnt": 17, "unique_cnt": 18,
    "lowprice_cnt": 20, "good_quality_cnt": 24,
    "king_room_cnt": 1, "single_room_cnt": 2, "double_room_cnt": 3, "triple_room_cnt": 4, "suite_cnt": 5, "standalone_cnt": 6, "dorm_cnt": 7,
    "stay_time": 200.0, "search_page_time": 10.0, "poi_list_time": 20.0, "poi_info_time": 30.0, "room_list_time": 40.0,
    "room_info_time": 50.0, "create_order_time": 24.0, "evaluate_time": 26.0,
    "search_page_cnt": 1, "poi_list_cnt": 2, "poi_info_cnt": 3, "room_list_cnt": 4, "room_info_cnt": 5, "create_order_cnt": 6, "evaluate_cnt": 7,
}

DERIVED = {
    # Timing and its crosses
    "workday_checkin_cnt": 3, "is_workday": 0, "is_order_advance": 1, "is_order_sameday": 0, "is_order_overnight": 0,
    "browse_offday_advance": 1, "browse_offday_sameday": 0, "browse_offday_overnight": 1,
    "browse_workday_advance": 1, "browse_workday_sameday": 0, "browse_workday_overnight": 1,
    "order_offday_advance": 1, "order_offday_sameday": 0, "order_offday_overnight": 0,
    "order_workday_advance": 0, "order_workday_sameday": 0, "order_workday_overnight": 0,
    # Distance bands
    "avg_distance_short": 0, "avg_distance_nearby": 1, "avg_distance_mid": 0, "avg_distance_long": 0,
    "order_max_distance_short": 0, "order_max_distance_nearby": 0, "order_max_distance_mid": 1, "order_max_distance_long": 0,
    # Cities, over 4
    "high_tier_city_cnt": 6, "high_tier_city_ratio": 1.5, "order_high_tier_city": 1,
    "low_tier_city_cnt": 11, "low_tier_city_ratio": 2.75, "order_low_tier_city": 0,
    "is_tourism_core_city_ratio": 0.25, "is_tourism_big_city_ratio": 0.5, "is_tourism_seasonal_city_ratio": 0.75,
    # Areas, over 8
    "is_university_ratio": 0.125, "is_transportation_hub_ratio": 0.25, "is_scenic_area_ratio": 0.375, "is_hospital_ratio": 0.5,
    "is_performance_sports_venue_ratio": 0.625, "is_convention_center_ratio": 0.75, "is_industrial_park_ratio": 0.875,
    # Stars and hotels, over 16
    "high_star_cnt": 11, "is_high_star": 1, "high_star_ratio": 0.6875, "low_star_ratio": 0.125,
    "is_budget_ratio": 0.0625, "is_express_ratio": 0.125, "is_business_ratio": 0.1875, "is_theme_ratio": 0.25,
    "is_couple_ratio": 0.3125, "is_apartment_ratio": 0.375, "is_inn_ratio": 0.4375, "is_homestay_ratio": 0.5,
    "is_hostel_ratio": 0.5625, "is_farmstay_ratio": 0.625, "is_family_guesthouse_ratio": 0.6875, "is_guesthouse_ratio": 0.75,
    "is_resort_hotel_ratio": 0.8125, "is_villa_ratio": 0.875, "is_family_ratio": 0.9375, "is_esports_ratio": 1.0,
    "is_scarce_ratio": 1.0625, "is_unique_ratio": 1.125, "is_lowprice_ratio": 1.25, "is_good_quality_ratio": 1.5,
    # Rooms, over 5
    "is_king_room_ratio": 0.2, "is_single_room_ratio": 0.4, "is_double_room_ratio": 0.6, "is_triple_room_ratio": 0.8,
    "is_suite_ratio": 1.0, "is_standalone_ratio": 1.2, "is_dorm_ratio": 1.4,
    # Per session, over 10
    "checkin_day_cnt_per_session": 0.5, "city_cnt_per_session": 0.4, "aoi_cnt_per_session": 0.8, "poi_cnt_per_session": 1.6,
    "goods_cnt_per_session": 0.5, "stay_time_per_session": 20.0, "order_cnt_per_session": 0.3, "search_cnt_per_session": 2.0,
    "travel_session_cnt_per_session": 0.7,
    # Page groups: dwell over 200 seconds, views over 50
    "search_time_share": 0.05, "poi_list_time_share": 0.1, "poi_info_time_share": 0.15, "room_list_time_share": 0.2,
    "room_info_time_share": 0.25, "create_order_time_share": 0.12, "evaluate_time_share": 0.13,
    "search_cnt_share": 0.02, "poi_list_cnt_share": 0.04, "poi_info_cnt_share": 0.06, "room_list_cnt_share": 0.08,
    "room_info_cnt_share": 0.1, "create_order_cnt_share": 0.12, "evaluate_cnt_share": 0.14,
    # Searches, over 20
    "plain_search_cnt": 15, "scenic_search_share": 0.25, "plain_search_share": 0.75,
}


def _derive(spark, *changes):
    """Derived features of the bundle with each set of changes, in order."""
    schema = "n int, " + ", ".join(f"{name} {'double' if isinstance(value, float) else 'bigint'}" for name, value in BUNDLE.items())
    rows = [(n, *(BUNDLE | change).values()) for n, change in enumerate(changes)]
    got = features.derive_model_features(spark.createDataFrame(rows, schema)).orderBy("n").collect()
    return [{k: v for k, v in r.asDict().items() if k not in BUNDLE and k != "n"} for r in got]


def test_all_derived_features_of_a_bundle(spark):
    got, = _derive(spark, {})
    assert len(DERIVED) == features.DERIVED_COUNT
    assert got == pytest.approx(DERIVED)


def test_distances_between_two_bands_are_in_neither(spark):
    bands = {50.0: "short", 50.5: None, 51.0: None, 51.5: "nearby", 300.0: "nearby", 300.5: None, 301.5: "mid",
             1000.0: "mid", 1000.5: "long", None: None}
    for km, got in zip(bands, _derive(spark, *[{"avg_distance": km} for km in bands])):
        assert [b for b in ("short", "nearby", "mid", "long") if got[f"avg_distance_{b}"]] == [b for b in [bands[km]] if b], km


def test_bundles_without_orders_counts_or_values(spark):
    no_order = {"order_avg_lead": None, "order_max_distance": 0.0, "is_holiday_weekend_vacation": 0}
    nothing = dict.fromkeys(("session_cnt", "event_cnt", "city_cnt", "aoi_cnt", "poi_cnt", "goods_cnt", "search_cnt", "search_scenic_cnt"), 0)
    a, b, c, d = _derive(spark, no_order, nothing | {"stay_time": 0.0}, {"budget_cnt": None}, {"order_avg_lead": -1.0})
    assert (a["is_workday"], a["order_max_distance_short"]) == (1, 1)
    assert not any(v for k, v in a.items() if k.startswith(("is_order_", "order_offday", "order_workday")))
    assert not any(v for k, v in b.items() if k.endswith(("_ratio", "_share", "_per_session")))
    assert c["is_budget_ratio"] is None and c["is_express_ratio"] == 0.125
    assert (d["is_order_overnight"], d["order_offday_overnight"], d["order_offday_advance"]) == (1, 1, 0)
