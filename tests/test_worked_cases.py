"""Small hand-built cases with known answers for the evaluation, sampling and scalar operators."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tripintent.functions import columns as C
from tripintent.operators import dimensions
from tripintent.operators import evaluation as E

SCORES = [(0.1, 0), (0.3, 0), (0.4, 1), (0.6, 0), (0.7, 1), (0.9, 1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORES, "score double, label int")


def test_isotonic_calibration_example(scored):
    got = {r["score"]: r["calibrated"] for r in E.isotonic_calibration(scored).collect()}
    assert got == pytest.approx({0.1: 0.0, 0.3: 0.0, 0.4: 0.5, 0.6: 0.5, 0.7: 1.0, 0.9: 1.0})


def test_auc_example(scored):
    r = E.roc_auc(scored).first()
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert r["auc"] == pytest.approx(8 / 9)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.2, 0)], "score double, label int")
    assert E.roc_auc(df).first()["auc"] == pytest.approx(0.75)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert E.roc_auc(df).first()["auc"] is None


def test_log_loss_example(scored):
    assert E.log_loss(scored).first()["log_loss"] == pytest.approx(0.459442, abs=1e-6)


def test_best_threshold_example(scored):
    rows = E.best_threshold(scored).collect()
    assert len(rows) == 80
    best = [r for r in rows if r["is_best"] == 1]
    assert len(best) == 1
    assert best[0]["threshold"] == 0.31
    assert best[0]["accuracy"] == pytest.approx(5 / 6)
    assert 0.5 in {r["threshold"] for r in rows}


def test_threshold_bins_are_exact_at_grid_points(spark):
    df = spark.createDataFrame([(0.29, 1), (0.3, 1), (0.31, 0)], "score double, label int")
    acc = {r["threshold"]: r["accuracy"] for r in E.best_threshold(df).collect()}
    # A score equal to a threshold is predicted 1 at that threshold and 0 just above it.
    assert acc[0.3] == pytest.approx(1 / 3)
    assert acc[0.31] == pytest.approx(0.0)
    assert acc[0.32] == pytest.approx(1 / 3)
    assert acc[0.29] == pytest.approx(2 / 3)


def test_confusion_and_report(scored):
    pred = (F.col("score") >= 0.5).cast("int")
    cm = {(r["actual"], r["predicted"]): r["samples"] for r in E.confusion_matrix(scored, pred).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rep = {r["class"]: r for r in E.class_report(scored, pred).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(4 / 6) and rep["accuracy"]["precision"] is None
    assert rep["weighted avg"]["support"] == 6


def test_best_blend_has_one_best_weight(spark):
    df = spark.createDataFrame([(a, 1 - a, y) for a, y in SCORES], "a double, b double, label int")
    rows = E.best_blend(df).collect()
    assert len(rows) == 21 and sum(r["is_best"] for r in rows) == 1
    best = [r for r in rows if r["is_best"]][0]
    # Every weight above 0.5 orders the samples like a; the lowest of them wins the tie.
    assert best["weight"] == 0.55 and best["accuracy"] == pytest.approx(5 / 6)


def _typed(spark, rows):
    return spark.createDataFrame(rows, "session_id string, label int, scene string, checkin_date_type string, "
                                       "order_date_type string")


def test_quota_half_up(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("n"))
    got = df.select("n", C.quota_half_up("n", 68, 32).alias("q")).collect()
    assert all(r["q"] == (2 * r["n"] * 68 + 32) // 64 for r in got)


def test_travel_distance_one_degree(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (8.0, 3.0, 8.0, 3.0), (12.0, 5.5, 12.0, 5.5),
                                (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(C.travel_distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()
    assert r[0]["km"] == pytest.approx(111.194996, abs=1e-6)
    assert r[1]["km"] == pytest.approx(0.0, abs=1e-6) and r[2]["km"] == pytest.approx(0.0, abs=1e-6)
    assert r[3]["km"] is None


def test_safe_ratio(spark):
    df = spark.createDataFrame([(3, 2), (3, 0), (3, None), (None, 2)], "n int, d int")
    assert [r[0] for r in df.select(C.safe_ratio("n", "d")).collect()] == [1.5, 0.0, 0.0, None]


def test_parse_point_rejects_malformed(spark):
    # Made-up home locations, including malformed ones.
    df = spark.createDataFrame([("1.5,2",), ("1.5;2",), ("",), ("x,y",), ("1,2,3",), (None,)], "h string")
    got = [r[0] for r in df.select(C.parse_point("h")).collect()]
    assert got[0]["lat"] == 1.5 and got[0]["lon"] == 2.0
    assert got[1:] == [None] * 5


def test_trip_tag_takes_first_value(spark):
    df = spark.createDataFrame([('[{"name":"TravelType","values":["couple","friends"]}]',),
                                ('[{"name": "TravelType","values":["couple"]}]',), (None,)], "tags string")
    assert [r[0] for r in df.select(C.trip_tag("tags")).collect()] == ["couple", None, None]


def test_days_before():
    from tripintent import spec
    assert spec.days_before(date(2026, 5, 31), 30) == date(2026, 5, 1)


def test_landmark_names_are_text_and_may_hold_braces(spark):
    from tripintent.operators.dimensions import scenic_landmarks
    scenic = "'landmark_type':'scenic'"
    # Made-up lists: a name with braces, one with an apostrophe (no valid JSON), a number and an empty name.
    lists = [f"[{{'landmark_name':'Gate {{East}}',{scenic}}}, {{'landmark_name':'King's Hill',{scenic}}}]",
             f"[{{'landmark_name':5,{scenic}}}, {{'landmark_name':'',{scenic}}}, {{'landmark_name':' 50% Hill',{scenic}}}]", None]
    areas = spark.createDataFrame([(1, x) for x in lists], "is_scenic_area int, landmarks string")
    assert {r[0] for r in scenic_landmarks(areas).collect()} == {"Gate {East}", " 50% Hill"}


def test_bundles_of_many_days_cover_the_training_days(monkeypatch):
    from tripintent.plans import queries
    asked = {}
    monkeypatch.setattr(queries, "_tables", lambda *_: None)
    monkeypatch.setattr(queries.storage, "new_folder", lambda *_: "made")
    monkeypatch.setattr(queries.daily, "write_event_features", lambda _, t, first, last, path: asked.update(events=(last - first).days + 1))
    monkeypatch.setattr(queries.daily, "bundle_features", lambda t, first, last, path: asked.update(anchors=(last - first).days + 1))
    queries.bundle_features_multiday(None, "")
    assert asked == {"events": 75, "anchors": 45}


def test_day_keys_convert_both_ways(spark):
    days = spark.createDataFrame([(date(2026, 2, 28), "20260230"), (date(1999, 12, 31), "x"), (None, None)], "day date, bad string")
    got = days.select(C.date_to_key("day"), C.key_to_date(C.date_to_key("day")), C.key_to_date("bad")).collect()
    assert [tuple(r) for r in got] == [(20260228, date(2026, 2, 28), None), (19991231, date(1999, 12, 31), None), (None, None, None)]


def test_a_hotel_in_several_areas_has_one_row_with_the_flags_of_all(spark):
    areas = spark.createDataFrame([(1, "a", 1, 0), (1, "b", 0, None), (1, "b", 0, None), (2, None, None, None)],
                                  "poi_id long, aoi_id string, is_university int, is_hospital int")
    for name in set(dimensions.spec.AOI_FLAG_NAMES) - set(areas.columns):
        areas = areas.withColumn(name, F.lit(0))
    got = dimensions.hotel_aoi_summary(areas).select("poi_id", "has_aoi", "is_university", "is_hospital").orderBy("poi_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 0), (2, 0, None, None)]
