"""Daily jobs over several days: a range equals single days, and a stopped chain resumes to the same tables."""

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from tripintent import spec
from tripintent.operators import analysis, features
from tripintent.plans import daily
from tripintent.sources import sinks, storage
from tripintent.sources.tables import Tables

D = spec.RUN_DAY


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_bundles_of_a_range_equal_those_of_single_days(spark):
    t = Tables(spark, data_dir("sf0.001"))
    first = spec.days_before(D, 2)
    stored = storage.new_folder(spark, "test-events")
    daily.write_event_features(spark, t, spec.days_before(first, spec.WINDOW_DAYS - 1), spec.days_before(D, 1), stored)
    daily.build_event_features(spark, t, D, stored)
    fresh = storage.materialize(daily.bundle_features(t, first, D))
    assert len(fresh.columns) == 2 + 166
    assert _rows(daily.bundle_features(t, first, D, stored)) == _rows(fresh)
    for back in range(3):
        day = spec.days_before(D, back)
        assert _rows(daily.bundle_features(t, day, day, stored)) == _rows(fresh.where(F.col("day") == F.lit(day)))


def test_bundles_are_joined_in_a_small_plan(spark):
    bundle = daily.bundle_features(Tables(spark, data_dir("sf0.001")), D, D)
    plan = bundle._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan.splitlines()) < 60


def test_long_ids_are_left_behind_before_wide_flags_are_joined(spark, monkeypatch):
    enrich, joined = features.event_features, {}

    def note(views, dims, first, last, parts, *rest):
        joined.update(dict.fromkeys(parts, set(views.columns)))
        return enrich(views, dims, first, last, parts, *rest)

    monkeypatch.setattr(features, "event_features", note)
    daily.bundle_features(Tables(spark, data_dir("sf0.001")), D, D)
    assert "event_id" in joined["channel"]
    for part in ("user", "hotel", "room"):
        assert not joined[part] & {"event_id", "query_id", "device_id", "home_location", "order_key"}


def test_a_daily_run_reduces_only_the_new_day(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    warehouse, before = storage.new_folder(spark, "test-daily"), spec.days_before(D, 1)
    written = []
    keep = sinks.overwrite_partitions

    def note(df, path, partition_by, schema=None, replaces=(), **rest):
        written.append((path.removeprefix(f"{warehouse}/"), list(replaces)))
        keep(df, path, partition_by, schema, replaces, **rest)

    monkeypatch.setattr(sinks, "overwrite_partitions", note)
    daily.score_days(spark, t, t.published_model, before, before, warehouse, "first")
    assert len(dict(written)["session_days/measures"]) == spec.WINDOW_DAYS
    written.clear()
    daily.score_days(spark, t, t.published_model, D, D, warehouse, "second")
    parts = [f"session_days/{name}" for name in ("viewers", "event_ids", "values", "measures")]
    assert written[:5] == [(name, [D]) for name in ("event_features", *parts)]
    stored = sinks.read_table(spark, f"{warehouse}/bundle_features").where(F.col("day") == F.lit(D))
    assert _rows(stored) == _rows(daily.bundle_features(t, D, D))


def test_a_day_never_sees_later_stays(spark):
    t = Tables(spark, data_dir("sf0.01"))
    first = spec.days_before(D, 20)
    ranged = daily.stay_nights(t, first, D)
    assert _rows(ranged.where(F.col("day") == F.lit(first))) == _rows(daily.stay_nights(t, first, first))
    until = t.stays.where(F.col("day") <= F.lit(first))
    from tripintent.operators.dimensions import stay_history
    assert _rows(stay_history(until, t.calendar, first)) == _rows(stay_history(t.stays, t.calendar, first))


def test_funnel_counts_sessions_once_and_orders_at_their_largest_amount(spark):
    traffic = spark.createDataFrame(
        [(D, "s1", "d1", 1), (D, "s1", "d1", 1), (D, "s2", "d1", 1), (D, "s3", "d2", None)],
        "day date, session_id string, device_id string, intention int")
    orders = spark.createDataFrame(
        [("s1", 7, 1, 0, 0, "10.5"), ("s1", 7, 1, 0, 0, "12.0"), ("s2", 7, 1, 0, 0, "11.0"), ("s1", 7, 0, 1, 0, None),
         ("s3", 8, 1, 0, 0, None), ("s9", 9, 1, 1, 1, "99.0")],
        "session_id string, order_id long, is_order int, is_pay int, is_consume int, amt string") \
        .withColumn("order_amt", F.col("amt").cast("decimal(20,4)"))
    got = {r["intention"]: tuple(r)[2:] for r in analysis.intent_funnel(traffic, orders, D, D).collect()}
    assert {k: (*v[:5], float(v[5])) for k, v in got.items()} == {1: (2, 1, 2, 1, 0, 12.0), None: (1, 1, 1, 0, 0, 0.0)}


def test_label_correlations_rank_every_feature(spark):
    rows = spark.createDataFrame([(0, 1.0, 5.0, 0.1, None), (1, 2.0, 4.0, 0.1, None), (1, 2.0, None, 0.1, 3.0)],
                                 "label int, up double, down double, same double, rare double")
    got = [(r["feature"], r["pairs"], r["correlation"], r["rank"])
           for r in analysis.label_correlations(rows, ["same", "rare", "up", "down"]).orderBy("rank").collect()]
    assert [(g[0], g[1], g[3]) for g in got] == [("up", 3, 1), ("down", 2, 2), ("rare", 1, 3), ("same", 3, 4)]
    assert got[0][2] == pytest.approx(1.0) and got[1][2] == pytest.approx(-1.0) and got[2][2] is got[3][2] is None
