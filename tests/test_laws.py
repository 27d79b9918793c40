"""Laws for the queries whose results have no single SQL statement: components, sketches, features, model."""

import math

import pytest
from pyspark.sql import functions as F

import compare
from table_folders import data_dir
from tripintent.plans import queries as q

BASE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return data_dir(BASE)


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= rel * exact


def test_approx_daily_devices_within_bounds(spark, base):
    exact = dict(((d, c), (n, k)) for d, c, n, k in compare.duck(base).execute(
        "SELECT day, checkin_city, count(*), count(DISTINCT device_id) FROM page_views "
        "WHERE line = 'hotel' AND device_id IS NOT NULL AND checkin_city IS NOT NULL GROUP BY ALL").fetchall())
    got = q.approx_daily_devices(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r["day"], r["checkin_city"])]
        assert r["rows"] == n and _within(r["devices"], k)


def test_approx_dwell_quantiles_within_rank_bounds(spark, base):
    con = compare.duck(base)
    rows = con.execute(
        "SELECT page_type, stay_ms FROM page_views WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL "
        "AND event_id NOT IN ('', 'NULL') AND stay_ms IS NOT NULL").fetchall()
    from tripintent import spec
    group_of = {t: g for g, ts in spec.PAGE_GROUPS.items() for t in ts}
    values = {}
    for t, v in rows:
        if t in group_of:
            values.setdefault(group_of[t], []).append(v)
    got = {r["page_group"]: r for r in q.approx_dwell_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g]["rows"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[g][col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n)


def test_approx_bundle_counts_within_bounds(spark, base):
    exact = {r["session_id"]: r for r in q.bundle_distinct_counts(spark, base).collect()}
    act = {r["session_id"]: r for r in q.bundle_activity(spark, base).collect()}
    got = q.approx_bundle_distinct_counts(spark, base).collect()
    assert {r["session_id"] for r in got} == set(exact)
    for r in got:
        e = exact[r["session_id"]]
        assert r["event_cnt"] == act[r["session_id"]]["event_cnt"]
        for c in ("poi_cnt", "goods_cnt", "session_cnt"):
            assert _within(r[c], e[c]), (c, r, e)


def test_event_features_keep_one_row_per_view(spark, base):
    ev = q.build_event_features(spark, base)
    clean = q.clean_page_views(spark, base)
    assert ev.count() == clean.count()
    flags = [c for c in ev.columns if c.startswith("is_")]
    assert len(flags) > 60
    bad = ev.select(*[F.sum(F.when(~F.col(c).isin(0, 1), 1).otherwise(0)).alias(c) for c in flags]).first()
    assert all((v or 0) == 0 for v in bad)


def test_bundle_features_agree_with_parts(spark, base):
    b = {r["session_id"]: r for r in q.build_bundle_features(spark, base).collect()}
    for part in (q.bundle_distinct_counts, q.bundle_page_stats, q.bundle_lead_counts, q.bundle_order_measures):
        for r in part(spark, base).collect():
            row = b[r["session_id"]]
            for k, v in r.asDict().items():
                if part is q.bundle_page_stats and k.startswith("search_"):
                    k = k.replace("search_", "search_page_")  # search_cnt counts views that came from a search
                if isinstance(v, float):
                    assert math.isclose(row[k], v, rel_tol=1e-9, abs_tol=1e-9)
                else:
                    assert row[k] == v, (k, row[k], v)


def test_derived_features_add_98_columns(spark, base):
    b = q.build_bundle_features(spark, base)
    d = q.derive_model_features(spark, base)
    assert len(d.columns) - len(b.columns) == 98
    assert d.count() == b.count()
