"""Hand-built linking cases around every rule boundary (made-up sessions and devices)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tripintent.operators import linking
from tripintent.sources.tables import SCHEMAS

D = date(2024, 1, 30)

# session, device, browse day, check-in, hotel
ROWS = [
    ("A", "1", "01-30", "01-31", 1), ("B", "1", "01-17", "01-31", 9), ("C", "1", "01-16", "01-31", 1),
    ("E", "1", "01-28", "02-01", 2), ("F", "1", "01-28", "02-02", 2), ("G", "1", "01-28", "02-03", 1),
    ("H", "1", "01-28", "02-04", 1), ("N", "1", "01-30", None, 1),
    ("P", "2", "01-30", "02-09", 1), ("Q", "2", "01-10", "02-03", 9), ("R", "2", "01-09", "02-03", 9),
    ("S", "3", "01-30", "03-20", 1), ("T", "3", "01-24", "03-20", 1), ("U", "3", "01-23", "03-20", 1),
]


def _day(s):
    return None if s is None else date(2024, int(s[:2]), int(s[3:]))


def _tables(spark):
    pv = spark.createDataFrame(
        [(_day(d), datetime(2024, 1, 1), "e", s, dev, "u", 1, "hotel", "poi_detail", "ios", _day(c), "X", poi, 0,
          1, 1, 1.0, None) for s, dev, d, c, poi in ROWS], SCHEMAS["page_views"])
    hotels = spark.createDataFrame([(1, 1, "X", "tier1", None, 0, 0, "[0]", 3, 1, 1, None),
                                    (2, 1, "X", "tier1", None, 0, 0, "[0]", 3, 1, 1, None),
                                    (9, 1, "Y", "tier1", None, 0, 0, "[0]", 3, 1, 1, None)], SCHEMAS["hotels"])
    cal = spark.createDataFrame(
        [(date(2024, 2, d), "Spring", "spring_2024", 1, 0, 1, 1, 1) for d in range(3, 10)]
        + [(date(2024, 1, 31), None, None, 0, 0, 0, 3, 0)], SCHEMAS["calendar"])
    return pv, hotels, cal


def test_link_rule_cases(spark):
    pv, hotels, cal = _tables(spark)
    cand = linking.link_candidates(pv, hotels, cal, date(2023, 12, 31), D)
    links = linking.link_sessions(cand, D, D)
    got = {(r["session_id"], r["related_session_id"]) for r in links.collect()}
    want = {("A", "A"), ("A", "B"), ("A", "E"), ("A", "G"), ("P", "P"), ("P", "Q"), ("S", "S"), ("S", "T")}
    assert got == want
    assert links.where(F.col("day") != F.lit(D)).count() == 0


def test_rule_breakdown_counts_cases(spark):
    pv, hotels, cal = _tables(spark)
    cand = linking.link_candidates(pv, hotels, cal, date(2023, 12, 31), D)
    r = linking.link_rule_breakdown(linking.link_pairs(cand, D, D)).first()
    assert r["links"] == 8 and r["anchors"] == 3
    # B: rule 1 only; E: rule 3 only; G: rule 4 only; Q: rule 2 only; C, R, U: cut by the look-back.
    assert (r["only_rule2"], r["only_rule3"], r["only_rule4"]) == (1, 1, 1)
    assert r["cut_by_lookback"] == 3
