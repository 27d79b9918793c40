"""Session linking: which earlier sessions of the same device concern the same trip.

For a run day E, an *anchor* is a session browsed on E and a *related* session is any session of
the same device browsed in [E-30, E]. They match when any of four rules holds:

1. the check-in days are equal;
2. the anchor checks in on a holiday and both check-ins have the same holiday type;
3. the hotels' city is the same and the check-ins are at most 1 day apart;
4. the hotel is the same and the check-ins are at most 3 days apart;

and the related row passes the look-back: browsed on or after E-6, or on or after the anchor's
check-in minus 14 days (30 when that check-in is a holiday). Links are directed, include the
self-link, and are not transitive.

Instead of a device self-join, which is quadratic in the rows of a busy device, each rule is an
equi-join on a selective key: (device, check-in), (device, holiday type), (device, city, check-in)
and (device, hotel, check-in), where the related side is expanded over the allowed check-in
offsets (3 and 7 copies). Work is then linear in the matches, and AQE's skew handling splits any
key that still holds a large share of rows. Run days are a column, so several days link in one
job with the same plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.joins import left_join_spread
from tripintent.operators.cleaning import in_scope_traffic
from tripintent.operators.dimensions import calendar_holidays, hotel_city
from tripintent.sources import storage

CANDIDATE_KEYS = ("session_id", "device_id", "day", "checkin_day", "poi_id")


def link_candidates(page_views: DataFrame, hotels: DataFrame, calendar: DataFrame,
                    start: date, end: date) -> DataFrame:
    """Distinct browsing records of [start, end] that linking compares.

    Adds the hotel's city and the check-in day's holiday flag and holiday type. Event ids are not
    checked; rows are not dropped for NULLs.
    """
    cand = (in_scope_traffic(page_views.where(F.col("day").between(F.lit(start), F.lit(end))))
            .select(*CANDIDATE_KEYS).distinct())
    cand = left_join_spread(cand, hotel_city(hotels), ["poi_id"])
    hol = calendar_holidays(calendar).withColumnRenamed("day", "checkin_day")
    cand = cand.join(F.broadcast(hol), "checkin_day", "left")
    return cand.select(
        *CANDIDATE_KEYS, "city",
        F.coalesce(F.col("is_holiday"), F.lit(0)).alias("checkin_is_holiday"),
        F.col("holiday_type").alias("checkin_holiday_type"),
    )


def _rule_matches(cand: DataFrame, first: date, last: date, rules: spec.LinkRules) -> DataFrame:
    """(run_day, session_id, related_session_id, rule, passes) for every rule match.

    ``passes`` tells whether some matching row combination passes the look-back.
    """
    anchors = cand.where(F.col("day").between(F.lit(first), F.lit(last)) & F.col("checkin_day").isNotNull())
    lookback = F.when(F.col("checkin_is_holiday") == 1, F.lit(rules.holiday_lookback)).otherwise(
        F.lit(rules.normal_lookback))
    anchors = anchors.select(
        F.col("day").alias("run_day"), "session_id", "device_id", "checkin_day", "poi_id", "city",
        "checkin_is_holiday", "checkin_holiday_type",
        F.least(F.date_sub("day", rules.recent_days), F.date_sub("checkin_day", lookback)).alias("min_day"),
    )
    # Links never leave a device, so only the devices that have an anchor are compared.
    related = cand.join(anchors.select("device_id").distinct(), "device_id", "left_semi").select(
        F.col("session_id").alias("related_session_id"), "device_id",
        F.col("day").alias("related_day"), "checkin_day", "poi_id", "city", "checkin_holiday_type",
    )

    def match(rule: int, a: DataFrame, a_keys: list, b: DataFrame, b_keys: list) -> DataFrame:
        a = a.select("run_day", "session_id", "min_day",
                     *[F.col(k).alias(f"k{i}") for i, k in enumerate(a_keys)]).distinct()
        b = b.select("related_session_id", "related_day",
                     *[c.alias(f"k{i}") for i, c in enumerate(b_keys)]).distinct()
        j = a.join(b, [f"k{i}" for i in range(len(a_keys))]).where(
            F.col("related_day").between(F.date_sub("run_day", rules.window_days - 1), F.col("run_day")))
        return j.select(
            "run_day", "session_id", "related_session_id", F.lit(rule).alias("rule"),
            (F.col("related_day") >= F.col("min_day")).alias("passes"),
        )

    def shifted(b: DataFrame, band: int) -> DataFrame:
        return b.withColumn("off", F.explode(F.sequence(F.lit(-band), F.lit(band))))

    rel = related.where(F.col("checkin_day").isNotNull())
    r1 = match(1, anchors, ["device_id", "checkin_day"], rel, [F.col("device_id"), F.col("checkin_day")])
    r2 = match(2, anchors.where((F.col("checkin_is_holiday") == 1) & F.col("checkin_holiday_type").isNotNull()),
               ["device_id", "checkin_holiday_type"],
               related.where(F.col("checkin_holiday_type").isNotNull()),
               [F.col("device_id"), F.col("checkin_holiday_type")])
    r3 = match(3, anchors.where(F.col("city").isNotNull()), ["device_id", "city", "checkin_day"],
               shifted(rel.where(F.col("city").isNotNull()), rules.city_band),
               [F.col("device_id"), F.col("city"), F.date_add("checkin_day", F.col("off"))])
    r4 = match(4, anchors.where(F.col("poi_id").isNotNull()), ["device_id", "poi_id", "checkin_day"],
               shifted(rel.where(F.col("poi_id").isNotNull()), rules.poi_band),
               [F.col("device_id"), F.col("poi_id"), F.date_add("checkin_day", F.col("off"))])
    return r1.unionByName(r2).unionByName(r3).unionByName(r4)


def link_pairs(cand: DataFrame, first: date, last: date, rules: spec.LinkRules = spec.LinkRules()) -> DataFrame:
    """One row per (run_day, anchor, related) pair matching some rule.

    Columns rule1..rule4 say which rules hold over any row combination of the pair; ``linked``
    says whether some matching combination passes the look-back.
    """
    m = _rule_matches(cand, first, last, rules)
    return m.groupBy("run_day", "session_id", "related_session_id").agg(
        *[F.max((F.col("rule") == k).cast("int")).alias(f"rule{k}") for k in (1, 2, 3, 4)],
        F.max(F.col("passes").cast("int")).alias("linked"),
    )


def link_sessions(cand: DataFrame, first: date, last: date,
                  rules: spec.LinkRules = spec.LinkRules()) -> DataFrame:
    """Session links of every run day in [first, last]: (day, session_id, related_session_id)."""
    pairs = link_pairs(cand, first, last, rules)
    return pairs.where(F.col("linked") == 1).select(
        F.col("run_day").alias("day"), "session_id", "related_session_id")


def link_rule_breakdown(pairs: DataFrame) -> DataFrame:
    """How many links a day has, how many each rule alone explains, and how many the look-back cut."""
    rules = [F.col(f"rule{k}") for k in (1, 2, 3, 4)]
    n_rules = rules[0] + rules[1] + rules[2] + rules[3]
    linked = F.col("linked") == 1

    def count(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return pairs.agg(
        F.count_distinct(F.when(linked, F.col("session_id"))).cast("long").alias("anchors"),
        count(linked).alias("links"),
        *[count(linked & (n_rules == 1) & (rules[k] == 1)).alias(f"only_rule{k + 1}") for k in range(4)],
        count(~linked).alias("cut_by_lookback"),
    )


def trip_components(links: DataFrame) -> DataFrame:
    """Connected components of the link graph: trips as the transitive closure of links.

    Minimum-label propagation over the undirected edges: each vertex repeatedly takes the
    smallest label among itself and its neighbours until no label changes. Each round is a join
    and a grouped minimum, and its result is checkpointed so the lineage stays one round long.
    """
    e = links.select(F.col("session_id").alias("src"), F.col("related_session_id").alias("dst"))
    edges = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()
    vertices = e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v"))).distinct()
    labels = vertices.select(F.col("v"), F.col("v").alias("label"))
    storage.ensure_checkpoint_dir(links.sparkSession)
    edges = edges.checkpoint()
    labels = labels.checkpoint()
    while True:
        proposals = edges.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), F.col("label"))
        new = labels.unionByName(proposals).groupBy("v").agg(F.min("label").alias("label")).checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "v")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("session_id"), F.col("label").alias("component_id"),
        F.col("component_size").cast("long"))
