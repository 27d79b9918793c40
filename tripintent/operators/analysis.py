"""Reports over labels, scores and browsing used to understand and check the intent model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.functions.columns import contains_any, flag, page_group, valid_id
from tripintent.functions.joins import left_join_spread
from tripintent.operators.cleaning import clean_page_views
from tripintent.operators.evaluation import pearson_by_feature
from tripintent.sources import storage


def intent_share(rows: DataFrame, by: str = "checkin_date_type") -> DataFrame:
    """Leisure share of resolved labels per group."""
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("leisure_rows"),
    ).withColumn("leisure_share", F.col("leisure_rows") / F.col("rows"))


def scene_distribution(rows: DataFrame) -> DataFrame:
    """Share of each scene within each label class."""
    per = rows.groupBy("label", "scene").agg(F.count(F.lit(1)).alias("rows"))
    # One row per (label, scene): the window sees a handful of rows per label.
    total = F.sum("rows").over(Window.partitionBy("label"))
    return per.withColumn("share", F.col("rows") / total)


def survey_samples(survey_answers: DataFrame) -> DataFrame:
    """Distinct (session_id, label) pairs of answered surveys; label is the surveyed intention."""
    return (survey_answers.where(F.col("session_id").isNotNull() & F.col("survey_intention").isNotNull())
            .select("session_id", F.col("survey_intention").alias("label")).distinct())


SURVEY_FEATURES = ("event_cnt", "poi_cnt", "stay_time", "search_cnt", "avg_lead", "weekend_checkin")


def session_browsing_features(page_views: DataFrame, calendar: DataFrame, sessions: DataFrame) -> DataFrame:
    """Simple per-session browsing features over all page view rows of the given sessions.

    Rows of other sessions are dropped by a semi join before any aggregation.
    """
    rows = page_views.join(sessions.select("session_id").distinct(), "session_id", "left_semi")
    weekend = calendar.groupBy(F.col("day").alias("checkin_day")).agg(F.max("is_weekend").alias("wk"))
    rows = rows.join(F.broadcast(weekend), "checkin_day", "left")
    return rows.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("double").alias("event_cnt"),
        F.count_distinct("poi_id").cast("double").alias("poi_cnt"),
        (F.coalesce(F.sum(F.coalesce("stay_ms", F.lit(0.0))), F.lit(0.0)) / 1000.0).alias("stay_time"),
        F.count(F.when(F.col("page_type").isin(*spec.PAGE_GROUPS["search"]), F.lit(1))).cast("double").alias("search_cnt"),
        F.avg(F.datediff("checkin_day", "day")).alias("avg_lead"),
        F.max("wk").cast("double").alias("weekend_checkin"),
    )


def survey_feature_correlations(samples: DataFrame, features: DataFrame,
                                names: tuple[str, ...] = SURVEY_FEATURES) -> DataFrame:
    """Pearson correlation of each browsing feature with the surveyed intention, ranked by strength."""
    joined = samples.join(features, "session_id", "left")
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
                                  for n in names]))
    long = joined.select(F.col("label").cast("double").alias("y"), stacked.alias("f")).select("f.feature", "f.value", "y")
    return pearson_by_feature(long)


def label_correlations(labelled: DataFrame, names: Sequence[str]) -> DataFrame:
    """Signed Pearson correlation of each named column with the label, over its non-NULL rows.

    Every name gets a row; the correlation is NULL below two pairs or when a side is constant. Ranks follow
    the correlation rounded to 6 decimals, highest first and NULLs last, then the name.
    """
    label = F.col("label").cast("double")
    long = labelled.select(label.alias("y"), *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        "y", list(names), "feature", "value")
    found = pearson_by_feature(long).drop("rank")
    wanted = labelled.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    # One row per feature: the ranking window sees a short list.
    order = Window.orderBy((F.round("correlation", 6) + 0.0).desc_nulls_last(), "feature")
    return wanted.join(found, "feature", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation",
        F.row_number().over(order).alias("rank"))


def survey_agreement(answers: DataFrame, model_labels: DataFrame) -> DataFrame:
    """How many survey answers got a model label and how often the two agree, per method and class."""
    a = (answers.where(F.col("session_id").isNotNull() & F.col("survey_type").isNotNull()
                       & F.col("survey_intention").isNotNull())
         .select("session_id", "survey_type", "survey_intention").distinct())
    j = a.join(model_labels.select("session_id", F.col("label").alias("model_label")), "session_id", "left")
    out = j.groupBy("survey_type", "survey_intention").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count("model_label").alias("labelled"),
        F.count(F.when(F.col("model_label") == F.col("survey_intention"), F.lit(1))).alias("agreeing"))
    return out.select(
        "survey_type", "survey_intention", "answers", "labelled",
        (F.col("answers") - F.col("labelled")).alias("unlabelled"), "agreeing",
        F.when(F.col("labelled") > 0, F.col("agreeing") / F.col("labelled")).alias("match_rate"))


def ad_bounce_sessions(page_views: DataFrame, channel_touches: DataFrame, ad_channel: str = spec.PAID_AD_CHANNEL) -> DataFrame:
    """Advertising-driven sessions whose hotel views never leave one page type (a noise filter).

    A session is ad-driven when one of its hotel views carries an event id attributed to external
    advertising; it bounces when all its hotel views have the same page type (NULL counts as one).
    """
    ads = (channel_touches.where(F.col("channel") == ad_channel).select("event_id").distinct()
           .withColumn("is_ad", F.lit(1)))
    rows = page_views.where((F.col("line") == "hotel") & valid_id("event_id")).select(
        "session_id", "day", "event_id", "page_type")
    rows = left_join_spread(rows, ads, ["event_id"])
    per = rows.groupBy("session_id").agg(
        F.min("day").alias("first_day"), F.count(F.lit(1)).alias("rows"),
        F.max("is_ad").alias("is_ad"),
        (F.count_distinct("page_type") + F.max(F.col("page_type").isNull().cast("int"))).alias("types"),
        F.max("page_type").alias("page_type"))
    return per.where((F.col("is_ad") == 1) & (F.col("types") == 1)).select("session_id", "first_day", "rows", "page_type")


def merchant_like_users(page_views: DataFrame, order_events: DataFrame, first, last,
                        min_views: int = 40, max_hotels: int = 3) -> DataFrame:
    """Devices that view few hotels very often in the window without ordering (a noise filter)."""
    window = F.col("day").between(F.lit(first), F.lit(last))
    views = (page_views.where(window & (F.col("line") == "hotel") & F.col("poi_id").isNotNull()
                              & F.col("device_id").isNotNull())
             .groupBy("device_id").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("poi_id").alias("hotels")))
    views = views.where((F.col("views") >= min_views) & (F.col("hotels") <= max_hotels))
    orders = (order_events.where(window & (F.col("is_order") == 1) & F.col("device_id").isNotNull())
              .groupBy("device_id").agg(F.count_distinct("order_id").alias("orders")))
    out = views.join(orders, "device_id", "left").fillna(0, subset=["orders"])
    return out.where(F.col("orders") == 0).select("device_id", "views", "hotels", F.col("orders").cast("long"))


def normalize_text(c: Column) -> Column:
    """Lower-cased text with every run of white space collapsed to one space."""
    return F.regexp_replace(F.lower(c), r"\s+", " ")


def search_intent_terms(views: DataFrame, searches: DataFrame,
                        leisure=spec.SEARCH_LEISURE_TERMS, duty=spec.SEARCH_DUTY_TERMS) -> DataFrame:
    """Per session: its logged searches and how many name leisure or duty terms.

    Terms are counted per query id first, so a reused id with many texts joins each session once.
    """
    sessions = views.select("session_id").distinct()
    qids = views.where(F.col("query_id").isNotNull()).select("session_id", "query_id").distinct()
    texts = searches.where(F.col("query_id").isNotNull()).select(
        "query_id", normalize_text(F.col("keywords")).alias("kw")).distinct()
    terms = texts.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(contains_any("kw", leisure), F.lit(1))).alias("leisure_terms"),
        F.count(F.when(contains_any("kw", duty), F.lit(1))).alias("duty_terms"))
    counts = ["queries", "leisure_terms", "duty_terms"]
    per = qids.join(terms, "query_id").groupBy("session_id").agg(*[F.sum(c).alias(c) for c in counts])
    return left_join_spread(sessions, per, ["session_id"]).fillna(0, subset=counts)


def rule_baseline(distances: DataFrame, hotels: DataFrame, calendar: DataFrame, far_km: float = 50.0) -> DataFrame:
    """The older rule classifier: far trips to touristic places or on off-days are leisure.

    ``distances`` holds session_id, event_id, poi_id, checkin_day and distance_km.
    """
    tour = hotels.where(F.col("poi_type") == 1).groupBy("poi_id").agg(
        F.max(F.coalesce(F.size("city_tourism") > 0, F.lit(False)).cast("int")).alias("touristic"))
    off = calendar.groupBy(F.col("day").alias("checkin_day")).agg(
        F.max(((F.col("is_weekend") == 1) | (F.col("is_holiday") == 1)).cast("int")).alias("off_day"))
    d = left_join_spread(distances, tour, ["poi_id"]).join(F.broadcast(off), "checkin_day", "left")
    far = F.col("distance_km") > far_km
    leisure = far & ((F.col("touristic") == 1) | (F.col("off_day") == 1))
    label = F.when(F.col("distance_km").isNull(), F.lit(None)).when(leisure, 1).when(far, 0).otherwise(0)
    reason = (F.when(F.col("distance_km").isNull(), "unknown").when(leisure, "leisure")
              .when(far, "intercity_necessary").otherwise("local_necessary"))
    return d.select("session_id", "event_id", "distance_km", label.cast("int").alias("label"), reason.alias("reason"))


def approx_daily_devices(page_views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, destination city): exact hotel-view rows and an estimate of distinct devices."""
    rows = page_views.where((F.col("line") == "hotel") & F.col("device_id").isNotNull()
                            & F.col("checkin_city").isNotNull())
    return rows.groupBy("day", "checkin_city").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("device_id", rsd).alias("devices"))


def approx_dwell_quantiles(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per page group: exact row count and approximate median and 90th percentile of dwell."""
    rows = views.where(F.col("stay_ms").isNotNull()).withColumn("page_group", page_group("page_type"))
    q = F.percentile_approx("stay_ms", [0.5, 0.9], accuracy)
    out = rows.where(F.col("page_group").isNotNull()).groupBy("page_group").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("page_group", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def intent_funnel(traffic: DataFrame, orders: DataFrame, first: date, last: date) -> DataFrame:
    """Per day of [first, last] and label of the traffic: sessions, devices, and how far their orders got.

    A session counts as ordered, paid or stayed when any of its labelled order rows, of any day, says so.
    ``amount`` takes each distinct order once, at its largest amount. Unlabelled traffic is a group of its own.
    """
    none = -1
    rows = traffic.where(F.col("day").between(F.lit(first), F.lit(last))) \
        .withColumn("intention", F.coalesce("intention", F.lit(none)))
    devices = rows.groupBy("day", "intention").agg(F.count_distinct("device_id").alias("devices"))
    sessions = rows.select("day", "intention", "session_id").distinct()
    reached = orders.groupBy("session_id").agg(
        *[F.max(flag(F.col(c) == 1)).alias(c) for c in ("is_order", "is_pay", "is_consume")])
    counts = sessions.join(reached, "session_id", "left").groupBy("day", "intention").agg(
        F.count(F.lit(1)).alias("sessions"), *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(out)
            for c, out in (("is_order", "ordered"), ("is_pay", "paid"), ("is_consume", "stayed"))])
    placed = orders.where("is_order = 1").groupBy("session_id", "order_id").agg(F.max("order_amt").alias("amt"))
    amounts = (sessions.join(placed, "session_id").groupBy("day", "intention", "order_id").agg(F.max("amt").alias("amt"))
               .groupBy("day", "intention").agg(F.sum("amt").alias("amount")))
    out = counts.join(devices, ["day", "intention"]).join(amounts, ["day", "intention"], "left")
    return out.select("day", F.nullif("intention", F.lit(none)).alias("intention"), "sessions", "devices", "ordered",
                      "paid", "stayed", F.coalesce("amount", F.lit(0)).cast("decimal(30,4)").alias("amount"))


def review_cases(answers: DataFrame, scores: DataFrame, page_views: DataFrame, searches: DataFrame,
                 order_events: DataFrame) -> DataFrame:
    """Surveyed sessions whose newest score contradicts the user's answer, with what they did, for manual review.

    Sessions with contradicting answers are left out. Keywords are those of searches that a view names on the
    same day; short query ids are placeholders and name none.
    """
    answered = (answers.where(F.col("survey_intention").isNotNull()).groupBy("session_id")
                .agg(F.min("survey_intention").alias("survey_intention"), F.max("survey_intention").alias("other"))
                .where("survey_intention = other").drop("other"))
    newest = scores.join(answered, "session_id").groupBy("session_id", "survey_intention").agg(
        F.max(F.struct("score_day", "intention", "intention_prob")).alias("s"))
    cases = storage.stored(newest.select("session_id", "survey_intention", "s.intention", "s.intention_prob", "s.score_day")
                                .where("intention != survey_intention"))
    views = storage.stored(clean_page_views(page_views.join(cases, "session_id", "left_semi"))
                                .select("session_id", "day", "poi_id", "checkin_day", "query_id").distinct())
    behaviour = views.groupBy("session_id").agg(
        F.count_distinct("poi_id").alias("hotels"), F.array_sort(F.collect_set("checkin_day")).alias("checkin_days"))
    named = views.where(F.length("query_id") >= spec.MIN_QUERY_ID_LENGTH).select("session_id", "day", "query_id").distinct()
    keywords = (searches.where("keywords != ''").join(named, ["day", "query_id"]).groupBy("session_id")
                .agg(F.array_sort(F.collect_set("keywords")).alias("keywords")))
    ordered = order_events.where("is_order = 1").select("session_id").distinct().withColumn("ordered", F.lit(1))
    out = cases.join(behaviour, "session_id", "left").join(keywords, "session_id", "left").join(ordered, "session_id", "left")
    return out.select("session_id", "survey_intention", "intention", "intention_prob", "score_day",
                      F.coalesce("hotels", F.lit(0)).cast("long").alias("hotels"),
                      F.coalesce("checkin_days", F.array().cast("array<date>")).alias("checkin_days"),
                      F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
                      F.coalesce("ordered", F.lit(0)).alias("ordered"))
