"""Named queries: each takes a Spark session and the folder holding the input tables.

Every query reads the tables under ``base`` with their declared schemas and runs for the default
run day ``spec.RUN_DAY``; the daily jobs in ``plans.daily`` take any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent import spec
from tripintent.operators import analysis, bundles, cleaning, dimensions, enrich, features, labels, linking
from tripintent.plans import daily, modelling
from tripintent.sources import ingest, sinks, storage
from tripintent.sources.tables import Tables, table_path
from tripintent.streaming import views

D = spec.RUN_DAY
WINDOW_START = spec.days_before(D, spec.WINDOW_DAYS - 1)
WEEK_START = spec.days_before(D, 6)


def configure(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on: adaptive execution with skew-join splitting."""
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        spark.conf.set(key, value)


def _tables(spark: SparkSession, base: str) -> Tables:
    configure(spark)
    return Tables(spark, base)


# ---------------------------------------------------------------- cleaning and dimensions

def clean_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned hotel page views of the run day."""
    t = _tables(spark, base)
    return cleaning.clean_page_views(t.day("page_views", D))


def in_scope_orders(spark: SparkSession, base: str) -> DataFrame:
    """Stay orders that count as domestic hotel stays."""
    return cleaning.in_scope_orders(_tables(spark, base).stays)


def valid_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews usable for weak labels, by source."""
    return cleaning.valid_reviews(_tables(spark, base).reviews)


def event_id_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily event id audit of the three tables that carry event ids."""
    t = _tables(spark, base)
    return cleaning.event_id_quality({
        "page_views": t.page_views.select("day", "event_id"),
        "order_events": t.order_events.select("day", "event_id"),
        "channel_touches": t.channel_touches.select("day", "event_id"),
    })


def collapse_calendar(spark: SparkSession, base: str) -> DataFrame:
    """One calendar row per day."""
    return dimensions.collapse_calendar(_tables(spark, base).calendar)


def hotel_profile(spark: SparkSession, base: str) -> DataFrame:
    """Star, type, tag and value flags per hotel."""
    return dimensions.hotel_profile(_tables(spark, base).hotels)


def city_profile(spark: SparkSession, base: str) -> DataFrame:
    """Tier and tourism flags per city."""
    return dimensions.city_profile(_tables(spark, base).hotels)


def hotel_aoi_flags(spark: SparkSession, base: str) -> DataFrame:
    """Area flags per hotel and area."""
    return dimensions.hotel_aoi_flags(_tables(spark, base).hotel_areas)


def room_profile(spark: SparkSession, base: str) -> DataFrame:
    """Room-type flags per goods item."""
    return dimensions.room_profile(_tables(spark, base).rooms)


def user_profile_flags(spark: SparkSession, base: str) -> DataFrame:
    """User flags per daily snapshot."""
    return dimensions.user_profile_flags(_tables(spark, base).user_snapshots)


def stay_history(spark: SparkSession, base: str) -> DataFrame:
    """Room nights per user over the year up to the run day."""
    t = _tables(spark, base)
    return dimensions.stay_history(t.stays, t.calendar, D)


def scenic_landmarks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct scenic landmark names."""
    return dimensions.scenic_landmarks(_tables(spark, base).hotel_areas)


# ---------------------------------------------------------------- linking

def link_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Browsing records of the 31-day window that linking compares."""
    t = _tables(spark, base)
    return linking.link_candidates(t.page_views, t.hotels, t.calendar, WINDOW_START, D)


def _links(t: Tables) -> DataFrame:
    return daily.session_links(t, D, D)


def build_session_links(spark: SparkSession, base: str) -> DataFrame:
    """Daily job: writes the run day's session links and returns the stored partition."""
    t = _tables(spark, base)
    path = storage.new_folder(spark, "session_links")
    out = daily.build_session_links(spark, t, D, path)
    return out.select("session_id", "related_session_id", "day")


def link_rule_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Links of the run day, with the share each rule alone explains and what the look-back cut."""
    t = _tables(spark, base)
    cand = storage.stored(linking.link_candidates(t.page_views, t.hotels, t.calendar, WINDOW_START, D))
    return linking.link_rule_breakdown(linking.link_pairs(cand, D, D))


def trip_components(spark: SparkSession, base: str) -> DataFrame:
    """Trips as connected components of the run day's link graph."""
    return linking.trip_components(_links(_tables(spark, base)))


# ---------------------------------------------------------------- bundles

def _bundle_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    links = _links(t)
    views = bundles.linked_only(t.window("page_views", WINDOW_START, D), links)
    return links, storage.stored(cleaning.clean_page_views(views))


def _anchor_rows(df: DataFrame) -> DataFrame:
    return df.drop("day")


def bundle_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor of the run day: linked sessions, hotels, events and dwell."""
    links, events = _bundle_inputs(_tables(spark, base))
    return _anchor_rows(bundles.bundle_activity(links, events))


def bundle_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor of the run day: seven exact distinct counts."""
    t = _tables(spark, base)
    links, events = _bundle_inputs(t)
    return _anchor_rows(bundles.bundle_distinct_counts(
        links, events, dimensions.hotel_city(t.hotels), t.hotel_areas))


def bundle_date_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor of the run day: distinct check-in days by calendar type."""
    t = _tables(spark, base)
    links, events = _bundle_inputs(t)
    return _anchor_rows(bundles.bundle_date_type_counts(links, events, dimensions.checkin_calendar(t.calendar)))


def bundle_lead_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor of the run day: distinct check-in days by sign of the lead time."""
    links, events = _bundle_inputs(_tables(spark, base))
    return _anchor_rows(bundles.bundle_lead_counts(links, events))


def bundle_page_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor of the run day: dwell and rows per page group."""
    links, events = _bundle_inputs(_tables(spark, base))
    return _anchor_rows(bundles.bundle_page_stats(links, events))


# ---------------------------------------------------------------- enrichment

def _clean(t: Tables, first, last) -> DataFrame:
    return cleaning.clean_page_views(t.window("page_views", first, last))


def checkin_calendar_flags(spark: SparkSession, base: str) -> DataFrame:
    """Calendar flags and lead time of each cleaned view of the last seven days."""
    t = _tables(spark, base)
    views = _clean(t, WEEK_START, D).select("day", "session_id", "event_id", "checkin_day").distinct()
    return enrich.checkin_calendar_flags(views, t.calendar)


def scenic_searches(spark: SparkSession, base: str) -> DataFrame:
    """Searches of the run day whose text names a scenic landmark."""
    t = _tables(spark, base)
    return enrich.scenic_searches(t.searches, dimensions.scenic_landmarks(t.hotel_areas), D, D).drop("day")


def view_search_flags(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned views of the run day that came from a logged (and possibly scenic) search."""
    t = _tables(spark, base)
    views = _clean(t, D, D).select("day", "session_id", "event_id", "query_id").distinct()
    scenic = enrich.scenic_searches(t.searches, dimensions.scenic_landmarks(t.hotel_areas), D, D)
    return enrich.view_search_flags(views, scenic).drop("day")


def view_order_flags(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned views of the run day whose session ordered the same hotel and goods that day."""
    t = _tables(spark, base)
    views = _clean(t, D, D).select("day", "session_id", "event_id", "poi_id", "goods_id").distinct()
    out = enrich.view_order_flags(views, enrich.day_orders(t.order_events, D, D),
                                  dimensions.hotel_city(t.hotels), t.hotel_areas)
    return out.drop("day")


def channel_flags(spark: SparkSession, base: str) -> DataFrame:
    """Paid-advertising and social-platform flags per page view event."""
    return enrich.channel_flags(_tables(spark, base).channel_touches)


def cross_business_views(spark: SparkSession, base: str) -> DataFrame:
    """Hotel views of the run day whose device also browsed tickets or packages for the same city."""
    t = _tables(spark, base)
    views = _clean(t, D, D).select("day", "session_id", "event_id", "device_id", "checkin_city").distinct()
    return enrich.cross_business_views(views, t.page_views, D, D).drop("day")


def attach_user_flags(spark: SparkSession, base: str) -> DataFrame:
    """Value tiers and membership bands of each cleaned view of the last seven days."""
    t = _tables(spark, base)
    views = _clean(t, WEEK_START, D).select("session_id", "event_id", "day", "user_key", "user_id").distinct()
    return enrich.attach_user_flags(views, t.user_snapshots, spec.MEMBER_FLOOR)


def travel_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance from each viewer's home to the viewed hotel on the run day."""
    t = _tables(spark, base)
    views = _clean(t, D, D).select("day", "session_id", "event_id", "user_key", "poi_id").distinct()
    homes = enrich.user_home(t.user_snapshots.where(F.col("day") == F.lit(D)))
    out = enrich.travel_distance(views, homes, enrich.hotel_location(t.hotels))
    return out.select("session_id", "event_id", "user_key", "poi_id", "distance_km")


# ---------------------------------------------------------------- weak labels and sampling

SAMPLE_COLUMNS = ("session_id", "label", "scene", "checkin_date_type", "order_date_type")


def _review_rows(t: Tables) -> DataFrame:
    return labels.reviews_to_sessions(t.reviews, t.stays, t.order_events)


def _date_typed(t: Tables) -> DataFrame:
    rows = _review_rows(t)
    return labels.sample_date_types(labels.label_from_tags_strict(rows), labels.label_from_text(rows), t.calendar)


def review_trip_tags(spark: SparkSession, base: str) -> DataFrame:
    """The first trip type in each review's tag text."""
    return labels.review_trip_tags(_tables(spark, base).reviews)


def reviews_to_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Genuine reviews tied to the booking sessions of their orders."""
    return _review_rows(_tables(spark, base))


def label_from_tags(spark: SparkSession, base: str) -> DataFrame:
    """Broad weak labels from trip-type tags."""
    return labels.label_from_tags(_review_rows(_tables(spark, base)))


def label_from_tags_strict(spark: SparkSession, base: str) -> DataFrame:
    """Narrow weak labels: tags confirmed by the review text."""
    return labels.label_from_tags_strict(_review_rows(_tables(spark, base)))


def label_from_text(spark: SparkSession, base: str) -> DataFrame:
    """Weak labels from review text alone."""
    return labels.label_from_text(_review_rows(_tables(spark, base)))


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose narrow weak labels disagree."""
    rows = _review_rows(_tables(spark, base))
    return labels.label_conflicts(labels.label_from_tags_strict(rows).unionByName(labels.label_from_text(rows)))


def sample_date_types(spark: SparkSession, base: str) -> DataFrame:
    """One resolved label per session with check-in and order day types."""
    return _date_typed(_tables(spark, base))


def intent_share(spark: SparkSession, base: str) -> DataFrame:
    """Leisure share of resolved labels by check-in day type."""
    return analysis.intent_share(_date_typed(_tables(spark, base)))


def scene_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Share of each scene within each label class."""
    return analysis.scene_distribution(_date_typed(_tables(spark, base)))


# ---------------------------------------------------------------- surveys

def survey_feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Browsing features ranked by their correlation with the surveyed intention."""
    t = _tables(spark, base)
    samples = analysis.survey_samples(t.survey_answers)
    feats = analysis.session_browsing_features(t.page_views, t.calendar, samples)
    return analysis.survey_feature_correlations(samples, feats)


# ---------------------------------------------------------------- event and bundle features

def build_event_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily job: writes the run day's cleaned hotel views with every enrichment column; returns them."""
    t = _tables(spark, base)
    return daily.build_event_features(spark, t, D, storage.new_folder(spark, "event_features"))


def _linked_events(t: Tables, parts: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The run day's links and the linked sessions' views with the parts of the enrichment a roll-up needs."""
    links = _links(t)
    return links, daily.event_features(t, WINDOW_START, D, parts, links)


def _bundle_maxima_and_sums(t: Tables, parts: tuple[str, ...], measures: dict) -> DataFrame:
    links, events = _linked_events(t, parts)
    rolled = bundles.rollup_measures(links, events, measures).select("day", "session_id", *measures)
    return _anchor_rows(bundles.with_anchors(links, rolled))


def bundle_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor: sums of the hotel, city, area, room, search, channel, order and cross-business flags."""
    parts = ("hotel", "room", "search", "channel", "order", "cross")
    return _bundle_maxima_and_sums(_tables(spark, base), parts, features.flag_counts())


def bundle_user_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor: the maximum of each user profile, value, membership and persona flag."""
    return _bundle_maxima_and_sums(_tables(spark, base), ("user",), features.user_flags())


def bundle_order_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor: the maximum of calendar, hotel, city, area, room, search, channel and cross flags on order rows."""
    parts = ("calendar", "hotel", "room", "search", "channel", "order", "cross")
    flags = features.order_flags()
    return _bundle_maxima_and_sums(_tables(spark, base), parts, flags).fillna(0, subset=list(flags))


def bundle_order_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor: mean lead and distance, holiday-night share, and lead and distance of ordered views."""
    t = _tables(spark, base)
    links, events = _linked_events(t, ("order", "distance"))
    return _anchor_rows(features.bundle_order_measures(links, storage.stored(events), daily.stay_nights(t, D, D)))


def build_bundle_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily job: writes the 166 bundle features of each anchor session of the run day; returns them."""
    t = _tables(spark, base)
    return daily.build_bundle_features(spark, t, D, storage.new_folder(spark, "bundle_features"))


def bundle_features_multiday(spark: SparkSession, base: str) -> DataFrame:
    """The 166 bundle features of every anchor of the training days, computed in one job from stored events.

    Each day's rows equal those of the daily job.
    """
    t = _tables(spark, base)
    stored = storage.new_folder(spark, "event_features")
    first = spec.days_before(D, modelling.TRAINING_DAYS - 1)
    daily.write_event_features(spark, t, spec.days_before(first, spec.WINDOW_DAYS - 1), D, stored)
    return daily.bundle_features(t, first, D, stored)


def derive_model_features(spark: SparkSession, base: str) -> DataFrame:
    """The run day's bundle features with the 98 derived model features added."""
    return daily.model_inputs(_tables(spark, base), D, D)


# ---------------------------------------------------------------- production chain

def score_day_table(spark: SparkSession, base: str) -> DataFrame:
    """Daily job: scores the run day's stored bundles with the published model; returns the stored scores.

    The scoring step runs twice, as after a repeated start, and leaves one set of rows.
    """
    t = _tables(spark, base)
    warehouse = storage.new_folder(spark, "warehouse")
    daily.score_days(spark, t, t.published_model, D, D, warehouse, "daily")
    return daily.score_stored_day(spark, t.published_model, D, warehouse)


def _labelled_week(t: Tables) -> str:
    warehouse = storage.new_folder(t.spark, "warehouse")
    daily.score_days(t.spark, t, t.published_model, WEEK_START, D, warehouse, "week", restate=True)
    return warehouse


def run_week_chain(spark: SparkSession, base: str) -> DataFrame:
    """Runs features, links, scores and both restatements for seven days in order; reports the stored labels."""
    return daily.label_summary(spark, _labelled_week(_tables(spark, base)))


def output_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The columns of all output tables with type, comment and partitioning, and how much of the run day is filled."""
    return daily.output_dictionary(spark, _labelled_week(_tables(spark, base)), D)


# ---------------------------------------------------------------- model


def publish_blend(spark: SparkSession, base: str) -> DataFrame:
    """Blends the main model and the challenger, saves the blend and scores the tuning and test rows with the copy."""
    blend = modelling.publish_blend(spark, base, D, storage.new_folder(spark, "blend"))
    rows = modelling.training_data(_tables(spark, base), D).where(F.col("split").isin("tune", "test"))
    return blend.score(rows).select(
        "session_id", "day", "split", "label", "main", "challenger", F.lit(blend.weight).alias("weight"),
        F.lit(blend.threshold).alias("threshold"), "blended", "predicted")


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the run day's anchors before and after saving and reloading the model."""
    _tables(spark, base)
    return modelling.model_roundtrip(spark, base, D)


def survey_validation(spark: SparkSession, base: str) -> DataFrame:
    """Main model, challenger and blend checked against interview answers."""
    _tables(spark, base)
    return modelling.survey_validation(spark, base, D)


def backfill_session_links(spark: SparkSession, base: str) -> DataFrame:
    """Rebuilds the links of each run day of the last week, one resumable run per day."""
    t = _tables(spark, base)
    warehouse = storage.new_folder(spark, "warehouse")
    out = daily.backfill_session_links(spark, t, WEEK_START, D, f"{warehouse}/session_links", "backfill", warehouse)
    return out.select("day", "session_id", "related_session_id")


# ---------------------------------------------------------------- analyses and noise filters

def ad_bounce_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Advertising-driven sessions that never go past their landing page type."""
    t = _tables(spark, base)
    return analysis.ad_bounce_sessions(t.page_views, t.channel_touches)


def merchant_like_users(spark: SparkSession, base: str) -> DataFrame:
    """Devices viewing few hotels very often in the last week without ordering."""
    t = _tables(spark, base)
    return analysis.merchant_like_users(t.page_views, t.order_events, WEEK_START, D)


def search_intent_terms(spark: SparkSession, base: str) -> DataFrame:
    """Leisure and duty words in the searches behind each session of the run day."""
    t = _tables(spark, base)
    return analysis.search_intent_terms(_clean(t, D, D), t.searches)


def rule_baseline(spark: SparkSession, base: str) -> DataFrame:
    """The older rule classifier applied to the run day's views."""
    t = _tables(spark, base)
    views = _clean(t, D, D).select("day", "session_id", "event_id", "user_key", "poi_id", "checkin_day").distinct()
    homes = enrich.user_home(t.user_snapshots.where(F.col("day") == F.lit(D)))
    dist = enrich.travel_distance(views, homes, enrich.hotel_location(t.hotels))
    return analysis.rule_baseline(dist, t.hotels, t.calendar)


# ---------------------------------------------------------------- approximate summaries

def approx_daily_devices(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices browsing hotels per day and destination city."""
    return analysis.approx_daily_devices(_tables(spark, base).page_views)


def approx_dwell_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile dwell per page group."""
    return analysis.approx_dwell_quantiles(cleaning.hotel_views(_tables(spark, base).page_views))


def approx_bundle_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct hotel, goods and session counts per anchor of the run day."""
    links, events = _bundle_inputs(_tables(spark, base))
    return _anchor_rows(bundles.approx_bundle_distinct_counts(links, events))


# ---------------------------------------------------------------- ingestion

def ingest_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Loads the raw page views into a day-partitioned table with a quarantine; reports per day."""
    configure(spark)
    out = storage.new_folder(spark, "ingest")
    return ingest.ingest_page_views(spark, table_path(base, "page_views"), f"{out}/page_views", f"{out}/quarantine")


def ingest_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Loads the raw trade events into a day-partitioned table with a quarantine; reports per day."""
    configure(spark)
    out = storage.new_folder(spark, "ingest")
    return ingest.ingest_order_events(spark, table_path(base, "order_events"), f"{out}/order_events",
                                      f"{out}/quarantine")


# ---------------------------------------------------------------- streaming

def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = storage.new_folder(spark, f"stream-{job}")
    return f"{folder}/checkpoint", f"{folder}/sink"


def stream_dedup_views(spark: SparkSession, base: str) -> DataFrame:
    """Streaming de-duplication of page view deliveries: the earliest delivery per event id."""
    configure(spark)
    checkpoint, sink = _stream_folders(spark, "dedup")
    views.dedup_views(views.page_view_stream(spark, base), checkpoint, sink)
    return views.dedup_result(spark, sink)


def stream_daily_hotel_views(spark: SparkSession, base: str) -> DataFrame:
    """Streaming daily counts of distinct hotel views and devices per hotel, by event time."""
    configure(spark)
    checkpoint, sink = _stream_folders(spark, "daily-hotel")
    views.daily_hotel_keys(views.page_view_stream(spark, base), checkpoint, sink)
    return views.daily_hotel_counts(spark, sink)


def sessionize_views(spark: SparkSession, base: str) -> DataFrame:
    """Streaming session windows of each device's hotel browsing, split at gaps over 30 minutes."""
    configure(spark)
    checkpoint, sink = _stream_folders(spark, "sessions")
    views.session_events(views.page_view_stream(spark, base), checkpoint, sink)
    return views.sessions(spark, sink)
