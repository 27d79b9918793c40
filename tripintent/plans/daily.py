"""Daily jobs: each reads its inputs, runs the operators for one run day and writes its table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripintent import spec
from tripintent.operators import bundles, cleaning, dimensions, features, linking, published, scoring
from tripintent.sources import schemas, sinks, storage
from tripintent.sources.descriptions import bundle_column, described, event_column
from tripintent.sources.tables import Tables

SESSION_LINKS_SCHEMA = schemas.SESSION_LINKS_SCHEMA
# Tables that the production chain leaves in its warehouse.
OUTPUT_TABLES = ("event_features", "session_links", "bundle_features", "session_scores", "labelled_traffic", "labelled_orders")


def linked_sessions(tables: Tables, first: date, last: date, rules: spec.LinkRules = spec.LinkRules()) -> DataFrame:
    """Links of the run days [first, last], to be written once (day = run day).

    The candidates feed eight join inputs (anchor and related side of four rules), so they are stored
    once instead of being recomputed from the scans.
    """
    cand = linking.link_candidates(tables.page_views, tables.hotels, tables.calendar,
                                   spec.days_before(first, rules.window_days - 1), last)
    return linking.link_sessions(storage.stored(cand), first, last, rules)


def session_links(tables: Tables, first: date, last: date, rules: spec.LinkRules = spec.LinkRules()) -> DataFrame:
    """Links of the run days [first, last], stored since they feed every roll-up."""
    return storage.stored(linked_sessions(tables, first, last, rules))


def build_session_links(spark: SparkSession, tables: Tables, day: date, table_path: str) -> DataFrame:
    """Writes day ``day``'s links into the day-partitioned session_links table and returns them.

    Only partition ``day`` is replaced, so a rerun leaves the table unchanged.
    """
    sinks.ensure_table(spark, table_path, SESSION_LINKS_SCHEMA, ["day"])
    links = linked_sessions(tables, day, day)
    sinks.overwrite_day(links, table_path, "day", day, SESSION_LINKS_SCHEMA)
    return sinks.read_table(spark, table_path, SESSION_LINKS_SCHEMA).where(F.col("day") == F.lit(day))


def dimensions_of(tables: Tables) -> features.Dimensions:
    """The inputs enrichment reads, taken from one table folder."""
    t = tables
    return features.Dimensions(
        hotels=t.hotels, hotel_areas=t.hotel_areas, rooms=t.rooms, calendar=t.calendar, searches=t.searches,
        channel_touches=t.channel_touches, order_events=t.order_events, stays=t.stays,
        user_snapshots=t.user_snapshots, page_views=t.page_views)


def event_features(tables: Tables, first: date, last: date, parts: Sequence[str] = features.EVENT_PARTS,
                   links: DataFrame | None = None) -> DataFrame:
    """Cleaned hotel views of [first, last] with the chosen parts of the enrichment.

    With ``links`` only views of linked sessions are cleaned and enriched.
    """
    views = tables.window("page_views", first, last)
    if links is not None:
        views = bundles.linked_only(views, links)
    return features.event_features(cleaning.clean_page_views(views), dimensions_of(tables), first, last, parts)


def stay_nights(tables: Tables, first: date, last: date) -> DataFrame:
    """Stay history of every user as of each day of [first, last]."""
    return dimensions.stay_history_by_day(tables.stays, tables.calendar, first, last)


def bundle_features(tables: Tables, first: date, last: date, event_table: str | None = None,
                    links: DataFrame | None = None) -> DataFrame:
    """The 166 bundle features of every anchor of the run days [first, last], computed in one job.

    With ``event_table`` the enriched events of the window are read from that day-partitioned
    table (as the daily event feature job writes it) instead of being enriched again. ``links`` are
    the run days' session links, when the caller already has them.
    """
    if links is None:
        links = session_links(tables, first, last)
    start = spec.days_before(first, spec.WINDOW_DAYS - 1)
    if event_table is None:
        # Long ids are left behind before the wide flags are joined, as each of those joins shuffles every column.
        ids = storage.stored(event_features(tables, start, last, features.NARROW_PARTS, links).drop(*features.LOOKUP_COLUMNS))
        events = storage.stored(features.event_features(
            ids.drop("event_id"), dimensions_of(tables), start, last, features.WIDE_PARTS).drop("user_id", "home_location"))
    else:
        events = ids = bundles.linked_only(read_days(tables.spark, event_table, start, last), links)
    parts = features.SessionDays(*[storage.stored(part) for part in vars(session_days(tables, events, ids)).values()])
    return features.bundle_features(links, parts, stay_nights(tables, first, last))


def session_days(tables: Tables, events: DataFrame, ids: DataFrame | None = None) -> features.SessionDays:
    """Enriched events reduced per session and day; ``ids`` as in ``features.session_days``."""
    return features.session_days(events, tables.hotel_areas, dimensions.checkin_calendar(tables.calendar),
                                 dimensions.hotel_city(tables.hotels), ids)


def read_days(spark: SparkSession, table_path: str, first: date, last: date) -> DataFrame:
    """Days [first, last] of a day-partitioned table; the filter prunes partitions."""
    return sinks.read_table(spark, table_path).where(F.col("day").between(F.lit(first), F.lit(last)))


def write_event_features(spark: SparkSession, tables: Tables, first: date, last: date, table_path: str,
                         days: Sequence[date] | None = None) -> None:
    """Writes the enriched views of [first, last], or of those ``days`` of it, in one job, replacing those partitions."""
    days = days or spec.days(first, last)
    df = event_features(tables, min(days), max(days)).where(F.col("day").isin(list(days)))
    sinks.overwrite_partitions(df, table_path, ["day"], described(df.schema), days)


def unstored_days(spark: SparkSession, table_path: str, first: date, last: date) -> list[date]:
    """Days that a run for [first, last] has to write: its own, and those of its window that the table lacks."""
    state = sinks.manifest(spark, table_path)
    stored = state.partitions if state else {}
    return [d for d in spec.days(spec.days_before(first, spec.WINDOW_DAYS - 1), last)
            if d >= first or f"day={d.isoformat()}" not in stored]


def write_session_days(spark: SparkSession, tables: Tables, first: date, last: date, warehouse: str) -> None:
    """Reduces stored events per session and day, for the run's days and those of its window not reduced yet.

    The measures are written last, and a day counts as stored once they hold it; after a stop in between,
    the next run writes all parts of the day again.
    """
    days = unstored_days(spark, f"{warehouse}/session_days/measures", first, last)
    events = read_days(spark, f"{warehouse}/event_features", min(days), last).where(F.col("day").isin(days))
    for name, df in vars(session_days(tables, events)).items():
        sinks.overwrite_partitions(df, f"{warehouse}/session_days/{name}", ["day"], replaces=days)


def stored_session_days(spark: SparkSession, first: date, last: date, warehouse: str) -> features.SessionDays:
    """The reduced events that bundles of the run days [first, last] need."""
    start = spec.days_before(first, spec.WINDOW_DAYS - 1)
    return features.SessionDays(*[read_days(spark, f"{warehouse}/session_days/{f.name}", start, last)
                                  for f in fields(features.SessionDays)])


def model_inputs(tables: Tables, first: date, last: date, links: DataFrame | None = None) -> DataFrame:
    """Bundle features plus derived model features of the run days [first, last]."""
    return features.derive_model_features(storage.stored(bundle_features(tables, first, last, links=links)))


def _marker(warehouse: str, run_id: str, day: date, step: str) -> str:
    return f"{warehouse}/_runs/{run_id}/day={day.isoformat()}/{step}"


def _mark(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(path,)], "done string").coalesce(1).write.mode("overwrite").text(path)


def _done(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS")


def backfill_session_links(spark: SparkSession, tables: Tables, first: date, last: date, table_path: str,
                           run_id: str, warehouse: str) -> DataFrame:
    """Rebuilds the links of every run day in [first, last], each day as its own run.

    Each finished day is marked under ``run_id``; running again with the same id resumes after the
    last finished day. A day's partition is replaced, never appended, so the order of days and any
    rerun give the same table.
    """
    n = (last - first).days
    for i in range(n + 1):
        day = spec.days_before(last, n - i)
        marker = _marker(warehouse, run_id, day, "session_links")
        if _done(spark, marker):
            continue
        build_session_links(spark, tables, day, table_path)
        _mark(spark, marker)
    return (sinks.read_table(spark, table_path, SESSION_LINKS_SCHEMA)
            .where(F.col("day").between(F.lit(first), F.lit(last))))


def run_daily_chain(spark: SparkSession, tables: Tables, day: date, warehouse: str, run_id: str,
                    session_scores_for, traffic_scores_for) -> DataFrame:
    """One run day: session links, session scores, then restated traffic labels, resumable by step.

    ``session_scores_for(links)`` gives the day's per-session scores and ``traffic_scores_for()``
    the day's per-session labels used for the restatement. A finished step is marked under
    ``run_id`` and skipped when the day is run again; each step replaces its partitions, so a
    stop at any point followed by a rerun gives the same tables as one clean run.
    """
    links_path = f"{warehouse}/session_links"
    scores_path = f"{warehouse}/session_scores"
    traffic_path = f"{warehouse}/labelled_traffic"
    sinks.ensure_table(spark, links_path, SESSION_LINKS_SCHEMA, ["day"])
    sinks.ensure_table(spark, scores_path, schemas.SESSION_SCORES_SCHEMA, ["score_day"])
    sinks.ensure_table(spark, traffic_path, scoring.TRAFFIC_SCHEMA, ["day"])
    steps = [
        ("session_links", lambda: build_session_links(spark, tables, day, links_path)),
        ("session_scores", lambda: scoring.write_session_scores(
            spark, session_scores_for(sinks.read_table(spark, links_path, SESSION_LINKS_SCHEMA)
                                      .where(F.col("day") == F.lit(day))), scores_path, day)),
        ("labelled_traffic", lambda: scoring.restate(
            spark, traffic_path, scoring.TRAFFIC_SCHEMA,
            lambda stored: scoring.traffic_labels(tables.page_views, traffic_scores_for(), stored, day), day)),
    ]
    _run_steps(spark, warehouse, run_id, day, steps)
    first = spec.days_before(day, spec.WINDOW_DAYS - 1)
    counts = [
        ("session_links", sinks.read_table(spark, links_path, SESSION_LINKS_SCHEMA).where(F.col("day") == F.lit(day))),
        ("session_scores", sinks.read_table(spark, scores_path, schemas.SESSION_SCORES_SCHEMA)
         .where(F.col("score_day") == F.lit(day))),
        ("labelled_traffic", sinks.read_table(spark, traffic_path, scoring.TRAFFIC_SCHEMA)
         .where(F.col("day").between(F.lit(first), F.lit(day)))),
    ]
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _write_day(spark: SparkSession, df: DataFrame, table_path: str, day: date, comment: Callable[[str], str]) -> DataFrame:
    """Replaces one day partition of a feature table and returns the stored partition."""
    schema = described(df.schema, comment)
    sinks.overwrite_day(df, table_path, "day", day, schema)
    return sinks.read_table(spark, table_path, schema).where(F.col("day") == F.lit(day))


def build_event_features(spark: SparkSession, tables: Tables, day: date, table_path: str) -> DataFrame:
    """Daily job: writes the day's enriched hotel views into a day-partitioned table."""
    return _write_day(spark, event_features(tables, day, day), table_path, day, event_column)


def build_bundle_features(spark: SparkSession, tables: Tables, day: date, table_path: str,
                          event_table: str | None = None, links: DataFrame | None = None) -> DataFrame:
    """Daily job: writes the day's 166 bundle features per anchor into a day-partitioned table.

    ``event_table`` names the stored event feature table to read the 31-day window from.
    """
    return _write_day(spark, bundle_features(tables, day, day, event_table, links), table_path, day, bundle_column)


def score_stored_day(spark: SparkSession, rules: DataFrame, day: date, warehouse: str) -> DataFrame:
    """Scores the stored bundles of ``day`` with a published model and stores one score per linked session."""
    anchors = published.score_bundles(read_days(spark, f"{warehouse}/bundle_features", day, day), rules)
    links = sinks.read_table(spark, f"{warehouse}/session_links", SESSION_LINKS_SCHEMA).where(F.col("day") == F.lit(day))
    scores = scoring.propagate_scores(links, anchors, published.THRESHOLD, day)
    return scoring.write_session_scores(spark, scores, f"{warehouse}/session_scores", day)


def _run_steps(spark: SparkSession, warehouse: str, run_id: str, day: date, steps: Sequence[tuple]) -> None:
    """Runs the named steps of a day that are not marked as finished yet, and marks each."""
    for name, run in steps:
        marker = _marker(warehouse, run_id, day, name)
        if not _done(spark, marker):
            run()
            _mark(spark, marker)


def write_session_links(spark: SparkSession, tables: Tables, first: date, last: date, table_path: str) -> None:
    """Writes the links of every run day of [first, last] in one job, replacing those days."""
    sinks.overwrite_partitions(linked_sessions(tables, first, last), table_path, ["day"], SESSION_LINKS_SCHEMA, spec.days(first, last))


def write_bundle_features(spark: SparkSession, tables: Tables, first: date, last: date, warehouse: str) -> None:
    """Writes the bundle features of every run day of [first, last] in one job from stored links and reduced events."""
    links = sinks.read_table(spark, f"{warehouse}/session_links", SESSION_LINKS_SCHEMA)
    links = links.where(F.col("day").between(F.lit(first), F.lit(last)))
    df = features.bundle_features(links, stored_session_days(spark, first, last, warehouse), stay_nights(tables, first, last))
    sinks.overwrite_partitions(df, f"{warehouse}/bundle_features", ["day"], described(df.schema, bundle_column), spec.days(first, last))


def score_days(spark: SparkSession, tables: Tables, rules: DataFrame, first: date, last: date, warehouse: str,
               run_id: str, restate: bool = False) -> None:
    """Runs the production chain for each day of [first, last] in order, resumable by step.

    Event features, session links and bundle features don't depend on earlier scores, so one job each
    writes them for all days. Events of earlier days are enriched and reduced only where the warehouse
    lacks them, so a daily run works on one day's events. Every day then stores its session scores and, with ``restate``, rewrites the
    last 31 days of the labelled traffic and orders.
    """
    events = f"{warehouse}/event_features"
    _run_steps(spark, warehouse, run_id, last, [
        ("event_features", lambda: write_event_features(
            spark, tables, first, last, events, unstored_days(spark, events, first, last))),
        ("session_days", lambda: write_session_days(spark, tables, first, last, warehouse)),
        ("session_links", lambda: write_session_links(spark, tables, first, last, f"{warehouse}/session_links")),
        ("bundle_features", lambda: write_bundle_features(spark, tables, first, last, warehouse)),
    ])
    for back in range((last - first).days, -1, -1):
        day = spec.days_before(last, back)
        steps = [("session_scores", lambda: score_stored_day(spark, rules, day, warehouse))]
        if restate:
            steps += [("labelled_traffic", lambda: restate_traffic(spark, tables, day, warehouse)),
                      ("labelled_orders", lambda: restate_orders(spark, tables, day, warehouse))]
        _run_steps(spark, warehouse, run_id, day, steps)


def restate_traffic(spark: SparkSession, tables: Tables, day: date, warehouse: str) -> None:
    """Rewrites the window's labelled traffic: the day's score of a session, else its stored label."""
    scores = (sinks.read_table(spark, f"{warehouse}/session_scores", schemas.SESSION_SCORES_SCHEMA)
              .where(F.col("score_day") == F.lit(day)).select("session_id", F.col("intention").alias("label")))
    scoring.restate(spark, f"{warehouse}/labelled_traffic", scoring.TRAFFIC_SCHEMA,
                    lambda stored: scoring.traffic_labels(tables.page_views, scores, stored, day), day)


def restate_orders(spark: SparkSession, tables: Tables, day: date, warehouse: str) -> None:
    """Rewrites the window's labelled orders: each session's newest score up to the day, else no label."""
    scores = sinks.read_table(spark, f"{warehouse}/session_scores", schemas.SESSION_SCORES_SCHEMA)
    scoring.restate(spark, f"{warehouse}/labelled_orders", scoring.ORDER_SCHEMA,
                    lambda stored: scoring.order_labels(tables.order_events, scores, stored.where(F.lit(False)), day), day)


def label_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per labelled table and stored day, in total and by label."""
    out = None
    for name, schema in (("labelled_traffic", scoring.TRAFFIC_SCHEMA), ("labelled_orders", scoring.ORDER_SCHEMA)):
        label = F.col("intention")
        part = sinks.read_table(spark, f"{warehouse}/{name}", schema).groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(label == 1, 1)).alias("leisure"),
            F.count(F.when(label == 0, 1)).alias("necessary"), F.count(F.when(label.isNull(), 1)).alias("unlabelled"))
        part = part.select(F.lit(name).alias("table_name"), "day", "rows", "leisure", "necessary", "unlabelled")
        out = part if out is None else out.unionByName(part)
    return out


def output_dictionary(spark: SparkSession, warehouse: str, day: date) -> DataFrame:
    """Every column of the output tables as declared, and how many of the day's rows fill it.

    Names, types, comments and partition columns come from the tables' manifests; each table is read once.
    """
    out = []
    for name in OUTPUT_TABLES:
        state = sinks.manifest(spark, f"{warehouse}/{name}")
        table = sinks.read_table(spark, f"{warehouse}/{name}")
        fields = [(f.name, f.dataType.simpleString().removesuffix("_ntz"), int(f.name in state.partition_by), f.metadata["comment"])
                  for f in T.StructType.fromJson(state.schema)]
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.lit(p).alias("is_partition"),
                                     F.lit(text).alias("comment"), F.count(F.col(c)).alias("filled")) for c, t, p, text in fields])
        stored = table.where(F.col(state.partition_by[0]) == F.lit(day)).agg(F.count(F.lit(1)).alias("rows"), columns.alias("columns"))
        out.append(stored.select(F.lit(name).alias("table_name"), "rows", F.inline("columns"))
                   .select("table_name", "column_name", "data_type", "is_partition", "comment", "rows", "filled"))
    return reduce(DataFrame.unionByName, out)
