"""Writing jobs: reruns change nothing, only their own partitions are replaced, streams resume."""

import re
from dataclasses import fields
from datetime import date

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from tripintent import spec
from tripintent.operators import features
from tripintent.plans import daily
from tripintent.sources import ingest, sinks, storage
from tripintent.sources.tables import SCHEMAS, Tables, table_path
from tripintent.streaming import views

D = spec.RUN_DAY


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_session_links_rerun_replaces_only_its_day(spark):
    t = Tables(spark, data_dir("sf0.001"))
    path = storage.new_folder(spark, "test-links")
    other = date(2026, 5, 30)
    daily.build_session_links(spark, t, other, path)
    first = _rows(daily.build_session_links(spark, t, D, path))
    again = _rows(daily.build_session_links(spark, t, D, path))
    assert first == again
    stored = sinks.read_table(spark, path, daily.SESSION_LINKS_SCHEMA)
    assert _rows(stored.where(F.col("day") == F.lit(D))) == first
    assert stored.where(F.col("day") == F.lit(other)).count() > 0


def _shuffles_above(df, column):
    """How often rows of the scan that reads ``column`` are shuffled."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+-]*", line)[0]) for line in lines]
    at = next(i for i, line in enumerate(lines) if "Scan" in line and f"{column}#" in line)
    found, level = 0, depth[at]
    for i in range(at, -1, -1):
        if depth[i] < level:
            level = depth[i]
            found += "Exchange" in lines[i]
    return found


def test_users_are_looked_up_with_one_shuffle_of_the_views(spark):
    # Made-up views of a user known by key and id, by id alone, by key alone and not at all.
    users = {"e1": ("k1", 1), "e2": (None, 1), "e3": ("k1", None), "e4": (None, None)}
    seen = spark.createDataFrame([(D, e, "page", *user) for e, user in users.items()],
                                 "day date, event_id string, page_type string, user_key string, user_id bigint")
    (value, value_codes), (member, member_codes) = (next(iter(f.items())) for f in (spec.USER_VALUE_FLAGS, spec.MEMBERSHIP_FLAGS))
    snapshot = dict.fromkeys(f.name for f in SCHEMAS["user_snapshots"]) | {
        "day": D, "user_key": "k1", "user_id": 1, "value_level": value_codes[0], "member_level": member_codes[0]}
    tables = {f.name: spark.createDataFrame([], SCHEMAS[f.name]) for f in fields(features.Dimensions)}
    tables["user_snapshots"] = spark.createDataFrame([tuple(snapshot.values())], SCHEMAS["user_snapshots"])
    out = features.event_features(seen, features.Dimensions(**tables), D, D, ("user",))
    assert _shuffles_above(out, "page_type") == 1
    assert {r["event_id"]: (r["user_key"], r["user_id"], r[value], r[member]) for r in out.collect()} == {
        "e1": ("k1", 1, 1, 1), "e2": (None, 1, None, 1), "e3": ("k1", None, 1, None), "e4": (None, None, None, None)}


def _store_as_table(rows):
    sinks.overwrite_partitions(rows, storage.new_folder(rows.sparkSession, "test-memory"), ["id"])


@pytest.mark.parametrize("store", [storage.stored, storage.materialize, _store_as_table])
def test_a_stored_step_frees_the_drivers_memory(spark, store, monkeypatch):
    freed = []
    monkeypatch.setattr(storage, "release_memory", freed.append)
    store(spark.range(2).withColumn("text", F.lit("a")))
    assert freed == [spark]


def test_ingest_rejects_a_schema_mismatch(spark):
    path = storage.new_folder(spark, "test-bad-schema")
    spark.createDataFrame([(1, "x")], "day int, event_id string").write.parquet(path)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.read_declared(spark, path, ingest.SCHEMAS["page_views"])


def test_stream_restart_gives_the_same_counts(spark):
    base = data_dir("sf0.001")
    folder = storage.new_folder(spark, "test-stream")
    checkpoint, sink = f"{folder}/checkpoint", f"{folder}/sink"
    views.daily_hotel_keys(views.page_view_stream(spark, base), checkpoint, sink)
    first = _rows(views.daily_hotel_counts(spark, sink))
    views.daily_hotel_keys(views.page_view_stream(spark, base), checkpoint, sink)
    assert _rows(views.daily_hotel_counts(spark, sink)) == first
    raw = spark.read.parquet(table_path(base, "page_views"))
    assert sum(r[2] for r in first) <= raw.count()


def test_dedup_stream_restart_emits_no_event_twice(spark):
    base = data_dir("sf0.001")
    folder = storage.new_folder(spark, "test-dedup")
    checkpoint, sink = f"{folder}/checkpoint", f"{folder}/sink"
    views.dedup_views(views.page_view_stream(spark, base), checkpoint, sink)
    views.dedup_views(views.page_view_stream(spark, base), checkpoint, sink)
    out = views.dedup_result(spark, sink)
    assert out.count() == out.select("event_id").distinct().count()


def test_streams_over_many_batches_keep_no_state_and_lose_no_late_row(spark):
    views_once = spark.read.parquet(table_path(data_dir("odd"), "page_views"))
    folder = storage.new_folder(spark, "test-batches")
    # Deliveries in random order over eight files, a tenth of them twice: nearly every batch has late and repeated rows.
    (views_once.unionByName(views_once.sample(0.1, seed=1)).withColumn("part", F.floor(F.rand(7) * 8)).repartition(8, "part")
     .drop("part").write.option("maxRecordsPerFile", 2000).parquet(f"{folder}/page_views.parquet"))
    jobs = [(views.dedup_views, views.dedup_result), (views.daily_hotel_keys, views.daily_hotel_counts), (views.session_events, views.sessions)]
    for run, result in jobs:
        answers = []
        for name, base, files in (("one", data_dir("odd"), 100), ("many", folder, 1)):
            checkpoint, sink = f"{folder}/{run.__name__}-{name}/checkpoint", f"{folder}/{run.__name__}-{name}/sink"
            run(views.page_view_stream(spark, base, files), checkpoint, sink)
            answers.append(_rows(result(spark, sink)))
            assert not storage.exists(spark, f"{checkpoint}/state")
        assert len(storage.names(spark, sink)) >= 4
        assert answers[0] == answers[1] and answers[0]


def test_ingest_stores_accepted_rows_only_in_the_table(spark, monkeypatch):
    def checkpoint(*_, **__):
        raise AssertionError("the rows were stored a second time")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint)
    out = storage.new_folder(spark, "test-ingest")
    report = ingest.ingest_page_views(spark, table_path(data_dir("sf0.001"), "page_views"), f"{out}/views", f"{out}/bad")
    assert report.agg({"accepted": "sum"}).first()[0] == sinks.read_table(spark, f"{out}/views").count() > 0


def test_ingest_writes_accepted_and_quarantined_rows(spark):
    base = data_dir("odd")
    out = storage.new_folder(spark, "test-ingest")
    report = ingest.ingest_page_views(spark, table_path(base, "page_views"), f"{out}/views", f"{out}/bad")
    rep = {r["day"]: r for r in report.collect()}
    raw = spark.read.parquet(table_path(base, "page_views"))
    assert sum(r["rows_in"] for r in rep.values()) == raw.count()
    stored = sinks.read_table(spark, f"{out}/views").groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in stored} == {d: r["accepted"] for d, r in rep.items() if r["accepted"]}
    bad = sinks.read_table(spark, f"{out}/bad")
    assert bad.count() == sum(r["quarantined"] for r in rep.values())
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {
        "null_event_id", "empty_event_id", "null_text_event_id"}
    again = {r["day"]: r for r in ingest.ingest_page_views(
        spark, table_path(base, "page_views"), f"{out}/views", f"{out}/bad").collect()}
    assert again == rep


def test_backfill_resumes_and_reruns_identically(spark):
    t = Tables(spark, data_dir("sf0.001"))
    warehouse = storage.new_folder(spark, "test-backfill")
    path = f"{warehouse}/session_links"
    first, last = spec.days_before(D, 1), D
    # A stop after the first day: only that day has run under this id.
    daily.backfill_session_links(spark, t, first, first, path, "run", warehouse)
    resumed = _rows(daily.backfill_session_links(spark, t, first, last, path, "run", warehouse))
    fresh = _rows(daily.backfill_session_links(spark, t, first, last, path, "other", warehouse))
    assert resumed == fresh
    one_by_one = _rows(daily.build_session_links(spark, t, first, storage.new_folder(spark, "test-one")))
    assert sorted(r for r in fresh if r[2] == first) == one_by_one


def test_a_day_without_new_rows_is_emptied_and_others_stay(spark):
    path = storage.new_folder(spark, "test")
    days = [date(2026, 5, 1), date(2026, 5, 2)]
    rows = spark.createDataFrame([(k, d) for k, d in enumerate(days)], "n int, day date")
    for d in days:
        sinks.overwrite_day(rows, path, "day", d, rows.schema)
    sinks.overwrite_day(rows.limit(0), path, "day", days[0], rows.schema)
    assert [tuple(r) for r in sinks.read_table(spark, path, rows.schema).collect()] == [(1, days[1])]
    sinks.overwrite_partitions(sinks.read_table(spark, path).select(F.lit(0).alias("n"), F.lit(days[0]).alias("day")), path, ["day"], rows.schema, days)
    assert [tuple(r) for r in sinks.read_table(spark, path, rows.schema).collect()] == [(0, days[0])]


def test_a_stop_while_publishing_leaves_the_old_table(spark, monkeypatch):
    path, days = storage.new_folder(spark, "test"), [date(2026, 5, 1), date(2026, 5, 2)]
    rows = spark.createDataFrame([(k, d) for k, d in enumerate(days)], "n int, day date")
    sinks.overwrite_partitions(rows, path, ["day"], replaces=days)
    reader, new = sinks.read_table(spark, path), rows.select((F.col("n") + 10).alias("n"), "day").where("n = 10")

    def stop(*_):
        raise RuntimeError("stopped")

    # Every step of a write that changes files, one after another.
    for module, step in ((storage, "parents"), (storage, "write_new_text"), (sinks, "_publish")):
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
            m.setattr(module, step, stop)
            sinks.overwrite_partitions(new, path, ["day"], replaces=days)
        assert _rows(sinks.read_table(spark, path)) == _rows(rows)
    sinks.overwrite_partitions(new, path, ["day"], replaces=days)
    assert _rows(sinks.read_table(spark, path)) == _rows(new)
    assert _rows(reader) == _rows(rows) == _rows(sinks.read_table(spark, path, number=1))


def test_writers_add_their_changes_to_the_newest_state(spark, monkeypatch):
    path, days = storage.new_folder(spark, "test"), [date(2026, 5, 1), date(2026, 5, 2)]
    rows = spark.createDataFrame([(k, d) for k, d in enumerate(days)], "n int, day date")
    publish, turns = sinks._publish, []

    def slow(*args):
        if not turns:
            turns.append(1)
            sinks.overwrite_day(rows, path, "day", days[1], rows.schema)
        return publish(*args)

    sinks.ensure_table(spark, path, rows.schema, ["day"])
    monkeypatch.setattr(sinks, "_publish", slow)
    sinks.overwrite_day(rows, path, "day", days[0], rows.schema)
    assert _rows(sinks.read_table(spark, path)) == _rows(rows)


def test_only_changed_days_are_published(spark):
    path, days = storage.new_folder(spark, "test"), [date(2026, 5, 1), date(2026, 5, 2), date(2026, 5, 3)]
    rows = spark.createDataFrame([(k, d) for k, d in enumerate(days)] + [(None, None)], "n int, day date")
    sinks.overwrite_partitions(rows, path, ["day"])
    before = sinks.manifest(spark, path)
    sinks.overwrite_partitions(rows, path, ["day"], only_changed=True)
    assert sinks.manifest(spark, path) == before
    sinks.overwrite_partitions(rows.replace(1, 5, "n").where("n > 0"), path, ["day"], replaces=days[:1], only_changed=True)
    after = sinks.manifest(spark, path)
    assert after.number == before.number + 1 and len(after.partitions) == 3
    assert {k for k in after.partitions if after.partitions[k] == before.partitions[k]} == {"day=2026-05-03", "day=__HIVE_DEFAULT_PARTITION__"}
