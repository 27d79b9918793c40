"""Gap-based device windows on made-up events: boundaries, long windows and ties."""

from datetime import datetime, timedelta

from tripintent.streaming.views import session_windows

T0 = datetime(2026, 5, 1, 10, 17, 3, 250000)


def _events(spark, rows):
    return spark.createDataFrame(rows, "device_id string, event_id string, event_time timestamp_ntz, session_id string")


def test_exact_gap_continues_and_longer_gap_splits(spark):
    rows = [("a", "1", T0, "s1"), ("a", "2", T0 + timedelta(minutes=30), "s1"),
            ("a", "3", T0 + timedelta(minutes=60, microseconds=1), "s2"),
            ("a", "4", T0 + timedelta(minutes=60, microseconds=1), "s3")]
    got = sorted(tuple(r) for r in session_windows(_events(spark, rows)).collect())
    assert got == [("a", T0, T0 + timedelta(minutes=30), 2, 1),
                   ("a", T0 + timedelta(minutes=60, microseconds=1), T0 + timedelta(minutes=60, microseconds=1), 2, 2)]


def test_long_window_spans_many_buckets(spark):
    # One event every 20 minutes for two days is one window; a device of its own stays separate.
    rows = [("busy", str(i), T0 + timedelta(minutes=20 * i), f"s{i % 7}") for i in range(144)]
    rows += [("quiet", "q", T0, None)]
    got = {r["device_id"]: r for r in session_windows(_events(spark, rows)).collect()}
    assert got["busy"]["events"] == 144 and got["busy"]["source_sessions"] == 7
    assert got["busy"]["window_end"] == T0 + timedelta(minutes=20 * 143)
    assert got["quiet"]["events"] == 1 and got["quiet"]["source_sessions"] == 0


def test_equal_times_share_a_window_when_sorts_spill(spark):
    # Five events at each of many moments an hour apart, with sorts forced to disk.
    rows = [("d", f"{i}-{k}", T0 + timedelta(hours=i), "s") for i in range(60) for k in range(5)]
    setting = "spark.sql.windowExec.buffer.spill.threshold"
    spark.conf.set(setting, "3")
    try:
        got = session_windows(_events(spark, rows)).collect()
    finally:
        spark.conf.unset(setting)
    assert len(got) == 60 and {r["events"] for r in got} == {5}
