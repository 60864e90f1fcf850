"""Statistics of scheduled shards: rows and bytes in, events out, and shards without events."""

import datetime as dt

from orderloom.plans import build, jobs
from orderloom.sources.tables import read_table

DAY = dt.date(2026, 1, 5)
SCHEDULE = "target_kind string, target_key string, date date, start_ts_ms bigint, slug string, outcomes array<struct<asset_id:string,instrument:string>>"
FILES = "dataset_kind string, date string, hour int, status string, size_bytes bigint"
STREAM = "target_kind string, target_key string, date date, ts_ms bigint, synthetic_deletes bigint, exposed_inserts bigint"


def test_every_scheduled_shard_has_a_row(spark):
    schedules = spark.createDataFrame(
        [("series", "busy", DAY, 1, "a", [("A1", "a:Up"), ("A2", "a:Down")]), ("series", "busy", DAY, 2, "b", [("A3", "b:Up"), (None, "b:Down")]),
         ("series", "quiet", DAY, 1, "c", [("A4", "c:Up")]), ("series", "unseen", DAY, 1, "d", None)], SCHEDULE)
    rows = spark.createDataFrame([(DAY, a) for a in ("A1", "A1", "A3", "A4", "other", None)], "date date, asset_id string")
    stream = spark.createDataFrame([("series", "busy", DAY, 30, 2, 0), ("series", "busy", DAY, 10, 0, 1)], STREAM)
    # An hour listed twice counts once; failed hours and other feeds don't count.
    files = spark.createDataFrame(
        [("raw_pmxt_hour", "2026-01-05", 0, "READY", 100), ("raw_pmxt_hour", "2026-01-05", 0, "READY", 100), ("raw_pmxt_hour", "2026-01-05", 1, "READY", 50),
         ("raw_pmxt_hour", "2026-01-05", 2, "FAILED", 7), ("raw_hl_l2_hour", "2026-01-05", 0, "READY", 9), ("raw_pmxt_hour", None, 0, "READY", 3)], FILES)
    got = {r["target_key"]: tuple(r)[3:] for r in build.shard_stats(stream, schedules, rows, files).collect()}
    assert got == {"busy": (3, 150, 2, 2, 1, 10, 30), "quiet": (1, 150, 0, 0, 0, None, None), "unseen": (0, 150, 0, 0, 0, None, None)}
    nothing = build.shard_stats(stream.limit(0), schedules, rows.limit(0), files.limit(0)).collect()
    assert {tuple(r)[3:] for r in nothing} == {(0, None, 0, 0, 0, None, None)} and len(nothing) == 3


def test_statistics_count_the_replayed_events(spark, sf0001):
    stats = {r["target_key"]: r for r in jobs.shard_stats(spark, sf0001).collect()}
    events = {r["target_key"]: r["count"] for r in jobs.replay_stream(spark, sf0001).groupBy("target_key").count().collect()}
    assert events and {k: r["event_count"] for k, r in stats.items() if r["event_count"]} == events
    rows = read_table(spark, sf0001, "firehose").count()
    assert all(r["event_count"] <= r["rows_in"] <= rows for r in stats.values())
