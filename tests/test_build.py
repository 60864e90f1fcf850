"""Builds of the requested shards: what is built, the files written, the records kept and reruns."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators import contracts as C
from orderloom.operators.catalog import latest_shards
from orderloom.plans import jobs, shards
from orderloom.sources.replay import scan_replay
from orderloom.sources.tables import read_table

from .compare import assert_same, duck

FIGURES = ["event_count", "start_ts_ms", "end_ts_ms"]


def _check_files(spark, out, report):
    """Every built shard has a record whose files hold its events, numbered from 1 without gaps, and a manifest."""
    built = {r["shard_id"]: r for r in report if r["action"] == "built"}
    records = {r["shard_id"]: r for r in latest_shards(read_table(spark, out, "shard_log")).collect()}
    assert built and set(records) == set(built)
    for shard_id, r in records.items():
        assert r["status"] == "READY" and [r[f] for f in FIGURES] == [built[shard_id][f] for f in FIGURES]
        assert r["data_file"]["s3_key"] == r["shard_prefix"] + "data.parquet" and r["data_file"]["size_bytes"] > 0
        events = spark.read.parquet(f"{out}/{r['data_file']['s3_key']}")
        n, last, distinct = events.agg(F.count("*"), F.max("seq"), F.count_distinct("seq")).first()
        assert n == distinct == r["event_count"] == r["data_file"]["row_count"] and last == (n or None)
        assert events.select("ts_ms", "seq").orderBy("seq").collect() == events.select("ts_ms", "seq").orderBy("ts_ms", "seq").collect()
        manifest = spark.read.json(f"{out}/{r['manifest_s3_key']}").first()
        assert manifest["data_file"]["s3_key"] == r["data_file"]["s3_key"]
        assert len(manifest["source_refs"]) == (24 if r["venue"] == "polymarket" else 48)
    coverage = read_table(spark, out, "coverage_log").collect()
    assert sorted(r["row_count"] for r in coverage) == sorted(r["event_count"] for r in built.values())
    return records


@pytest.fixture(scope="module")
def exchange(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("exchange"))
    return out, shards.build_hl_shards(spark, sf0001, out)


def test_exchange_build_reports_every_requested_shard(spark, sf0001, exchange):
    assert_same(exchange[1], duck(sf0001), shards.BUILD_HL_SHARDS_SQL)


def test_exchange_build_writes_perp_and_spot_shards_and_skips_them_afterwards(spark, sf0001, exchange):
    out, report = exchange
    first = report.collect()
    records = _check_files(spark, out, first)
    assert {r["market_type"] for r in records.values()} == {"perp", "spot"}
    assert {"built", "incomplete", "ready"} == {r["action"] for r in first}
    # Built shards are ready now, but for the forced ones, whose new files get a name of their own.
    forced = {r["shard_id"] for r in jobs._shards(spark, sf0001).where("force").collect()}
    again = {r["shard_id"]: r for r in shards.build_hl_shards(spark, sf0001, out).collect()}
    for r in first:
        repeated = r["action"] == "built" and r["shard_id"] not in forced
        assert again[r["shard_id"]]["action"] == ("ready" if repeated else r["action"])
        assert [again[r["shard_id"]][f] for f in FIGURES] == [r[f] for f in FIGURES]
    for r in latest_shards(read_table(spark, out, "shard_log")).collect():
        assert spark.read.parquet(f"{out}/{r['data_file']['s3_key']}").count() == r["event_count"]


def test_built_shards_are_read_back_by_instrument_and_time(spark, exchange):
    out = exchange[0]
    events = scan_replay(spark, out)
    first = events.first()
    until = first["ts_ms"] + 3_600_000
    wanted = spark.createDataFrame([(first["instrument"],)], "instrument string")
    got = scan_replay(spark, out, wanted, until, [first["target_key"]], [first["date"]]).collect()
    want = events.where((F.col("instrument") == first["instrument"]) & (F.col("date") == first["date"])
                        & (F.col("ts_ms") <= until)).collect()
    assert got and [(r["depth"], r["seq"]) for r in got] == [(r["depth"], r["seq"]) for r in want]


def test_market_build_counts_the_events_of_its_schedule(spark, sf001, tmp_path):
    out = str(tmp_path)
    report = shards.build_pm_shards(spark, sf001, out).collect()
    records = _check_files(spark, out, report)
    assert {r["action"] for r in report} == {"ready", "incomplete", "no_schedule", "built"}
    for r in (r for r in report if r["action"] == "built"):
        schedule = spark.read.parquet(f"{out}/{records[r['shard_id']]['schedule_file']['s3_key']}")
        assert schedule.count() == r["schedule_rows"]
        assets = schedule.select(F.explode("outcomes.asset_id").alias("asset_id")).distinct()
        translated = [job(spark, sf001, r["date"]).join(assets, "asset_id", "left_semi").select("ts_ms")
                      for job in (jobs.book_snapshots, jobs.batch_deltas, jobs.trade_prints)]
        times = translated[0].union(translated[1]).union(translated[2])
        assert list(times.agg(F.count("*"), F.min("ts_ms"), F.max("ts_ms")).first()) == [r[f] for f in FIGURES]

    # A forced rebuild finds the schedules beside the shards, and discovers one anew where it was lost.
    built = {r["shard_id"]: r for r in report if r["action"] == "built"}
    lost = min(built)
    (tmp_path / records[lost]["schedule_file"]["s3_key"]).rename(tmp_path / "lost")
    again = shards.rebuild_pm_shards(spark, sf001, out).collect()
    assert {r["shard_id"]: r["action"] for r in again} == {i: "rediscovered" if i == lost else "reused" for i in built}
    rows_in = {r["date"]: r["count"] for r in read_table(spark, sf001, "firehose").groupBy("date").count().collect()}
    for r in again:
        old = built[r["shard_id"]]
        assert (r["schedule_rows"], r["event_count"], r["rows_in"]) == (old["schedule_rows"], old["event_count"], rows_in[r["date"]])
    new = {r["shard_id"]: r for r in latest_shards(read_table(spark, out, "shard_log")).collect()}
    for shard_id, r in new.items():
        assert r["data_file"]["s3_key"] != records[shard_id]["data_file"]["s3_key"]
        assert spark.read.parquet(f"{out}/{records[shard_id]['data_file']['s3_key']}").count() == built[shard_id]["event_count"]
    stats = read_table(spark, out, "build_stats").collect()
    assert len(stats) == 2 * len(built) and all(r["bytes_in"] > 0 and r["bytes_out"] > 0 for r in stats)


def test_a_shard_that_cannot_be_written_fails_alone(spark, sf0001, tmp_path):
    # A plain file, made up for the test, stands where the folder of all spot shards belongs.
    place = tmp_path / "canonical" / "hyperliquid"
    place.mkdir(parents=True)
    (place / "market_type=spot").write_text("")
    report = shards.build_hl_shards(spark, sf0001, str(tmp_path)).collect()
    assert {(r["market_type"], r["action"]) for r in report if r["action"] in ("built", "failed")} == {("perp", "built"), ("spot", "failed")}
    failed = read_table(spark, str(tmp_path), "shard_log").where("market_type = 'spot'").collect()
    assert failed and all(r["status"] == "FAILED" and r["error"] and r["data_file"] is None for r in failed)


def test_hl_stream_numbers_every_coin_day_like_the_single_shard_job(spark, sf0001):
    stream = jobs.hl_replay_stream(spark, sf0001)
    coin, day = jobs.busiest_coin_day(spark, sf0001)
    one = jobs.order_hl_events(spark, sf0001, coin, day)
    mine = stream.where((F.col("coin") == coin) & (F.col("date") == F.lit(day))).drop("coin", "date")
    assert mine.exceptAll(one).count() == 0 and one.exceptAll(mine).count() == 0


def test_exchange_envelopes_tag_their_instruments(spark, sf0001):
    rows = jobs.hl_event_envelopes(spark, sf0001)
    tag = F.coalesce(*[F.get_json_object("envelope", f"$.{kind}.instrument.Hyperliquid.market_type") for kind in ("Trade", "L2Snapshot")])
    tagged = {(r[0].startswith("@"), r[1]) for r in rows.select("coin", tag).distinct().collect()}
    assert tagged == {(True, "Spot"), (False, "Perp")}


def test_series_replay_keeps_only_current_and_next_contracts(spark, sf001):
    got = jobs.series_replay(spark, sf001)
    ticks = {(r["series_key"], r["ts_ms"]): r for r in jobs.current_next_contract(spark, sf001).collect()}
    rows = got.collect()
    assert rows and len({(r["date"], r["source_hour"], r["source_row_number"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["instrument"].rsplit(":", 1)[0] == ticks[r["series_key"], r["ts_ms"]][f"{r['role']}_slug"]


def test_contract_roles_hold_at_every_tick(spark):
    # Windows that follow each other, overlap, leave a gap or end before they start.
    rows = [("a", "a-1", 0, 10), ("a", "a-2", 10, 20), ("a", "a-3", 20, 30), ("a", "a-5", 40, 50), ("a", "a-0", 5, 45), ("a", "a-9", 60, 55),
            ("b", "b-1", 0, 30), ("b", "b-2", 10, 12), ("b", "b-3", 20, 50), ("c", "c", 7, 7)]
    contracts = spark.createDataFrame(rows, "series_key string, slug string, start_ts_ms bigint, end_ts_ms bigint")
    intervals = C.contract_interval(contracts)
    ticks = spark.range(70).select(F.explode(F.array(*map(F.lit, "abc"))).alias("series_key"), F.col("id").alias("ts_ms"))
    want = set()
    for r in C.current_next_contract(ticks, contracts, intervals).collect():
        want |= {(r.ts_ms, r.current_slug, "current")} | ({(r.ts_ms, r.next_slug, "next")} if r.next_slug else set())
    spans = C.contract_roles(contracts, intervals).select("slug", F.inline("spans")).collect()
    got = [(ms, r.slug, r.role) for r in spans for ms in range(r.from_ms, r.until_ms)]
    assert len(got) == len(set(got)) and set(got) == want
