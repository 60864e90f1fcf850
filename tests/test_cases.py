"""Hand-built edge cases with exact expected rows."""

import json
import random
from orderloom.operators import catalog as K
from orderloom.operators import contracts as C
from orderloom.operators import firehose as FH

from .rows import fh, firehose


def levels(rows):
    return [(r["px"], r["sz"]) for r in rows]


def test_snapshot_sorting_and_depth(spark):
    bids = json.dumps([["0.01", "10"], ["0.68", "10"], ["0.69", "10"], ["0.70", "10"]])
    asks = json.dumps([["0.99", "1"], ["0.80", "1"], ["0.74", "1"], ["0.73", "1"]])
    rows = firehose(spark, [fh(0, 0, "book", bids=bids, asks=asks)])
    out = FH.book_snapshots(rows, depth=2).collect()[0]
    assert [p for p, _ in levels(out["bids"])] == [0.70, 0.69]
    assert [p for p, _ in levels(out["asks"])] == [0.73, 0.74]
    assert len(out["full_bids"]) == 4


def test_zero_sizes_use_up_depth(spark):
    bids = json.dumps([{"price": "0.60", "size": "0"}, {"price": "0.59", "size": "5"}])
    out = FH.book_snapshots(firehose(spark, [fh(0, 0, "book", bids=bids, asks="[]")]), depth=1).collect()[0]
    assert levels(out["bids"]) == [(0.60, 0.0)]
    assert out["asks"] == []


def test_bad_books_are_set_aside(spark):
    rows = firehose(spark, [
        fh(0, 0, "book", bids="[", asks="[]"),
        fh(1, 0, "book", bids=json.dumps([["0.5", "n/a"]]), asks="[]"),
        fh(2, 0, "book", bids=None, asks=json.dumps([[None, "3"], ["0.6", "2"]])),
        fh(3, 0, "book", bids="", asks="[]"),
        fh(4, 0, "book", bids='{"price": "0.5"}', asks="[]"),
    ])
    bad = {r["source_row_number"]: r["reason"] for r in FH.quarantine_bad_books(rows).collect()}
    assert bad == {0: "bad_json", 1: "bad_level", 3: "bad_json", 4: "bad_level"}
    good = FH.book_snapshots(rows).collect()
    assert len(good) == 1 and good[0]["bids"] is None and levels(good[0]["asks"]) == [(0.6, 2.0)]


def test_updates_merge_to_minimum_size_and_batch_by_side_then_price(spark):
    rows = firehose(spark, [
        fh(0, 5, "price_change", price=0.40, size=25, side="BUY", best_bid=0.40, best_ask=0.62),
        fh(1, 5, "price_change", price=0.40, size=7, side="buy", best_bid=0.39, best_ask=0.60),
        fh(2, 5, "price_change", price=0.60, size=18, side="SELL", best_bid=None, best_ask=0.61),
        fh(3, 5, "price_change", price=0.60, size=0, side="Sell"),
        fh(4, 5, "price_change", price=0.30, size=1, side="BUY"),
        fh(5, 5, "price_change", price=0.31, size=1, side=" BUY"),
    ])
    batch = FH.batch_deltas(FH.collapse_level_updates(rows)).collect()
    assert len(batch) == 1
    b = batch[0]
    assert [(x["side"], x["px"], x["sz"]) for x in b["delta_levels"]] == [
        ("Buy", 0.30, 1.0), ("Buy", 0.40, 7.0), ("Sell", 0.60, 0.0)]
    assert (b["best_bid"], b["best_ask"], b["source_row_number"]) == (0.40, 0.60, 0)


def test_same_millisecond_in_two_hour_files_gives_two_batches(spark):
    rows = firehose(spark, [
        fh(0, 9, "price_change", price=0.5, size=1, side="BUY", hour=0),
        fh(0, 9, "price_change", price=0.5, size=2, side="BUY", hour=1),
    ])
    assert FH.batch_deltas(FH.collapse_level_updates(rows)).count() == 2


def test_trade_prints_keep_zero_sizes_and_drop_padded_sides(spark):
    rows = firehose(spark, [
        fh(0, 1, "last_trade_price", price=0.5, size=0, side="buy"),
        fh(1, 1, "last_trade_price", price=0.5, size=3, side=" Buy"),
        fh(2, 1, "last_trade_price", price=None, size=3, side="SELL"),
    ])
    out = [(r["source_row_number"], r["side"], r["sz"]) for r in FH.trade_prints(rows).collect()]
    assert out == [(0, "Buy", 0.0)]


def _fill(coin, px, sz, side, crossed, tid=7, oid=1, time=1000, dir_="Buy", hash_="0xh"):
    return {"coin": coin, "px": px, "sz": sz, "side": side, "time": time, "hash": hash_, "tid": tid,
            "crossed": crossed, "oid": oid, "dir": dir_}


def _fill_lines(spark, events_per_line):
    # Made-up addresses and hashes for the test.
    rows = [(spark_date(), 0, i + 1, json.dumps({"events": ev})) for i, ev in enumerate(events_per_line)]
    return spark.createDataFrame(rows, "date date, hour int, line_no bigint, line string")


def spark_date():
    import datetime as dt
    return dt.date(2026, 3, 2)


def _lifecycle(spark, ticks):
    contracts = spark.createDataFrame(
        [("s", "c1", 0, 300_000), ("s", "c2", 300_000, 600_000), ("s", "c3", 600_000, 900_000)],
        "series_key string, slug string, start_ts_ms bigint, end_ts_ms bigint")
    t = spark.createDataFrame([("s", x) for x in ticks], "series_key string, ts_ms bigint")
    cn = C.current_next_contract(t, contracts, C.contract_interval(contracts))
    ev = C.contract_lifecycle(cn).orderBy("ts_ms", "ord").collect()
    return [(r["ts_ms"], r["kind"], r["slug"]) for r in ev]


def test_lifecycle_cold_start_steady_state_and_rollover(spark):
    assert _lifecycle(spark, [1_000, 2_000, 300_000]) == [
        (1_000, "ListedCurrent", "c1"), (1_000, "ListedNext", "c2"),
        (300_000, "Resolved", "c1"), (300_000, "Activated", "c2"), (300_000, "ListedNext", "c3")]


def test_lifecycle_jump_past_the_announced_next(spark):
    assert _lifecycle(spark, [1_000, 700_000]) == [
        (1_000, "ListedCurrent", "c1"), (1_000, "ListedNext", "c2"),
        (700_000, "Resolved", "c1"), (700_000, "ListedCurrent", "c3"), (700_000, "Activated", "c3")]


MARKET_DDL = ("slug string, conditionId string, question string, startDate string, endDate string, outcomes string, "
              "clobTokenIds string, outcomePrices string, winningOutcome string, "
              "tokens array<struct<outcome:string,winner:boolean>>, fetched_at timestamp")


def test_fifteen_minute_slug_gets_a_five_minute_window(spark):
    import datetime as dt
    m = spark.createDataFrame([("btc-updown-15m-1771459200", "0x1", "q", None, "2026-02-19T00:15:00Z",
                                '["Up","Down"]', '["1","2"]', None, None, None, dt.datetime(2026, 3, 1))], MARKET_DDL)
    w = C.contract_windows(m).collect()[0]
    assert (w["series_key"], w["underlying"], w["start_ts_ms"], w["end_ts_ms"]) == (
        "btc-updown-15m", "btc", 1_771_459_200_000, 1_771_459_500_000)


def test_payout_is_null_when_prices_do_not_move(spark):
    import datetime as dt
    m = spark.createDataFrame([("btc-updown-5m-1771459200", "0x1", "q", None, "x", '["Up","Down"]', '["1","2"]',
                                None, "", None, dt.datetime(2026, 3, 1))], MARKET_DDL)
    prices = spark.createDataFrame([("BTC", 1_771_459_200, None, 5.0), ("BTC", 1_771_459_500, 5.0, 9.0)],
                                   "asset string, ts_s bigint, target_price double, price double")
    candles = spark.createDataFrame([], "source string, symbol string, open_ts_ms bigint, open double")
    out = {r["outcome"]: r["settlement_payout"] for r in C.settlement_payouts(m, prices, candles).collect()}
    assert out == {"Up": None, "Down": None}


def test_request_windows(spark):
    t = spark.createDataFrame([
        (1, "polymarket", "binary", "series", "btc-updown-5m", None, None, -2, 0, "2026-04-27", 5, False),
        (2, "polymarket", "binary", "series", "x", "2026-04-01", None, -1, 0, "2026-04-27", 5, False),
        (3, "hyperliquid", "binary", "instrument", "BTC", "2026-04-03", "2026-04-01", None, None, "2026-04-27", 20, False),
        (4, "hyperliquid", "perp", "instrument", "  ", None, None, None, None, "2026-04-27", 20, False),
    ], "request_id bigint, venue string, market_type string, target_kind string, target_key string, start_date string, "
       "end_date string, start_offset_days int, end_offset_days int, as_of_date string, depth int, force boolean")
    v = {r["request_id"]: r for r in K.validate_records(t).collect()}
    assert v[1]["valid"] and str(v[1]["start_day"]) == "2026-04-25" and str(v[1]["end_day"]) == "2026-04-27"
    assert v[2]["reasons"] == ["mixed_window"]
    assert v[3]["reasons"] == ["bad_market_type", "reversed_window"]
    assert v[4]["reasons"] == ["blank_key", "no_window"]
    plan = K.plan_shards(K.validate_records(t)).collect()
    assert len(plan) == 3 and all(len(p["shard_id"]) == 32 for p in plan)
    assert plan[0]["shard_key"].startswith("canonical|polymarket|series|btc-updown-5m|2026-04-2")


def _fold(events):
    """Sequential replay kept as simple as possible, for comparison."""
    books, out = {}, {}
    for e in sorted(events, key=lambda e: (e["asset_id"], e["ts_ms"], e["source_hour"], e["source_row_number"])):
        bk = books.setdefault(e["asset_id"], ({}, {}))
        if e["kind"] == "book":
            bids, asks = {}, {}
            for px, sz in e["bids"]:
                if sz > 0:
                    bids[round(px, 9)] = sz
            for px, sz in e["asks"]:
                if sz > 0:
                    asks[round(px, 9)] = sz
            books[e["asset_id"]] = bk = (bids, asks)
        else:
            side = bk[0] if e["side"] == "Buy" else bk[1]
            if e["sz"] <= 0:
                side.pop(round(e["px"], 9), None)
            else:
                side[round(e["px"], 9)] = e["sz"]
        out[(e["asset_id"], e["ts_ms"])] = (sorted(bk[0].items(), reverse=True), sorted(bk[1].items()))
    return out
