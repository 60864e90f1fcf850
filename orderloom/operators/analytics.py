"""Figures for choosing markets and checking strategies: bars, calibration of prices and quoted liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import normalize_side
from . import contracts as C
from . import exchange as X
from .common import previous_in_order
from .repair import held_quotes

MINUTE_MS = 60_000


def exchange_bars(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Minute bars of every coin with its closing quotes.

    A bar exists for each minute with a trade or a snapshot.  Quotes are those
    of the coin's last snapshot before the minute's end, however old.  Trades
    and snapshots are reduced to one row per minute before the shuffle.
    """
    minute = (F.floor(F.col("ts_ms") / MINUTE_MS) * MINUTE_MS).alias("minute_ts_ms")
    hour = F.col("hour").cast("bigint")
    order = (lambda position: F.struct("ts_ms", "date", F.col(position) + hour * X.HOUR_WEIGHT, "hour"))
    known = F.col("coin").isNotNull() & F.col("ts_ms").isNotNull()
    traded = trades.where(known).groupBy("coin", minute).agg(
        F.min_by("px", order("position")).alias("open"), F.max("px").alias("high"), F.min("px").alias("low"),
        F.max_by("px", order("position")).alias("close"), F.sum("sz").alias("volume"),
        F.sum(F.when(F.col("side") == "Buy", F.col("sz"))).alias("buy_volume"), F.count("*").alias("trades"))
    best = (lambda side, pick: pick(F.transform(F.filter(side, lambda x: x["sz"] > 0), lambda x: x["px"])))
    quotes = F.struct(best("bids", F.array_max).alias("bid"), best("asks", F.array_min).alias("ask"))
    quoted = (snapshots.withColumnRenamed("instrument", "coin").where(known).groupBy("coin", minute)
              .agg(F.max_by(quotes, order("line_no")).alias("quotes")))
    before = Window.partitionBy("coin").orderBy("minute_ts_ms").rowsBetween(Window.unboundedPreceding, 0)
    bars = traded.join(quoted, ["coin", "minute_ts_ms"], "full").withColumn("quotes", F.last("quotes", ignorenulls=True).over(before))
    zero = (lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c))
    return bars.select("coin", "minute_ts_ms", "open", "high", "low", "close", zero("volume", "double"), zero("buy_volume", "double"),
                       zero("trades", "bigint"), "quotes.bid", "quotes.ask")


def forecast_calibration(firehose: DataFrame, markets: DataFrame, exact_prices: DataFrame, candles: DataFrame) -> DataFrame:
    """What was paid for outcomes against how they settled, per series and tenth of the price range.

    Counts trades before the contract's end in outcomes that paid 0 or 1.
    Repeated deliveries of a trade count once: rows that share a transaction
    hash and all their content.  ``taker_profit`` leaves out fees.
    """
    side = normalize_side("side")
    trades = (firehose.where((F.col("event_type") == "last_trade_price") & F.col("price").isNotNull() & F.col("size").isNotNull())
              .select("asset_id", "timestamp", "price", "size", side.alias("side"), "transaction_hash").where("side is not null"))
    hashed = F.col("transaction_hash").isNotNull()
    trades = trades.where(hashed).dropDuplicates().unionByName(trades.where(~hashed))
    payouts = (C.settlement_payouts(markets, exact_prices, candles).groupBy("slug", "outcome")
               .agg(F.min_by("settlement_payout", "position").alias("payout")).where("payout in (0, 1)"))
    ends = C.contract_windows(markets).select("slug", "series_key", "end_ts_ms")
    settled = C.asset_instruments(markets).join(payouts, ["slug", "outcome"]).join(ends, "slug").drop("slug", "outcome", "instrument")
    rows = trades.join(settled, "asset_id").where(F.unix_millis("timestamp") < F.col("end_ts_ms"))
    px, sz = F.col("price").cast("double"), F.col("size").cast("double")
    gain = F.when(F.col("side") == "Buy", F.col("payout") - px).otherwise(px - F.col("payout"))
    mean = (lambda value: F.try_divide(F.sum(sz * value), F.sum(sz)))
    return rows.groupBy("series_key", F.floor(F.col("price") * 10).cast("int").alias("price_bucket")).agg(
        F.count("*").alias("trades"), F.sum(sz).alias("volume"), mean(px).alias("avg_price"), mean(F.col("payout")).alias("avg_payout"),
        F.sum(sz * gain).alias("taker_profit"))


def contract_liquidity(repaired: DataFrame, instruments: DataFrame, windows: DataFrame, depth: int = 5) -> DataFrame:
    """How long each contract was live and quoted per file date, and its spread and sizes while it was.

    ``repaired`` holds the repaired events of all assets, ``instruments`` names
    them, and ``windows`` has each contract's start and end.  A book holds from
    its millisecond to the asset's next event of that date.
    """
    key = ["date", "asset_id"]
    state = F.struct("ts_ms", "quoted", "spread", "bid_size", "ask_size")
    spans = previous_in_order(held_quotes(repaired, depth).select(*key, "ts_ms", state.alias("state")), key, "ts_ms", "state", "held", MINUTE_MS)
    spans = spans.join(instruments.select("asset_id", "slug", "instrument"), "asset_id").join(windows.select("slug", "start_ts_ms", "end_ts_ms"), "slug")
    ms = F.least("ts_ms", "end_ts_ms") - F.greatest("held.ts_ms", "start_ts_ms")
    known = F.col("held").isNotNull() & F.col("start_ts_ms").isNotNull() & F.col("end_ts_ms").isNotNull()
    spans = spans.where(known).withColumn("ms", ms).where("ms > 0")
    quoted = F.when(F.col("held.quoted"), F.col("ms"))
    mean = (lambda name, out: F.try_divide(F.sum(quoted * F.col(f"held.{name}")), F.sum(quoted)).alias(out))
    return spans.groupBy(*key, "instrument").agg(
        F.sum("ms").alias("live_ms"), F.coalesce(F.sum(quoted), F.lit(0)).alias("quoted_ms"), mean("spread", "avg_spread"),
        mean("bid_size", "avg_bid_size"), mean("ask_size", "avg_ask_size"))


# DuckDB statement of the same bars.
EXCHANGE_BARS_SQL = f"""
WITH t AS (SELECT *, ts_ms // 60000 * 60000 AS m, row(ts_ms, date, position + hour * 1000000, hour) AS o
           FROM ({X.DEDUPE_FILLS_SQL}) WHERE coin IS NOT NULL AND ts_ms IS NOT NULL),
b AS (SELECT coin, m, arg_min(px, o) AS open, max(px) AS high, min(px) AS low, arg_max(px, o) AS close, sum(sz) AS volume,
        coalesce(sum(sz) FILTER (side = 'Buy'), 0) AS buy_volume, count(*) AS trades FROM t GROUP BY coin, m),
s AS (SELECT instrument AS coin, ts_ms // 60000 * 60000 AS m, row(ts_ms, date, line_no + hour * 1000000, hour) AS o,
        list_max(list_transform(list_filter(bids, lambda x: x.sz > 0), lambda x: x.px)) AS bid,
        list_min(list_transform(list_filter(asks, lambda x: x.sz > 0), lambda x: x.px)) AS ask FROM ({X.L2_SNAPSHOTS_SQL})),
k AS (SELECT coin, m FROM b UNION SELECT coin, m FROM s),
q AS (SELECT k.coin, k.m, arg_max(row(s.bid, s.ask), s.o) AS q FROM k JOIN s ON s.coin = k.coin AND s.m <= k.m GROUP BY k.coin, k.m)
SELECT k.coin, k.m AS minute_ts_ms, open, high, low, close, coalesce(volume, 0) AS volume, coalesce(buy_volume, 0) AS buy_volume,
       coalesce(trades, 0) AS trades, q.q[1] AS bid, q.q[2] AS ask
FROM k LEFT JOIN b USING (coin, m) LEFT JOIN q USING (coin, m)
"""

# DuckDB statement of the same calibration.
FORECAST_CALIBRATION_SQL = f"""
WITH t AS (SELECT *, CASE upper(side) WHEN 'BUY' THEN 'Buy' WHEN 'SELL' THEN 'Sell' END AS s FROM firehose
           WHERE event_type = 'last_trade_price' AND price IS NOT NULL AND size IS NOT NULL AND upper(side) IN ('BUY', 'SELL')),
u AS (SELECT DISTINCT asset_id, timestamp, price, size, s, transaction_hash FROM t WHERE transaction_hash IS NOT NULL
      UNION ALL SELECT asset_id, timestamp, price, size, s, NULL FROM t WHERE transaction_hash IS NULL),
a AS (SELECT asset_id, arg_max(row(slug, outcome), slug) AS o FROM (
        SELECT * FROM ({C.MARKET_OUTCOMES_SQL}) QUALIFY rank() OVER (PARTITION BY slug ORDER BY fetched_at DESC) = 1)
      WHERE asset_id IS NOT NULL AND outcome IS NOT NULL GROUP BY asset_id),
r AS (SELECT series_key, floor(price * 10)::INT AS price_bucket, size::DOUBLE AS sz, price::DOUBLE AS px, s, settlement_payout AS pay
      FROM u JOIN a USING (asset_id) JOIN ({C.SETTLEMENT_PAYOUTS_SQL}) p ON p.slug = a.o[1] AND p.outcome = a.o[2]
      JOIN ({C.CONTRACT_WINDOWS_SQL}) w ON w.slug = a.o[1]
      WHERE settlement_payout IN (0, 1) AND epoch_us(timestamp) // 1000 < w.end_ts_ms)
SELECT series_key, price_bucket, count(*) AS trades, sum(sz) AS volume, sum(sz * px) / nullif(sum(sz), 0) AS avg_price,
       sum(sz * pay) / nullif(sum(sz), 0) AS avg_payout, sum(sz * CASE s WHEN 'Buy' THEN pay - px ELSE px - pay END) AS taker_profit
FROM r GROUP BY ALL
"""
