"""Contract metadata: outcomes, windows, cadence, discovery, prices, payouts, schedules
and lifecycle events of prediction-market series.

Inputs are landed tables: ``markets`` (one row per fetch of a market),
``exact_prices`` (underlying price at contract boundaries) and ``candles``
(one-minute opens of the underlyings).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import iso_to_ms
from .catalog import REQUESTED_SHARDS_SQL
from .common import previous_in_order

FIVE_MINUTES_MS = 300_000
DEFAULT_INTERVAL_MS = 300_000
# Price sources in order of preference, with the quality each one carries.
EXACT_SOURCE, EXACT_QUALITY = "vatic", "exact"
CANDLE_SOURCES = ("binance_open_1m", "binance_us_open_1m")
PROXY_QUALITY = "proxy"
SERIES_OUTCOMES = ("Up", "Down")


# ---------------------------------------------------------------- outcomes

def market_outcomes(markets: DataFrame) -> DataFrame:
    """One row per (market fetch, outcome) with the token at the same position.

    Outcome text is kept exactly; ``asset_id`` is null when the token list is
    shorter or does not parse.  Fetches whose outcomes are not a JSON list give
    no rows (see ``rejected_markets``).
    """
    outs = F.from_json("outcomes", "array<string>")
    toks = F.from_json("clobTokenIds", "array<string>")
    m = markets.select("*", outs.alias("_outs"), toks.alias("_toks")).where(F.col("_outs").isNotNull())
    return (m.select("*", F.posexplode("_outs").alias("position", "outcome"))
            .select("slug", "fetched_at", F.col("position").cast("int").alias("position"), "outcome",
                    F.get("_toks", F.col("position")).alias("asset_id"),
                    F.concat_ws(":", "slug", "outcome").alias("instrument"),
                    F.col("conditionId").alias("market_id"),
                    "winningOutcome", "outcomePrices", "tokens"))


def rejected_markets(markets: DataFrame) -> DataFrame:
    """Market fetches whose outcome list cannot be read, with a reason."""
    return (markets.where(F.from_json("outcomes", "array<string>").isNull())
            .select("slug", "fetched_at", F.lit("bad_outcomes").alias("reason")))


def latest_fetch(markets: DataFrame) -> DataFrame:
    """The latest fetch (greatest ``fetched_at``) of every slug.

    Rows equal in slug and ``fetched_at`` are copies, so the pick is exact.
    """
    cols = [c for c in markets.columns if c != "slug"]
    return (markets.groupBy("slug")
            .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_m"))
            .select("slug", "_m.*"))


def dedupe_resolutions(markets: DataFrame) -> DataFrame:
    """One resolution per (slug, outcome): the one from the latest fetch."""
    o = market_outcomes(markets)
    best = F.max_by(F.struct("asset_id", "market_id", "fetched_at", "winningOutcome", "outcomePrices"),
                    F.struct(F.col("fetched_at"), -F.col("position")))
    return (o.groupBy("slug", "outcome").agg(best.alias("_r"))
            .select("slug", "outcome", "_r.asset_id", "_r.market_id", "_r.fetched_at",
                    F.col("_r.winningOutcome").alias("winning_outcome"),
                    F.col("_r.outcomePrices").alias("outcome_prices")))


def asset_instruments(markets: DataFrame) -> DataFrame:
    """``asset_id -> instrument`` from the latest fetch of every market.

    Tokens pair with outcomes by position; a token without an outcome gives no
    pair; an asset named by several slugs takes the pair of the greatest slug.
    """
    o = market_outcomes(latest_fetch(markets)).where(F.col("asset_id").isNotNull() & F.col("outcome").isNotNull())
    return (o.groupBy("asset_id")
            .agg(F.max_by(F.struct("slug", "outcome", "instrument"), F.col("slug")).alias("_p"))
            .select("asset_id", "_p.slug", "_p.outcome", "_p.instrument"))


# ---------------------------------------------------------------- windows

def with_contract_window(markets: DataFrame, five_minute_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Add ``series_key``, ``underlying``, ``start_ts_ms`` and ``end_ts_ms``.

    The series key is the slug without a final ``-`` plus 8 or more digits.  If
    that suffix exists and the head contains ``5m`` (so ``15m`` matches too) the
    window is the suffix in epoch seconds plus ``five_minute_ms``; otherwise it
    comes from ``startDate``/``endDate`` (ISO text, UTC when no zone is given).
    """
    suffix = F.regexp_extract("slug", r"-(\d{8,})$", 1)
    has_suffix = suffix != ""
    series = F.when(has_suffix, F.regexp_replace("slug", r"-\d{8,}$", "")).otherwise(F.col("slug"))
    epoch_start = suffix.try_cast("bigint") * F.lit(1000)
    fixed = has_suffix & series.contains("5m")
    start = F.when(fixed, epoch_start).otherwise(iso_to_ms("startDate"))
    end = F.when(fixed, epoch_start + F.lit(five_minute_ms)).otherwise(iso_to_ms("endDate"))
    return markets.select(
        "*", series.alias("series_key"),
        F.lower(F.substring_index("slug", "-", 1)).alias("underlying"),
        start.alias("start_ts_ms"), end.alias("end_ts_ms"))


def contract_windows(markets: DataFrame) -> DataFrame:
    """Series key, underlying and contract window of every slug's latest fetch."""
    return (with_contract_window(latest_fetch(markets))
            .select("slug", "series_key", "underlying", "start_ts_ms", "end_ts_ms"))


def series_contracts(markets: DataFrame) -> DataFrame:
    """Latest-fetch contracts with a known window, keyed by series."""
    return (with_contract_window(latest_fetch(markets))
            .where(F.col("start_ts_ms").isNotNull() & F.col("end_ts_ms").isNotNull()))


def contract_interval(contracts: DataFrame) -> DataFrame:
    """Cadence of each series from the gaps between its distinct contract starts.

    The smallest gap between consecutive distinct starts; with one distinct
    start the smallest positive duration; else 300,000 ms.
    """
    starts = contracts.select("series_key", "start_ts_ms").distinct()
    w = Window.partitionBy("series_key").orderBy("start_ts_ms")
    gaps = (starts.withColumn("gap", F.col("start_ts_ms") - F.lag("start_ts_ms").over(w))
            .groupBy("series_key").agg(F.min("gap").alias("min_gap")))
    dur = F.col("end_ts_ms") - F.col("start_ts_ms")
    durs = (contracts.groupBy("series_key")
            .agg(F.min(F.when(dur > 0, dur)).alias("min_dur")))
    return (gaps.join(durs, "series_key")
            .select("series_key", F.coalesce("min_gap", "min_dur", F.lit(DEFAULT_INTERVAL_MS))
                    .cast("bigint").alias("interval_ms")))


# ---------------------------------------------------------------- discovery

def _day_start_s(d) -> int:
    d = _dt.date.fromisoformat(str(d))
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())


def candidate_slugs(series_keys: DataFrame, start_date, end_date, step_s: int = 300) -> DataFrame:
    """Every ``<series>-<epoch seconds>`` slug on a ``step_s`` grid from start 00:00 to end 23:55."""
    lo = _day_start_s(start_date)
    hi = _day_start_s(end_date) + 86_400 - step_s
    grid = F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"), F.lit(step_s).cast("bigint")))
    return (series_keys.select("series_key").distinct()
            .select("series_key", grid.alias("t"))
            .select("series_key", F.concat_ws("-", "series_key", F.col("t").cast("string")).alias("slug")))


def discover_contracts(spark: SparkSession, markets: DataFrame, start_date, end_date,
                       series_keys: list[str] | None = None) -> DataFrame:
    """Latest-fetch contracts of the series whose candidate slugs land in the window.

    Candidates that no market matches are ignored.  A contract is kept when it
    overlaps [start 00:00, end 23:59:59.999], both ends inclusive.  With no
    ``series_keys`` every series of the market table is searched.
    """
    contracts = with_contract_window(latest_fetch(markets))
    if series_keys is None:
        keys = contracts.where(F.col("slug").rlike(r"-\d{8,}$")).select("series_key").distinct()
    else:
        keys = spark.createDataFrame([(k,) for k in series_keys], "series_key string")
    cands = candidate_slugs(keys, start_date, end_date)
    lo_ms = _day_start_s(start_date) * 1000
    hi_ms = (_day_start_s(end_date) + 86_400) * 1000 - 1
    found = contracts.drop("series_key").join(cands, "slug", "inner")
    return found.where((F.col("start_ts_ms") <= F.lit(hi_ms)) & (F.col("end_ts_ms") >= F.lit(lo_ms)))


def discover_markets(spark: SparkSession, markets: DataFrame, start_date, end_date,
                     series_keys: list[str] | None = None) -> DataFrame:
    """One row per discovered contract and ``Up``/``Down`` outcome, token matched by position."""
    found = discover_contracts(spark, markets, start_date, end_date, series_keys)
    outs = market_outcomes(found.select("slug", "fetched_at", "outcomes", "clobTokenIds", "conditionId",
                                        "winningOutcome", "outcomePrices", "tokens"))
    win = found.select("slug", "series_key", "start_ts_ms", "end_ts_ms")
    return (outs.where(F.col("outcome").isin(*SERIES_OUTCOMES)).join(win, "slug")
            .select("series_key", "slug", "outcome", "asset_id", "instrument", "start_ts_ms", "end_ts_ms",
                    "position", "market_id"))


def discovery_failures(spark: SparkSession, markets: DataFrame, start_date, end_date,
                       series_keys: list[str] | None = None) -> DataFrame:
    """Discovered contracts whose outcomes cannot be read; any row fails a build."""
    found = discover_contracts(spark, markets, start_date, end_date, series_keys)
    return (found.where(F.from_json("outcomes", "array<string>").isNull())
            .select("series_key", "slug", F.lit("bad_outcomes").alias("reason")))


def require_discovery(spark: SparkSession, markets: DataFrame, start_date, end_date,
                      series_keys: list[str] | None = None) -> None:
    """Raise when discovery finds no contract or a contract with unreadable outcomes."""
    bad = discovery_failures(spark, markets, start_date, end_date, series_keys).limit(5).collect()
    if bad:
        raise ValueError(f"unreadable outcomes in discovered contracts: {[r['slug'] for r in bad]}")
    if not discover_contracts(spark, markets, start_date, end_date, series_keys).limit(1).collect():
        raise ValueError(f"no contract found for {series_keys} in {start_date}..{end_date}")


# ---------------------------------------------------------------- prices

def price_lookups(contracts: DataFrame) -> DataFrame:
    """(slug, which, asset, symbol, t_ms) for each start and end of a ``5m`` series contract."""
    c = contracts.where(F.col("series_key").contains("5m"))
    u = F.upper("underlying")
    both = F.array(F.struct(F.lit("start").alias("which"), F.col("start_ts_ms").alias("t_ms")),
                   F.struct(F.lit("end").alias("which"), F.col("end_ts_ms").alias("t_ms")))
    return (c.select("slug", u.alias("asset"), F.concat(u, F.lit("USDT")).alias("symbol"),
                     F.explode(both).alias("_l"))
            .select("slug", "asset", "symbol", "_l.which", "_l.t_ms"))


def _exact_match(lookups: DataFrame, exact_prices: DataFrame) -> DataFrame:
    ex = (exact_prices.select("asset", "ts_s", F.coalesce("target_price", "price").alias("v"))
          .groupBy("asset", "ts_s").agg(F.max("v").alias("exact")))
    return lookups.withColumn("ts_s", F.floor(F.col("t_ms") / 1000)).join(ex, ["asset", "ts_s"], "left")


def _forward_candle(lookups: DataFrame, candles: DataFrame, source: str) -> DataFrame:
    """Open of the first candle at or after each lookup time (forward as-of join).

    Lookups and candles of one symbol are unioned and read from the latest to
    the earliest, a candle before a lookup of the same ms; the answer is the last
    candle seen so far, so the cost is linear.  Only the candles of one source
    and symbol share a window partition (one row per minute).
    """
    cd = (candles.where(F.col("source") == source)
          .select("symbol", F.col("open_ts_ms").alias("t"), F.col("open").alias("_open"), F.lit(None).cast("string").alias("slug"),
                  F.lit(None).cast("string").alias("which")))
    lk = lookups.select("symbol", F.col("t_ms").alias("t"),
                        F.lit(None).cast("double").alias("_open"), "slug", "which")
    # Candle opens are never null, so "nulls last" puts a candle before a lookup of the same ms.
    w = (Window.partitionBy("symbol").orderBy(F.col("t").desc(), F.col("_open").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = cd.unionByName(lk).withColumn("_next", F.last("_open", ignorenulls=True).over(w))
    return u.where(F.col("slug").isNotNull()).select("slug", "which", F.col("_next").alias(source))


def boundary_prices(contracts: DataFrame, exact_prices: DataFrame, candles: DataFrame) -> DataFrame:
    """Price of the underlying at each contract boundary from the first source that has one."""
    lk = price_lookups(contracts)
    out = _exact_match(lk, exact_prices)
    for src in CANDLE_SOURCES:
        out = out.join(_forward_candle(lk, candles, src), ["slug", "which"], "left")
    value = F.coalesce("exact", *CANDLE_SOURCES)
    source = F.when(F.col("exact").isNotNull(), F.lit(EXACT_SOURCE))
    for src in CANDLE_SOURCES:
        source = source.when(F.col(src).isNotNull(), F.lit(src))
    quality = (F.when(F.col("exact").isNotNull(), F.lit(EXACT_QUALITY))
               .when(value.isNotNull(), F.lit(PROXY_QUALITY)))
    return out.select("slug", "which", value.alias("price"), source.alias("source"), quality.alias("quality"))


def price_to_beat(contracts: DataFrame, exact_prices: DataFrame, candles: DataFrame) -> DataFrame:
    """Start price (price to beat) and end price (settlement) of each ``5m`` series contract."""
    bp = boundary_prices(contracts, exact_prices, candles)
    s = bp.where(F.col("which") == "start").select(
        "slug", F.col("price").alias("price_to_beat"), F.col("source").alias("price_to_beat_source"),
        F.col("quality").alias("price_to_beat_quality"))
    e = bp.where(F.col("which") == "end").select(
        "slug", F.col("price").alias("settlement_price"), F.col("source").alias("settlement_source"))
    keys = contracts.where(F.col("series_key").contains("5m")).select("slug")
    return keys.join(s, "slug", "left").join(e, "slug", "left")


# ---------------------------------------------------------------- payouts

def settlement_payouts(markets: DataFrame, exact_prices: DataFrame, candles: DataFrame,
                       prices: DataFrame | None = None) -> DataFrame:
    """Payout of every outcome of every market's latest fetch, by the first rule that applies.

    1. a non-empty winning outcome: 1 for a match, else 0;
    2. the outcome's numeric entry in the outcome prices, as is;
    3. the first token entry for the outcome with a known winner flag: 1 or 0;
    4. Up/Down of a ``5m`` series with both boundary prices known and unequal:
       Up wins when the end price is higher, else Down;
    5. null.

    ``prices`` (the ``price_to_beat`` of every series contract) may be passed
    in when the caller has already derived it.
    """
    latest = with_contract_window(latest_fetch(markets))
    outs = market_outcomes(latest).join(latest.select("slug", "series_key"), "slug")
    if prices is None:
        prices = price_to_beat(series_contracts(markets), exact_prices, candles)
    prices = prices.select("slug", "price_to_beat", "settlement_price")
    o = outs.join(prices, "slug", "left")
    wo = F.col("winningOutcome")
    r1 = F.when(wo.isNotNull() & (F.length(wo) > 0), F.when(wo == F.col("outcome"), 1.0).otherwise(0.0))
    r2 = F.get(F.from_json("outcomePrices", "array<string>"), F.col("position")).try_cast("double")
    tok = F.get(F.filter("tokens", lambda t: (t["outcome"] == F.col("outcome")) & t["winner"].isNotNull()), 0)
    r3 = F.when(tok.isNotNull(), F.when(tok["winner"], 1.0).otherwise(0.0))
    known = (F.col("series_key").contains("5m") & F.col("outcome").isin(*SERIES_OUTCOMES)
             & F.col("price_to_beat").isNotNull() & F.col("settlement_price").isNotNull()
             & (F.col("price_to_beat") != F.col("settlement_price")))
    up_won = F.col("settlement_price") > F.col("price_to_beat")
    r4 = F.when(known, F.when((F.col("outcome") == "Up") == up_won, 1.0).otherwise(0.0))
    return o.select("slug", "outcome", "position",
                    F.coalesce(r1, r2, r3, r4).alias("settlement_payout"))


# ---------------------------------------------------------------- schedules

def build_schedule(spark: SparkSession, markets: DataFrame, exact_prices: DataFrame, candles: DataFrame,
                   start_date, end_date, series_keys: list[str] | None = None) -> DataFrame:
    """One schedule row per discovered contract, outcomes nested and sorted by name.

    ``target_key`` is the series key; the price columns are the only nullable
    ones.  Sort by (start_ts_ms, slug) when writing (``SCHEDULE_ORDER``).
    """
    found = discover_contracts(spark, markets, start_date, end_date, series_keys)
    outs = discover_markets(spark, markets, start_date, end_date, series_keys)
    # Boundary prices are derived once for every series contract and serve
    # both the payouts and the price to beat of the discovered contracts.
    prices = price_to_beat(series_contracts(markets), exact_prices, candles)
    pays = settlement_payouts(markets, exact_prices, candles, prices).select("slug", "outcome", "settlement_payout")
    ptb = prices.join(found.select("slug"), "slug", "left_semi").select(
        "slug", "price_to_beat", "price_to_beat_source", "price_to_beat_quality")
    nested = (outs.join(pays, ["slug", "outcome"], "left")
              .groupBy("slug")
              .agg(F.sort_array(F.collect_list(F.struct("outcome", "asset_id", "instrument", "settlement_payout")))
                   .alias("outcomes")))
    return (found.select("series_key", "slug", F.col("conditionId").alias("market_id"), "start_ts_ms", "end_ts_ms")
            .join(nested, "slug")
            .join(ptb, "slug", "left")
            .select(F.lit("series").alias("target_kind"), F.col("series_key").alias("target_key"), "slug",
                    "market_id", "start_ts_ms", "end_ts_ms", "price_to_beat", "price_to_beat_source",
                    "price_to_beat_quality", "outcomes"))


def shard_contracts(shards: DataFrame, markets: DataFrame) -> DataFrame:
    """Contracts of each prediction-market shard, with the ``reason`` why one cannot be used (else null).

    A series shard has the contracts named ``<series>-<epoch seconds>`` for a
    five-minute step of its date whose window touches that date, with their Up
    and Down outcomes.  A single-market (``slug``) shard has that market with
    every outcome, whatever the date.
    """
    outs, toks = F.from_json("outcomes", "array<string>"), F.from_json("clobTokenIds", "array<string>")
    step = F.regexp_extract("slug", r"-([1-9]\d{7,})$", 1).try_cast("bigint")
    contracts = with_contract_window(latest_fetch(markets)).select(
        "slug", "series_key", F.col("conditionId").alias("market_id"), "start_ts_ms", "end_ts_ms", step.alias("_step"),
        outs.alias("_outs"), toks.alias("_toks"))
    wanted = shards.where(F.col("venue") == "polymarket").select("shard_id", "date", "target_kind", "target_key")
    day_ms = F.unix_date("date").cast("bigint") * 86_400_000
    touches = (F.col("start_ts_ms") < day_ms + 86_400_000) & (F.col("end_ts_ms") >= day_ms)
    of_day = (contracts.where(F.col("_step") % 300 == 0)
              .withColumn("date", F.date_from_unix_date(F.floor(F.col("_step") / 86_400).try_cast("int"))))
    series = (wanted.where(F.col("target_kind") == "series")
              .join(of_day.withColumnRenamed("series_key", "target_key"), ["target_key", "date"])
              .where(F.coalesce(touches, F.lit(True))))
    single = wanted.where(F.col("target_kind") == "slug").join(
        contracts.drop("series_key"), F.col("target_key") == F.col("slug"))
    found = series.unionByName(single)
    named = F.transform("_outs", lambda o, i: F.struct(
        i.alias("position"), o.alias("outcome"), F.get("_toks", i).alias("asset_id")))
    is_series = F.col("target_kind") == "series"
    found = found.withColumn("outcomes", F.when(
        is_series, F.filter(named, lambda x: x["outcome"].isin(*SERIES_OUTCOMES))).otherwise(named))
    both = F.array_contains("_outs", "Up") & F.array_contains("_outs", "Down")
    no_token = F.exists("outcomes", lambda x: F.coalesce(F.trim(x["asset_id"]) == "", F.lit(True)))
    reason = (F.when(F.col("_outs").isNull(), "bad_outcomes").when(F.col("_toks").isNull(), "bad_tokens")
              .when(F.col("start_ts_ms").isNull() | F.col("end_ts_ms").isNull(), "bad_window")
              .when(F.col("end_ts_ms") < F.col("start_ts_ms"), "reversed_window")
              .when(is_series & ~F.coalesce(both, F.lit(False)), "missing_outcome")
              .when(no_token, "missing_token"))
    return found.withColumn("reason", reason).drop("_step", "_outs", "_toks")


def failed_schedules(shards: DataFrame, contracts: DataFrame) -> DataFrame:
    """Prediction-market shards without a schedule: no contract was found, or one of them cannot be used.

    ``contracts`` comes from ``shard_contracts``; ``slug`` is the first unusable contract.
    """
    state = contracts.groupBy("shard_id").agg(F.min(F.when(F.col("reason").isNotNull(), F.struct("slug", "reason"))).alias("_bad"),
                                              F.lit(True).alias("_found"))
    return (shards.where(F.col("venue") == "polymarket").join(state, "shard_id", "left")
            .where(F.col("_found").isNull() | F.col("_bad").isNotNull())
            .select("shard_id", "date", "target_kind", "target_key", "_bad.slug",
                    F.coalesce("_bad.reason", F.lit("no_contract")).alias("reason")))


def shard_schedules(contracts: DataFrame, markets: DataFrame, exact_prices: DataFrame, candles: DataFrame) -> DataFrame:
    """One schedule row per shard and contract; a shard with an unusable contract has no rows.

    ``contracts`` comes from ``shard_contracts``.  Outcomes are sorted by name.
    """
    prices = price_to_beat(series_contracts(markets), exact_prices, candles)
    pays = (settlement_payouts(markets, exact_prices, candles, prices).groupBy("slug")
            .agg(F.map_from_entries(F.collect_list(F.struct("position", "settlement_payout"))).alias("_pays")))
    outcomes = F.sort_array(F.transform("outcomes", lambda o: F.struct(
        o["outcome"].alias("outcome"), o["asset_id"].alias("asset_id"),
        F.concat_ws(":", "slug", o["outcome"]).alias("instrument"),
        F.try_element_at("_pays", o["position"]).alias("settlement_payout"))))
    # A shard has at most one contract per five minutes of its day.
    bad = F.max("reason").over(Window.partitionBy("shard_id"))
    return (contracts.withColumn("_bad", bad).where(F.col("_bad").isNull())
            .join(pays, "slug", "left").join(prices, "slug", "left")
            .select("shard_id", "slug", "date", "target_kind", "target_key", "market_id", "start_ts_ms", "end_ts_ms",
                    "price_to_beat", "price_to_beat_source", "price_to_beat_quality", outcomes.alias("outcomes")))


SCHEDULE_ORDER = ["start_ts_ms", "slug"]


def schedule_asset_map(schedule: DataFrame) -> DataFrame:
    """``asset_id -> instrument`` from a schedule; the last entry in schedule order wins.

    Schedule order is (start_ts_ms, slug) then outcome order; blank asset ids or
    instruments are skipped.
    """
    e = schedule.select("start_ts_ms", "slug", F.posexplode("outcomes").alias("_pos", "_o"))
    e = e.select("start_ts_ms", "slug", "_pos", "_o.asset_id", "_o.instrument").where(
        F.col("asset_id").isNotNull() & (F.trim("asset_id") != "")
        & F.col("instrument").isNotNull() & (F.trim("instrument") != ""))
    return (e.groupBy("asset_id")
            .agg(F.max_by(F.col("instrument"), F.struct("start_ts_ms", "slug", "_pos")).alias("instrument")))


# ---------------------------------------------------------------- current / next / lifecycle

def series_ticks(firehose_rows: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct (series_key, ts_ms) of firehose rows whose asset belongs to a series contract."""
    contracts = series_contracts(markets)
    assets = (market_outcomes(contracts.select("slug", "fetched_at", "outcomes", "clobTokenIds", "conditionId",
                                               "winningOutcome", "outcomePrices", "tokens"))
              .where(F.col("asset_id").isNotNull())
              .join(contracts.select("slug", "series_key"), "slug")
              .select("asset_id", "series_key").distinct())
    return (firehose_rows.select("asset_id", "ts_ms")
            .join(assets, "asset_id")
            .select("series_key", "ts_ms").distinct())


def current_next_contract(ticks: DataFrame, contracts: DataFrame, intervals: DataFrame,
                          bucket_ms: int = 3_600_000) -> DataFrame:
    """For each tick, the live contract of its series and the one that follows.

    *Current* is the contract with start <= ts <= end and the greatest
    (start, slug); ticks with none are dropped.  *Next* starts exactly one
    interval after current, greatest slug on ties.  The interval join is an
    equi-join on (series, hour bucket): each contract is listed under every
    bucket its window touches, and the (small) contract side is broadcast when
    its size is proven.
    """
    c = contracts.select("series_key", "slug", "start_ts_ms", "end_ts_ms")
    spans = c.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("start_ts_ms") / bucket_ms), F.floor(F.col("end_ts_ms") / bucket_ms))))
    t = ticks.withColumn("bucket", F.floor(F.col("ts_ms") / bucket_ms))
    hit = (t.join(spans, ["series_key", "bucket"])
           .where((F.col("start_ts_ms") <= F.col("ts_ms")) & (F.col("ts_ms") <= F.col("end_ts_ms"))))
    cur = (hit.groupBy("series_key", "ts_ms")
           .agg(F.max(F.struct("start_ts_ms", "slug")).alias("_c"))
           .select("series_key", "ts_ms", F.col("_c.start_ts_ms").alias("cur_start"),
                   F.col("_c.slug").alias("current_slug")))
    nxt = (c.groupBy("series_key", "start_ts_ms").agg(F.max("slug").alias("next_slug"))
           .join(intervals, "series_key")
           .select("series_key", (F.col("start_ts_ms") - F.col("interval_ms")).alias("cur_start"), "next_slug"))
    return (cur.join(nxt, ["series_key", "cur_start"], "left")
            .select("series_key", "ts_ms", "current_slug", "next_slug"))


def contract_roles(contracts: DataFrame, intervals: DataFrame) -> DataFrame:
    """When each contract is the ``current`` or the ``next`` one of its series.

    One row per slug; ``spans`` lists (from_ms, until_ms, role), without
    ``until_ms`` itself.  Both contracts of a series only change when one of its
    windows begins or has ended, so these times stand for all between them.
    """
    edges = contracts.select("series_key", F.explode(F.array("start_ts_ms", F.col("end_ts_ms") + 1)).alias("ts_ms")).distinct()
    until = F.lead("ts_ms").over(Window.partitionBy("series_key").orderBy("ts_ms"))
    turns = edges.withColumn("until_ms", until).join(current_next_contract(edges, contracts, intervals), ["series_key", "ts_ms"])
    named = F.array(F.struct(F.col("current_slug").alias("slug"), F.lit("current").alias("role")),
                    F.struct(F.when(F.col("next_slug") != F.col("current_slug"), F.col("next_slug")).alias("slug"), F.lit("next").alias("role")))
    return (turns.select("ts_ms", "until_ms", F.inline(named)).where(F.col("slug").isNotNull())
            .groupBy("slug").agg(F.collect_list(F.struct(F.col("ts_ms").alias("from_ms"), "until_ms", "role")).alias("spans")))


def contract_lifecycle(current_next: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Listing, resolution and activation events as a series' ticks cross contracts.

    First tick: ListedCurrent, then ListedNext if a next exists.  When current
    changes: Resolved(old), ListedCurrent(new) unless it was the announced next,
    Activated(new), then ListedNext if a next exists and differs from the
    announced one.  Same current with a new non-null next: ListedNext.  ``ord``
    numbers the events of one tick from 1.  The previous tick is found with a
    bucketed ordering, so a busy series is not sorted in one task.
    """
    st = current_next.withColumn("_state", F.struct("current_slug", "next_slug"))
    x = previous_in_order(st, ["series_key"], "ts_ms", "_state", "_prev", bucket_ms)
    cur, nxt = F.col("current_slug"), F.col("next_slug")
    pcur, pnxt = F.col("_prev.current_slug"), F.col("_prev.next_slug")
    first = F.col("_prev").isNull()
    changed = ~first & (cur != pcur)
    same = ~first & (cur == pcur)

    def ev(kind, slug, cond):
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), slug.alias("slug")))

    events = F.array_compact(F.array(
        ev("ListedCurrent", cur, first),
        ev("ListedNext", nxt, first & nxt.isNotNull()),
        ev("Resolved", pcur, changed),
        ev("ListedCurrent", cur, changed & ~cur.eqNullSafe(pnxt)),
        ev("Activated", cur, changed),
        ev("ListedNext", nxt, changed & nxt.isNotNull() & ~nxt.eqNullSafe(pnxt)),
        ev("ListedNext", nxt, same & nxt.isNotNull() & ~nxt.eqNullSafe(pnxt)),
    ))
    return (x.select("series_key", "ts_ms", F.posexplode(events).alias("_i", "_e"))
            .select("series_key", "ts_ms", (F.col("_i") + 1).cast("int").alias("ord"),
                    F.col("_e.kind").alias("kind"), F.col("_e.slug").alias("slug")))


def event_envelopes(lifecycle: DataFrame, schedule: DataFrame) -> DataFrame:
    """Lifecycle events as nested JSON envelopes carrying the contract's schedule row.

    ``{"Contract": {"Polymarket": {kind, ts_ms, series_key, slug, market_id,
    start_ts_ms, end_ts_ms, price_to_beat, price_to_beat_source,
    price_to_beat_quality, outcomes: [{outcome, asset_id, instrument:
    {"Polymarket": {symbol}}, settlement_payout}]}}}`` with nulls written out.
    The schedule has one row per contract.  Events of a contract missing from the schedule keep
    their own fields and null contract fields.
    """
    sched = schedule.select(F.col("target_key").alias("series_key"), "slug", "market_id", "start_ts_ms",
                            "end_ts_ms", "price_to_beat", "price_to_beat_source", "price_to_beat_quality",
                            "outcomes")
    x = lifecycle.join(sched, ["series_key", "slug"], "left")
    outcomes = F.transform("outcomes", lambda o: F.struct(
        o["outcome"].alias("outcome"), o["asset_id"].alias("asset_id"),
        F.struct(F.struct(o["instrument"].alias("symbol")).alias("Polymarket")).alias("instrument"),
        o["settlement_payout"].alias("settlement_payout")))
    body = F.struct("kind", "ts_ms", "series_key", "slug", "market_id", "start_ts_ms", "end_ts_ms", "price_to_beat",
                    "price_to_beat_source", "price_to_beat_quality", outcomes.alias("outcomes"))
    env = F.to_json(F.struct(F.struct(body.alias("Polymarket")).alias("Contract")), {"ignoreNullFields": "false"})
    return x.select("series_key", "ts_ms", "ord", "kind", "slug", env.alias("envelope"))


# ---------------------------------------------------------------- DuckDB statements
# The same results stated in DuckDB SQL over the landed tables (registered as
# views under their table names).  Windowed jobs use the firehose's first and
# last file dates and every recurring series, as the jobs do by default.

_OUTS = "CASE WHEN json_valid({c}) AND json_type({c}) = 'ARRAY' THEN from_json({c}, '[\"VARCHAR\"]') END"

MARKET_OUTCOMES_SQL = f"""
WITH m AS (
  SELECT *, {_OUTS.format(c='outcomes')} AS outs, {_OUTS.format(c='clobTokenIds')} AS toks FROM markets
), e AS (
  SELECT *, unnest(outs) AS outcome, generate_subscripts(outs, 1) - 1 AS position FROM m WHERE outs IS NOT NULL
)
SELECT slug, fetched_at, position::INT AS position, outcome, toks[position + 1] AS asset_id,
       concat_ws(':', slug, outcome) AS instrument, conditionId AS market_id,
       winningOutcome, outcomePrices, tokens
FROM e
"""

DEDUPE_RESOLUTIONS_SQL = f"""
SELECT slug, outcome, asset_id, market_id, fetched_at, winningOutcome AS winning_outcome,
       outcomePrices AS outcome_prices
FROM ({MARKET_OUTCOMES_SQL})
QUALIFY row_number() OVER (PARTITION BY slug, outcome ORDER BY fetched_at DESC, position ASC) = 1
"""

_LATEST_WINDOWS = r"""
  SELECT *,
    CASE WHEN sfx <> '' THEN regexp_replace(slug, '-\d{8,}$', '') ELSE slug END AS series_key,
    lower(split_part(slug, '-', 1)) AS underlying,
    CASE WHEN sfx <> '' AND contains(regexp_replace(slug, '-\d{8,}$', ''), '5m') THEN TRY_CAST(sfx AS BIGINT) * 1000
         ELSE epoch_ms(TRY_CAST(trim(startDate) AS TIMESTAMPTZ)) END AS start_ts_ms,
    CASE WHEN sfx <> '' AND contains(regexp_replace(slug, '-\d{8,}$', ''), '5m') THEN TRY_CAST(sfx AS BIGINT) * 1000 + 300000
         ELSE epoch_ms(TRY_CAST(trim(endDate) AS TIMESTAMPTZ)) END AS end_ts_ms
  FROM (SELECT *, regexp_extract(slug, '-(\d{8,})$', 1) AS sfx FROM markets
        QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC) = 1)
"""

CONTRACT_WINDOWS_SQL = f"""
SELECT slug, series_key, underlying, start_ts_ms, end_ts_ms FROM ({_LATEST_WINDOWS})
"""

_CONTRACTS = f"SELECT * FROM ({_LATEST_WINDOWS}) WHERE start_ts_ms IS NOT NULL AND end_ts_ms IS NOT NULL"

CONTRACT_INTERVAL_SQL = f"""
WITH c AS ({_CONTRACTS}),
s AS (SELECT DISTINCT series_key, start_ts_ms FROM c),
g AS (SELECT series_key, min(gap) AS min_gap FROM (
        SELECT series_key, start_ts_ms - lag(start_ts_ms) OVER (PARTITION BY series_key ORDER BY start_ts_ms) AS gap
        FROM s) GROUP BY series_key),
d AS (SELECT series_key, min(CASE WHEN end_ts_ms - start_ts_ms > 0 THEN end_ts_ms - start_ts_ms END) AS min_dur
      FROM c GROUP BY series_key)
SELECT series_key, coalesce(min_gap, min_dur, 300000)::BIGINT AS interval_ms FROM g JOIN d USING (series_key)
"""

_FOUND = rf"""
  WITH w AS ({_LATEST_WINDOWS}),
  b AS (SELECT epoch(min(date)::TIMESTAMP)::BIGINT AS lo, epoch(max(date)::TIMESTAMP)::BIGINT AS hi FROM firehose),
  keys AS (SELECT DISTINCT series_key FROM w WHERE regexp_matches(slug, '-\d{{8,}}$')),
  cand AS (SELECT series_key || '-' || t::VARCHAR AS slug
           FROM (SELECT series_key, unnest(range(lo, hi + 86400 - 300 + 1, 300)) AS t FROM keys, b))
  SELECT w.* FROM w JOIN cand USING (slug), b
  WHERE w.start_ts_ms <= (b.hi + 86400) * 1000 - 1 AND w.end_ts_ms >= b.lo * 1000
"""

DISCOVER_MARKETS_SQL = f"""
WITH f AS ({_FOUND}),
o AS (SELECT slug, unnest(outs) AS outcome, generate_subscripts(outs, 1) AS pos, toks, start_ts_ms, end_ts_ms
      FROM (SELECT *, {_OUTS.format(c='outcomes')} AS outs, {_OUTS.format(c='clobTokenIds')} AS toks FROM f))
SELECT slug, outcome, toks[pos] AS asset_id, slug || ':' || outcome AS instrument, start_ts_ms, end_ts_ms
FROM o WHERE outcome IN ('Up', 'Down')
"""

_PRICES = f"""
  WITH c AS ({_CONTRACTS}),
  k AS (SELECT slug, upper(underlying) AS asset, upper(underlying) || 'USDT' AS symbol, start_ts_ms, end_ts_ms
        FROM c WHERE contains(series_key, '5m')),
  lk AS (SELECT slug, asset, symbol, 'start' AS which, start_ts_ms AS t FROM k
         UNION ALL SELECT slug, asset, symbol, 'end', end_ts_ms FROM k),
  ex AS (SELECT asset, ts_s, max(coalesce(target_price, price)) AS v FROM exact_prices GROUP BY asset, ts_s),
  r AS (
    SELECT lk.slug, lk.which, ex.v AS exact,
      (SELECT arg_min(open, open_ts_ms) FROM candles cd
        WHERE cd.source = 'binance_open_1m' AND cd.symbol = lk.symbol AND cd.open_ts_ms >= lk.t) AS c1,
      (SELECT arg_min(open, open_ts_ms) FROM candles cd
        WHERE cd.source = 'binance_us_open_1m' AND cd.symbol = lk.symbol AND cd.open_ts_ms >= lk.t) AS c2
    FROM lk LEFT JOIN ex ON ex.asset = lk.asset AND ex.ts_s = lk.t // 1000)
  SELECT slug, which, coalesce(exact, c1, c2) AS price,
    CASE WHEN exact IS NOT NULL THEN 'vatic' WHEN c1 IS NOT NULL THEN 'binance_open_1m'
         WHEN c2 IS NOT NULL THEN 'binance_us_open_1m' END AS source,
    CASE WHEN exact IS NOT NULL THEN 'exact' WHEN coalesce(c1, c2) IS NOT NULL THEN 'proxy' END AS quality
  FROM r
"""

PRICE_TO_BEAT_SQL = f"""
WITH p AS ({_PRICES})
SELECT s.slug, s.price AS price_to_beat, s.source AS price_to_beat_source, s.quality AS price_to_beat_quality,
       e.price AS settlement_price, e.source AS settlement_source
FROM (SELECT * FROM p WHERE which = 'start') s JOIN (SELECT * FROM p WHERE which = 'end') e USING (slug)
"""

SETTLEMENT_PAYOUTS_SQL = f"""
WITH l AS ({_LATEST_WINDOWS}),
o AS (SELECT slug, series_key, winningOutcome, outcomePrices, tokens, unnest(outs) AS outcome,
             generate_subscripts(outs, 1) AS pos
      FROM (SELECT *, {_OUTS.format(c='outcomes')} AS outs FROM l) WHERE outs IS NOT NULL),
p AS (SELECT * FROM ({PRICE_TO_BEAT_SQL})),
x AS (SELECT o.*, p.price_to_beat, p.settlement_price,
        list_filter(tokens, lambda t: t.outcome = o.outcome AND t.winner IS NOT NULL)[1] AS tok
      FROM o LEFT JOIN p USING (slug))
SELECT slug, outcome, coalesce(
  CASE WHEN winningOutcome IS NOT NULL AND length(winningOutcome) > 0
       THEN CASE WHEN winningOutcome = outcome THEN 1.0 ELSE 0.0 END END,
  TRY_CAST(({_OUTS.format(c='outcomePrices')})[pos] AS DOUBLE),
  CASE WHEN tok IS NOT NULL THEN CASE WHEN tok.winner THEN 1.0 ELSE 0.0 END END,
  CASE WHEN contains(series_key, '5m') AND outcome IN ('Up', 'Down') AND price_to_beat IS NOT NULL
            AND settlement_price IS NOT NULL AND price_to_beat <> settlement_price
       THEN CASE WHEN (outcome = 'Up') = (settlement_price > price_to_beat) THEN 1.0 ELSE 0.0 END END
  )::DOUBLE AS settlement_payout
FROM x
"""

BUILD_SCHEDULE_SQL = f"""
WITH f AS ({_FOUND}),
d AS ({DISCOVER_MARKETS_SQL}),
pay AS ({SETTLEMENT_PAYOUTS_SQL}),
p AS ({PRICE_TO_BEAT_SQL}),
n AS (SELECT d.slug, list({{'outcome': d.outcome, 'asset_id': d.asset_id, 'instrument': d.instrument,
                            'settlement_payout': pay.settlement_payout}}
                         ORDER BY d.outcome, d.asset_id, d.instrument, pay.settlement_payout) AS outcomes
      FROM d LEFT JOIN pay USING (slug, outcome) GROUP BY d.slug)
SELECT 'series' AS target_kind, f.series_key AS target_key, f.slug, f.conditionId AS market_id,
       f.start_ts_ms, f.end_ts_ms, p.price_to_beat, p.price_to_beat_source, p.price_to_beat_quality, n.outcomes
FROM f JOIN n USING (slug) LEFT JOIN p USING (slug)
"""

SCHEDULE_ASSET_MAP_SQL = f"""
WITH s AS ({BUILD_SCHEDULE_SQL}),
e AS (SELECT start_ts_ms, slug, unnest(outcomes) AS o, generate_subscripts(outcomes, 1) AS pos FROM s)
SELECT o.asset_id AS asset_id, arg_max(o.instrument, (start_ts_ms, slug, pos)) AS instrument
FROM e WHERE o.asset_id IS NOT NULL AND trim(o.asset_id) <> '' AND o.instrument IS NOT NULL AND trim(o.instrument) <> ''
GROUP BY o.asset_id
"""

CURRENT_NEXT_CONTRACT_SQL = f"""
WITH c AS ({_CONTRACTS}),
iv AS ({CONTRACT_INTERVAL_SQL}),
a AS (SELECT DISTINCT toks[pos] AS asset_id, series_key FROM (
        SELECT series_key, toks, generate_subscripts(outs, 1) AS pos FROM (
          SELECT *, {_OUTS.format(c='outcomes')} AS outs, {_OUTS.format(c='clobTokenIds')} AS toks FROM c)
        WHERE outs IS NOT NULL) WHERE toks[pos] IS NOT NULL),
t AS (SELECT DISTINCT a.series_key, epoch_us(f.timestamp) // 1000 AS ts_ms FROM firehose f JOIN a USING (asset_id)),
cur AS (SELECT t.series_key, t.ts_ms, c.start_ts_ms AS cur_start, c.slug AS current_slug
        FROM t JOIN c ON c.series_key = t.series_key AND c.start_ts_ms <= t.ts_ms AND t.ts_ms <= c.end_ts_ms
        QUALIFY row_number() OVER (PARTITION BY t.series_key, t.ts_ms ORDER BY c.start_ts_ms DESC, c.slug DESC) = 1),
nx AS (SELECT c.series_key, c.start_ts_ms - iv.interval_ms AS cur_start, max(c.slug) AS next_slug
       FROM c JOIN iv USING (series_key) GROUP BY ALL)
SELECT cur.series_key, cur.ts_ms, cur.current_slug, nx.next_slug
FROM cur LEFT JOIN nx ON nx.series_key = cur.series_key AND nx.cur_start = cur.cur_start
"""

CONTRACT_LIFECYCLE_SQL = f"""
WITH cn AS ({CURRENT_NEXT_CONTRACT_SQL}),
p AS (SELECT *, lag(current_slug) OVER w AS pc, lag(next_slug) OVER w AS pn,
             row_number() OVER w = 1 AS is_first
      FROM cn WINDOW w AS (PARTITION BY series_key ORDER BY ts_ms)),
e AS (SELECT series_key, ts_ms, list_filter([
        CASE WHEN is_first THEN {{'kind': 'ListedCurrent', 'slug': current_slug}} END,
        CASE WHEN is_first AND next_slug IS NOT NULL THEN {{'kind': 'ListedNext', 'slug': next_slug}} END,
        CASE WHEN NOT is_first AND current_slug <> pc THEN {{'kind': 'Resolved', 'slug': pc}} END,
        CASE WHEN NOT is_first AND current_slug <> pc AND current_slug IS DISTINCT FROM pn
             THEN {{'kind': 'ListedCurrent', 'slug': current_slug}} END,
        CASE WHEN NOT is_first AND current_slug <> pc THEN {{'kind': 'Activated', 'slug': current_slug}} END,
        CASE WHEN NOT is_first AND current_slug <> pc AND next_slug IS NOT NULL AND next_slug IS DISTINCT FROM pn
             THEN {{'kind': 'ListedNext', 'slug': next_slug}} END,
        CASE WHEN NOT is_first AND current_slug = pc AND next_slug IS NOT NULL AND next_slug IS DISTINCT FROM pn
             THEN {{'kind': 'ListedNext', 'slug': next_slug}} END], lambda x: x IS NOT NULL) AS evs
      FROM p)
SELECT series_key, ts_ms, generate_subscripts(evs, 1)::INT AS ord, unnest(evs).kind AS kind, unnest(evs).slug AS slug
FROM e WHERE len(evs) > 0
"""

SHARD_SCHEDULES_SQL = f"""
WITH m AS (SELECT *, {_OUTS.format(c='outcomes')} AS outs, {_OUTS.format(c='clobTokenIds')} AS toks FROM ({_LATEST_WINDOWS})),
s AS (SELECT shard_id, date, target_kind, target_key, epoch(date::TIMESTAMP)::BIGINT AS day
      FROM ({REQUESTED_SHARDS_SQL}) WHERE venue = 'polymarket'),
c AS (SELECT *, target_key AS wanted FROM s WHERE target_kind = 'slug'
      UNION ALL SELECT *, target_key || '-' || unnest(range(day, day + 86400, 300))::VARCHAR FROM s WHERE target_kind = 'series'),
f AS (SELECT c.*, m.* FROM c JOIN m ON m.slug = c.wanted
      WHERE c.target_kind = 'slug' OR coalesce(m.start_ts_ms < (day + 86400) * 1000 AND m.end_ts_ms >= day * 1000, true)),
o AS (SELECT shard_id, slug, outs[pos] AS outcome, toks[pos] AS asset_id
      FROM (SELECT *, generate_subscripts(outs, 1) AS pos FROM f)
      WHERE target_kind = 'slug' OR outs[pos] IN ('Up', 'Down')),
bad AS (SELECT shard_id FROM f WHERE outs IS NULL OR toks IS NULL OR start_ts_ms IS NULL OR end_ts_ms IS NULL
          OR end_ts_ms < start_ts_ms OR (target_kind = 'series' AND NOT (list_contains(outs, 'Up') AND list_contains(outs, 'Down')))
        UNION SELECT shard_id FROM o WHERE coalesce(trim(asset_id), '') = ''),
n AS (SELECT shard_id, slug, list({{'outcome': outcome, 'asset_id': asset_id, 'instrument': slug || ':' || outcome,
                                  'settlement_payout': settlement_payout}} ORDER BY outcome) AS outcomes
      FROM o LEFT JOIN ({SETTLEMENT_PAYOUTS_SQL}) USING (slug, outcome) GROUP BY shard_id, slug)
SELECT f.shard_id, f.slug, f.date, f.target_kind, f.target_key, f.conditionId AS market_id, f.start_ts_ms, f.end_ts_ms,
       p.price_to_beat, p.price_to_beat_source, p.price_to_beat_quality, n.outcomes
FROM f JOIN n USING (shard_id, slug) LEFT JOIN ({PRICE_TO_BEAT_SQL}) p ON p.slug = f.slug
WHERE f.shard_id NOT IN (SELECT shard_id FROM bad)
"""
