"""Ready-to-run jobs over a data root, one per published result.

Every function takes ``(spark, root)``; ``root`` is the folder holding one
Parquet dataset per landed table.  Parameters that a daily run would pass are
optional keyword arguments with data-derived defaults:

* ``file_date``: the latest file date of the firehose (the newest build day);
* ``start_date``/``end_date``: the first and last file dates of the firehose;
* ``series_keys``: every recurring series found among the landed markets;
* ``depth``: 5 levels per side on the prediction-market feed, 20 on the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import books as B
from ..operators import analytics as A
from ..operators import catalog as K
from ..operators import contracts as C
from ..operators import exchange as X
from ..operators import validation as V
from ..operators.exchange import HL_DEPTH
from ..sources.archives import archive_lines
from ..sources.capture import scan_live_capture as scan_capture
from ..operators import firehose as FH
from ..sources.firehose import SCAN_COLUMNS, firehose_rows
from ..session import materialize
from ..sources.tables import date_bounds, latest_date, read_table
from .agreement import compare_capture, report_agreement

PM_DEPTH = 5


def _day(spark: SparkSession, root: str, file_date):
    return file_date if file_date is not None else latest_date(spark, root, "firehose")


def _window(spark: SparkSession, root: str, start_date, end_date):
    if start_date is None or end_date is None:
        lo, hi = date_bounds(spark, root, "firehose")
        start_date = start_date if start_date is not None else lo
        end_date = end_date if end_date is not None else hi
    return start_date, end_date


def _rows(spark, root, file_date):
    return firehose_rows(read_table(spark, root, "firehose"), _day(spark, root, file_date))


# ------------------------------------------------------------ firehose translation

def scan_firehose(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Firehose rows of one file date with file hour, position, ms time and double prices."""
    return _rows(spark, root, file_date).select(SCAN_COLUMNS)


def normalize_firehose(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Book, price-change and trade rows of one file date with a normalised side."""
    return FH.normalize_firehose(_rows(spark, root, file_date)).select(SCAN_COLUMNS)


def book_snapshots(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Parsed, sorted full and depth-limited books of one file date."""
    return FH.book_snapshots(_rows(spark, root, file_date), depth).drop("date")


def quarantine_bad_books(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Book rows of one file date whose level lists cannot be parsed, with the reason."""
    return FH.quarantine_bad_books(_rows(spark, root, file_date)).drop("date")


def trade_prints(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Trade prints of one file date with price, size and side."""
    return FH.trade_prints(_rows(spark, root, file_date)).drop("date")


def collapse_level_updates(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Level updates of one file date merged per price, side, asset, ms and hour file."""
    return FH.collapse_level_updates(_rows(spark, root, file_date)).drop("date")


def batch_deltas(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Delta batches of one file date: one per asset, ms and hour file."""
    return FH.batch_deltas(FH.collapse_level_updates(_rows(spark, root, file_date))).drop("date")


def attach_instruments(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Firehose rows of one file date cut to listed assets, with their instrument."""
    amap = C.asset_instruments(read_table(spark, root, "markets"))
    return (FH.attach_instruments(_rows(spark, root, file_date), amap)
            .select("source_hour", "source_row_number", "asset_id", "instrument", "event_type", "ts_ms"))


def translate_unbatched(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Lenient one-row-per-message translation of one file date for the listed assets."""
    amap = C.asset_instruments(read_table(spark, root, "markets"))
    return FH.translate_unbatched(_rows(spark, root, file_date), amap, depth)


# ------------------------------------------------------------ contracts

def market_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every market fetch expanded to its outcomes with the token at the same position."""
    return C.market_outcomes(read_table(spark, root, "markets")).select(
        "slug", "fetched_at", "position", "outcome", "asset_id", "instrument", "market_id")


def rejected_markets(spark: SparkSession, root: str) -> DataFrame:
    """Market fetches that ``market_outcomes`` leaves out, with the reason."""
    return C.rejected_markets(read_table(spark, root, "markets"))


def dedupe_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """One resolution per market and outcome, from the latest fetch."""
    return C.dedupe_resolutions(read_table(spark, root, "markets"))


def contract_windows(spark: SparkSession, root: str) -> DataFrame:
    """Series key, underlying and contract window of every market."""
    return C.contract_windows(read_table(spark, root, "markets"))


def contract_interval(spark: SparkSession, root: str) -> DataFrame:
    """Contract cadence of every series."""
    return C.contract_interval(C.series_contracts(read_table(spark, root, "markets")))


def discover_markets(spark: SparkSession, root: str, start_date=None, end_date=None,
                     series_keys=None) -> DataFrame:
    """Up/Down outcome rows of the series contracts overlapping the window.

    Raises when no contract is found or the outcomes of one cannot be read.
    """
    a, b = _window(spark, root, start_date, end_date)
    markets = read_table(spark, root, "markets")
    C.require_discovery(spark, markets, a, b, series_keys)
    return C.discover_markets(spark, markets, a, b, series_keys).select(
        "slug", "outcome", "asset_id", "instrument", "start_ts_ms", "end_ts_ms")


def price_to_beat(spark: SparkSession, root: str) -> DataFrame:
    """Start and end prices of every five-minute-family contract."""
    return C.price_to_beat(C.series_contracts(read_table(spark, root, "markets")),
                           read_table(spark, root, "exact_prices"), read_table(spark, root, "candles"))


def settlement_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payout of every outcome of every market."""
    return C.settlement_payouts(read_table(spark, root, "markets"), read_table(spark, root, "exact_prices"),
                                read_table(spark, root, "candles")).drop("position")


def build_schedule(spark: SparkSession, root: str, start_date=None, end_date=None, series_keys=None) -> DataFrame:
    """Contract schedule of every series over the window, ordered by (start, slug).

    Raises when no contract is found or the outcomes of one cannot be read.
    """
    a, b = _window(spark, root, start_date, end_date)
    markets = read_table(spark, root, "markets")
    C.require_discovery(spark, markets, a, b, series_keys)
    return C.build_schedule(spark, markets, read_table(spark, root, "exact_prices"),
                            read_table(spark, root, "candles"), a, b, series_keys).orderBy(*C.SCHEDULE_ORDER)


def schedule_asset_map(spark: SparkSession, root: str, start_date=None, end_date=None, series_keys=None) -> DataFrame:
    """Asset to instrument map of the series schedules."""
    return C.schedule_asset_map(build_schedule(spark, root, start_date, end_date, series_keys))


def current_next_contract(spark: SparkSession, root: str) -> DataFrame:
    """Live and next contract of every series tick in the firehose."""
    markets = read_table(spark, root, "markets")
    contracts = C.series_contracts(markets)
    ticks = C.series_ticks(firehose_rows(read_table(spark, root, "firehose")), markets)
    return C.current_next_contract(ticks, contracts, C.contract_interval(contracts))


def contract_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle events of every series as its ticks cross contracts."""
    return C.contract_lifecycle(current_next_contract(spark, root))


def event_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle events of every series as JSON envelopes with their contract's schedule row, also of markets outside a series."""
    markets = read_table(spark, root, "markets")
    events = materialize(contract_lifecycle(spark, root), "lifecycle")
    named = events.select("series_key", "slug").distinct()
    each = named.select(F.col("slug").alias("shard_id"), F.lit("polymarket").alias("venue"), F.current_date().alias("date"),
                        F.lit("slug").alias("target_kind"), F.col("slug").alias("target_key")).distinct()
    schedule = C.shard_schedules(C.shard_contracts(each, markets), markets, read_table(spark, root, "exact_prices"),
                                 read_table(spark, root, "candles"))
    return C.event_envelopes(events, schedule.join(named, "slug").withColumn("target_key", F.col("series_key")))


# ------------------------------------------------------------ catalog

def _validated(spark, root):
    return K.validate_records(read_table(spark, root, "targets"))


def latest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Current coverage record of every key."""
    return K.latest_coverage(read_table(spark, root, "coverage_log")).select(K.COVERAGE_COLUMNS)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed, failed, pending and missing raw hours and landed bytes per feed."""
    return K.ingest_summary(K.latest_coverage(read_table(spark, root, "coverage_log")))


def latest_shards(spark: SparkSession, root: str) -> DataFrame:
    """Current shard record of every shard id."""
    return K.latest_shards(read_table(spark, root, "shard_log")).select(
        "shard_id", "status", "venue", "date", "depth", "target_key",
        F.col("data_file.row_count").alias("data_rows"), "event_count", "byte_count", "start_ts_ms", "end_ts_ms",
        "updated_at")


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every build request with its rejection reasons and resolved window."""
    return _validated(spark, root).select("request_id", "valid", "reasons", F.col("start_day").alias("start_date"),
                                          F.col("end_day").alias("end_date"))


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many build requests are valid and how many are rejected."""
    return K.request_counts(_validated(spark, root))


def hour_spine(spark: SparkSession, root: str) -> DataFrame:
    """Date and hour rows of every valid request."""
    return K.hour_spine(_validated(spark, root))


def plan_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard key and id of every valid request day."""
    return K.plan_shards(_validated(spark, root)).select("request_id", "date", "shard_key", "shard_id")


def _shards(spark, root):
    every = read_table(spark, root, "targets").unionByName(read_table(spark, root, "new_requests"))
    return K.requested_shards(every)


def plan_shard_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that every requested shard reads and writes, and its coverage key."""
    return K.plan_shard_files(_shards(spark, root))


def shard_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Contract schedule of every requested prediction-market shard, of series and single markets."""
    markets = read_table(spark, root, "markets")
    return C.shard_schedules(C.shard_contracts(_shards(spark, root), markets), markets,
                             read_table(spark, root, "exact_prices"), read_table(spark, root, "candles"))


def failed_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Requested prediction-market shards that ``shard_schedules`` leaves out, with the reason."""
    shards = _shards(spark, root)
    return C.failed_schedules(shards, C.shard_contracts(shards, read_table(spark, root, "markets")))


def pending_shards(spark: SparkSession, root: str) -> DataFrame:
    """Request days whose shard must be built, with the reason."""
    return K.pending_shards(K.plan_shards(_validated(spark, root)), read_table(spark, root, "shard_log"))


def shard_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Status and size of the shard of every request day, MISSING when unrecorded."""
    return K.shard_inventory(K.plan_shards(_validated(spark, root)), read_table(spark, root, "shard_log"))


def window_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up of every valid request's shards over its window."""
    return K.window_manifest(shard_inventory(spark, root))


def _grid(spark, root, start_date, end_date):
    a, b = _window(spark, root, start_date, end_date)
    return K.coverage_grid(spark, read_table(spark, root, "coverage_log"), a, b)


def coverage_grid(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Status of every expected raw hour in the window."""
    return _grid(spark, root, start_date, end_date).drop("object_count")


def coverage_report(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Ready and missing hours per feed and day, with a total row per feed."""
    return K.coverage_report(_grid(spark, root, start_date, end_date))


def latest_write_ms(spark: SparkSession, root: str) -> int:
    """Instant of the newest coverage write, the default "now" of the pending-hours job."""
    from ..functions.columns import iso_to_ms
    return read_table(spark, root, "coverage_log").agg(F.max(iso_to_ms("updated_at"))).first()[0]


def pending_raw_hours(spark: SparkSession, root: str, start_date=None, end_date=None, now_ms=None) -> DataFrame:
    """Raw hours still to land in the window as of ``now_ms``."""
    now = now_ms if now_ms is not None else latest_write_ms(spark, root)
    return K.pending_raw_hours(_grid(spark, root, start_date, end_date), now)


def raw_completeness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Admission and gaps of every valid request day."""
    return K.raw_completeness_gate(_validated(spark, root), read_table(spark, root, "coverage_log"))


# ------------------------------------------------------------ exchange archives

def scan_lz4_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Numbered non-blank lines of both exchange archives."""
    return archive_lines(read_table(spark, root, "l2_lines"), read_table(spark, root, "fill_lines"))


def l2_snapshots(spark: SparkSession, root: str, depth: int = HL_DEPTH) -> DataFrame:
    """Order-book snapshots of every coin file, cut to depth."""
    return X.l2_snapshots(read_table(spark, root, "l2_lines"), depth)


def l2_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every coin file, and how many of them ``l2_snapshots`` leaves out."""
    return X.l2_rejections(read_table(spark, root, "l2_lines"))


def explode_fills(spark: SparkSession, root: str) -> DataFrame:
    """Usable fills with their position."""
    return X.explode_fills(read_table(spark, root, "fill_lines"))


def dedupe_fills(spark: SparkSession, root: str) -> DataFrame:
    """One trade per maker/taker fill group."""
    return X.dedupe_fills(X.explode_fills(read_table(spark, root, "fill_lines")))


def busiest_coin_day(spark: SparkSession, root: str):
    """(coin, date) with the most order-book lines: the default coin-day to order."""
    r = (read_table(spark, root, "l2_lines").groupBy("coin", "date").count()
         .orderBy(F.desc("count"), "coin", "date").first())
    return r["coin"], r["date"]


def order_hl_events(spark: SparkSession, root: str, coin=None, date=None, depth: int = HL_DEPTH) -> DataFrame:
    """Replay-ordered snapshots and trades of one coin-day."""
    if coin is None or date is None:
        coin, date = busiest_coin_day(spark, root)
    l2 = read_table(spark, root, "l2_lines").where((F.col("coin") == coin) & (F.col("date") == F.lit(date)))
    fills = read_table(spark, root, "fill_lines").where(F.col("date") == F.lit(date))
    trades = X.dedupe_fills(X.explode_fills(fills)).where(F.col("coin") == coin)
    ev = X.exchange_events(X.l2_snapshots(l2, depth), trades)
    return X.order_hl_events(ev).select("seq", "ts_ms", "kind", "bids", "asks", "px", "sz", "side")


def hl_replay_stream(spark: SparkSession, root: str, depth: int = HL_DEPTH) -> DataFrame:
    """Replay-ordered snapshots and trades of every coin-day, with ``seq`` per (coin, date)."""
    from . import build

    s = build.hl_stream(read_table(spark, root, "l2_lines"), read_table(spark, root, "fill_lines"), depth)
    return s.select("coin", "date", "seq", "ts_ms", "kind", "bids", "asks", "px", "sz", "side")


def hl_event_envelopes(spark: SparkSession, root: str, depth: int = HL_DEPTH) -> DataFrame:
    """Replay-ordered exchange events of every coin-day as JSON envelopes."""
    return X.event_envelopes(hl_replay_stream(spark, root, depth))


# ------------------------------------------------------------ book replay

def reconstruct_books(spark: SparkSession, root: str, file_date=None) -> DataFrame:
    """Book at the end of every event millisecond per asset, for one file date."""
    return B.reconstruct_books(_rows(spark, root, file_date)).select("asset_id", "ts_ms", "bids", "asks")


def top_of_book(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Best quotes and top levels of every two-sided replayed book of one file date."""
    return B.top_of_book(B.reconstruct_books(_rows(spark, root, file_date)), depth).drop("date")


# ------------------------------------------------------------ live capture

def scan_live_capture(spark: SparkSession, root: str) -> DataFrame:
    """Parsed capture lines with typed fields and an ordering sequence."""
    return scan_capture(read_table(spark, root, "live_lines"))


def last_event_ms(spark: SparkSession, root: str, file_date=None) -> int:
    """Latest event time of one firehose file date: the default end of a capture comparison."""
    return _rows(spark, root, file_date).agg(F.max("ts_ms")).first()[0]


def normalize_live_events(spark: SparkSession, root: str, max_ts_ms=None) -> DataFrame:
    """Every capture line labelled, with its book or delta event."""
    end = max_ts_ms if max_ts_ms is not None else last_event_ms(spark, root)
    return V.normalize_live_events(read_table(spark, root, "live_lines"), end)


def live_asset_map(spark: SparkSession, root: str) -> DataFrame:
    """Token to instrument map of the capture."""
    return V.live_asset_map(read_table(spark, root, "live_lines"))


def live_event_counts(spark: SparkSession, root: str, max_ts_ms=None) -> DataFrame:
    """Capture lines per label with distinct instruments."""
    return V.live_event_counts(normalize_live_events(spark, root, max_ts_ms))


# ------------------------------------------------------------ replay stream

def _series_stream(spark: SparkSession, root: str, file_date, depth: int, repair: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The replay stream of all series for one file date, their schedules and the firehose rows."""
    from ..session import checkpoint_dir
    from . import build

    checkpoint_dir(spark)
    day = _day(spark, root, file_date)
    # The schedule is small but costly to derive and is used several times
    # (size check of the asset map, two joins): keep it once in storage.
    sched = build.day_schedules(spark, read_table(spark, root, "markets"), read_table(spark, root, "exact_prices"),
                                read_table(spark, root, "candles"), day).persist()
    rows = firehose_rows(read_table(spark, root, "firehose"), day)
    return build.replay_stream(rows, sched, depth, repair), sched, rows


def replay_stream(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Repaired, ordered depth-limited replay events of every series for one file date."""
    return _series_stream(spark, root, file_date, depth, True)[0].drop("synthetic_deletes", "exposed_inserts")


def series_replay(spark: SparkSession, root: str, depth: int = PM_DEPTH) -> DataFrame:
    """Repaired events that a strategy on a series sees: those of its current and its next contract.

    ``role`` tells which of the two an event belongs to.  Events of other
    contracts are left out only after the repair, so they still change the books.
    """
    from . import build

    markets = read_table(spark, root, "markets")
    assets = C.asset_instruments(markets).join(C.contract_windows(markets).select("slug", "series_key"), "slug")
    rows = firehose_rows(read_table(spark, root, "firehose"))
    listed = rows.select("date", "asset_id").distinct().join(assets, "asset_id", "left_semi")
    events = build.repair_days(rows, listed.withColumn("depth", F.lit(depth)), [depth])
    contracts = C.series_contracts(markets)
    # The roles of all contracts are small beside the events, which are joined once, on their asset.
    seen = materialize(assets.join(C.contract_roles(contracts, C.contract_interval(contracts)), "slug"), "contract-roles")
    now = F.filter("spans", lambda span: (span["from_ms"] <= F.col("ts_ms")) & (F.col("ts_ms") < span["until_ms"]))
    return (events.join(seen, "asset_id").withColumn("role", F.get(now, F.lit(0))["role"])
            .where(F.col("role").isNotNull())
            .select("date", "source_hour", "source_row_number", "series_key", "role", "instrument", "ts_ms", "kind",
                    "bids", "asks", "delta_levels", "px", "sz", "side"))


def order_pm_events(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Translated (unrepaired) events of every series shard of one file date, numbered in replay order."""
    return _series_stream(spark, root, file_date, depth, False)[0].drop("synthetic_deletes", "exposed_inserts")


def shard_stats(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Rows and bytes in, events out and levels added by the repair for every series shard of one file date, empty ones too."""
    from . import build

    return build.shard_stats(*_series_stream(spark, root, file_date, depth, True), read_table(spark, root, "raw_files"))


# ------------------------------------------------------------ agreement with the capture

def agreement_samples(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Every capture sample with the canonical book it is judged against and its agreement flags."""
    return compare_capture(_rows(spark, root, file_date), read_table(spark, root, "live_lines"), depth).samples


def book_agreement(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """Missing, compared and crossed sample counts and the five agreement rates of the rebuild."""
    return V.book_agreement(agreement_samples(spark, root, file_date, depth), depth)


def threshold_gate(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH,
                   limits: dict | None = None) -> DataFrame:
    """Agreement checks that fail their limits; empty when the rebuild passes."""
    return V.threshold_gate(book_agreement(spark, root, file_date, depth), limits)


def first_mismatches(spark: SparkSession, root: str, file_date=None, depth: int = PM_DEPTH) -> DataFrame:
    """The first 25 samples with no canonical book or a different top level, with both books."""
    return V.first_mismatches(agreement_samples(spark, root, file_date, depth))


def validate_against_live(spark: SparkSession, root: str, report_path: str, file_date=None, depth: int = PM_DEPTH,
                          limits: dict | None = None) -> DataFrame:
    """Rebuild one file date for the capture's assets, compare it with the capture and write a report.

    ``plans.agreement.report_agreement`` describes the files.  Returns the summary.
    """
    found = compare_capture(_rows(spark, root, file_date), read_table(spark, root, "live_lines"), depth)
    return report_agreement(found, report_path, depth, limits)


def schedule_guard(spark: SparkSession, root: str, stored_schedules: DataFrame | None = None) -> DataFrame:
    """Schedule decision (discover, reuse, rediscover, refuse_shrink, no_contracts) of every planned shard.

    Rediscovery runs once over the plan's whole date window for every series;
    ``stored_schedules`` (rows written by a previous build, with date and
    depth) defaults to none stored.
    """
    from pyspark.sql.types import DateType, IntegerType, StructField, StructType

    from ..schemas import SCHEDULE
    from . import build

    plan = K.plan_shards(_validated(spark, root)).where(F.col("venue") == "polymarket")
    lo, hi = plan.agg(F.min("date"), F.max("date")).first()
    if stored_schedules is None:
        schema = StructType(list(SCHEDULE.fields) + [StructField("date", DateType()),
                                                     StructField("depth", IntegerType())])
        stored_schedules = spark.createDataFrame([], schema)
    if lo is None:
        discovered = spark.createDataFrame([], "target_key string, date date, discovered_rows bigint")
    else:
        sched = C.build_schedule(spark, read_table(spark, root, "markets"), read_table(spark, root, "exact_prices"),
                                 read_table(spark, root, "candles"), lo, hi)
        discovered = build.day_schedule_counts(sched)
    return build.schedule_guard(plan, read_table(spark, root, "shard_log"), stored_schedules, discovered)


# ------------------------------------------------------------ analytics

def exchange_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars with closing quotes of every exchange coin."""
    return A.exchange_bars(dedupe_fills(spark, root), l2_snapshots(spark, root))


def forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Prices paid against settlements, per series and price range."""
    return A.forecast_calibration(*(read_table(spark, root, t) for t in ("firehose", "markets", "exact_prices", "candles")))


def contract_liquidity(spark: SparkSession, root: str, depth: int = PM_DEPTH) -> DataFrame:
    """Quoted time, spread and sizes of every contract while it was live, per file date."""
    from .build import repaired_events

    markets = read_table(spark, root, "markets")
    instruments = C.asset_instruments(markets)
    rows = firehose_rows(read_table(spark, root, "firehose"))
    assets = rows.select("date", "asset_id").distinct().join(instruments, "asset_id", "left_semi").withColumn("depth", F.lit(depth))
    return A.contract_liquidity(repaired_events(rows, assets, [depth]), instruments, C.contract_windows(markets), depth)
