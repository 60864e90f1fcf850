"""Catalog jobs: latest coverage and shard records, request validation, shard plans,
raw-hour coverage grids and reports, completeness gates and inventories.

The coverage and shard logs are append-only: every write of a record is a
row, and the current state of a key is its latest row.  Requests (``targets``)
are rows too, so one job plans and checks many requests and days at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hour_text, iso_to_ms, quote_key, sha32
from ..session import materialize

RAW_PM_HOUR = "raw_pmxt_hour"
RAW_HL_L2_HOUR = "raw_hl_l2_hour"
RAW_HL_FILLS_HOUR = "raw_hl_fills_hour"
READY = "READY"
MISSING = "MISSING"
# Minutes after the end of an hour before the prediction-market feed publishes it.
PM_PUBLISH_LAG_MS = 30 * 60 * 1000
VENUE_MARKET_TYPES = {"polymarket": ("binary",), "hyperliquid": ("perp", "spot")}

COVERAGE_COLUMNS = ["pk", "dataset_kind", "status", "object_count", "byte_count", "row_count", "updated_at",
                    "venue", "instrument", "target_key", "date", "hour", "error"]


# ------------------------------------------------------------ latest records

def latest_by(log: DataFrame, key: str) -> DataFrame:
    """Latest record per key: greatest ``updated_at`` instant, then greatest status.

    Remaining ties (equal instant and status, different content) resolve on the
    whole record so the pick never depends on partitioning.
    """
    cols = [c for c in log.columns if c != key]
    rank = F.struct(iso_to_ms("updated_at").alias("_t"), F.col("status").alias("_s"), F.struct(*cols).alias("_r"))
    return (log.groupBy(key).agg(F.max_by(F.struct(*cols), rank).alias("_x"))
            .select(key, "_x.*"))


def latest_coverage(coverage_log: DataFrame) -> DataFrame:
    """Current coverage record per ``pk`` (case and spaces of the key matter)."""
    return latest_by(coverage_log, "pk")


def latest_shards(shard_log: DataFrame) -> DataFrame:
    """Current shard record per ``shard_id``."""
    return latest_by(shard_log, "shard_id")


def stored_records(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The record table at a path, or None before the first write."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(spark: SparkSession, new_records: DataFrame, table_path: str, key: str) -> DataFrame:
    """Upsert ``new_records`` into the record table at ``table_path`` and return the latest record per key.

    The table is a log: only records that change something are appended, and
    readers take the latest per key (``latest_coverage``, ``latest_shards``).  So
    a rerun without news writes nothing, a crash leaves the table as it was, and
    what two writers append at the same time is kept.
    """
    existing = stored_records(spark, table_path)
    news = latest_by(new_records, key)
    if existing is not None:
        told = F.struct(*[c for c in news.columns if c not in (key, "created_at", "updated_at")])
        current = latest_by(existing, key).select(key, F.lit(True).alias("_known"), told.alias("_told"), iso_to_ms("updated_at").alias("_at"))
        news = (news.join(current, key, "left")
                .where(F.col("_known").isNull() | (~told.eqNullSafe(F.col("_told")) & (iso_to_ms("updated_at") >= F.col("_at"))))
                .drop("_known", "_told", "_at"))
    news = materialize(news, "news")
    if existing is None or not news.isEmpty():
        news.write.mode("append").parquet(table_path)
    return latest_by(spark.read.parquet(table_path), key)


RAW_HOUR_KINDS = (RAW_PM_HOUR, RAW_HL_L2_HOUR, RAW_HL_FILLS_HOUR)


def ingest_summary(latest: DataFrame) -> DataFrame:
    """Per raw feed, by the latest record of each hour: hours landed, failed, pending and missing, and landed bytes.

    ``latest`` is the latest coverage record per key (``latest_coverage``).
    Only raw-hour records count; built-day records are not landings.
    """
    st = F.col("status")
    return (latest.where(F.col("dataset_kind").isin(*RAW_HOUR_KINDS))
            .groupBy(F.col("dataset_kind").alias("feed"))
            .agg(F.count_if(st == READY).alias("mirrored"), F.count_if(st == "FAILED").alias("failed"),
                 F.count_if(st == "PENDING").alias("pending"), F.count_if(st == MISSING).alias("missing"),
                 F.coalesce(F.sum(F.when(st == READY, F.col("byte_count"))), F.lit(0)).cast("bigint")
                 .alias("bytes_total")))


# ------------------------------------------------------------ requests

def validate_records(targets: DataFrame) -> DataFrame:
    """Every request with its rejection reasons (in a fixed order) and resolved dates.

    Reasons: ``blank_key``, ``bad_market_type``, ``mixed_window`` (an absolute
    date and an offset both set), ``no_window`` (neither complete pair) and
    ``reversed_window``.  Both absolute dates win; else both offsets are days
    from ``as_of_date``; else the window is unresolvable (null dates).
    """
    sd, ed = F.col("start_date").try_cast("date"), F.col("end_date").try_cast("date")
    so, eo = F.col("start_offset_days"), F.col("end_offset_days")
    asof = F.col("as_of_date").try_cast("date")
    has_abs = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    has_rel = so.isNotNull() & eo.isNotNull()
    start = F.when(has_abs, sd).when(has_rel, F.date_add(asof, so))
    end = F.when(has_abs, ed).when(has_rel, F.date_add(asof, eo))
    venue_ok = F.lit(False)
    for venue, types in VENUE_MARKET_TYPES.items():
        venue_ok = venue_ok | ((F.col("venue") == venue) & F.col("market_type").isin(*types))
    known_venue = F.col("venue").isin(*VENUE_MARKET_TYPES)
    mixed = ((F.col("start_date").isNotNull() | F.col("end_date").isNotNull()) & (so.isNotNull() | eo.isNotNull()))
    reasons = F.array_compact(F.array(
        F.when(F.trim("target_key") == "", F.lit("blank_key")),
        F.when(known_venue & ~F.coalesce(venue_ok, F.lit(False)), F.lit("bad_market_type")),
        F.when(mixed, F.lit("mixed_window")),
        F.when(~has_abs & ~has_rel, F.lit("no_window")),
        F.when(start > end, F.lit("reversed_window")),
    ))
    return targets.select("*", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
                          start.alias("start_day"), end.alias("end_day"))


def request_counts(validated: DataFrame) -> DataFrame:
    """Valid and rejected request counts (one row)."""
    return validated.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected"))


def request_days(validated: DataFrame) -> DataFrame:
    """One row per valid request and date of its inclusive window."""
    v = validated.where("valid")
    return v.select("*", F.explode(F.sequence("start_day", "end_day")).alias("day"))


def hour_spine(validated: DataFrame) -> DataFrame:
    """One row per valid request, date of its window and hour 0..23."""
    return (request_days(validated)
            .select("request_id", F.col("day").alias("date"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))


def plan_shards(validated: DataFrame) -> DataFrame:
    """Shard key text and id of every valid request and date.

    Key: ``canonical|polymarket|<target_kind>|<target_key>|<date>|depth=<n>`` or
    ``canonical|hyperliquid|<market_type>|<target_key>|<date>|depth=<n>``; the
    id is the first 32 hex digits of its SHA-256.
    """
    d = request_days(validated)
    middle = F.when(F.col("venue") == "hyperliquid", F.col("market_type")).otherwise(F.col("target_kind"))
    key = F.concat_ws("|", F.lit("canonical"), F.col("venue"), middle, F.col("target_key"),
                      F.date_format("day", "yyyy-MM-dd"), F.concat(F.lit("depth="), F.col("depth").cast("string")))
    return d.select("request_id", F.col("day").alias("date"), "venue", "market_type", "target_kind", "target_key",
                    "depth", "force", key.alias("shard_key"), sha32(key).alias("shard_id"))


def requested_shards(requests: DataFrame) -> DataFrame:
    """The distinct shards of all valid requests; one is forced if any of its requests is."""
    plan = plan_shards(validate_records(requests))
    named = ["venue", "market_type", "target_kind", "target_key", "date", "depth"]
    return plan.groupBy("shard_id").agg(*[F.min(c).alias(c) for c in named], F.bool_or("force").alias("force"))


def plan_shard_files(shards: DataFrame) -> DataFrame:
    """Keys of the files that each shard reads and writes, and its coverage key.

    Keys hold the percent-encoded target.  A prediction-market shard reads the
    24 firehose hours of its date; an exchange shard reads, hour by hour, the
    coin's order-book file and the fills file of all coins.
    """
    key, day = quote_key("target_key"), F.date_format("date", "yyyy-MM-dd")
    pm = F.col("venue") == "polymarket"
    market, depth = F.concat(F.lit("market_type="), "market_type"), F.col("depth").cast("string")
    place = F.when(pm, F.concat(F.lit("polymarket/"), "target_kind", F.lit("/"), key)).otherwise(
        F.concat(F.lit("hyperliquid/"), market, F.lit("/instrument="), key))
    prefix = F.concat(F.lit("canonical/"), place, F.lit("/date="), day, F.lit("/depth="), depth, F.lit("/"))
    coverage = F.when(pm, F.concat_ws("#", F.lit("canonical_pm"), "target_kind", key, day)).otherwise(
        F.concat_ws("#", F.lit("canonical_hl"), "market_type", key, day))

    def firehose_file(h):
        return F.concat(F.lit("raw/pmxt/orderbook/date="), day, F.lit("/hour="), hour_text(h),
                        F.lit("/polymarket_orderbook_"), day, F.lit("T"), hour_text(h), F.lit(".parquet"))

    def exchange_files(h):
        at = F.concat(F.lit("date="), day, F.lit("/hour="), hour_text(h))
        return F.array(
            F.concat(F.lit("raw/hyperliquid/l2book/"), market, F.lit("/"), at, F.lit("/instrument="), key, F.lit("/"), key, F.lit(".lz4")),
            F.concat(F.lit("raw/hyperliquid/node_fills_by_block/"), at, F.lit("/fills.lz4")))

    hours = F.sequence(F.lit(0), F.lit(23))
    sources = F.when(pm, F.transform(hours, firehose_file)).otherwise(F.flatten(F.transform(hours, exchange_files)))
    return shards.select(
        "shard_id", prefix.alias("shard_prefix"), F.concat(prefix, F.lit("data.parquet")).alias("data_key"),
        F.when(pm, F.concat(prefix, F.lit("schedule.parquet"))).alias("schedule_key"),
        F.concat(prefix, F.lit("manifest.json")).alias("manifest_key"), coverage.alias("coverage_key"),
        sources.alias("source_keys"))


def admit_shards(shards: DataFrame, shard_log: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Add each shard's latest ``record`` and what keeps it from being built, as ``action``.

    ``ready``: not forced, and the latest record is READY and names its files.
    ``incomplete``: a raw hour file that the shard reads is not READY or absent.
    Null: the shard can be built.
    """
    pm = F.col("venue") == "polymarket"
    recorded = ["status", "data_file", "schedule_file", "event_count", "start_ts_ms", "end_ts_ms", "created_at"]
    records = latest_shards(shard_log).select("shard_id", F.struct(*recorded).alias("record"))
    usable = ((F.col("record.status") == READY) & F.col("record.data_file").isNotNull()
              & (~pm | F.col("record.schedule_file").isNotNull()))
    landed = (raw_files.where((F.col("status") == READY) & F.col("size_bytes").isNotNull() & F.col("hour").between(0, 23))
              .withColumn("date", F.col("date").try_cast("date")))
    kind = F.col("dataset_kind")
    feeds = landed.groupBy("date").agg(
        F.count_distinct(F.when(kind == RAW_PM_HOUR, F.col("hour"))).alias("_firehose"),
        F.count_distinct(F.when(kind == RAW_HL_FILLS_HOUR, F.col("hour"))).alias("_fills"))
    books = (landed.where(kind == RAW_HL_L2_HOUR).groupBy("date", "market_type", F.col("instrument").alias("target_key"))
             .agg(F.count_distinct("hour").alias("_books")))
    complete = F.when(pm, F.col("_firehose") == 24).otherwise((F.col("_fills") == 24) & (F.col("_books") == 24))
    return (shards.join(records, "shard_id", "left").join(feeds, "date", "left")
            .join(books, ["date", "market_type", "target_key"], "left")
            .select(*shards.columns, "record",
                    F.when(~F.col("force") & F.coalesce(usable, F.lit(False)), F.lit("ready"))
                    .when(~F.coalesce(complete, F.lit(False)), F.lit("incomplete")).alias("action")))


def _with_latest_shard(plan: DataFrame, shard_log: DataFrame) -> DataFrame:
    cur = latest_shards(shard_log).select(
        "shard_id", F.col("status").alias("record_status"), F.col("data_file").alias("record_data_file"),
        F.col("event_count").alias("record_event_count"), F.col("byte_count").alias("record_byte_count"),
        F.col("start_ts_ms").alias("record_start_ts_ms"), F.col("end_ts_ms").alias("record_end_ts_ms"),
        F.lit(True).alias("_has_record"))
    return plan.join(cur, "shard_id", "left")


def pending_shards(plan: DataFrame, shard_log: DataFrame) -> DataFrame:
    """Planned shards that must be built, with the first reason that applies.

    ``forced`` (the request forces a rebuild), ``absent`` (no record),
    ``not_ready`` (status is not READY) or ``no_file`` (no data file recorded).
    """
    x = _with_latest_shard(plan, shard_log)
    reason = (F.when(F.col("force"), F.lit("forced"))
              .when(F.col("_has_record").isNull(), F.lit("absent"))
              .when(F.col("record_status") != READY, F.lit("not_ready"))
              .when(F.col("record_data_file").isNull(), F.lit("no_file")))
    return (x.select("request_id", "date", "shard_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def shard_inventory(plan: DataFrame, shard_log: DataFrame) -> DataFrame:
    """Status, events, bytes and time range of every planned shard; MISSING when unrecorded."""
    x = _with_latest_shard(plan, shard_log)
    return x.select("request_id", "date", F.coalesce("record_status", F.lit(MISSING)).alias("status"),
                    F.col("record_event_count").alias("event_count"),
                    F.col("record_byte_count").alias("byte_count"),
                    F.col("record_start_ts_ms").alias("start_ts_ms"),
                    F.col("record_end_ts_ms").alias("end_ts_ms"))


def window_manifest(inventory: DataFrame) -> DataFrame:
    """Roll a request's shards up over its window; totals count READY days only."""
    ready = F.col("status") == READY
    return (inventory.groupBy("request_id")
            .agg(F.count("*").alias("days"), F.count_if(ready).alias("ready_days"),
                 F.coalesce(F.sum(F.when(ready, F.col("event_count"))), F.lit(0)).cast("bigint").alias("event_count"),
                 F.coalesce(F.sum(F.when(ready, F.col("byte_count"))), F.lit(0)).cast("bigint").alias("byte_count"),
                 F.min(F.when(ready, F.col("start_ts_ms"))).alias("start_ts_ms"),
                 F.max(F.when(ready, F.col("end_ts_ms"))).alias("end_ts_ms"),
                 F.sort_array(F.collect_list(F.when(ready, F.col("date")))).alias("ready_dates")))


# ------------------------------------------------------------ raw-hour coverage

def _hour_cells(coverage_log: DataFrame) -> DataFrame:
    """Latest record per (kind, instrument, date, hour) cell of the raw-hour kinds."""
    cur = latest_coverage(coverage_log).where(
        F.col("dataset_kind").isin(RAW_PM_HOUR, RAW_HL_L2_HOUR, RAW_HL_FILLS_HOUR))
    rank = F.struct(iso_to_ms("updated_at"), F.col("status"), F.col("pk"))
    return (cur.select("dataset_kind", "instrument", F.col("date").try_cast("date").alias("date"),
                       F.col("hour").try_cast("int").alias("hour"), "status", "object_count", rank.alias("_rank"))
            .groupBy("dataset_kind", "instrument", "date", "hour")
            .agg(F.max_by(F.struct("status", "object_count"), F.col("_rank")).alias("_c"))
            .select("dataset_kind", "instrument", "date", "hour", "_c.status", "_c.object_count"))


def expected_hours(spark: SparkSession, coverage_log: DataFrame, start_date, end_date) -> DataFrame:
    """Every raw hour expected in the window.

    Feed-wide kinds (prediction-market hours and exchange fills) have one cell
    per hour; order-book hours have one per instrument that has any record of
    that kind.
    """
    kinds = spark.createDataFrame([(RAW_PM_HOUR,), (RAW_HL_FILLS_HOUR,)], "dataset_kind string").select(
        "dataset_kind", F.lit(None).cast("string").alias("instrument"))
    l2 = (coverage_log.where(F.col("dataset_kind") == RAW_HL_L2_HOUR).where(F.col("instrument").isNotNull())
          .select("dataset_kind", "instrument").distinct())
    series = kinds.unionByName(l2)
    a = _dt.date.fromisoformat(str(start_date))
    b = _dt.date.fromisoformat(str(end_date))
    return (series.select("*", F.explode(F.sequence(F.lit(a), F.lit(b))).alias("date"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))


def coverage_grid(spark: SparkSession, coverage_log: DataFrame, start_date, end_date) -> DataFrame:
    """Status of every expected raw hour in the window; MISSING where nothing is recorded."""
    grid = expected_hours(spark, coverage_log, start_date, end_date)
    return _grid_status(grid, _hour_cells(coverage_log))


def _grid_status(grid: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach the latest cell status; instrument matches null-safely (feed-wide kinds have none)."""
    key = F.coalesce(F.col("instrument"), F.lit("\u0000"))
    g = grid.withColumn("_ik", key)
    c = cells.withColumn("_ik", key).drop("instrument")
    return (g.join(c, ["dataset_kind", "_ik", "date", "hour"], "left")
            .select(*grid.columns, F.coalesce("status", F.lit(MISSING)).alias("status"), "object_count"))


def coverage_report(grid: DataFrame) -> DataFrame:
    """Ready and missing hours per feed and day, plus a total row per feed (date null)."""
    ready = F.col("status") == READY
    days = (grid.groupBy("dataset_kind", "instrument", "date")
            .agg(F.count_if(ready).alias("ready_hours"),
                 F.sort_array(F.collect_list(F.when(~ready, F.col("hour")))).alias("missing_hours"))
            .withColumn("days", F.lit(1).cast("bigint"))
            .withColumn("days_with_gaps", (F.size("missing_hours") > 0).cast("bigint")))
    totals = (days.groupBy("dataset_kind", "instrument")
              .agg(F.count("*").alias("days"), F.sum("ready_hours").cast("bigint").alias("ready_hours"),
                   F.sum("days_with_gaps").cast("bigint").alias("days_with_gaps"))
              .select("dataset_kind", "instrument", F.lit(None).cast("date").alias("date"), "days", "ready_hours",
                      F.lit(None).cast("array<int>").alias("missing_hours"), "days_with_gaps"))
    cols = ["dataset_kind", "instrument", "date", "days", "ready_hours", "missing_hours", "days_with_gaps"]
    return days.select(*cols).unionByName(totals.select(*cols))


def pending_raw_hours(grid: DataFrame, now_ms: int) -> DataFrame:
    """Raw hours that are due and not complete (READY with at least one object).

    Prediction-market hours are due once the hour start plus the publish lag
    has passed; other feeds are always due.
    """
    hour_start = F.unix_millis(F.to_timestamp("date")) + F.col("hour") * F.lit(3_600_000)
    due = (F.col("dataset_kind") != RAW_PM_HOUR) | (hour_start + F.lit(PM_PUBLISH_LAG_MS) <= F.lit(now_ms))
    complete = (F.col("status") == READY) & (F.coalesce(F.col("object_count"), F.lit(0)) > 0)
    return grid.where(due & ~complete).select("dataset_kind", "instrument", "date", "hour")


def raw_completeness_gate(validated: DataFrame, coverage_log: DataFrame) -> DataFrame:
    """Admit a request day only when every raw hour it needs is READY with objects.

    Prediction-market days need the 24 firehose hours; exchange days need the 24
    order-book hours of the instrument and the 24 fill hours.  ``gaps`` lists
    the lacking ``kind#hh`` cells, sorted.
    """
    d = request_days(validated).select("request_id", "venue", "target_key", F.col("day").alias("date"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    pm = d.where(F.col("venue") == "polymarket").select(
        "request_id", "date", F.lit(RAW_PM_HOUR).alias("dataset_kind"),
        F.lit(None).cast("string").alias("instrument"), hours)
    hl_l2 = d.where(F.col("venue") == "hyperliquid").select(
        "request_id", "date", F.lit(RAW_HL_L2_HOUR).alias("dataset_kind"), F.col("target_key").alias("instrument"), hours)
    hl_f = d.where(F.col("venue") == "hyperliquid").select(
        "request_id", "date", F.lit(RAW_HL_FILLS_HOUR).alias("dataset_kind"),
        F.lit(None).cast("string").alias("instrument"), hours)
    need = pm.unionByName(hl_l2).unionByName(hl_f)
    cells = _hour_cells(coverage_log)
    have = _grid_status(need, cells)
    complete = (F.col("status") == READY) & (F.coalesce(F.col("object_count"), F.lit(0)) > 0)
    gap = F.when(~complete, F.concat_ws("#", F.col("dataset_kind"), hour_text("hour")))
    return (have.groupBy("request_id", "date")
            .agg(F.sort_array(F.collect_list(gap)).alias("gaps"))
            .select("request_id", "date", (F.size("gaps") == 0).alias("admitted"), "gaps"))


# ------------------------------------------------------------ DuckDB statements
# Windowed statements use the firehose's first and last file dates; the pending
# hours use the newest coverage write as "now", as the jobs do by default.

_INSTANT = "epoch_ms(TRY_CAST(updated_at AS TIMESTAMPTZ))"

LATEST_COVERAGE_SQL = f"""
SELECT pk, dataset_kind, status, object_count, byte_count, row_count, updated_at, venue, instrument,
       target_key, date, hour, error
FROM coverage_log
QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {_INSTANT} DESC NULLS LAST, status DESC) = 1
"""

INGEST_SUMMARY_SQL = f"""
SELECT dataset_kind AS feed,
       count(*) FILTER (WHERE status = 'READY') AS mirrored,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'PENDING') AS pending,
       count(*) FILTER (WHERE status = 'MISSING') AS missing,
       coalesce(sum(byte_count) FILTER (WHERE status = 'READY'), 0)::BIGINT AS bytes_total
FROM ({LATEST_COVERAGE_SQL})
WHERE dataset_kind IN ('raw_pmxt_hour', 'raw_hl_l2_hour', 'raw_hl_fills_hour')
GROUP BY dataset_kind
"""

LATEST_SHARDS_SQL = f"""
SELECT shard_id, status, venue, date, depth, target_key, data_file.row_count AS data_rows, event_count,
       byte_count, start_ts_ms, end_ts_ms, updated_at
FROM shard_log
QUALIFY row_number() OVER (PARTITION BY shard_id ORDER BY {_INSTANT} DESC NULLS LAST, status DESC) = 1
"""

_VALIDATED = """
  SELECT *, len(reasons) = 0 AS valid FROM (
    SELECT *, list_filter([
        CASE WHEN trim(target_key) = '' THEN 'blank_key' END,
        CASE WHEN venue IN ('polymarket', 'hyperliquid')
              AND NOT coalesce((venue = 'polymarket' AND market_type = 'binary')
                               OR (venue = 'hyperliquid' AND market_type IN ('perp', 'spot')), false)
             THEN 'bad_market_type' END,
        CASE WHEN (start_date IS NOT NULL OR end_date IS NOT NULL)
              AND (start_offset_days IS NOT NULL OR end_offset_days IS NOT NULL) THEN 'mixed_window' END,
        CASE WHEN NOT has_abs AND NOT has_rel THEN 'no_window' END,
        CASE WHEN s > e THEN 'reversed_window' END], lambda x: x IS NOT NULL) AS reasons
    FROM (
      SELECT *,
        CASE WHEN has_abs THEN TRY_CAST(start_date AS DATE)
             WHEN has_rel THEN TRY_CAST(as_of_date AS DATE) + start_offset_days END AS s,
        CASE WHEN has_abs THEN TRY_CAST(end_date AS DATE)
             WHEN has_rel THEN TRY_CAST(as_of_date AS DATE) + end_offset_days END AS e
      FROM (SELECT *, start_date IS NOT NULL AND end_date IS NOT NULL AS has_abs,
                      start_offset_days IS NOT NULL AND end_offset_days IS NOT NULL AS has_rel FROM targets)))
"""

VALIDATE_RECORDS_SQL = f"""
SELECT request_id, valid, reasons, s AS start_date, e AS end_date FROM ({_VALIDATED})
"""

_DAYS = f"""
  SELECT *, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day FROM ({_VALIDATED}) WHERE valid
"""

HOUR_SPINE_SQL = f"""
SELECT request_id, day AS date, unnest(range(0, 24))::INT AS hour FROM ({_DAYS})
"""

_PLAN = f"""
  SELECT request_id, day AS date, venue, market_type, target_kind, target_key, depth, force, shard_key,
         left(sha256(shard_key), 32) AS shard_id FROM (
    SELECT *, concat_ws('|', 'canonical', venue,
                        CASE WHEN venue = 'hyperliquid' THEN market_type ELSE target_kind END,
                        target_key, strftime(day, '%Y-%m-%d'), 'depth=' || depth::VARCHAR) AS shard_key
    FROM ({_DAYS}))
"""

PLAN_SHARDS_SQL = f"SELECT request_id, date, shard_key, shard_id FROM ({_PLAN})"

LATEST_SHARD_RECORDS_SQL = f"""
  SELECT * FROM shard_log
  QUALIFY row_number() OVER (PARTITION BY shard_id ORDER BY {_INSTANT} DESC NULLS LAST, status DESC) = 1
"""

PENDING_SHARDS_SQL = f"""
SELECT p.request_id, p.date, p.shard_id,
  CASE WHEN p.force THEN 'forced' WHEN l.shard_id IS NULL THEN 'absent' WHEN l.status <> 'READY' THEN 'not_ready'
       WHEN l.data_file IS NULL THEN 'no_file' END AS reason
FROM ({_PLAN}) p LEFT JOIN ({LATEST_SHARD_RECORDS_SQL}) l USING (shard_id)
WHERE p.force OR l.shard_id IS NULL OR l.status <> 'READY' OR l.data_file IS NULL
"""

SHARD_INVENTORY_SQL = f"""
SELECT p.request_id, p.date, coalesce(l.status, 'MISSING') AS status, l.event_count, l.byte_count,
       l.start_ts_ms, l.end_ts_ms
FROM ({_PLAN}) p LEFT JOIN ({LATEST_SHARD_RECORDS_SQL}) l USING (shard_id)
"""

WINDOW_MANIFEST_SQL = f"""
SELECT request_id, count(*) AS days, count(*) FILTER (WHERE status = 'READY') AS ready_days,
  coalesce(sum(event_count) FILTER (WHERE status = 'READY'), 0)::BIGINT AS event_count,
  coalesce(sum(byte_count) FILTER (WHERE status = 'READY'), 0)::BIGINT AS byte_count,
  min(start_ts_ms) FILTER (WHERE status = 'READY') AS start_ts_ms,
  max(end_ts_ms) FILTER (WHERE status = 'READY') AS end_ts_ms,
  coalesce(list(date ORDER BY date) FILTER (WHERE status = 'READY'), []) AS ready_dates
FROM ({SHARD_INVENTORY_SQL}) GROUP BY request_id
"""

_CELLS = f"""
  SELECT dataset_kind, instrument, TRY_CAST(date AS DATE) AS date, TRY_CAST(hour AS INT) AS hour, status, object_count
  FROM ({LATEST_COVERAGE_SQL})
  WHERE dataset_kind IN ('raw_pmxt_hour', 'raw_hl_l2_hour', 'raw_hl_fills_hour')
  QUALIFY row_number() OVER (PARTITION BY dataset_kind, instrument, TRY_CAST(date AS DATE), TRY_CAST(hour AS INT)
                             ORDER BY {_INSTANT} DESC NULLS LAST, status DESC, pk DESC) = 1
"""

_GRID = f"""
  WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM firehose),
  s AS (SELECT 'raw_pmxt_hour' AS dataset_kind, NULL::VARCHAR AS instrument
        UNION ALL SELECT 'raw_hl_fills_hour', NULL
        UNION ALL SELECT DISTINCT dataset_kind, instrument FROM coverage_log
                  WHERE dataset_kind = 'raw_hl_l2_hour' AND instrument IS NOT NULL),
  g AS (SELECT dataset_kind, instrument, d::DATE AS date, h::INT AS hour
        FROM s, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d), range(0, 24) r(h)),
  c AS ({_CELLS})
  SELECT g.dataset_kind, g.instrument, g.date, g.hour, coalesce(c.status, 'MISSING') AS status, c.object_count
  FROM g LEFT JOIN c ON c.dataset_kind = g.dataset_kind AND c.instrument IS NOT DISTINCT FROM g.instrument
                     AND c.date = g.date AND c.hour = g.hour
"""

COVERAGE_GRID_SQL = f"SELECT dataset_kind, instrument, date, hour, status FROM ({_GRID})"

COVERAGE_REPORT_SQL = f"""
WITH d AS (
  SELECT dataset_kind, instrument, date, 1::BIGINT AS days, count(*) FILTER (WHERE status = 'READY') AS ready_hours,
         coalesce(list(hour ORDER BY hour) FILTER (WHERE status <> 'READY'), []) AS missing_hours,
         (count(*) FILTER (WHERE status <> 'READY') > 0)::BIGINT AS days_with_gaps
  FROM ({_GRID}) GROUP BY ALL)
SELECT * FROM d
UNION ALL
SELECT dataset_kind, instrument, NULL::DATE, count(*), sum(ready_hours)::BIGINT, NULL, sum(days_with_gaps)::BIGINT
FROM d GROUP BY dataset_kind, instrument
"""

PENDING_RAW_HOURS_SQL = f"""
WITH now AS (SELECT max({_INSTANT}) AS now_ms FROM coverage_log)
SELECT dataset_kind, instrument, date, hour FROM ({_GRID}), now
WHERE (dataset_kind <> 'raw_pmxt_hour' OR epoch_ms(date::TIMESTAMP) + hour * 3600000 + 1800000 <= now_ms)
  AND NOT (status = 'READY' AND coalesce(object_count, 0) > 0)
"""

RAW_COMPLETENESS_GATE_SQL = f"""
WITH d AS ({_DAYS}),
need AS (
  SELECT request_id, day AS date, 'raw_pmxt_hour' AS dataset_kind, NULL::VARCHAR AS instrument, h::INT AS hour
  FROM d, range(0, 24) r(h) WHERE venue = 'polymarket'
  UNION ALL
  SELECT request_id, day, 'raw_hl_l2_hour', target_key, h::INT FROM d, range(0, 24) r(h) WHERE venue = 'hyperliquid'
  UNION ALL
  SELECT request_id, day, 'raw_hl_fills_hour', NULL, h::INT FROM d, range(0, 24) r(h) WHERE venue = 'hyperliquid'),
c AS ({_CELLS}),
x AS (SELECT need.*, c.status, c.object_count FROM need LEFT JOIN c
        ON c.dataset_kind = need.dataset_kind AND c.instrument IS NOT DISTINCT FROM need.instrument
       AND c.date = need.date AND c.hour = need.hour)
SELECT request_id, date,
  count(*) FILTER (WHERE NOT (coalesce(status, '') = 'READY' AND coalesce(object_count, 0) > 0)) = 0 AS admitted,
  coalesce(list(dataset_kind || '#' || lpad(hour::VARCHAR, 2, '0') ORDER BY dataset_kind || '#' || lpad(hour::VARCHAR, 2, '0'))
    FILTER (WHERE NOT (coalesce(status, '') = 'READY' AND coalesce(object_count, 0) > 0)), []) AS gaps
FROM x GROUP BY request_id, date
"""

REQUESTED_SHARDS_SQL = f"""
  SELECT shard_id, min(venue) AS venue, min(market_type) AS market_type, min(target_kind) AS target_kind,
         min(target_key) AS target_key, min(date) AS date, min(depth) AS depth, bool_or(force) AS force
  FROM ({_PLAN.replace("FROM targets", "FROM (SELECT * FROM targets UNION ALL BY NAME SELECT * FROM new_requests)")})
  GROUP BY shard_id
"""

PLAN_SHARD_FILES_SQL = rf"""
WITH s AS (
  SELECT *, strftime(date, '%Y-%m-%d') AS d, venue = 'polymarket' AS pm,
         replace(url_encode(target_key), '+', '%20') AS k FROM ({REQUESTED_SHARDS_SQL})),
p AS (SELECT *, CASE WHEN pm THEN format('canonical/polymarket/{{}}/{{}}/date={{}}/depth={{}}/', target_kind, k, d, depth)
              ELSE format('canonical/hyperliquid/market_type={{}}/instrument={{}}/date={{}}/depth={{}}/', market_type, k, d, depth)
              END AS shard_prefix FROM s)
SELECT shard_id, shard_prefix, shard_prefix || 'data.parquet' AS data_key,
  CASE WHEN pm THEN shard_prefix || 'schedule.parquet' END AS schedule_key,
  shard_prefix || 'manifest.json' AS manifest_key,
  CASE WHEN pm THEN concat_ws('#', 'canonical_pm', target_kind, k, d) ELSE concat_ws('#', 'canonical_hl', market_type, k, d) END
    AS coverage_key,
  CASE WHEN pm THEN list_transform(range(0, 24), lambda h:
         format('raw/pmxt/orderbook/date={{0}}/hour={{1:02d}}/polymarket_orderbook_{{0}}T{{1:02d}}.parquet', d, h))
       ELSE flatten(list_transform(range(0, 24), lambda h: [
         format('raw/hyperliquid/l2book/market_type={{0}}/date={{1}}/hour={{2:02d}}/instrument={{3}}/{{3}}.lz4', market_type, d, h, k),
         format('raw/hyperliquid/node_fills_by_block/date={{}}/hour={{:02d}}/fills.lz4', d, h)])) END AS source_keys
FROM p
"""
