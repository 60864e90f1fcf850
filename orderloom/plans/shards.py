"""Builds of the requested shards: events, schedules, manifests and catalog records.

A build plans every valid request, leaves out shards that are ready or lack raw
hours, and writes the rest in one Spark job each for events, schedules and
manifests.  Tasks write each shard's files at the keys that
``catalog.plan_shard_files`` names; a key that is taken gets the run's id, so
readers of an earlier build keep their files.  A shard whose events cannot be
computed or whose files cannot be written is recorded as FAILED with the error,
and the others go on.

A forced rebuild takes the contract schedule that lies beside the published
shard, if it is sound: payouts and windows then stay what they were, whatever
later market fetches say.

Records are appended to ``shard_log`` and ``coverage_log`` under the output
root, in the layout of the landed logs, so the catalog jobs can read them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as K
from ..operators import contracts as C
from ..operators import exchange as X
from ..operators import firehose as FH
from ..operators.common import dense_index
from ..schemas import SCHEDULE
from ..session import materialize, scratch_path
from ..sources.firehose import firehose_rows
from ..sources.tables import read_table, table_path
from .build import repaired_events, schedule_assets
from .shard_files import WRITTEN, ShardFiles

EVENT_COLUMNS = ["shard_id", "seq", "ts_ms", "instrument", "kind", "bids", "asks", "delta_levels", "px", "sz", "side"]
FILE = "struct<family:string,file_name:string,s3_key:string,row_count:bigint,size_bytes:bigint>"


def _requested(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Requested shards with their files, latest record and admission (``action``)."""
    requests = read_table(spark, root, "targets").unionByName(read_table(spark, root, "new_requests"))
    log, built = read_table(spark, root, "shard_log"), K.stored_records(spark, table_path(out_root, "shard_log"))
    shards = K.requested_shards(requests)
    admitted = K.admit_shards(shards, log if built is None else log.unionByName(built), read_table(spark, root, "raw_files"))
    return admitted.join(K.plan_shard_files(shards), "shard_id")


def _publish_all(spark: SparkSession, out_root: str, due: DataFrame, events_of: Callable[[DataFrame], DataFrame],
                 schedules: DataFrame | None) -> DataFrame:
    """Publish the due shards in one go, with the events that ``events_of`` computes for them.

    If that fails, each half is tried alone, until only shards that cannot be
    built are left; these are recorded as FAILED.
    """
    try:
        return _publish(spark, out_root, due, events_of(due), schedules)
    except (Py4JJavaError, PySparkException) as exc:
        ids = sorted(r[0] for r in due.select("shard_id").collect())
        if len(ids) == 1:
            return _publish(spark, out_root, due, None, schedules, str(exc).splitlines()[0])
        middle = ids[len(ids) // 2]
        halves = [due.where(F.col("shard_id") < middle), due.where(F.col("shard_id") >= middle)]
        return reduce(DataFrame.unionByName, [_publish_all(spark, out_root, half, events_of, schedules) for half in halves])


def _publish(spark: SparkSession, out_root: str, due: DataFrame, events: DataFrame | None, schedules: DataFrame | None,
             error: str | None = None) -> DataFrame:
    """Write the events, schedules, manifests and records of all due shards; return one record per shard.

    With an ``error`` only records are written.
    """
    files = ShardFiles(out_root)
    keys = ["data_key", "schedule_key", "manifest_key"]
    due = files.claim(due, keys)
    if events is None:
        none = spark.createDataFrame([], WRITTEN)
        data = due.select("shard_id", F.lit(error).alias("error")).unionByName(none, allowMissingColumns=True)
        return _record(files, due, data, none)
    try:
        named = events.select(*EVENT_COLUMNS).join(due.select("shard_id", "target_key", "date", "depth"), "shard_id")
        data = files.write(named, due.select("shard_id", F.col("data_key").alias("key")), ["seq"])
        if schedules is None:
            return _record(files, due, data, spark.createDataFrame([], WRITTEN))
        mine = due.select("shard_id", F.col("schedule_key").alias("key"))
        return _record(files, due, data, files.write(schedules, mine, C.SCHEDULE_ORDER))
    except (Py4JJavaError, PySparkException):
        files.remove(due.select(F.explode(F.array(*keys[:2])).alias("key")))
        raise


def _record(files: ShardFiles, due: DataFrame, data: DataFrame, plan: DataFrame) -> DataFrame:
    """Write the manifests and append the shard and coverage records; ``data`` and ``plan`` tell which files were written."""
    spark, out_root = due.sparkSession, files.root

    def file(side: str, family: str):
        key = F.col(f"{side}.key")
        return F.when(key.isNotNull(), F.struct(
            F.lit(family).alias("family"), F.substring_index(key, "/", -1).alias("file_name"), key.alias("s3_key"),
            F.col(f"{side}.row_count").alias("row_count"), F.col(f"{side}.size_bytes").alias("size_bytes"))).cast(FILE)

    now = F.lit(spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).first()[0])
    error = F.coalesce("data.error", "plan.error")
    exchange = F.col("venue") == "hyperliquid"
    records = (due.alias("due").join(data.alias("data"), "shard_id").join(plan.alias("plan"), "shard_id", "left")
               .select("shard_id", F.when(error.isNull(), K.READY).otherwise("FAILED").alias("status"), "venue", "market_type",
                       F.date_format("due.date", "yyyy-MM-dd").alias("date"), "depth", "shard_prefix",
                       F.col("manifest_key").alias("manifest_s3_key"), F.when(exchange, F.col("target_key")).alias("instrument"),
                       "target_kind", "target_key", file("data", "events").alias("data_file"), file("plan", "schedule").alias("schedule_file"),
                       F.coalesce("data.row_count", F.lit(0).cast("bigint")).alias("event_count"),
                       (F.coalesce("data.size_bytes", F.lit(0)) + F.coalesce("plan.size_bytes", F.lit(0))).alias("byte_count"),
                       "data.start_ts_ms", "data.end_ts_ms", F.col("source_keys").alias("source_refs"),
                       F.coalesce("due.record.created_at", now).alias("created_at"), now.alias("updated_at"), error.alias("error")))
    records = materialize(records, "shard-records")

    text = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("value")
    written = files.write_texts(records.where("error is null").select("shard_id", F.col("manifest_s3_key").alias("key"), text))
    failed = F.col("_failed")
    records = materialize(records.join(written.withColumnRenamed("error", "_failed"), "shard_id", "left").withColumns({
        "manifest_s3_key": F.when(F.coalesce("error", failed).isNull(), F.col("manifest_s3_key")), "error": F.coalesce("error", failed),
        "status": F.when(failed.isNotNull(), "FAILED").otherwise(F.col("status"))}).drop("_failed"), "published-records")
    records.write.mode("append").parquet(table_path(out_root, "shard_log"))
    none = F.lit(None).cast("string")
    kind = F.when(exchange, "canonical_hl_shard").otherwise("canonical_pm_shard")
    (records.join(due.select("shard_id", "coverage_key"), "shard_id")
     .select(F.col("coverage_key").alias("pk"), kind.alias("dataset_kind"), "status",
             F.when(F.col("status") == K.READY, 1).otherwise(0).cast("bigint").alias("object_count"), "byte_count",
             F.col("event_count").alias("row_count"), "updated_at", F.lit("build").alias("source"), "error", "venue",
             "market_type", "instrument", "target_kind", "target_key", "date", none.alias("hour"))
     .write.mode("append").parquet(table_path(out_root, "coverage_log")))
    return records


def _report(shards: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """What was done with every shard: the old record's figures if it was ready, the new ones if it was built."""
    ready, built = F.col("action") == "ready", F.col("new.status") == K.READY

    def figure(name: str):
        return F.when(ready, F.col(f"record.{name}")).when(built, F.col(f"new.{name}")).alias(name.split(".")[0])

    action = F.when(F.col("new.status") == "FAILED", "failed").otherwise(F.col("action")).alias("action")
    rows = figure("schedule_file.row_count").alias("schedule_rows")
    return (shards.drop("schedule_rows").alias("shard").join(records.alias("new"), "shard_id", "left")
            .select("shard_id", F.col("shard.market_type"), F.col("shard.date"), action, F.col("shard.shard_prefix"), rows,
                    figure("event_count"), figure("start_ts_ms"), figure("end_ts_ms"))
            .select(*columns))


def stored_schedules(spark: SparkSession, out_root: str, shards: DataFrame) -> DataFrame:
    """Schedules that lie beside published shards and can be used again, with ``shard_id``.

    ``shards`` has each shard's target and latest ``record``.  A schedule is
    sound if it has as many rows as its record says, names this target only and
    maps an asset.  Files are read with the fixed schema; lost ones are left out.
    """
    named = shards.select("shard_id", "target_kind", "target_key", "record.schedule_file").where("schedule_file is not null")
    jvm, root = spark.sparkContext._jvm, out_root.rstrip("/")
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [path for r in named.select("schedule_file.s3_key").distinct().collect()
             if fs.exists(jvm.org.apache.hadoop.fs.Path(path := f"{root}/{r[0]}"))]
    if not paths:
        return spark.createDataFrame([], SCHEDULE).withColumn("shard_id", F.lit(""))
    # Paths are given as links, which encode the percent signs of keys once more.
    folder = F.regexp_extract(F.url_decode("_metadata.file_path"), r"(canonical/polymarket/.*)/[^/]+$", 1)
    rows = spark.read.schema(SCHEDULE).parquet(*paths).select("*", folder.alias("s3_key"))
    kept = named.select("shard_id", F.col("target_kind").alias("_kind"), F.col("target_key").alias("_key"),
                        F.col("schedule_file.s3_key").alias("s3_key"), F.col("schedule_file.row_count").alias("_rows"))
    rows = materialize(rows.join(kept, "s3_key"), "stored-schedules")
    mapped = F.exists("outcomes", lambda o: F.coalesce(F.trim(o["asset_id"]) != "", F.lit(False)))
    own = (F.col("target_kind") == F.col("_kind")) & (F.col("target_key") == F.col("_key"))
    sound = (rows.groupBy("shard_id").agg((F.count("*") == F.max("_rows")) & F.every(own) & F.bool_or(mapped))
             .toDF("shard_id", "sound").where("sound"))
    return rows.join(sound, "shard_id", "left_semi").select(*SCHEDULE.names, "shard_id")


def _build_scheduled(spark: SparkSession, root: str, out_root: str, shards: DataFrame,
                     markets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the prediction-market shards whose ``action`` is null.

    Returns the shards with their ``action`` and whether a stored schedule was
    ``reused``, the schedules, and the new records.
    """
    wanted = shards.where("action is null")
    stored = stored_schedules(spark, out_root, wanted.where("force"))
    contracts = C.shard_contracts(wanted.join(stored, "shard_id", "left_anti"), markets)
    found = C.shard_schedules(contracts, markets, read_table(spark, root, "exact_prices"), read_table(spark, root, "candles"))
    columns = ["shard_id", *SCHEDULE.names]
    schedules = materialize(found.select(*columns, F.lit(False).alias("reused"))
                            .unionByName(stored.select(*columns, F.lit(True).alias("reused"))), "shard-schedules")
    shrunk = F.col("force") & (F.col("schedule_rows") < F.col("record.schedule_file.row_count"))
    action = F.coalesce("action", F.when(F.col("schedule_rows").isNull(), "no_schedule").when(shrunk, "shrunk"), F.lit("built"))
    sizes = schedules.groupBy("shard_id").agg(F.count("*").alias("schedule_rows"), F.bool_or("reused").alias("reused"))
    shards = materialize(shards.join(sizes, "shard_id", "left").withColumn("action", action), "requested-shards")
    due = shards.where(F.col("action") == "built")
    schedules = schedules.drop("reused")
    firehose = read_table(spark, root, "firehose")

    def events_of(part: DataFrame) -> DataFrame:
        days = part.select("date", "depth").distinct().collect()
        mine = schedules.join(part.select("shard_id", "date", "depth"), "shard_id")
        assets = materialize(schedule_assets(mine, ["shard_id", "date", "depth"]), "shard-assets")
        rows = firehose_rows(firehose, sorted({r["date"] for r in days}))
        events = repaired_events(rows, assets, sorted({r["depth"] for r in days})).join(assets, ["date", "asset_id", "depth"])
        synthetic = materialize(events.groupBy("shard_id").agg(F.sum("synthetic_deletes").alias("stale_deletes"),
                                                               F.sum("exposed_inserts").alias("exposed_inserts")), "synthetic-levels")
        synthetic.write.mode("append").parquet(f"{figures}/synthetic")
        return dense_index(events, ["shard_id"], FH.REPLAY_ORDER + ["asset_id"], "seq", 60_000)

    figures = scratch_path(spark, "figures")
    if due.isEmpty():
        return shards, schedules, read_table(spark, root, "shard_log").limit(0)
    records = _publish_all(spark, out_root, due, events_of, schedules)
    _write_stats(spark, root, out_root, due, records, K.stored_records(spark, f"{figures}/synthetic"))
    return shards, schedules, records


def _write_stats(spark: SparkSession, root: str, out_root: str, due: DataFrame, records: DataFrame, synthetic: DataFrame | None) -> None:
    """Append one row per built shard to ``build_stats``: rows and bytes read and written, and levels added by the repair."""
    counts = read_table(spark, root, "firehose").groupBy("date").agg(F.count("*").alias("rows_in"))
    files = (read_table(spark, root, "raw_files").where(F.col("dataset_kind") == K.RAW_PM_HOUR)
             .groupBy(F.col("date").try_cast("date").alias("date")).agg(F.sum("size_bytes").alias("bytes_in")))
    levels = ["stale_deletes", "exposed_inserts"]
    out = (records.select("shard_id", "status", "event_count", F.col("byte_count").alias("bytes_out"), "updated_at")
           .join(due.select("shard_id", "date", "schedule_rows"), "shard_id").join(counts, "date", "left").join(files, "date", "left"))
    out = out.join(synthetic.dropDuplicates(["shard_id"]), "shard_id", "left") if synthetic else out.withColumns(dict.fromkeys(levels, F.lit(None)))
    (out.select("shard_id", "date", "status", F.coalesce("rows_in", F.lit(0)).alias("rows_in"), "bytes_in", "schedule_rows", "event_count",
                *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in levels), "bytes_out", "updated_at")
     .write.mode("append").parquet(table_path(out_root, "build_stats")))


def build_pm_shards(spark: SparkSession, root: str, out_root: str | None = None, markets: DataFrame | None = None) -> DataFrame:
    """Build every requested prediction-market shard that is due and report on all of them.

    ``action`` is ``ready`` (nothing to do), ``incomplete`` (firehose hours are
    lacking), ``no_schedule`` (no usable contracts), ``shrunk`` (a forced rebuild
    would lose contracts), ``built`` or ``failed``.  Events are repaired to the
    shard's depth and numbered in replay order; the schedule lies beside them,
    and a forced rebuild uses it again.  ``markets`` replaces the landed fetches.
    Without ``out_root`` the shards go to a scratch folder that lasts as long as the process.
    """
    out_root = out_root or scratch_path(spark, "shards")
    shards = _requested(spark, root, out_root).where(F.col("venue") == "polymarket")
    markets = read_table(spark, root, "markets") if markets is None else markets
    shards, _, records = _build_scheduled(spark, root, out_root, shards, markets)
    return _report(shards, records, ["shard_id", "date", "action", "shard_prefix", "schedule_rows", "event_count", "start_ts_ms", "end_ts_ms"])


def rebuild_pm_shards(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Rebuild every published prediction-market shard under ``out_root`` by force, and report full statistics.

    ``action`` is ``reused`` (with the stored schedule), ``rediscovered``,
    ``no_schedule``, ``shrunk`` or ``failed``.  The published files stay; the
    new record names the new ones only when they are complete.
    ``settled_outcomes`` counts the outcomes with a payout in the schedule used,
    ``rows_in`` the firehose rows of the date.
    """
    published = K.stored_records(spark, table_path(out_root, "shard_log"))
    if published is None:
        raise ValueError(f"no shard was published under {out_root}")
    every = K.requested_shards(read_table(spark, root, "targets").unionByName(read_table(spark, root, "new_requests")))
    shards = K.admit_shards(every.where(F.col("venue") == "polymarket").withColumn("force", F.lit(True)), published, read_table(spark, root, "raw_files"))
    shards = shards.where(F.col("record.status") == K.READY).withColumn("action", F.lit(None).cast("string"))
    shards = materialize(shards.join(K.plan_shard_files(every), "shard_id"), "published-shards")
    shards, schedules, records = _build_scheduled(spark, root, out_root, shards, read_table(spark, root, "markets"))
    paid = F.size(F.filter("outcomes", lambda o: o["settlement_payout"].isNotNull()))
    settled = schedules.groupBy("shard_id").agg(F.sum(paid).alias("settled_outcomes"))
    built = records.select("shard_id", F.col("status"), "updated_at")
    stats = (K.stored_records(spark, table_path(out_root, "build_stats")) if not records.isEmpty() else None)
    if stats is None:
        stats = spark.createDataFrame([], "shard_id string, updated_at string, rows_in bigint, event_count bigint, stale_deletes bigint, exposed_inserts bigint")
    stats = built.join(stats.drop("date", "status", "schedule_rows"), ["shard_id", "updated_at"]).join(settled, "shard_id")
    done = F.col("status") == K.READY
    action = F.when(done, F.when(F.col("reused"), "reused").otherwise("rediscovered")).when(F.col("status").isNotNull(), "failed").otherwise(F.col("action"))
    figures = [F.when(done, F.col(c)).cast("bigint").alias(c) for c in
               ("schedule_rows", "settled_outcomes", "rows_in", "event_count", "stale_deletes", "exposed_inserts")]
    return shards.join(stats, "shard_id", "left").select("shard_id", "date", action.alias("action"), *figures)


def build_hl_shards(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build every requested exchange coin-day that is due and report on all of them.

    ``action`` is ``ready`` (nothing to do), ``incomplete`` (order-book hours of
    the coin or fill hours are lacking), ``built`` or ``failed``.  A coin-day
    with trades but no order-book lines is built from its trades.
    Without ``out_root`` the shards go to a scratch folder that lasts as long as the process.
    """
    out_root = out_root or scratch_path(spark, "shards")
    shards = _requested(spark, root, out_root).where(F.col("venue") == "hyperliquid")
    shards = materialize(shards.withColumn("action", F.coalesce("action", F.lit("built"))), "requested-shards")
    due = shards.where(F.col("action") == "built")
    wanted = due.select("date", "depth").distinct().collect()
    columns = ["shard_id", "market_type", "date", "action", "shard_prefix", "event_count", "start_ts_ms", "end_ts_ms"]
    if not wanted:
        return _report(shards, read_table(spark, root, "shard_log").limit(0), columns)
    on_days = F.col("date").isin(*{r["date"] for r in wanted})
    lines = read_table(spark, root, "l2_lines").where(on_days)
    fills = X.dedupe_fills(X.explode_fills(read_table(spark, root, "fill_lines").where(on_days)))

    def events_of(part: DataFrame) -> DataFrame:
        coins = part.select("shard_id", "date", "depth", F.col("target_key").alias("coin"))
        trades = materialize(fills.join(coins, ["coin", "date"], "left_semi"), "trades")
        # Levels are cut while the lines are parsed, so each of the few requested depths is one pass over its own coin-days.
        streams = []
        for depth in sorted({r["depth"] for r in wanted}):
            mine = coins.where(F.col("depth") == depth)
            snapshots = X.l2_snapshots(lines.join(mine, ["coin", "date"], "left_semi"), depth)
            streams.append(X.exchange_events(snapshots, trades).join(mine, ["coin", "date"]))
        events = dense_index(reduce(DataFrame.unionByName, streams), ["shard_id"], X.REPLAY_ORDER, "seq", 60_000)
        return events.withColumns({"instrument": F.col("coin"),
                                   "delta_levels": F.lit(None).cast("array<struct<side:string,px:double,sz:double,n:bigint>>")})

    return _report(shards, _publish_all(spark, out_root, due, events_of, None), columns)


# DuckDB statement of the exchange build's report, for a build into a new output root.
BUILD_HL_SHARDS_SQL = f"""
WITH landed AS (SELECT * FROM raw_files WHERE status = 'READY' AND size_bytes IS NOT NULL),
s AS (SELECT s.*, l.event_count, l.start_ts_ms, l.end_ts_ms,
        coalesce(NOT s.force AND l.status = 'READY' AND l.data_file IS NOT NULL, false) AS ready,
        (SELECT count(DISTINCT hour) FROM landed r
          WHERE r.dataset_kind = 'raw_hl_fills_hour' AND r.date = s.date::VARCHAR) AS fill_hours,
        (SELECT count(DISTINCT hour) FROM landed r WHERE r.dataset_kind = 'raw_hl_l2_hour' AND r.date = s.date::VARCHAR
            AND r.instrument = s.target_key AND r.market_type = s.market_type) AS book_hours
      FROM ({K.REQUESTED_SHARDS_SQL}) s LEFT JOIN ({K.LATEST_SHARD_RECORDS_SQL}) l USING (shard_id)
      WHERE s.venue = 'hyperliquid'),
a AS (SELECT *, CASE WHEN ready THEN 'ready' WHEN least(fill_hours, book_hours) < 24 THEN 'incomplete' ELSE 'built' END AS action
      FROM s),
e AS (SELECT coin, date, count(*) AS n, min(ts_ms) AS lo, max(ts_ms) AS hi
      FROM (SELECT instrument AS coin, date, ts_ms FROM ({X.L2_SNAPSHOTS_SQL})
            UNION ALL SELECT coin, date, ts_ms FROM ({X.DEDUPE_FILLS_SQL})) GROUP BY coin, date)
SELECT a.shard_id, a.market_type, a.date, a.action, f.shard_prefix,
  CASE a.action WHEN 'ready' THEN a.event_count WHEN 'built' THEN coalesce(e.n, 0) END AS event_count,
  CASE a.action WHEN 'ready' THEN a.start_ts_ms WHEN 'built' THEN e.lo END AS start_ts_ms,
  CASE a.action WHEN 'ready' THEN a.end_ts_ms WHEN 'built' THEN e.hi END AS end_ts_ms
FROM a JOIN ({K.PLAN_SHARD_FILES_SQL}) f USING (shard_id) LEFT JOIN e ON e.coin = a.target_key AND e.date = a.date
"""
