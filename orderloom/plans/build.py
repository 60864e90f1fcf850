"""Replay streams of series and coins, their statistics, and the schedule guard."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as K
from ..operators import contracts as C
from ..operators import exchange as X
from ..operators import firehose as FH
from ..functions.columns import quote_key
from ..operators.common import dense_index
from ..operators.repair import repair_books
from ..session import materialize

STREAM_COLUMNS = ["target_kind", "target_key", "date", "seq", "ts_ms", "instrument", "kind", "bids", "asks",
                  "delta_levels", "px", "sz", "side"]


def day_schedules(spark: SparkSession, markets: DataFrame, exact_prices: DataFrame, candles: DataFrame,
                  file_date, series_keys=None) -> DataFrame:
    """Schedule of every series for one day, with ``date`` added (the shard's day)."""
    sched = C.build_schedule(spark, markets, exact_prices, candles, file_date, file_date, series_keys)
    return sched.withColumn("date", F.lit(_dt.date.fromisoformat(str(file_date))))


def schedule_assets(schedules: DataFrame, shard: list[str]) -> DataFrame:
    """``asset_id -> instrument`` of every shard's schedule; the last contract that names an asset wins."""
    named = (schedules.select(*shard, "start_ts_ms", "slug", F.posexplode("outcomes").alias("_p", "_o"))
             .where(F.col("_o.asset_id").isNotNull() & (F.trim("_o.asset_id") != "")))
    return (named.groupBy(*shard, F.col("_o.asset_id").alias("asset_id"))
            .agg(F.max_by(F.col("_o.instrument"), F.struct("start_ts_ms", "slug", "_p")).alias("instrument")))


def repaired_events(rows: DataFrame, assets: DataFrame, depths: list[int]) -> DataFrame:
    """Repaired events of the (date, asset_id, depth) rows of ``assets``, written once for several readers."""
    return materialize(repair_days(rows, assets, depths), "repaired-events")


def repair_days(rows: DataFrame, assets: DataFrame, depths: list[int]) -> DataFrame:
    """Repaired events of the (date, asset_id, depth) rows of ``assets``, for a single reader.

    The day is translated once; each of the few requested depths then gets its own
    repair.  An asset shared by several shards is repaired once, so their books never mix.
    """
    ev = FH.translated_events(rows.join(assets.select("date", "asset_id").distinct(), ["date", "asset_id"], "left_semi"))
    # Each repair cuts the full books to its own depth.
    ev = materialize(ev.drop("bids", "asks"), "translated-events")
    repaired = []
    for depth in depths:
        mine = ev.join(assets.where(F.col("depth") == depth), ["date", "asset_id"], "left_semi")
        repaired.append(repair_books(mine, depth).withColumn("depth", F.lit(depth)))
    return reduce(DataFrame.unionByName, repaired)


def replay_stream(rows: DataFrame, schedules: DataFrame, depth: int = 5, repair: bool = True) -> DataFrame:
    """Ordered replay events of every scheduled target and day.

    Firehose rows are cut to the assets of the schedules, translated into
    snapshots, delta batches and trades, repaired to ``depth`` and numbered per
    shard (``seq`` from 1 in replay order).  Repair adds no rows and removes none;
    ``repair=False`` gives the ordered stream as translated.
    """
    shard = ["target_kind", "target_key", "date"]
    amap = schedule_assets(schedules, shard)
    if repair:
        ev = repaired_events(rows, amap.select("date", "asset_id", F.lit(depth).alias("depth")).distinct(), [depth])
    else:
        zero = F.lit(0).cast("bigint")
        cut = rows.join(amap.select("date", "asset_id").distinct(), ["date", "asset_id"], "left_semi")
        ev = FH.translated_events(cut, depth).withColumns({"synthetic_deletes": zero, "exposed_inserts": zero})
    numbered = dense_index(ev.join(amap, ["date", "asset_id"]), shard, FH.REPLAY_ORDER + ["asset_id"], "seq", 60_000)
    return numbered.select(*STREAM_COLUMNS, "synthetic_deletes", "exposed_inserts")


def capture_canonical(rows: DataFrame, asset_map: DataFrame, depth: int = 5) -> DataFrame:
    """Repaired canonical events of the assets a capture names, for comparison with that capture.

    ``asset_map`` maps ``token`` to ``instrument`` (see ``live_asset_map``).  The
    result keeps the replay order columns (ts_ms, source_hour, source_row_number).
    """
    amap = asset_map.select(F.col("token").alias("asset_id"), "instrument")
    cut = rows.join(amap.select("asset_id"), "asset_id", "left_semi")
    ev = materialize(FH.translated_events(cut, depth).join(amap, "asset_id"), "capture-events")
    return repair_books(ev, depth).select("date", "asset_id", "instrument", *FH.REPLAY_ORDER, "kind", "bids",
                                          "asks", "delta_levels", "px", "sz", "side")


def shard_stats(stream: DataFrame, schedules: DataFrame, rows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Per scheduled shard: firehose rows in, bytes of the day's files, events out, levels added by the repair, first and last time.

    A shard without events has zeros and no times.  ``rows_in`` counts the rows
    that name an asset of the shard, usable or not; ``bytes_in`` is null where
    no raw file of the day has landed.
    """
    shard = ["target_kind", "target_key", "date"]
    seen = (rows.groupBy("date", "asset_id").agg(F.count("*").alias("n")).join(schedule_assets(schedules, shard), ["date", "asset_id"])
            .groupBy(*shard).agg(F.sum("n").alias("rows_in")))
    landed = (raw_files.where((F.col("dataset_kind") == K.RAW_PM_HOUR) & (F.col("status") == K.READY))
              .groupBy(F.col("date").try_cast("date").alias("date"), "hour").agg(F.max("size_bytes").alias("size_bytes")))
    sizes = landed.groupBy("date").agg(F.sum("size_bytes").alias("bytes_in"))
    events = stream.groupBy(*shard).agg(
        F.count("*").alias("event_count"), F.sum("synthetic_deletes").alias("synthetic_deletes"),
        F.sum("exposed_inserts").alias("exposed_inserts"), F.min("ts_ms").alias("start_ts_ms"), F.max("ts_ms").alias("end_ts_ms"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("event_count", "synthetic_deletes", "exposed_inserts")]
    return (schedules.select(*shard).distinct().join(seen, shard, "left").join(sizes, "date", "left").join(events, shard, "left")
            .select(*shard, F.coalesce("rows_in", F.lit(0)).alias("rows_in"), "bytes_in", *counts, "start_ts_ms", "end_ts_ms"))


def day_schedule_counts(schedule: DataFrame) -> DataFrame:
    """Contracts per (series, day) of a schedule; a contract counts on every day its window touches."""
    days = F.sequence(F.to_date(F.timestamp_millis("start_ts_ms")), F.to_date(F.timestamp_millis("end_ts_ms")))
    return (schedule.select("target_key", "slug", F.explode(days).alias("date"))
            .groupBy("target_key", "date").agg(F.count_distinct("slug").alias("discovered_rows")))


def schedule_guard(plan: DataFrame, shard_log: DataFrame, stored: DataFrame, discovered: DataFrame) -> DataFrame:
    """Schedule decision of every planned prediction-market shard.

    ``discover`` when the shard is not forced.  A forced rebuild may ``reuse``
    the stored schedule when the catalog records one at the shard's own key,
    the stored rows number exactly as recorded, every row names the shard's
    target and at least one asset is mapped.  Otherwise it rediscovers:
    ``no_contracts`` when nothing is found, ``refuse_shrink`` when fewer
    contracts are found than the catalog recorded, else ``rediscover``.

    ``stored`` holds stored schedule rows with ``date`` and ``depth``;
    ``discovered`` has (target_key, date, discovered_rows).
    """
    pm = plan.where(F.col("venue") == "polymarket")
    # A schedule lies beside its shard; older catalogs leave out the target's kind and the name of the date.
    key, day, depth = quote_key("target_key"), F.date_format("date", "yyyy-MM-dd"), F.concat(F.lit("/depth="), F.col("depth").cast("string"))
    folders = [F.concat(F.lit("canonical/polymarket/"), F.col("target_kind"), F.lit("/"), key, F.lit("/date="), day, depth, F.lit("/schedule")),
               F.concat(F.lit("canonical/polymarket/"), key, F.lit("/"), day, depth, F.lit("/schedule"))]
    rec = K.latest_shards(shard_log).select("shard_id", F.col("schedule_file").alias("recorded"))
    asset_ok = F.exists("outcomes", lambda o: F.coalesce(F.length(F.trim(o["asset_id"])) > 0, F.lit(False)))
    st = (stored.groupBy("target_key", "date", "depth")
          .agg(F.count("*").alias("stored_rows"),
               F.collect_set("target_kind").alias("stored_kinds"),
               F.bool_or(asset_ok).alias("stored_maps_asset")))
    x = (pm.join(rec, "shard_id", "left")
         .join(st, ["target_key", "date", "depth"], "left")
         .join(discovered, ["target_key", "date"], "left"))
    own_key = (F.col("recorded.s3_key").startswith(folders[0]) | F.col("recorded.s3_key").startswith(folders[1]))
    reusable = (F.col("recorded").isNotNull() & own_key
                & F.coalesce(F.col("stored_rows") == F.col("recorded.row_count"), F.lit(False))
                & F.coalesce(F.col("stored_kinds") == F.array(F.col("target_kind")), F.lit(False))
                & F.coalesce(F.col("stored_maps_asset"), F.lit(False)))
    found = F.coalesce(F.col("discovered_rows"), F.lit(0))
    decision = (F.when(~F.col("force"), F.lit("discover"))
                .when(reusable, F.lit("reuse"))
                .when(found == 0, F.lit("no_contracts"))
                .when(F.col("recorded").isNotNull() & (found < F.col("recorded.row_count")), F.lit("refuse_shrink"))
                .otherwise(F.lit("rediscover")))
    return x.select("request_id", "shard_id", "target_kind", "target_key", "date", "depth", "force",
                    F.col("recorded.row_count").alias("recorded_rows"), "stored_rows",
                    found.alias("discovered_rows"), decision.alias("decision"))


# ------------------------------------------------------------ exchange shards

def hl_stream(l2_lines: DataFrame, fill_lines: DataFrame, depth: int = 20) -> DataFrame:
    """Replay-ordered snapshots and trades of every (coin, date), numbered per shard.

    A coin-day without order-book lines has its trades only; trades that name no
    coin belong to no coin-day.  ``seq`` counts from 1 in replay order (time,
    trades before snapshots, position); the numbering runs in minute buckets
    with a per-bucket offset, so a hot coin is not sorted by one task.
    """
    snaps = X.l2_snapshots(l2_lines, depth)
    trades = X.dedupe_fills(X.explode_fills(fill_lines)).where(F.col("coin").isNotNull())
    ev = X.exchange_events(snaps, trades)
    return X.order_hl_events(ev)
