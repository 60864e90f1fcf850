"""Reader of built event shards: chosen instruments, up to a time, in replay order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import READY, latest_shards
from .tables import read_table


def scan_replay(spark: SparkSession, shards_root: str, instruments: DataFrame | None = None, until_ms=None,
                target_keys=None, dates=None) -> DataFrame:
    """Events of the built shards that the shard log under ``shards_root`` names.

    ``target_keys`` and ``dates`` choose shards, so other files are not read;
    ``until_ms`` keeps events at or before that time (pushed to the Parquet scan);
    ``instruments`` (a frame with an ``instrument`` column) keeps those instruments.
    Rows come sorted in replay order within each shard (target_key, date, depth, seq).
    """
    shards = latest_shards(read_table(spark, shards_root, "shard_log")).where(F.col("status") == READY)
    if target_keys is not None:
        shards = shards.where(F.col("target_key").isin(list(target_keys)))
    if dates is not None:
        shards = shards.where(F.col("date").isin([str(d) for d in dates]))
    files = [f"{shards_root}/{r[0]}" for r in shards.select("data_file.s3_key").collect()]
    if not files:
        raise ValueError("no built shard matches")
    ev = spark.read.parquet(*files)
    if until_ms is not None:
        ev = ev.where(F.col("ts_ms") <= F.lit(int(until_ms)))
    if instruments is not None:
        ev = ev.join(instruments.select("instrument").distinct(), "instrument", "left_semi")
    return ev.orderBy("target_key", "date", "depth", "seq")
