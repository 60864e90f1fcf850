"""Spark session defaults for the replay jobs."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for all time arithmetic,
# adaptive execution for partition coalescing and skewed joins, footer-only
# MIN/MAX/COUNT on Parquet for the cheap parameter lookups.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams that keep one state entry for each price level need this store.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Scratch folders that this process made, and those behind written tables.
_created: list[str] = []
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "orderloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the replay defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder.  On a
    cluster the setting is required: a machine-local folder would be written by
    each executor on its own disk, and later reads would miss those files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="orderloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
        _created.append(configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """Name a new folder under the checkpoint folder; it is deleted when the process ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _created.append(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the written table.

    Cuts the lineage (later passes and retries read the files, not the plan
    that made them) with a single computation and a columnar copy.  Each call
    writes a new folder, so concurrent jobs never share one.  ``discard``
    deletes it early; otherwise it goes when the process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _folders[written] = path
    return written


def discard(df: DataFrame) -> None:
    """Delete the files behind a table that ``materialize`` returned; nothing may read it afterwards."""
    path = _folders.pop(df, None)
    if path is not None:
        delete_folder(df.sparkSession, path)
        _created.remove(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_scratch() -> None:
    """Delete every scratch folder of this process while its Spark session still runs."""
    spark = SparkSession.getActiveSession() if _created else None
    while spark is not None and _created:
        delete_folder(spark, _created.pop())
