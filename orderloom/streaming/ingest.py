"""Incremental landing of raw firehose hour files into the coverage table.

A file stream over the landing folder picks up every new (or late) hour file
exactly once.  Each micro-batch records its files (path, size, rows, file
date and hour) in a ``landed_files`` table, overwriting the partition of its
batch id so a replayed batch writes the same rows, then recomputes the
coverage record of every hour it touched from all files landed so far and
upserts it into the coverage table.  Counts therefore never double on a
retry, and a late file updates its hour's record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as K
from ..session import scratch_path
from ..sources.tables import read_table, table_path

RAW_PM_PREFIX = "raw#polymarket#pmxt"


def landed_hours(files: DataFrame) -> DataFrame:
    """Coverage records of raw hours from their landed files (one row per file and hour, latest batch wins).

    A file counts once toward every hour it holds rows of; hour files hold one.
    """
    per_file = (files.groupBy("file_path", "date", "hour")
                .agg(F.max_by(F.struct("file_size", "rows"), "batch_id").alias("_f"))
                .select("file_path", "date", "hour", "_f.*"))
    day = F.date_format("date", "yyyy-MM-dd")
    hh = F.lpad(F.col("hour").cast("string"), 2, "0")
    agg = (per_file.groupBy("date", "hour")
           .agg(F.count("*").alias("object_count"), F.sum("file_size").cast("bigint").alias("byte_count"),
                F.sum("rows").cast("bigint").alias("row_count")))
    nul = F.lit(None).cast("string")
    return agg.select(
        F.concat_ws("#", F.lit(RAW_PM_PREFIX), day, hh).alias("pk"), F.lit(K.RAW_PM_HOUR).alias("dataset_kind"),
        F.lit(K.READY).alias("status"), "object_count", "byte_count", "row_count",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("updated_at"),
        F.lit("stream").alias("source"), nul.alias("error"), F.lit("polymarket").alias("venue"),
        nul.alias("market_type"), nul.alias("instrument"), nul.alias("target_kind"), nul.alias("target_key"),
        day.alias("date"), hh.alias("hour"))


def _files(rows: DataFrame) -> DataFrame:
    """Size and row count of every (file, date, hour) among scanned rows."""
    return (rows.groupBy(F.col("_metadata.file_path").alias("file_path"), "date", "hour")
            .agg(F.first(F.col("_metadata.file_size")).alias("file_size"), F.count("*").alias("rows")))


def _land_batch(out_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = _files(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        landed = f"{out_root}/landed_files"
        (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(landed))
        touched = files.select("date", "hour").distinct()
        every = spark.read.parquet(landed).join(F.broadcast(touched), ["date", "hour"], "left_semi")
        K.merge_latest(spark, landed_hours(every), f"{out_root}/coverage", "pk")

    return run


def stream_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint: str, schema=None):
    """Start landing every hour file under ``landing`` once (available files, then stop).

    ``schema`` defaults to the schema of the files already there.  Returns
    the streaming query; ``out_root/coverage`` holds the records of every
    hour, the latest one counting, and ``out_root/landed_files`` every landed file.
    """
    schema = schema if schema is not None else spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).parquet(landing).select("date", "hour", "_metadata")
    return (stream.writeStream.foreachBatch(_land_batch(out_root)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def coverage_from_files(spark: SparkSession, landing: str) -> DataFrame:
    """The same coverage records computed in one batch pass over every landed file."""
    rows = spark.read.parquet(landing).select("date", "hour", "_metadata")
    return landed_hours(_files(rows).withColumn("batch_id", F.lit(0).cast("bigint")))


# ------------------------------------------------------------ catalogued raw files

PLACE = ["dataset_kind", "instrument", "date", "hour"]
# How coverage keys of raw hours begin, by kind.
KEY_PREFIXES = {K.RAW_PM_HOUR: RAW_PM_PREFIX, K.RAW_HL_FILLS_HOUR: "raw#hyperliquid#node_fills", K.RAW_HL_L2_HOUR: "raw#hyperliquid#l2Book"}
OUTCOME_COLUMNS = ["file_key", *PLACE, "outcome", "status", "byte_count"]


def file_outcomes(files: DataFrame, coverage_log: DataFrame) -> DataFrame:
    """What each raw hour file does to its hour: ``failed`` (absent), ``skipped`` (the hour is READY) or ``landed``.

    ``status`` and ``byte_count`` are those of the coverage record that the file
    leaves, and ``pk`` and ``error`` belong to that record too.
    """
    place = F.struct("dataset_kind", "instrument", "date", F.col("hour").cast("int").alias("hour"))
    earlier = (K.latest_coverage(coverage_log).where(F.col("hour").isNotNull()).withColumn("place", F.to_json(place)))
    earlier = K.latest_by(earlier, "place").select("place", F.struct("pk", "status", "byte_count").alias("was"))
    x = files.withColumn("place", F.to_json(place)).join(earlier, "place", "left")
    absent = (F.col("status") != K.READY) | F.col("status").isNull() | F.col("size_bytes").isNull()
    outcome = F.when(absent, "failed").when(F.col("was.status") == K.READY, "skipped").otherwise("landed")
    key = F.concat_ws("#", F.coalesce(*(F.when(F.col("dataset_kind") == k, p) for k, p in KEY_PREFIXES.items()), F.col("dataset_kind")),
                      "instrument", "date", F.lpad(F.col("hour").cast("string"), 2, "0"))
    return (x.withColumn("outcome", outcome)
            .select("file_key", *PLACE, "market_type", "outcome",
                    F.when(F.col("outcome") == "landed", K.READY).when(F.col("outcome") == "failed", "FAILED")
                    .otherwise(F.col("was.status")).alias("status"),
                    F.when(F.col("outcome") == "landed", F.col("size_bytes")).when(F.col("outcome") == "failed", 0)
                    .otherwise(F.col("was.byte_count")).cast("bigint").alias("byte_count"),
                    F.coalesce("was.pk", key).alias("pk"),
                    F.when(F.col("outcome") == "failed", F.concat(F.lit("no file, listed as "), F.coalesce("status", F.lit("unknown")))).alias("error")))


def outcome_records(outcomes: DataFrame) -> DataFrame:
    """Coverage records of the hours that landed or failed."""
    none = F.lit(None).cast("string")
    landed = (F.col("outcome") == "landed").cast("bigint")
    return outcomes.where("outcome != 'skipped'").select(
        "pk", "dataset_kind", "status", landed.alias("object_count"), "byte_count", F.lit(None).cast("bigint").alias("row_count"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("updated_at"), F.lit("stream").alias("source"), "error",
        F.when(F.col("dataset_kind") == K.RAW_PM_HOUR, "polymarket").otherwise("hyperliquid").alias("venue"), "market_type", "instrument",
        none.alias("target_kind"), none.alias("target_key"), "date", F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"))


def feed_counts(outcomes: DataFrame) -> DataFrame:
    """Landed, skipped and failed hours and landed bytes per feed."""
    return outcomes.groupBy("dataset_kind").agg(
        *(F.count_if(F.col("outcome") == o).alias(o) for o in ("landed", "skipped", "failed")),
        F.coalesce(F.sum(F.when(F.col("outcome") == "landed", F.col("byte_count"))), F.lit(0)).alias("landed_bytes"))


def stream_raw_files(spark: SparkSession, listing: str, coverage_log: DataFrame, out_root: str, checkpoint: str):
    """Start picking up every listed raw hour file once (available ones, then stop).

    ``out_root/outcomes`` gets a row per file, each batch in its own partition,
    which a repeated batch writes again; ``out_root/coverage_log.parquet`` starts
    as ``coverage_log`` and gets the records of landed and failed hours.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = file_outcomes(batch, coverage_log).withColumn("batch_id", F.lit(batch_id))
        (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_root}/outcomes"))
        log = table_path(out_root, "coverage_log")
        if K.stored_records(session, log) is None:
            coverage_log.write.parquet(log)
        written = session.read.parquet(f"{out_root}/outcomes").where(F.col("batch_id") == batch_id)
        K.merge_latest(session, outcome_records(written).select(coverage_log.columns), log, "pk")

    folder, _, name = listing.rpartition("/")
    # As a pattern, the listing can be a single file too.
    files = spark.readStream.schema(spark.read.parquet(listing).schema).parquet(f"{folder}/{{{name}}}")
    return files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def land_raw_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the listed raw hour files into the coverage table and report what each one did.

    A second call with the same ``out_root`` continues where the first one ended.
    Without it, a scratch folder is used that lasts as long as the process.
    """
    out_root = out_root or scratch_path(spark, "ingest")
    coverage = read_table(spark, root, "coverage_log")
    stream_raw_files(spark, table_path(root, "raw_files"), coverage, out_root, f"{out_root}/_progress").awaitTermination()
    return spark.read.parquet(f"{out_root}/outcomes").select(*OUTCOME_COLUMNS)
