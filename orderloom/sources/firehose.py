"""Scan of the prediction-market firehose (hourly Parquet files of raw messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_ms
from .tables import read_table

SCAN_COLUMNS = ["source_hour", "source_row_number", "ts_ms", "event_type", "asset_id", "bids",
                "asks", "price", "size", "side", "best_bid", "best_ask"]


def firehose_rows(raw: DataFrame, file_dates=None) -> DataFrame:
    """Project raw firehose rows to the scan layout, keeping the file ``date``.

    The file hour and row number are the row's position in its hour file; with
    ``ts_ms`` they give the replay order.  ``file_dates`` (a date or a list)
    restricts the files read; the filter is on the file date, never on event
    time, and reaches the Parquet scan as a pushed (or partition) filter.
    """
    if file_dates is not None:
        dates = file_dates if isinstance(file_dates, (list, tuple, set)) else [file_dates]
        raw = raw.where(F.col("date").isin([F.lit(d).cast("date") for d in dates]))
    return raw.select(
        F.col("date"),
        F.col("hour").cast("int").alias("source_hour"),
        F.col("row_no").cast("bigint").alias("source_row_number"),
        epoch_ms("timestamp").alias("ts_ms"),
        "event_type", "asset_id", "bids", "asks",
        F.col("price").cast("double").alias("price"),
        F.col("size").cast("double").alias("size"),
        "side",
        F.col("best_bid").cast("double").alias("best_bid"),
        F.col("best_ask").cast("double").alias("best_ask"),
    )


def scan_firehose(spark: SparkSession, root: str, file_date) -> DataFrame:
    """All firehose rows of one file date, repeats included, in scan layout."""
    return firehose_rows(read_table(spark, root, "firehose"), file_date).select(SCAN_COLUMNS)


# DuckDB statement of the same scan for the latest file date.
SCAN_FIREHOSE_SQL = """
SELECT hour AS source_hour, row_no AS source_row_number,
       epoch_us(timestamp) // 1000 AS ts_ms, event_type, asset_id, bids, asks,
       price::DOUBLE AS price, size::DOUBLE AS size, side,
       best_bid::DOUBLE AS best_bid, best_ask::DOUBLE AS best_ask
FROM firehose WHERE date = (SELECT max(date) FROM firehose)
"""
