"""Access to the landed tables of a data root (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("firehose", "l2_lines", "fill_lines", "markets", "exact_prices", "candles",
          "live_lines", "coverage_log", "shard_log", "targets")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Parquet carries its own schema."""
    return spark.read.parquet(table_path(root, name))


def date_bounds(spark: SparkSession, root: str, table: str = "firehose") -> tuple:
    """Earliest and latest ``date`` of a raw table.

    With Parquet aggregate pushdown this reads footers only, so it stays cheap
    however large the table is.  Jobs use it to pick default build windows.
    """
    row = read_table(spark, root, table).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def latest_date(spark: SparkSession, root: str, table: str = "firehose"):
    return date_bounds(spark, root, table)[1]
