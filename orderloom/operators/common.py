"""Join and ordering helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, partition_cols: list[str], order_col: str, value_col: str,
                      out_col: str, bucket_width: int) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row per partition, by ``order_col``.

    A plain ``lag`` over the whole partition sorts a hot key in one task.  Here
    rows are ordered inside fixed-width buckets of ``order_col`` (partitioned by
    key and bucket), and the first row of a bucket takes the last value of the
    nearest earlier non-empty bucket from a small per-bucket summary.  Ties in
    ``order_col`` must not occur (callers pass distinct keys).
    """
    from pyspark.sql.window import Window

    b = F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_bucket")
    x = df.withColumn("_bucket", b)
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col)
    x = x.withColumn("_lag", F.lag(value_col).over(w)).withColumn("_rn", F.row_number().over(w))
    last = (x.groupBy(*partition_cols, "_bucket")
            .agg(F.max_by(F.col(value_col), F.col(order_col)).alias("_last")))
    wb = Window.partitionBy(*partition_cols).orderBy("_bucket")
    carry = last.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")
    x = x.join(carry, [*partition_cols, "_bucket"], "left")
    return (x.withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_bucket", "_lag", "_rn", "_carry"))


def running_max(df: DataFrame, partition_cols: list[str], order_cols: list[str], value_col: str, out_col: str,
                bucket_col: str, inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value_col`` (nulls ignored) per partition in ``order_cols`` order.

    ``inclusive=False`` excludes the current row.  Rows are windowed inside
    (partition, bucket) groups; each group's start takes the maximum of all
    earlier buckets from a small per-bucket summary, so a hot partition is
    spread over many tasks.  ``bucket_col`` must be non-decreasing in order.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(*partition_cols, bucket_col).orderBy(*order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    x = df.withColumn("_within", F.max(value_col).over(frame))
    summary = df.groupBy(*partition_cols, bucket_col).agg(F.max(value_col).alias("_bmax"))
    wb = (Window.partitionBy(*partition_cols).orderBy(bucket_col)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumn("_carry", F.max("_bmax").over(wb)).drop("_bmax")
    x = x.join(carry, [*partition_cols, bucket_col], "left")
    return x.withColumn(out_col, F.greatest("_within", "_carry")).drop("_within", "_carry")


def dense_index(df: DataFrame, partition_cols: list[str], order_col, out_col: str,
                bucket_width: int, bucket_col: str | None = None) -> DataFrame:
    """Number the distinct ``order_col`` values of each partition 1, 2, 3, ... in order.

    ``order_col`` is a column or a list whose first column sets the bucket;
    ``df`` must hold distinct (partition, order) rows.  Numbering runs inside
    fixed-width buckets and adds the count of all earlier buckets, taken from a
    small per-bucket summary, so no partition is numbered by a single task.
    ``bucket_col`` reuses an existing bucket column (and the partitioning that
    may already be clustered on it).
    """
    from pyspark.sql.window import Window

    order = list(order_col) if isinstance(order_col, (list, tuple)) else [order_col]
    if bucket_col is not None:
        x = df.withColumnRenamed(bucket_col, "_bucket")
    else:
        x = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order)
    x = x.withColumn("_rn", F.row_number().over(w))
    counts = x.groupBy(*partition_cols, "_bucket").agg(F.count("*").alias("_n"))
    wb = (Window.partitionBy(*partition_cols).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    out = (x.join(offsets, [*partition_cols, "_bucket"], "left")
           .withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("bigint"))
           .drop("_rn", "_off"))
    return out.withColumnRenamed("_bucket", bucket_col) if bucket_col is not None else out.drop("_bucket")


def running_count(df: DataFrame, partition_cols: list[str], order_col: str, flag_col: str, out_col: str,
                  bucket_col: str) -> tuple[DataFrame, DataFrame]:
    """Count the rows with ``flag_col`` set up to each row, and in each whole partition.

    Rows are counted inside (partition, bucket) groups, and each group starts
    from a small per-bucket summary, as in ``dense_index``.
    """
    from pyspark.sql.window import Window

    flag = F.col(flag_col).cast("bigint")
    counts = df.groupBy(*partition_cols, bucket_col).agg(F.sum(flag).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_cols, bucket_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.sum(flag).over(Window.partitionBy(*partition_cols, bucket_col).orderBy(order_col))
    counted = (df.withColumn("_n", within).join(offsets, [*partition_cols, bucket_col])
               .withColumn(out_col, F.col("_off") + F.col("_n")).drop("_off", "_n"))
    return counted, counts.groupBy(*partition_cols).agg(F.sum("_n").alias(out_col))
