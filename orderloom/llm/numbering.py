"""Gapless numbers within the values of a key, however many rows one value holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_within(rows: DataFrame, key: str, by: list[str], rows_per_group: int = 100_000) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each value of ``key``.

    Every key is split into groups by a hash of the columns ``by``, about
    ``rows_per_group`` rows each; numbers run inside the groups in the order of
    ``by`` and start after the groups before.  ``rows`` is read three times, so
    it should be a written table.
    """
    groups = max(1, -(-rows.count() // rows_per_group))
    at = rows.withColumn("part", F.pmod(F.xxhash64(*by), F.lit(groups)))
    inside = Window.partitionBy(key, "part").orderBy(*by)
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = at.groupBy(key, "part").count().select(key, "part", F.sum("count").over(before).alias("earlier"))
    return (at.withColumn("within", F.row_number().over(inside) - 1).join(sizes, [key, "part"])
            .withColumn("number", F.col("within") + F.coalesce("earlier", F.lit(0)))
            .drop("part", "within", "earlier"))
