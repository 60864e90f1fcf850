"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts go to the least-loaded shard, largest group first.  Only
a group's bytes decide where it goes, so the driver plans with the number of
groups of each size instead of the groups themselves.  There are at most
``sqrt(2 * total bytes)`` different sizes, and far fewer in practice.
"""

from __future__ import annotations

import bisect
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.numbering import number_within
from orderloom.session import discard, materialize

# What a document takes beside its text, for instance its length field.
OVERHEAD = 8


def deal(heap: list[tuple[int, int]], size: int, count: int, got: np.ndarray) -> None:
    """Put ``count`` groups of one size on the least-loaded shards in turn, and count in ``got`` where they went.

    ``heap`` holds (load, shard).  Many equal groups are dealt at once: all
    that go to shards below some load come before any that goes above it.
    """
    if count > 4 * len(heap):
        def placed(level: int) -> int:
            return sum(max(0, -((load - level) // size)) for load, _ in heap)

        low = heap[0][0]
        level = low + bisect.bisect_right(range(low, low + size * count + 1), count, key=placed) - 1
        for i, (load, shard) in enumerate(heap):
            n = max(0, -((load - level) // size))
            heap[i] = (load + n * size, shard)
            got[shard] += n
            count -= n
        heapq.heapify(heap)
    for _ in range(count):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        got[shard] += 1


def plan_shards(counts: dict[int, int], shards: int) -> tuple[list[int], np.ndarray]:
    """Group sizes from the largest, and how many groups of each size lie in shards 0 to n, for every n."""
    heap = [(0, shard) for shard in range(shards)]
    sizes = sorted(counts, reverse=True)
    got = np.zeros((len(sizes), shards), np.int64)
    for row, size in zip(got, sizes, strict=True):
        deal(heap, size, counts[size], row)
    return sizes, got.cumsum(1)


def plan_table(spark: SparkSession, counts: dict[int, int], shards: int) -> DataFrame:
    """(total, until): groups of ``total`` bytes numbered below ``until[n]`` go to shard n or an earlier one."""
    sizes, until = plan_shards(counts, shards)
    lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * shards, until.ravel())
    return spark.createDataFrame(pa.table({"total": pa.array(sizes, pa.int64()), "until": lists}))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size; equal texts share a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``shard`` and ``slot``, the place in the shard from 0 on.  A
    null text counts as an empty one.  Repeated rows each get a slot.  A group
    of copies larger than a fair share fills a shard alone.  An empty table
    gives no rows; texts may have any length, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies")), "sizes")
    # Two texts with the same hash are merely kept together.
    groups = materialize(rows.groupBy("copies").agg(F.sum("size").alias("total")), "copies")
    counts = {r["total"]: r["count"] for r in groups.groupBy("total").count().collect()}
    plan = plan_table(docs.sparkSession, counts, shards)
    shard = F.size(F.filter("until", lambda n: n <= F.col("number")))
    places = number_within(groups, "total", ["copies"]).join(plan, "total").select("copies", shard.alias("shard"))
    placed = materialize(rows.join(places, "copies").drop("copies"), "placed")
    discard(rows)
    return (number_within(placed, "shard", ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot")))
