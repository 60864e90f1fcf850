"""Streaming jobs equal their batch twins on the same rows, across micro-batches and restarts."""

import json
import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window
from orderloom.sources.firehose import firehose_rows
from orderloom.streaming.book_repair import  stream_book_repair

from .rows import FIREHOSE_DDL, fh, firehose


def _book(row_no, ms, bids, asks, asset, hour=0):
    return fh(row_no, ms, "book", asset=asset, bids=json.dumps([[str(p), str(s)] for p, s in bids]),
              asks=json.dumps([[str(p), str(s)] for p, s in asks]), hour=hour)


def made_up_rows():
    """Three assets over two hour files: books, same-ms updates (repeats too), trades and bad rows."""
    rows = []
    n = 0
    for asset, base in (("A1", 0.40), ("A2", 0.60), ("A3", 0.20)):
        for step in range(40):
            hour = 0 if step < 20 else 1
            ms = 1000 + step * 400 + (0 if asset != "A2" else 7)
            n += 1
            if step % 13 == 0:
                rows.append(_book(n, ms, [(base, 5), (base - 0.01, 3), (base - 0.02, 0)],
                                  [(base + 0.02, 4), (base + 0.03, 6)], asset, hour))
            elif step % 7 == 3:
                rows.append(fh(n, ms, "last_trade_price", asset=asset, price=base + 0.01, size=2, side="buy",
                               hour=hour))
            else:
                for k in range(1 + step % 3):
                    n += 1
                    side = "BUY" if (step + k) % 2 else "SELL"
                    px = round(base + (0.01 if side == "SELL" else -0.01) * (k + step % 4), 2)
                    rows.append(fh(n, ms, "price_change", asset=asset, price=px, size=(step * 3 + k) % 5,
                                   side=side, best_bid=round(base - 0.01 * (step % 3), 2),
                                   best_ask=round(base + 0.02 - 0.01 * (step % 2), 2), hour=hour))
                if step % 5 == 0:
                    n += 1
                    rows.append(fh(n, ms, "price_change", asset=asset, price=base, size=1, side=None, hour=hour))
    return rows


def _key(r):
    levels = None if r["delta_levels"] is None else tuple((x["side"], x["px"], x["sz"]) for x in r["delta_levels"])
    return (r["asset_id"], r["source_hour"], r["source_row_number"], r["kind"], r["ts_ms"], levels)


def _run(spark, src, out, ckpt):
    stream = spark.readStream.schema(FIREHOSE_DDL).option("maxFilesPerTrigger", 2).parquet(src)
    repaired = stream_book_repair(firehose_rows(stream), depth=2, lateness="1 second")
    q = (repaired.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination(300)
    return sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in q.recentProgress
               if p.get("stateOperators"))


def test_stream_lifecycle_equals_batch_lifecycle(spark, sf0001):
    from orderloom.plans import jobs
    from orderloom.sources.tables import read_table
    from orderloom.streaming.lifecycle import stream_lifecycle

    raw = read_table(spark, sf0001, "firehose")
    src = tempfile.mkdtemp(prefix="orderloom-life-src-")
    out = tempfile.mkdtemp(prefix="orderloom-life-out-")
    ckpt = tempfile.mkdtemp(prefix="orderloom-life-ckpt-")
    # The landed rows arrive as four time-ordered files, then one closing row of no series.
    q4 = raw.withColumn("_q", F.ntile(4).over(Window.orderBy("timestamp", "hour", "row_no")))
    for q in range(1, 5):
        q4.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(src)
    last = raw.agg(F.max("timestamp")).first()[0]
    closing = (raw.limit(1).withColumn("asset_id", F.lit("no-such-asset"))
               .withColumn("timestamp", F.lit(last) + F.expr("INTERVAL 1 DAY")))
    closing.coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
    events = stream_lifecycle(firehose_rows(stream), read_table(spark, sf0001, "markets"), lateness="1 second")
    q = (events.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("series_key", "ts_ms", "ord", "kind", "slug")
                 .collect())
    want = sorted(tuple(r) for r in jobs.contract_lifecycle(spark, sf0001)
                  .select("series_key", "ts_ms", "ord", "kind", "slug").collect())
    assert len(want) > 0
    assert got == want


def test_stream_ingest_lands_each_file_once_and_updates_late_hours(spark, sf0001):
    import os

    from orderloom.sources.tables import read_table
    from orderloom.operators.catalog import latest_coverage
    from orderloom.streaming.ingest import coverage_from_files, stream_ingest

    raw = read_table(spark, sf0001, "firehose")
    landing = tempfile.mkdtemp(prefix="orderloom-landing-")
    out = tempfile.mkdtemp(prefix="orderloom-ingest-out-")
    ckpt = tempfile.mkdtemp(prefix="orderloom-ingest-ckpt-")
    hours = sorted((r["date"], r["hour"]) for r in raw.select("date", "hour").distinct().collect())[:3]

    def one_hour(d, h):
        return raw.where((F.col("date") == F.lit(d)) & (F.col("hour") == h))

    for i, (d, h) in enumerate(hours):
        one_hour(d, h).coalesce(1).write.mode("append").parquet(f"{landing}/h{i}")
    # The stream reads one folder: each hour file goes to the top level under its own name.
    flat = f"{landing}/all"
    os.makedirs(flat)
    for i in range(len(hours)):
        for name in os.listdir(f"{landing}/h{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{landing}/h{i}/{name}", f"{flat}/h{i}-{name}")
    stream_ingest(spark, flat, out, ckpt).awaitTermination(300)
    first = {r["pk"]: r for r in latest_coverage(spark.read.parquet(f"{out}/coverage")).collect()}
    assert len(first) == 3 and all(r["status"] == "READY" and r["object_count"] == 1 for r in first.values())
    # A late second file for the first hour.
    late_dir = tempfile.mkdtemp(prefix="orderloom-late-")
    one_hour(*hours[0]).limit(5).coalesce(1).write.mode("append").parquet(late_dir)
    for name in os.listdir(late_dir):
        if name.endswith(".parquet"):
            os.rename(f"{late_dir}/{name}", f"{flat}/late-{name}")
    stream_ingest(spark, flat, out, ckpt).awaitTermination(300)
    got = {r["pk"]: (r["object_count"], r["byte_count"], r["row_count"])
           for r in latest_coverage(spark.read.parquet(f"{out}/coverage")).collect()}
    want = {r["pk"]: (r["object_count"], r["byte_count"], r["row_count"])
            for r in coverage_from_files(spark, flat).collect()}
    assert got == want
    pk0 = sorted(got)[0]
    assert got[pk0][0] == 2 and got[pk0][2] == first[pk0]["row_count"] + 5
    sizes = sum(os.path.getsize(f"{flat}/{n}") for n in os.listdir(flat) if n.endswith(".parquet"))
    assert sum(v[1] for v in got.values()) == sizes
