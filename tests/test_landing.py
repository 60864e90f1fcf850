"""Raw hour files through the stream, the record log, archive files, and the analytics jobs."""

import pyarrow as pa
import pytest

from orderloom.operators import analytics as A
from orderloom.operators import catalog as K
from orderloom.plans import jobs
from orderloom.sources.tables import read_table
from orderloom.streaming import ingest

from .compare import assert_same, duck


def test_every_raw_file_is_picked_up_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    got = {r["file_key"]: r for r in ingest.land_raw_files(spark, sf0001, out).collect()}
    earlier = {}
    for r in K.latest_coverage(read_table(spark, sf0001, "coverage_log")).where("hour is not null").collect():
        earlier[r["dataset_kind"], r["instrument"], r["date"], int(r["hour"])] = r
    files = read_table(spark, sf0001, "raw_files").collect()
    assert set(got) == {f["file_key"] for f in files}
    for f in files:
        was, r = earlier.get((f["dataset_kind"], f["instrument"], f["date"], f["hour"])), got[f["file_key"]]
        if f["status"] != "READY" or f["size_bytes"] is None:
            want = ("failed", "FAILED", 0)
        elif was and was["status"] == "READY":
            want = ("skipped", "READY", was["byte_count"])
        else:
            want = ("landed", "READY", f["size_bytes"])
        assert (r["outcome"], r["status"], r["byte_count"]) == want
    assert {r["outcome"] for r in got.values()} == {"failed", "skipped", "landed"}
    log = read_table(spark, out, "coverage_log")
    now = {r["pk"]: r for r in K.latest_coverage(log).collect()}
    assert {r["pk"] for r in earlier.values()} <= set(now) and all(r["error"] for r in now.values() if r["source"] == "stream" and r["status"] == "FAILED")
    counts = ingest.feed_counts(ingest.land_raw_files(spark, sf0001, out)).collect()  # a restart without new files
    assert sum(r["landed"] + r["skipped"] + r["failed"] for r in counts) == len(files)
    assert sorted(read_table(spark, out, "coverage_log").inputFiles()) == sorted(log.inputFiles())


def test_records_are_appended_only_when_they_tell_something_new(spark, tmp_path):
    path = str(tmp_path / "log")
    record = (lambda key, status, at: (key, status, f"2026-03-02T00:00:0{at}Z"))
    ddl = "pk string, status string, updated_at string"
    K.merge_latest(spark, spark.createDataFrame([record("a", "PENDING", 1), record("b", "READY", 1)], ddl), path, "pk")
    files = sorted(spark.read.parquet(path).inputFiles())
    K.merge_latest(spark, spark.createDataFrame([record("a", "PENDING", 5), record("b", "FAILED", 0)], ddl), path, "pk")
    assert sorted(spark.read.parquet(path).inputFiles()) == files
    now = K.merge_latest(spark, spark.createDataFrame([record("a", "READY", 6), record("c", "READY", 2)], ddl), path, "pk")
    assert {tuple(r)[:2] for r in now.collect()} == {("a", "READY"), ("b", "READY"), ("c", "READY")}


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_bars_and_calibration_equal_their_statements(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same(jobs.exchange_bars(spark, root), duck(root), A.EXCHANGE_BARS_SQL)
    assert_same(jobs.forecast_calibration(spark, root), duck(root), A.FORECAST_CALIBRATION_SQL)


def test_liquidity_of_a_made_up_contract(spark):
    level = "array<struct<px:double,sz:double,n:bigint>>"
    delta = "array<struct<side:string,px:double,sz:double,n:bigint>>"
    events = spark.createDataFrame([
        ("d", "a", 1000, 0, 1, "l2_snapshot", [(0.4, 10.0, 0)], [(0.6, 5.0, 0)], None),
        ("d", "a", 3000, 0, 2, "delta_batch", None, None, [("Buy", 0.5, 2.0, 0)]),
        ("d", "a", 4000, 0, 3, "delta_batch", None, None, [("Sell", 0.6, 0.0, 0)]),
        ("d", "a", 9000, 0, 4, "delta_batch", None, None, [("Sell", 0.7, 1.0, 0)])],
        f"date string, asset_id string, ts_ms long, source_hour int, source_row_number long, kind string, bids {level}, asks {level}, delta_levels {delta}")
    named = spark.createDataFrame([("a", "s", "s:Up")], "asset_id string, slug string, instrument string")
    windows = spark.createDataFrame([("s", 2000, 8000)], "slug string, start_ts_ms long, end_ts_ms long")
    found = A.contract_liquidity(events, named, windows)
    # Levels are not copied to every millisecond at which they stand.
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    row = found.first()
    assert tuple(row)[:5] == ("d", "a", "s:Up", 6000, 2000)
    assert [round(x, 9) for x in tuple(row)[5:]] == [0.15, 11.0, 5.0]
