"""Books rebuilt from raw hour files against a capture of the same hours."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from orderloom.plans import agreement
from orderloom.sources.capture_sets import read_capture_set
from orderloom.sources.tables import read_table

RAW = ["timestamp", "event_type", "asset_id", "bids", "asks", "price", "size", "side", "best_bid", "best_ask"]


def write_set(root, folder, **settings):
    """A capture set from the paired tables: a compressed capture and one file for each hour."""
    feed = pq.read_table(f"{root}/pair_feed.parquet").sort_by([("hour", "ascending"), ("row_no", "ascending")])
    hours = {}
    for hour in sorted(set(feed["hour"].to_pylist())):
        hours[str(hour)] = f"{hour}.parquet"
        pq.write_table(feed.filter(pa.compute.equal(feed["hour"], hour)).select(RAW), folder / hours[str(hour)])
    lines = pq.read_table(f"{root}/pair_capture.parquet").sort_by("line_no")["line"].to_pylist()
    with pa.output_stream(str(folder / "capture.jsonl.zst"), compression="zstd") as out:
        out.write("\n".join(lines).encode())
    manifest = {"date": str(feed["date"][0].as_py()), "live_capture": "capture.jsonl.zst", "pmxt_hours": hours, **settings}
    (folder / "manifest.json").write_text(json.dumps(manifest, indent=2))


def test_a_capture_set_is_rebuilt_and_passes(spark, sf0001, tmp_path):
    write_set(sf0001, tmp_path, depth=3, thresholds={"missing": 0, "exact_top5_price_size_rate": 1.0})
    summary = agreement.validate_capture_set(spark, str(tmp_path), str(tmp_path / "report")).first()
    assert summary["passed"] and summary["depth"] == 3 and summary["snapshots"] == summary["exact_top5_price_size"] > 500
    assert spark.read.json(str(tmp_path / "report" / "checks")).count() == 2


def test_rows_keep_their_position_in_the_hour_file(spark, sf0001, tmp_path):
    write_set(sf0001, tmp_path)
    found = read_capture_set(spark, str(tmp_path))
    columns = ["source_hour", "source_row_number", "ts_ms", "asset_id", "bids", "price"]
    got = found.rows.orderBy("source_hour", "source_row_number").select(columns).collect()
    want = agreement.firehose_rows(read_table(spark, sf0001, "pair_feed")).orderBy("source_hour", "source_row_number").select(columns).collect()
    assert [(r[0], *r[2:]) for r in got] == [(r[0], *r[2:]) for r in want]
    assert (found.depth, found.limits) == (5, None)


def test_an_incomplete_manifest_is_refused(spark, tmp_path):
    (tmp_path / "manifest.json").write_text('{"date": "2026-03-03", "pmxt_hours": {}}')
    with pytest.raises(ValueError, match="has no live_capture, pmxt_hours"):
        read_capture_set(spark, str(tmp_path))


def test_the_repair_makes_archived_books_equal_the_capture(spark, sf0001):
    rows = agreement.repair_gain(spark, sf0001).collect()
    before, after = ({r["instrument"]: r for r in rows if r["repaired"] == repaired} for repaired in (False, True))
    assert set(before) == set(after)
    assert all(r["exact_top5_price_size"] == r["snapshots"] for r in after.values())
    assert sum(r["exact_top1_price"] for r in before.values()) < sum(r["exact_top1_price"] for r in after.values())
