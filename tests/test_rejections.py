"""What discovery refuses and what the parsers leave out, on rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from orderloom.operators import catalog as K
from orderloom.operators import contracts as C
from orderloom.plans import jobs

from .rows import DAY, T0_MS

MARKETS = ("slug string, fetched_at string, outcomes string, clobTokenIds string, conditionId string, startDate string, "
           "endDate string, winningOutcome string, outcomePrices string, tokens array<struct<outcome:string,winner:boolean>>")


def markets(spark, *outcomes):
    rows = [(f"btc-updown-5m-{T0_MS // 1000 + 300 * i}", "2026-03-02T00:00:00Z", o, '["1", "2"]', "m", None, None, None, None, None)
            for i, o in enumerate(outcomes)]
    return spark.createDataFrame(rows, MARKETS)


def test_discovery_fails_on_unreadable_outcomes_and_without_contracts(spark):
    good = markets(spark, '["Up", "Down"]')
    C.require_discovery(spark, good, DAY, DAY)
    found = C.discover_markets(spark, good, DAY, DAY).collect()
    assert {(r["outcome"], r["asset_id"], r["start_ts_ms"]) for r in found} == {("Up", "1", T0_MS), ("Down", "2", T0_MS)}
    for bad in ("[", None):
        with pytest.raises(ValueError, match="unreadable outcomes"):
            C.require_discovery(spark, markets(spark, '["Up", "Down"]', bad), DAY, DAY)
    with pytest.raises(ValueError, match="no contract"):
        C.require_discovery(spark, good, "2026-04-01", "2026-04-01")


def test_fetches_with_unreadable_outcomes_are_listed(spark):
    out = C.rejected_markets(markets(spark, '["Up"]', "[", None)).collect()
    assert [(r["slug"][-3:], r["reason"]) for r in out] == [(str(T0_MS // 1000 + 300 * i)[-3:], "bad_outcomes") for i in (1, 2)]


def test_requests_are_counted(spark):
    out = K.request_counts(spark.createDataFrame([(True,), (False,), (True,)], "valid boolean")).first()
    assert (out["valid"], out["rejected"]) == (2, 1)


def test_a_schedule_is_refused_when_a_contract_has_unreadable_outcomes(spark, sf0001, tmp_path):
    for table in ("firehose", "exact_prices", "candles"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    fetches = spark.read.parquet(f"{sf0001}/markets.parquet")
    broken = fetches.where("slug like '%-updown-5m-%'").agg({"slug": "max"}).first()[0]
    cut = F.when(F.col("slug") == broken, "[").otherwise(F.col("outcomes"))
    fetches.withColumn("outcomes", cut).write.parquet(f"{tmp_path}/markets.parquet")
    with pytest.raises(ValueError, match=broken):
        jobs.build_schedule(spark, str(tmp_path))
