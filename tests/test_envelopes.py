"""Lifecycle envelopes: one well-formed JSON envelope per lifecycle event."""

import json

from orderloom.plans import jobs

FIELDS = ["kind", "ts_ms", "series_key", "slug", "market_id", "start_ts_ms", "end_ts_ms", "price_to_beat",
          "price_to_beat_source", "price_to_beat_quality", "outcomes"]


def test_every_lifecycle_event_has_one_envelope(spark, sf0001):
    events = jobs.contract_lifecycle(spark, sf0001).collect()
    env = jobs.event_envelopes(spark, sf0001).collect()
    assert len(env) == len(events) > 0
    want = sorted((r["series_key"], r["ts_ms"], r["ord"], r["kind"], r["slug"]) for r in events)
    got = []
    for r in env:
        body = json.loads(r["envelope"])["Contract"]["Polymarket"]
        assert list(body) == FIELDS
        got.append((body["series_key"], body["ts_ms"], r["ord"], body["kind"], body["slug"]))
        for o in body["outcomes"] or []:
            assert o["instrument"] == {"Polymarket": {"symbol": f"{body['slug']}:{o['outcome']}"}}
    assert sorted(got) == want
    described = [json.loads(r["envelope"])["Contract"]["Polymarket"] for r in env]
    assert all(b["market_id"] and b["start_ts_ms"] < b["end_ts_ms"] and b["outcomes"] for b in described)
