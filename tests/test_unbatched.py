"""Lenient one-row-per-message translation against a plain Python reading of the same messages.

The messages are made up for the test, with odd level lists: malformed JSON,
objects with short keys or no size, null prices, non-list JSON and repeats.
"""

import json

from orderloom.operators import firehose as FH

from .rows import T0_MS, fh, firehose

ODD_SIDES = [
    '[{"price": "0.50", "size": "10"}, {"p": "0.52", "s": "3"}, {"price": "0.51"}]',
    '[["0.40", "1"], ["0.45", "2", "x"], ["0.40", "7"], ["bad", "1"], [0.41]]',
    '{"price": "0.5"}',
    "not json",
    "",
    None,
    '[{"price": null, "p": "0.3", "size": "1"}, {"p": "0.31"}, 5, "text", {"price": "0.33", "size": null}]',
    '[{"price": "0.2", "size": "1"}, {"price": "0.2", "size": "2"}, {"price": "0.1", "size": "3"}]',
]


def python_levels(raw, depth, bids):
    if not raw:
        return []
    try:
        levels = json.loads(raw)
    except ValueError:
        return []
    if not isinstance(levels, list):
        return []
    out = []
    for lv in levels:
        if isinstance(lv, dict):
            px, sz = lv.get("price", lv.get("p")), lv.get("size", lv.get("s", 0.0))
        elif isinstance(lv, list) and len(lv) >= 2:
            px, sz = lv[0], lv[1]
        else:
            continue
        try:
            px, sz = float(px), float(sz)
        except (TypeError, ValueError):
            continue
        out.append((px, sz))
    out.sort(key=lambda x: x[0], reverse=bids)
    return out[:depth]


def test_lenient_translation_matches_plain_reading(spark):
    rows, want = [], []
    n = 0
    for i, raw in enumerate(ODD_SIDES):
        n += 1
        rows.append(fh(n, i, "book", bids=raw, asks=ODD_SIDES[-1 - i]))
        want.append((n, "l2_snapshot", tuple(python_levels(raw, 2, True)),
                     tuple(python_levels(ODD_SIDES[-1 - i], 2, False)), None, None))
    for side, keep in ((" buy ", "Buy"), ("\tsell\n", "Sell"), ("SELL", "Sell"), ("x", None), (None, None)):
        n += 1
        rows.append(fh(n, 100 + n, "price_change", price=0.5, size=2, side=side))
        if keep:
            want.append((n, "delta_batch", None, None, ((keep, 0.5, 2.0),), None))
        n += 1
        rows.append(fh(n, 100 + n, "last_trade_price", price=0.6, size=1, side=side))
        if keep:
            want.append((n, "trade", None, None, None, (0.6, 1.0, keep)))
    n += 1
    rows.append(fh(n, 300, "price_change", price=None, size=2, side="BUY"))
    n += 1
    rows.append(fh(n, 301, "tick_size_change"))
    n += 1
    rows.append(fh(n, 302, "book", asset="OTHER", bids="[]", asks="[]"))
    amap = spark.createDataFrame([("A1", "s:Up")], "asset_id string, instrument string")
    out = FH.translate_unbatched(firehose(spark, rows), amap, depth=2).collect()
    got = []
    for r in out:
        assert r["instrument"] == "s:Up" and r["ts_ms"] >= T0_MS
        got.append((r["source_row_number"], r["kind"],
                    None if r["bids"] is None else tuple((x["px"], x["sz"]) for x in r["bids"]),
                    None if r["asks"] is None else tuple((x["px"], x["sz"]) for x in r["asks"]),
                    None if r["delta_levels"] is None else tuple((x["side"], x["px"], x["sz"])
                                                                 for x in r["delta_levels"]),
                    None if r["kind"] != "trade" else (r["px"], r["sz"], r["side"])))
    assert sorted(got) == sorted(want)
