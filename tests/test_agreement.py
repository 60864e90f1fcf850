"""Agreement of rebuilt books with a capture: the Spark job against a plain sequential replay.

The canonical streams and capture events below are made up for the test: a
few instruments with snapshots, one-sided books, batches that set and delete
one price, capture events before the first canonical time and instruments the
rebuild never saw.
"""

import random

import pytest

CANON_DDL = ("instrument string, ts_ms bigint, source_hour int, source_row_number bigint, kind string, "
             "bids array<struct<px:double,sz:double,n:bigint>>, asks array<struct<px:double,sz:double,n:bigint>>, "
             "delta_levels array<struct<side:string,px:double,sz:double,n:bigint>>")
LIVE_DDL = ("line_no bigint, outcome string, ts_ms bigint, seq bigint, instrument string, "
            "bids array<struct<px:double,sz:double,n:bigint>>, asks array<struct<px:double,sz:double,n:bigint>>, "
            "side string, px double, sz double")
PRICES = [round(0.40 + i / 100, 2) for i in range(12)]


def _levels(rng, lo, hi, k):
    return [(px, float(rng.choice([0, 1, 2, 5, 10]))) for px in rng.sample(PRICES[lo:hi], k)]


def made_up(seed):
    rng = random.Random(seed)
    canon, live = [], []
    row = 0
    for ms in range(1000, 1400, 10):
        for inst in ("a:Up", "a:Down", "b:Up"):
            if rng.random() < 0.4:
                continue
            row += 1
            r = rng.random()
            if r < 0.15:
                bids = sorted(_levels(rng, 0, 6, rng.randint(0, 3)), reverse=True)
                asks = sorted(_levels(rng, 6, 12, rng.randint(0, 3)))
                canon.append((inst, ms, 0, row, "l2_snapshot", [(p, s, 0) for p, s in bids],
                              [(p, s, 0) for p, s in asks], None))
            elif r < 0.9:
                lv = [("Buy" if rng.random() < 0.5 else "Sell", rng.choice(PRICES), float(rng.choice([0, 1, 3])), 0)
                      for _ in range(rng.randint(1, 4))]
                canon.append((inst, ms, 0, row, "delta_batch", None, None, lv))
            else:
                canon.append((inst, ms, 0, row, "trade", None, None, None))
    line = 0
    for ms in range(990, 1400, 5):
        for inst in ("a:Up", "a:Down", "b:Up", "c:Up"):
            if rng.random() < 0.5:
                continue
            line += 1
            seq = line if rng.random() < 0.8 else 1000 - line
            if rng.random() < 0.2:
                bids = [(p, s, 0) for p, s in _levels(rng, 0, 6, rng.randint(0, 3)) if s > 0]
                asks = [(p, s, 0) for p, s in _levels(rng, 6, 12, rng.randint(0, 3)) if s > 0]
                live.append((line, "book", ms, seq, inst, bids, asks, None, None, None))
            else:
                live.append((line, "delta", ms, seq, inst, None, None, rng.choice(["Buy", "Sell"]),
                             rng.choice(PRICES), float(rng.choice([0, 1, 3]))))
    live.append((line + 1, "trade", 1200, line + 1, "a:Up", None, None, None, None, None))
    return canon, live


def _top(book, depth):
    if book is None:
        return None
    bids = sorted(book["b"].items(), reverse=True)[:depth]
    asks = sorted(book["a"].items())[:depth]
    if not bids or not asks:
        return None
    return bids, asks


def sequential(canon, live, depth):
    """The comparison as a single ordered loop over both streams."""
    cmin = min(r[1] for r in canon)
    canon = sorted(canon, key=lambda r: (r[1], r[2], r[3]))
    events = sorted((r for r in live if r[1] in ("book", "delta")), key=lambda r: (r[2], r[3], r[0]))
    cstate, lstate, ci = {}, {}, 0
    counts = dict(snapshots=0, missing=0, compared=0, crossed=0, top1=0, top1_sz=0, tick=0, topn=0, topn_sz=0)
    bad = []
    i = 0
    while i < len(events):
        ms, touched = events[i][2], set()
        while i < len(events) and events[i][2] == ms:
            e = events[i]
            book = lstate.setdefault(e[4], {"b": {}, "a": {}})
            if e[1] == "book":
                book["b"] = {round(p, 9): s for p, s, _ in e[5] if s > 0}
                book["a"] = {round(p, 9): s for p, s, _ in e[6] if s > 0}
            else:
                side = book["b"] if e[7] == "Buy" else book["a"]
                if e[9] <= 0:
                    side.pop(round(e[8], 9), None)
                else:
                    side[round(e[8], 9)] = e[9]
            touched.add(e[4])
            i += 1
        if ms < cmin:
            continue
        while ci < len(canon) and canon[ci][1] <= ms:
            r = canon[ci]
            book = cstate.setdefault(r[0], {"b": {}, "a": {}})
            if r[4] == "l2_snapshot":
                book["b"] = {round(p, 9): s for p, s, _ in r[5] if s > 0}
                book["a"] = {round(p, 9): s for p, s, _ in r[6] if s > 0}
            elif r[4] == "delta_batch":
                for side_name, p, s, _ in r[7]:
                    side = book["b"] if side_name == "Buy" else book["a"]
                    if s <= 0:
                        side.pop(round(p, 9), None)
                    else:
                        side[round(p, 9)] = s
            ci += 1
        for inst in sorted(touched):
            lt = _top(lstate.get(inst), depth)
            if lt is None:
                continue
            counts["snapshots"] += 1
            ct = _top(cstate.get(inst), depth)
            if ct is None:
                counts["missing"] += 1
                bad.append((ms, inst, "missing_canonical_state"))
                continue
            counts["compared"] += 1
            (cb, ca), (lb, la) = ct, lt
            counts["crossed"] += cb[0][0] >= ca[0][0]
            bd, ad = abs(cb[0][0] - lb[0][0]), abs(ca[0][0] - la[0][0])
            p1 = bd <= 1e-9 and ad <= 1e-9
            s1 = abs(cb[0][1] - lb[0][1]) <= 1e-6 and abs(ca[0][1] - la[0][1]) <= 1e-6
            pn = [p for p, _ in cb] == [p for p, _ in lb] and [p for p, _ in ca] == [p for p, _ in la]

            def same(x, y):
                return len(x) == len(y) and all(abs(a[0] - b[0]) <= 1e-9 and abs(a[1] - b[1]) <= 1e-6
                                                for a, b in zip(x, y))
            sn = same(cb, lb) and same(ca, la)
            counts["top1"] += p1
            counts["top1_sz"] += p1 and s1
            counts["tick"] += bd <= 0.010000001 and ad <= 0.010000001
            counts["topn"] += pn
            counts["topn_sz"] += pn and sn
            if not (p1 and s1):
                bad.append((ms, inst, "mismatch"))
    return counts, bad[:25]


def test_validation_report_matches_the_agreement_jobs(spark, sf0001):
    import tempfile

    from orderloom.plans import jobs

    out = tempfile.mkdtemp(prefix="orderloom-report-")
    summary = jobs.validate_against_live(spark, sf0001, out).first()
    direct = jobs.book_agreement(spark, sf0001).first()
    for name in ("snapshots", "missing", "compared", "crossed_at_sample", "exact_top1_price", "exact_top5_price"):
        assert summary[name] == direct[name]
    gate = sorted(r["message"] for r in jobs.threshold_gate(spark, sf0001).collect())
    assert sorted(summary["threshold_errors"]) == gate
    assert summary["passed"] == (not gate)
    assert spark.read.json(f"{out}/checks").count() == 5
    assert spark.read.json(f"{out}/first_mismatches").count() <= 25
