"""Book repair on a stream of firehose rows, with each asset's book kept across micro-batches.

Rows are parsed JVM-side (books, valid level updates, trades) exactly as in
the batch translation.  One stateful operator per (file date, asset) buffers
rows until the event-time watermark reaches their millisecond (no more rows of
that millisecond can arrive), then merges the level updates of each
millisecond and hour file into delta batches, orders everything in replay
order and repairs the batches with the asset's book.  The result equals the
batch repair of the same rows.

The state has one entry for each price level and for each waiting millisecond,
so a micro-batch writes the levels that changed, not whole books.  It needs
Spark's RocksDB state store, which ``session.build_session`` sets.

A row that arrives behind the watermark cannot be put back in order: Spark's
late-row filter keeps it from the operator and counts it in the query
progress (``numRowsDroppedByWatermark``).  A nonzero count means the day must
be rebuilt by the batch job, which reads every row.
"""

from __future__ import annotations

import json

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators import firehose as FH
from ..operators.repair import RepairedBook
from ..schemas import DELTA_LEVELS_DDL, LEVELS_DDL

ROW_COLUMNS = ["date", "asset_id", "ts_ms", "source_hour", "source_row_number", "kind", "bids", "asks",
               "full_bids", "full_asks", "side", "px", "sz", "best_bid", "best_ask"]

OUTPUT_DDL = (f"date date, asset_id string, ts_ms bigint, source_hour int, source_row_number bigint, kind string, "
              f"bids {LEVELS_DDL}, asks {LEVELS_DDL}, delta_levels {DELTA_LEVELS_DDL}, best_bid double, "
              f"best_ask double, px double, sz double, side string, synthetic_deletes bigint, "
              f"exposed_inserts bigint")
# A level in the whole book and in what a consumer holds; either may lack it.
LEVEL_DDL = "px double, sz double, held_px double, held_sz double, place bigint"


def row_events(rows: DataFrame, depth: int = 5) -> DataFrame:
    """One row per parsable book, valid level update and trade, with its event time."""
    nul = F.lit(None)
    snaps = FH.book_snapshots(rows, depth).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("l2_snapshot").alias("kind"),
        "bids", "asks", "full_bids", "full_asks", nul.cast("string").alias("side"), nul.cast("double").alias("px"),
        nul.cast("double").alias("sz"), nul.cast("double").alias("best_bid"), nul.cast("double").alias("best_ask"))
    upd = FH.valid_level_updates(rows).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("level").alias("kind"),
        *[nul.cast(LEVELS_DDL).alias(c) for c in ("bids", "asks", "full_bids", "full_asks")],
        "side", "px", "sz", "best_bid", "best_ask")
    trades = FH.trade_prints(rows).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("trade").alias("kind"),
        *[nul.cast(LEVELS_DDL).alias(c) for c in ("bids", "asks", "full_bids", "full_asks")],
        "side", "px", "sz", nul.cast("double").alias("best_bid"), nul.cast("double").alias("best_ask"))
    return (snaps.unionByName(upd).unionByName(trades)
            .withColumn("event_time", F.timestamp_millis("ts_ms")))


DAY_MS = 86_400_000


# ------------------------------------------------------------ batching of one asset's ready rows

def _batches(levels: list[dict]) -> list[dict]:
    """Delta batches of one asset's level updates: one per (hour file, millisecond).

    Updates of one price and side merge to the smallest size; a batch takes
    the highest bid bound, the lowest ask bound and its first row number, and
    lists its levels Buy before Sell, then by ascending price.
    """
    merged: dict = {}
    for r in levels:
        k = (r["source_hour"], r["ts_ms"], r["side"], r["px"])
        m = merged.get(k)
        if m is None:
            merged[k] = dict(r)
            continue
        m["sz"] = min(m["sz"], r["sz"])
        m["source_row_number"] = min(m["source_row_number"], r["source_row_number"])
        for bound, pick in (("best_bid", max), ("best_ask", min)):
            vals = [v for v in (m[bound], r[bound]) if v is not None]
            m[bound] = pick(vals) if vals else None
    out: dict = {}
    for (hour, ts, side, px), m in merged.items():
        b = out.get((hour, ts))
        if b is None:
            b = out[(hour, ts)] = {"date": m["date"], "asset_id": m["asset_id"], "ts_ms": ts, "source_hour": hour,
                                   "source_row_number": m["source_row_number"], "kind": "delta_batch",
                                   "levels": [], "best_bid": None, "best_ask": None}
        b["source_row_number"] = min(b["source_row_number"], m["source_row_number"])
        b["levels"].append((side, px, m["sz"], 0))
        for bound, pick in (("best_bid", max), ("best_ask", min)):
            vals = [v for v in (b[bound], m[bound]) if v is not None]
            b[bound] = pick(vals) if vals else None
    for b in out.values():
        b["delta_levels"] = [{"side": s, "px": p, "sz": z, "n": n} for s, p, z, n in sorted(b.pop("levels"))]
    return list(out.values())


def _repair_ready(rows: list[dict], book: RepairedBook, depth: int) -> list[dict]:
    """Batch, order and repair the ready rows of one asset."""
    events = [r for r in rows if r["kind"] != "level"]
    events += _batches([r for r in rows if r["kind"] == "level"])
    events.sort(key=lambda r: (r["ts_ms"], r["source_hour"], r["source_row_number"]))
    out = []
    for r in events:
        dels = ins = 0
        levels = None
        if r["kind"] == "l2_snapshot":
            book.snapshot(r["bids"], r["asks"], r["full_bids"], r["full_asks"])
        elif r["kind"] == "delta_batch":
            levels, dels, ins = book.delta(r["ts_ms"], r["delta_levels"], r["best_bid"], r["best_ask"], depth)
        out.append(_out_row(r, levels, dels, ins))
    return out


def _out_row(r: dict, levels, dels: int, ins: int) -> dict:
    trade = r["kind"] == "trade"
    return {"date": r["date"], "asset_id": r["asset_id"], "ts_ms": r["ts_ms"], "source_hour": r["source_hour"],
            "source_row_number": r["source_row_number"], "kind": r["kind"], "bids": r.get("bids"),
            "asks": r.get("asks"), "delta_levels": levels, "best_bid": r.get("best_bid") if not trade else None,
            "best_ask": r.get("best_ask") if not trade else None, "px": r["px"] if trade else None,
            "sz": r["sz"] if trade else None, "side": r["side"] if trade else None,
            "synthetic_deletes": dels, "exposed_inserts": ins}


class BookKeeper(StatefulProcessor):
    """Holds back the rows of one (date, asset) until their millisecond is complete, then repairs them."""

    def __init__(self, depth: int):
        self.depth = depth

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "ts_ms bigint", "rows string")
        self.levels = handle.getMapState("levels", "side string, rank double", LEVEL_DDL)
        self.tops = handle.getValueState("tops", "buy double, sell double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived: dict[int, list[dict]] = {}
        for row in rows:
            r = row.asDict(recursive=True)
            r["date"] = str(r["date"])
            del r["event_time"]
            arrived.setdefault(r["ts_ms"], []).append(r)
        for ts, new in arrived.items():
            held = json.loads(self.waiting.getValue((ts,))[0]) if self.waiting.containsKey((ts,)) else []
            self.waiting.updateValue((ts,), (json.dumps(held + new),))
        self.handle.registerTimer(min(arrived))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # Rows up to the watermark are complete: later ones are dropped before they get here.
        now = timerValues.getCurrentWatermarkInMs()
        times = [ts for (ts,) in self.waiting.keys()]
        ready = [ts for ts in times if ts <= now]
        rows = [r for ts in ready for r in json.loads(self.waiting.getValue((ts,))[0])]
        for ts in ready:
            self.waiting.removeKey((ts,))
        day_end = int(datetime.fromisoformat(str(key[0])).replace(tzinfo=UTC).timestamp() * 1000) + DAY_MS
        later = [ts for ts in times if ts > now] + [day_end] * (day_end > now)
        if later:
            self.handle.registerTimer(min(later))
        out = []
        if rows:
            before = {tuple(k): tuple(v) for k, v in self.levels.iterator()}
            book = restore_book(before, self.tops.get() if self.tops.exists() else (None, None))
            out = _repair_ready(rows, book, self.depth)
            if later:
                self._save(before, book)
        if not later:  # the day is over, and no row of it can still arrive
            self.levels.clear()
            self.tops.clear()
        for r in out:
            r["date"] = datetime.fromisoformat(r["date"]).date()
            yield Row(**r)

    def _save(self, before: dict, book: RepairedBook) -> None:
        after = book_levels(book, before)
        for level in before.keys() - after.keys():
            self.levels.removeKey(level)
        for level, entry in after.items():
            if before.get(level) != entry:
                self.levels.updateValue(level, entry)
        self.tops.update((book.sides["Buy"].top, book.sides["Sell"].top))


def book_levels(book: RepairedBook, before: dict) -> dict:
    """(side, rank) -> entry for every level of a book; ``before`` has the entries it was restored from.

    ``place`` keeps the order in which the consumer got its levels.  It only
    grows along that order, so untouched levels keep their entries.
    """
    entries = {}
    for name, side in book.sides.items():
        place, places = -1, {}
        for rank in side.held:
            old = before.get((name, rank), (None,) * 5)[4]
            place = places[rank] = old if old is not None and old > place else place + 1
        for rank in side.full.keys() | side.held.keys():
            entries[name, rank] = (*side.full.get(rank, (None, None)), *side.held.get(rank, (None, None)), places.get(rank))
    return entries


def restore_book(entries: dict, tops: tuple) -> RepairedBook:
    """The book that ``book_levels`` described, with the remembered best prices of both sides."""
    book = RepairedBook()
    for (name, rank), (px, sz, _, _, _) in entries.items():
        if px is not None:
            book.sides[name].full[rank] = (px, sz)
    for (name, rank), (_, _, px, sz, place) in sorted(entries.items(), key=lambda e: -1 if e[1][4] is None else e[1][4]):
        if place is not None:
            book.sides[name].held[rank] = (px, sz)
    for side, top in zip(book.sides.values(), tops, strict=True):
        side.ranks, side.top = sorted(side.full), top
    return book


def stream_book_repair(rows: DataFrame, depth: int = 5, lateness: str = "10 seconds") -> DataFrame:
    """Repaired replay events of a stream of firehose rows (scan layout).

    ``lateness`` bounds how far behind the newest event time a row may
    arrive; a millisecond is released once the watermark reaches it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ev = row_events(rows, depth).withWatermark("event_time", lateness)
    return ev.groupBy("date", "asset_id").transformWithState(BookKeeper(depth), OUTPUT_DDL, "append", "eventTime")
