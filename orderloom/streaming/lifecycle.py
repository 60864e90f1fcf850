"""Contract lifecycle events on a stream of firehose rows, with each series' position kept as state.

Ticks (distinct series milliseconds of a row stream) are joined to the static
contract table by an equi-join on (series, hour bucket), giving every
contract whose window holds the tick together with that contract's
successor.  One stateful operator per series buffers these candidates until
the watermark passes their millisecond, then walks the complete milliseconds
in order: the current contract is the greatest (start, slug) candidate, its
successor the announced next, and each change of either emits the same
events as the batch ``contract_lifecycle``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import contracts as C

OUTPUT_DDL = "series_key string, ts_ms bigint, ord int, kind string, slug string"
STATE_DDL = "pending string, current_slug string, next_slug string, started boolean"


def tick_candidates(rows: DataFrame, markets: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per streamed row of a series asset: every contract live at its time, with the contract that follows it.

    ``rows`` is a (possibly streaming) scan-layout frame with ``event_time``
    set; the asset map, the contract spans and the successors are static and
    broadcast only when a capped count proves them small.
    """
    contracts = C.series_contracts(markets)
    intervals = C.contract_interval(contracts)
    assets = (C.market_outcomes(contracts.select("slug", "fetched_at", "outcomes", "clobTokenIds", "conditionId",
                                                 "winningOutcome", "outcomePrices", "tokens"))
              .where(F.col("asset_id").isNotNull())
              .join(contracts.select("slug", "series_key"), "slug")
              .select("asset_id", "series_key").distinct())
    c = contracts.select("series_key", "slug", "start_ts_ms", "end_ts_ms")
    nxt = (c.groupBy("series_key", "start_ts_ms").agg(F.max("slug").alias("next_slug"))
           .join(intervals, "series_key")
           .select("series_key", (F.col("start_ts_ms") - F.col("interval_ms")).alias("start_ts_ms"), "next_slug"))
    spans = (c.join(nxt, ["series_key", "start_ts_ms"], "left")
             .withColumn("bucket", F.explode(F.sequence(F.floor(F.col("start_ts_ms") / bucket_ms),
                                                        F.floor(F.col("end_ts_ms") / bucket_ms)))))
    t = (rows.select("asset_id", "ts_ms", "event_time").join(assets, "asset_id")
         .withColumn("bucket", F.floor(F.col("ts_ms") / bucket_ms)))
    return (t.join(spans, ["series_key", "bucket"])
            .where((F.col("start_ts_ms") <= F.col("ts_ms")) & (F.col("ts_ms") <= F.col("end_ts_ms")))
            .select("series_key", "ts_ms", "event_time", "start_ts_ms", "slug", "next_slug"))


def lifecycle_step(prev_current, prev_next, started: bool, current, nxt) -> list[tuple[str, str]]:
    """Events of one tick given the previous (current, next) position."""
    if not started:
        return [("ListedCurrent", current)] + ([("ListedNext", nxt)] if nxt is not None else [])
    if current != prev_current:
        out = [("Resolved", prev_current)]
        if current != prev_next:
            out.append(("ListedCurrent", current))
        out.append(("Activated", current))
        if nxt is not None and nxt != prev_next:
            out.append(("ListedNext", nxt))
        return out
    if nxt is not None and nxt != prev_next:
        return [("ListedNext", nxt)]
    return []


def _stateful():
    import pandas as pd

    def run(key, pdfs, state):
        series = key[0]
        if state.exists:
            pending_text, cur, nxt, started = state.get
            pending = json.loads(pending_text)
        else:
            pending, cur, nxt, started = [], None, None, False
        for pdf in pdfs:
            for r in pdf[["ts_ms", "start_ts_ms", "slug", "next_slug"]].itertuples(index=False):
                pending.append([int(r.ts_ms), int(r.start_ts_ms), r.slug,
                                None if not isinstance(r.next_slug, str) else r.next_slug])
        wm = state.getCurrentWatermarkMs()
        best: dict = {}
        rest = []
        for ts, start, slug, next_slug in pending:
            if ts >= wm:
                rest.append([ts, start, slug, next_slug])
                continue
            cand = (start, slug, next_slug)
            if ts not in best or cand[:2] > best[ts][:2]:
                best[ts] = cand
        out = []
        for ts in sorted(best):
            _, current, announced = best[ts]
            for i, (kind, slug) in enumerate(lifecycle_step(cur, nxt, started, current, announced), start=1):
                out.append((series, ts, i, kind, slug))
            cur, nxt, started = current, announced, True
        state.update((json.dumps(rest), cur, nxt, started))
        if rest:
            state.setTimeoutTimestamp(max(min(r[0] for r in rest), wm) + 1)
        if out:
            yield pd.DataFrame(out, columns=["series_key", "ts_ms", "ord", "kind", "slug"])

    return run


def stream_lifecycle(rows: DataFrame, markets: DataFrame, lateness: str = "10 seconds") -> DataFrame:
    """Lifecycle events (series_key, ts_ms, ord, kind, slug) of a stream of firehose rows (scan layout)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    timed = rows.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", lateness)
    # Many rows share a series millisecond: keep one candidate row per
    # (series, millisecond, contract) before the per-series state, so a busy
    # series sends its distinct ticks, not every row, to its state task.
    cands = tick_candidates(timed, markets).dropDuplicatesWithinWatermark(["series_key", "ts_ms", "slug"])
    return (cands.groupBy("series_key")
            .applyInPandasWithState(_stateful(), OUTPUT_DDL, STATE_DDL, "append",
                                    GroupStateTimeout.EventTimeTimeout))
