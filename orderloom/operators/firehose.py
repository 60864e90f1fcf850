"""Translation of prediction-market firehose rows into replay events.

Every operator takes the scan layout of ``sources.firehose.firehose_rows``
(which keeps the file ``date``) so one job can translate many file dates; the
file date is part of every grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalize_side
from ..functions.levels import level_problem, raw_levels, sort_asks, sort_bids, top, usable_levels

REPLAY_TYPES = ("book", "price_change", "last_trade_price")


def normalize_firehose(rows: DataFrame) -> DataFrame:
    """Keep book, price-change and trade messages; normalise the side.

    ``side`` becomes ``Buy``/``Sell`` when its upper case is exactly BUY/SELL
    (padding is not trimmed); anything else is null.  Repeats are kept.
    """
    return (rows.where(F.col("event_type").isin(*REPLAY_TYPES))
            .withColumn("side", normalize_side("side")))


def parse_books(rows: DataFrame) -> DataFrame:
    """Book messages with both sides parsed once and a rejection ``reason``.

    ``reason`` is ``bad_json`` when either side is malformed JSON or empty text,
    ``bad_level`` when a side is another JSON value than a list or a level has a
    price or size that is not a number, else null.  Null sides stay null.
    """
    # The parsed sides come out of a one-row generator: a filter on them (the
    # rejection reason) cannot be pushed below it, so each side is parsed once
    # instead of once per predicate that mentions it.
    parsed = F.inline(F.array(F.struct(raw_levels("bids").alias("_bl"), raw_levels("asks").alias("_al"))))
    books = rows.where(F.col("event_type") == "book").select("*", parsed)
    bp = level_problem("bids", "_bl")
    ap = level_problem("asks", "_al")
    reason = (F.when((bp == "bad_json") | (ap == "bad_json"), F.lit("bad_json"))
              .when(bp.isNotNull() | ap.isNotNull(), F.lit("bad_level")))
    return (books.withColumn("reason", reason)
            .withColumn("full_bids", F.when(F.col("bids").isNotNull(), sort_bids(usable_levels(raw="_bl"))))
            .withColumn("full_asks", F.when(F.col("asks").isNotNull(), sort_asks(usable_levels(raw="_al"))))
            .drop("_bl", "_al"))


def book_snapshots(rows: DataFrame, depth: int = 5, parsed: DataFrame | None = None) -> DataFrame:
    """Sorted full and depth-limited level lists of every book whose sides parse.

    Levels lacking a price or size are dropped; zero sizes and repeated prices
    are kept and use up depth.  Bids sort best (highest) first, asks lowest
    first, as whole (px, sz, n) tuples.
    """
    p = parsed if parsed is not None else parse_books(rows)
    return (p.where(F.col("reason").isNull())
            .select("date", "source_hour", "source_row_number", "ts_ms", "asset_id",
                    top("full_bids", depth).alias("bids"), top("full_asks", depth).alias("asks"),
                    "full_bids", "full_asks"))


def quarantine_bad_books(rows: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Book rows set aside because a level list cannot be parsed, with the reason."""
    p = parsed if parsed is not None else parse_books(rows)
    return (p.where(F.col("reason").isNotNull())
            .select("date", "source_hour", "source_row_number", "asset_id", "reason"))


def trade_prints(rows: DataFrame) -> DataFrame:
    """Trade messages with price, size and a BUY/SELL side (any case, no trimming)."""
    side = normalize_side("side")
    return (rows.where((F.col("event_type") == "last_trade_price") & F.col("price").isNotNull()
                       & F.col("size").isNotNull() & side.isNotNull())
            .select("date", "source_hour", "source_row_number", "ts_ms", "asset_id",
                    F.col("price").alias("px"), F.col("size").alias("sz"), side.alias("side")))


def valid_level_updates(rows: DataFrame) -> DataFrame:
    """Price-change messages that carry a price, a size and a BUY/SELL side."""
    side = normalize_side("side")
    return (rows.where((F.col("event_type") == "price_change") & F.col("price").isNotNull()
                       & F.col("size").isNotNull() & side.isNotNull())
            .select("date", "source_hour", "source_row_number", "ts_ms", "asset_id",
                    side.alias("side"), F.col("price").alias("px"), F.col("size").alias("sz"),
                    "best_bid", "best_ask"))


BATCH_KEY = ["date", "source_hour", "ts_ms", "asset_id"]


def collapse_level_updates(rows: DataFrame, prepartitioned: bool = False) -> DataFrame:
    """Merge updates of one price, side, asset, millisecond and hour file.

    The merged size is the **minimum** of the group (not the last), the bid
    bound the highest and the ask bound the lowest non-null one, and the
    position the first row number.  Repeated deliveries fall into their group.
    """
    upd = valid_level_updates(rows)
    if not prepartitioned:
        # Hash on the batch key: the later nesting groups on a subset of this
        # key, so both aggregations share one shuffle.
        upd = upd.repartition(*BATCH_KEY)
    return (upd.groupBy(*BATCH_KEY, "side", "px")
            .agg(F.min("sz").alias("sz"), F.max("best_bid").alias("best_bid"),
                 F.min("best_ask").alias("best_ask"), F.min("source_row_number").alias("first_row")))


def batch_deltas(collapsed: DataFrame) -> DataFrame:
    """Nest merged updates into one delta batch per asset, millisecond and hour file.

    Levels are ordered Buy before Sell, then by ascending price; the batch takes
    the highest bid bound, the lowest ask bound and its first row number.  The
    same millisecond in two hour files stays two batches.
    """
    lvl = F.struct("side", "px", "sz", F.lit(0).cast("bigint").alias("n"))
    return (collapsed.groupBy(*BATCH_KEY)
            .agg(F.min("first_row").alias("source_row_number"),
                 F.sort_array(F.collect_list(lvl)).alias("delta_levels"),
                 F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask")))


def attach_instruments(rows: DataFrame, asset_map: DataFrame) -> DataFrame:
    """Cut firehose rows to the assets of a market table and name their instruments.

    ``asset_map`` has one row per ``asset_id`` with its ``instrument``; it is
    broadcast only when its row count is proven small, otherwise the join
    shuffles.  Unlisted assets drop; repeats are kept.
    """
    return rows.join(asset_map.select("asset_id", "instrument"), "asset_id", "inner")


# DuckDB statements of the same jobs for the latest file date.
# ------------------------------------------------------------ lenient one-row-per-event translation

def lenient_levels(text, depth: int, bids: bool):
    """Top ``depth`` levels of a level list read leniently, sorted stably by price alone.

    Empty, missing, malformed or non-list text gives an empty list.  An object
    level takes ``price`` (else ``p``) and ``size`` (else ``s``, else 0); a
    list level takes its first two entries; other levels and levels whose
    price or size is not a number are skipped.  Bids sort highest first, asks
    lowest first; equal prices keep their list order.
    """
    arr = F.try_parse_json(text).try_cast("array<variant>")

    def one(e, i):
        keys = F.map_keys(F.try_variant_get(e, "$", "map<string,variant>"))
        is_obj = keys.isNotNull()
        pair = F.try_variant_get(e, "$", "array<variant>")
        is_pair = pair.isNotNull() & (F.size(pair) >= 2)
        obj_px = F.when(F.array_contains(keys, "price"), F.try_variant_get(e, "$.price", "string")).otherwise(
            F.try_variant_get(e, "$.p", "string"))
        obj_sz = (F.when(F.array_contains(keys, "size"), F.try_variant_get(e, "$.size", "string"))
                  .when(F.array_contains(keys, "s"), F.try_variant_get(e, "$.s", "string"))
                  .otherwise(F.lit("0")))
        px = F.when(is_obj, obj_px).when(is_pair, F.try_variant_get(e, "$[0]", "string"))
        sz = F.when(is_obj, obj_sz).when(is_pair, F.try_variant_get(e, "$[1]", "string"))
        return F.struct(px.try_cast("double").alias("px"), sz.try_cast("double").alias("sz"), i.alias("i"))

    lv = F.filter(F.transform(arr, one), lambda x: x["px"].isNotNull() & x["sz"].isNotNull())
    keyed = F.transform(lv, lambda x: F.struct((-x["px"] if bids else x["px"]).alias("k"), x["i"].alias("i"),
                                               x["px"].alias("px"), x["sz"].alias("sz")))
    top_levels = F.slice(F.sort_array(keyed), 1, depth)
    out = F.transform(top_levels, lambda x: F.struct(x["px"].alias("px"), x["sz"].alias("sz"),
                                                     F.lit(0).cast("bigint").alias("n")))
    return F.coalesce(out, F.array().cast("array<struct<px:double,sz:double,n:bigint>>"))


def translate_unbatched(rows: DataFrame, asset_map: DataFrame, depth: int = 5) -> DataFrame:
    """One event per usable message of a listed asset: no merging, batching, ordering or repair.

    Books become snapshots with leniently read levels (``lenient_levels``);
    each price change becomes a one-level delta batch (side trimmed and
    upper-cased to Buy/Sell, price and size present); trades need the same.
    Other messages and rows without a time are skipped.
    """
    side = normalize_side("side", trim=True)
    x = rows.join(asset_map.select("asset_id", "instrument"), "asset_id")
    et = F.col("event_type")
    usable = ((et == "book")
              | (et.isin("price_change", "last_trade_price") & side.isNotNull() & F.col("price").isNotNull()
                 & F.col("size").isNotNull()))
    book = et == "book"
    delta = F.array(F.struct(side.alias("side"), F.col("price").alias("px"), F.col("size").alias("sz"),
                             F.lit(0).cast("bigint").alias("n")))
    trade = et == "last_trade_price"
    kind = F.when(book, F.lit("l2_snapshot")).when(trade, F.lit("trade")).otherwise(F.lit("delta_batch"))
    return (x.where(usable & F.col("ts_ms").isNotNull())
            .select("date", "source_hour", "source_row_number", "ts_ms", "instrument", kind.alias("kind"),
                    F.when(book, lenient_levels(F.col("bids"), depth, True)).alias("bids"),
                    F.when(book, lenient_levels(F.col("asks"), depth, False)).alias("asks"),
                    F.when(et == "price_change", delta).alias("delta_levels"),
                    F.when(trade, F.col("price")).alias("px"), F.when(trade, F.col("size")).alias("sz"),
                    F.when(trade, side).alias("side")))


_LATEST = "date = (SELECT max(date) FROM firehose)"

NORMALIZE_FIREHOSE_SQL = f"""
SELECT hour AS source_hour, row_no AS source_row_number, epoch_us(timestamp) // 1000 AS ts_ms,
       event_type, asset_id, bids, asks, price::DOUBLE AS price, size::DOUBLE AS size,
       CASE upper(side) WHEN 'BUY' THEN 'Buy' WHEN 'SELL' THEN 'Sell' END AS side,
       best_bid::DOUBLE AS best_bid, best_ask::DOUBLE AS best_ask
FROM firehose
WHERE {_LATEST} AND event_type IN ('book', 'price_change', 'last_trade_price')
"""

TRADE_PRINTS_SQL = f"""
SELECT hour AS source_hour, row_no AS source_row_number, epoch_us(timestamp) // 1000 AS ts_ms,
       asset_id, price::DOUBLE AS px, size::DOUBLE AS sz,
       CASE upper(side) WHEN 'BUY' THEN 'Buy' ELSE 'Sell' END AS side
FROM firehose
WHERE {_LATEST} AND event_type = 'last_trade_price' AND price IS NOT NULL AND size IS NOT NULL
  AND upper(side) IN ('BUY', 'SELL')
"""

COLLAPSE_LEVEL_UPDATES_SQL = f"""
SELECT hour AS source_hour, epoch_us(timestamp) // 1000 AS ts_ms, asset_id,
       CASE upper(side) WHEN 'BUY' THEN 'Buy' ELSE 'Sell' END AS side, price::DOUBLE AS px,
       min(size::DOUBLE) AS sz, max(best_bid::DOUBLE) AS best_bid, min(best_ask::DOUBLE) AS best_ask,
       min(row_no) AS first_row
FROM firehose
WHERE {_LATEST} AND event_type = 'price_change' AND price IS NOT NULL AND size IS NOT NULL
  AND upper(side) IN ('BUY', 'SELL')
GROUP BY ALL
"""

BATCH_DELTAS_SQL = f"""
WITH c AS ({COLLAPSE_LEVEL_UPDATES_SQL})
SELECT source_hour, ts_ms, asset_id, min(first_row) AS source_row_number,
       list({{'side': side, 'px': px, 'sz': sz, 'n': 0::BIGINT}} ORDER BY side, px) AS delta_levels,
       max(best_bid) AS best_bid, min(best_ask) AS best_ask
FROM c GROUP BY source_hour, ts_ms, asset_id
"""

# Book parsing in DuckDB: each element is read as a pair or an object; a level is
# bad when a present price or size does not cast to a number.
_LEVELS_SQL = """
    list_transform(CAST(json({side}) AS JSON[]), lambda e: {{
        'p': CASE WHEN json_type(e) = 'ARRAY' THEN json_extract_string(e, '$[0]') ELSE json_extract_string(e, '$.price') END,
        's': CASE WHEN json_type(e) = 'ARRAY' THEN json_extract_string(e, '$[1]') ELSE json_extract_string(e, '$.size') END}})
"""

BOOK_SNAPSHOTS_SQL = f"""
WITH b AS (
  SELECT hour AS source_hour, row_no AS source_row_number, epoch_us(timestamp) // 1000 AS ts_ms, asset_id,
         bids, asks,
         CASE WHEN bids IS NULL THEN 'null' WHEN NOT json_valid(bids) THEN 'bad'
              WHEN json_type(bids) = 'ARRAY' THEN 'ok' ELSE 'other' END AS bs,
         CASE WHEN asks IS NULL THEN 'null' WHEN NOT json_valid(asks) THEN 'bad'
              WHEN json_type(asks) = 'ARRAY' THEN 'ok' ELSE 'other' END AS as_
  FROM firehose WHERE {_LATEST} AND event_type = 'book'
), p AS (
  SELECT *,
    CASE WHEN bs = 'ok' THEN {_LEVELS_SQL.format(side='bids')} END AS bl,
    CASE WHEN as_ = 'ok' THEN {_LEVELS_SQL.format(side='asks')} END AS al
  FROM b WHERE bs <> 'bad' AND as_ <> 'bad'
), q AS (
  SELECT *,
    list_transform(list_filter(bl, lambda x: TRY_CAST(x.p AS DOUBLE) IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NOT NULL),
                   lambda x: {{'px': x.p::DOUBLE, 'sz': x.s::DOUBLE, 'n': 0::BIGINT}}) AS ub,
    list_transform(list_filter(al, lambda x: TRY_CAST(x.p AS DOUBLE) IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NOT NULL),
                   lambda x: {{'px': x.p::DOUBLE, 'sz': x.s::DOUBLE, 'n': 0::BIGINT}}) AS ua
  FROM p
  WHERE NOT coalesce(list_bool_or(list_transform(bl, lambda x: (x.p IS NOT NULL AND TRY_CAST(x.p AS DOUBLE) IS NULL)
                                                  OR (x.s IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NULL))), false)
    AND NOT coalesce(list_bool_or(list_transform(al, lambda x: (x.p IS NOT NULL AND TRY_CAST(x.p AS DOUBLE) IS NULL)
                                                  OR (x.s IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NULL))), false)
)
SELECT source_hour, source_row_number, ts_ms, asset_id,
       list_slice(list_reverse_sort(ub), 1, depth) AS bids, list_slice(list_sort(ua), 1, depth) AS asks,
       list_reverse_sort(ub) AS full_bids, list_sort(ua) AS full_asks
FROM q, (SELECT 5 AS depth)
"""

QUARANTINE_BAD_BOOKS_SQL = f"""
WITH b AS (
  SELECT hour AS source_hour, row_no AS source_row_number, asset_id, bids, asks,
         CASE WHEN bids IS NULL THEN 'null' WHEN NOT json_valid(bids) THEN 'bad'
              WHEN json_type(bids) = 'ARRAY' THEN 'ok' ELSE 'other' END AS bs,
         CASE WHEN asks IS NULL THEN 'null' WHEN NOT json_valid(asks) THEN 'bad'
              WHEN json_type(asks) = 'ARRAY' THEN 'ok' ELSE 'other' END AS as_
  FROM firehose WHERE {_LATEST} AND event_type = 'book'
), p AS (
  SELECT *,
    CASE WHEN bs = 'ok' THEN {_LEVELS_SQL.format(side='bids')} END AS bl,
    CASE WHEN as_ = 'ok' THEN {_LEVELS_SQL.format(side='asks')} END AS al
  FROM b WHERE bs <> 'bad' AND as_ <> 'bad'
)
SELECT source_hour, source_row_number, asset_id, 'bad_json' AS reason FROM b WHERE bs = 'bad' OR as_ = 'bad'
UNION ALL
SELECT source_hour, source_row_number, asset_id, 'bad_level' FROM p
WHERE bs = 'other' OR as_ = 'other' OR coalesce(list_bool_or(list_transform(bl, lambda x: (x.p IS NOT NULL AND TRY_CAST(x.p AS DOUBLE) IS NULL)
                                           OR (x.s IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NULL))), false)
   OR coalesce(list_bool_or(list_transform(al, lambda x: (x.p IS NOT NULL AND TRY_CAST(x.p AS DOUBLE) IS NULL)
                                           OR (x.s IS NOT NULL AND TRY_CAST(x.s AS DOUBLE) IS NULL))), false)
"""

ATTACH_INSTRUMENTS_SQL = f"""
WITH l AS (SELECT * FROM markets QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC) = 1),
o AS (SELECT slug, toks, unnest(outs) AS outcome, generate_subscripts(outs, 1) AS pos FROM (
        SELECT slug,
          CASE WHEN json_valid(outcomes) AND json_type(outcomes) = 'ARRAY' THEN from_json(outcomes, '["VARCHAR"]') END AS outs,
          CASE WHEN json_valid(clobTokenIds) AND json_type(clobTokenIds) = 'ARRAY' THEN from_json(clobTokenIds, '["VARCHAR"]') END AS toks
        FROM l) WHERE outs IS NOT NULL),
a AS (SELECT toks[pos] AS asset_id, arg_max(slug || ':' || outcome, slug) AS instrument
      FROM o WHERE toks[pos] IS NOT NULL AND outcome IS NOT NULL GROUP BY toks[pos])
SELECT hour AS source_hour, row_no AS source_row_number, f.asset_id, a.instrument, event_type,
       epoch_us(timestamp) // 1000 AS ts_ms
FROM firehose f JOIN a USING (asset_id) WHERE {_LATEST}
"""


EVENT_COLUMNS = ["date", "asset_id", "ts_ms", "source_hour", "source_row_number", "kind", "bids", "asks",
                 "full_bids", "full_asks", "delta_levels", "best_bid", "best_ask", "px", "sz", "side"]


def translated_events(rows: DataFrame, depth: int = 5) -> DataFrame:
    """Snapshots, delta batches and trades of firehose rows as one event table.

    A snapshot keeps its top ``depth`` levels and its full sorted book; a
    batch sits at its first row's position, so a snapshot between two updates
    of one millisecond replays after the batch.  Order a shard by
    ``REPLAY_ORDER``.
    """
    levels = "array<struct<px:double,sz:double,n:bigint>>"
    deltas = "array<struct<side:string,px:double,sz:double,n:bigint>>"
    nul = F.lit(None)
    snaps = book_snapshots(rows, depth).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("l2_snapshot").alias("kind"),
        "bids", "asks", "full_bids", "full_asks", nul.cast(deltas).alias("delta_levels"),
        nul.cast("double").alias("best_bid"), nul.cast("double").alias("best_ask"),
        nul.cast("double").alias("px"), nul.cast("double").alias("sz"), nul.cast("string").alias("side"))
    batches = batch_deltas(collapse_level_updates(rows)).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("delta_batch").alias("kind"),
        nul.cast(levels).alias("bids"), nul.cast(levels).alias("asks"), nul.cast(levels).alias("full_bids"),
        nul.cast(levels).alias("full_asks"), "delta_levels", "best_bid", "best_ask",
        nul.cast("double").alias("px"), nul.cast("double").alias("sz"), nul.cast("string").alias("side"))
    trades = trade_prints(rows).select(
        "date", "asset_id", "ts_ms", "source_hour", "source_row_number", F.lit("trade").alias("kind"),
        nul.cast(levels).alias("bids"), nul.cast(levels).alias("asks"), nul.cast(levels).alias("full_bids"),
        nul.cast(levels).alias("full_asks"), nul.cast(deltas).alias("delta_levels"),
        nul.cast("double").alias("best_bid"), nul.cast("double").alias("best_ask"), "px", "sz", "side")
    return snaps.unionByName(batches).unionByName(trades)


REPLAY_ORDER = ["ts_ms", "source_hour", "source_row_number"]
