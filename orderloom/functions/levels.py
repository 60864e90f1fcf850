"""Parsing of JSON level lists.

A level arrives either as an object ``{"price": "0.51", "size": "100"}`` or as
a two-element list ``["0.51", "100"]``.  Lists are parsed into Spark's binary
VARIANT once; a JSON ``null`` stays a real null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of

def raw_levels(text) -> Column:
    """Array of (p, s, px, sz) per element; null when the text is not a JSON list.

    The side is parsed once into a VARIANT and cut into element variants;
    each element is read as a pair (``$[0]``, ``$[1]``) or an object
    (``$.price``, ``$.size``) by binary lookups, with numbers kept as text.
    """
    arr = F.try_parse_json(col_of(text)).try_cast("array<variant>")

    def texts(e):
        p = F.coalesce(F.try_variant_get(e, "$[0]", "string"), F.try_variant_get(e, "$.price", "string"))
        s = F.coalesce(F.try_variant_get(e, "$[1]", "string"), F.try_variant_get(e, "$.size", "string"))
        return F.struct(p.alias("p"), s.alias("s"))

    # Two passes so that each element lookup runs once (expressions repeated
    # inside one lambda body are evaluated repeatedly).
    return F.transform(F.transform(arr, texts), lambda x: F.struct(
        x["p"].alias("p"), x["s"].alias("s"),
        x["p"].try_cast("double").alias("px"), x["s"].try_cast("double").alias("sz")))


def level_problem(text, raw=None) -> Column:
    """Why a level list cannot be used: ``bad_json``, ``bad_level`` or null.

    Null text is fine (an absent side).  Malformed JSON and empty text are
    ``bad_json``; JSON that is not a list, or a level whose price or size is
    present but not a number, is ``bad_level``.  ``raw`` may pass an already parsed
    ``raw_levels`` column so the text is parsed once.
    """
    t = col_of(text)
    lv = raw_levels(t) if raw is None else col_of(raw)
    bad_level = F.exists(lv, lambda x: (x["p"].isNotNull() & x["px"].isNull())
                         | (x["s"].isNotNull() & x["sz"].isNull()))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(lv.isNull(), F.when(F.try_parse_json(t).isNull(), F.lit("bad_json")).otherwise(F.lit("bad_level")))
            .when(bad_level, F.lit("bad_level")))


def usable_levels(text=None, raw=None) -> Column:
    """Levels with both price and size, as ``struct<px, sz, n=0>`` in stored order."""
    lv = raw_levels(text) if raw is None else col_of(raw)
    kept = F.filter(lv, lambda x: x["px"].isNotNull() & x["sz"].isNotNull())
    return F.transform(kept, lambda x: F.struct(x["px"].alias("px"), x["sz"].alias("sz"),
                                                F.lit(0).cast("bigint").alias("n")))


def sort_bids(levels) -> Column:
    """Best first for bids: whole (px, sz, n) tuples descending."""
    return F.sort_array(col_of(levels), asc=False)


def sort_asks(levels) -> Column:
    """Best first for asks: whole (px, sz, n) tuples ascending."""
    return F.sort_array(col_of(levels), asc=True)


def top(levels, depth: int) -> Column:
    return F.slice(col_of(levels), 1, depth)
