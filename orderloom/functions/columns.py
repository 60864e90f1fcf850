"""Scalar column helpers: sides, times, numbers and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_side(c, trim: bool = False) -> Column:
    """Map BUY/SELL in any case to Buy/Sell; anything else (padding, X, null) is null.

    ``trim=True`` first strips surrounding white space, for feeds that pad sides.
    """
    s = col_of(c)
    if trim:
        # Any surrounding white space (tabs and line breaks too), not only spaces.
        s = F.regexp_replace(s, r"^\s+|\s+$", "")
    up = F.upper(s)
    return F.when(up == "BUY", F.lit("Buy")).when(up == "SELL", F.lit("Sell"))


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp column (truncating sub-millisecond digits)."""
    return F.unix_millis(col_of(ts))


def iso_to_ms(text) -> Column:
    """Epoch milliseconds of ISO-8601 text with any fraction, ``Z``, an offset or no zone.

    Text without a zone is read as UTC (the session time zone is pinned to UTC).
    Unparsable or null text gives null.
    """
    t = F.trim(col_of(text))
    return F.unix_millis(F.try_to_timestamp(t))


def as_double(c) -> Column:
    return col_of(c).cast("double")


def try_double(c) -> Column:
    """Lenient double: null instead of an error for text that is not a number."""
    return col_of(c).try_cast("double")


def round_price(c) -> Column:
    """Price key used to match levels: rounded to 9 decimals."""
    return F.round(col_of(c), 9)


def sha32(text) -> Column:
    """First 32 lower-case hex digits of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(col_of(text), 256), 1, 32)


def hour_text(h) -> Column:
    """Two-digit hour text, as used in coverage keys."""
    return F.lpad(col_of(h).cast("string"), 2, "0")


def is_json(text) -> Column:
    """True when the whole text is valid JSON.

    ``from_json`` with a struct schema returns partial results for truncated
    objects, so parsers gate on this before trusting its fields.
    """
    return F.try_parse_json(col_of(text)).isNotNull()


def quote_key(c) -> Column:
    """Percent-encode a key as a path segment (every reserved character, ``/`` included; space as %20)."""
    enc = F.url_encode(col_of(c))
    return F.replace(F.replace(F.replace(enc, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))
