"""Builders of small landed-table rows for hand-written cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

FIREHOSE_DDL = ("date date, hour int, row_no bigint, timestamp timestamp, market binary, event_type string, "
                "asset_id string, bids string, asks string, price decimal(9,4), size decimal(18,6), side string, "
                "best_bid decimal(9,4), best_ask decimal(9,4)")

DAY = dt.date(2026, 3, 2)
T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)


def ts(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def dec(v):
    return None if v is None else Decimal(str(v))


def fh(row_no, ms, event_type, asset="A1", bids=None, asks=None, price=None, size=None, side=None,
       best_bid=None, best_ask=None, hour=0):
    return (DAY, hour, row_no, ts(ms), b"m", event_type, asset, bids, asks, dec(price), dec(size), side,
            dec(best_bid), dec(best_ask))


def firehose(spark, rows):
    from orderloom.sources.firehose import firehose_rows
    return firehose_rows(spark.createDataFrame(rows, FIREHOSE_DDL))
