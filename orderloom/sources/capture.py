"""Reader of live-feed captures (JSON lines, one message per line, plain or zstd).

Landed captures are tables of (line_no, line); ``read_capture_files`` lands raw
capture files in that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_json

# Every field is read as text and cast afterwards, so numbers written as text
# and text written as numbers both survive; nested books stay JSON text.
CAPTURE_FIELDS = ("timestamp", "capture_seq", "event_type", "token_id", "asset_id", "slug", "outcome",
                  "bids", "asks", "side", "price", "size")
_CAPTURE_DDL = "struct<" + ",".join(f"{f}:string" for f in CAPTURE_FIELDS) + ">"


def parse_capture(lines: DataFrame) -> DataFrame:
    """Every capture line with its parsed fields; ``parsed`` is false for blank or bad lines.

    A line parses when it is a JSON object.  ``seq`` is ``capture_seq`` when
    present, else the line number; ``token`` is ``token_id``, else ``asset_id``.
    Lines that are parsed already come back as they are.
    """
    if "parsed" in lines.columns:
        return lines
    j = F.from_json("line", _CAPTURE_DDL)
    is_object = F.startswith(F.ltrim("line"), F.lit("{")) & is_json("line")
    x = lines.select("line_no", F.when(is_object, j).alias("_j"))
    return x.select(
        "line_no", F.col("_j").isNotNull().alias("parsed"),
        F.col("_j.timestamp").try_cast("bigint").alias("ts_ms"),
        F.coalesce(F.col("_j.capture_seq").try_cast("bigint"), F.col("line_no")).alias("seq"),
        F.col("_j.event_type").alias("event_type"),
        F.coalesce(F.col("_j.token_id"), F.col("_j.asset_id")).alias("token"),
        F.col("_j.slug").alias("slug"), F.col("_j.outcome").alias("outcome"),
        F.col("_j.bids").alias("bids"), F.col("_j.asks").alias("asks"),
        F.col("_j.side").alias("side"), F.col("_j.price").alias("price"), F.col("_j.size").alias("size"))


def scan_live_capture(lines: DataFrame) -> DataFrame:
    """Parsed capture lines only (blank and unparsable lines give no row)."""
    return parse_capture(lines).where("parsed").drop("parsed")


def read_capture_files(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Land capture files (plain or ``.zst``) as (path, line_no, line), blank lines dropped.

    Line numbers count from 1 per file, blanks included; each file is decoded by
    one task (see ``sources.archives.read_numbered_lines``).
    """
    from .archives import read_numbered_lines

    return read_numbered_lines(spark, paths)


# DuckDB statement of the same scan.
_J = "CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END"

SCAN_LIVE_CAPTURE_SQL = f"""
WITH p AS (SELECT line_no, {_J} AS j FROM live_lines)
SELECT line_no, TRY_CAST(j ->> 'timestamp' AS BIGINT) AS ts_ms,
       coalesce(TRY_CAST(j ->> 'capture_seq' AS BIGINT), line_no) AS seq, j ->> 'event_type' AS event_type,
       coalesce(j ->> 'token_id', j ->> 'asset_id') AS token, j ->> 'slug' AS slug, j ->> 'outcome' AS outcome,
       CASE WHEN json_type(j -> 'bids') = 'VARCHAR' THEN j ->> 'bids' ELSE (j -> 'bids')::VARCHAR END AS bids,
       CASE WHEN json_type(j -> 'asks') = 'VARCHAR' THEN j ->> 'asks' ELSE (j -> 'asks')::VARCHAR END AS asks,
       j ->> 'side' AS side, j ->> 'price' AS price, j ->> 'size' AS size
FROM p WHERE j IS NOT NULL
"""
