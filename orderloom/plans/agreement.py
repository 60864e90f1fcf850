"""Comparison of rebuilt books with a live capture of the same feed, and the report of it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import firehose as FH
from ..operators import validation as V
from ..operators.repair import repair_books
from ..session import checkpoint_dir, materialize
from ..sources.capture import parse_capture
from ..sources.capture_sets import read_capture_set
from ..sources.firehose import firehose_rows
from ..sources.tables import read_table
from . import build


class Comparison(NamedTuple):
    samples: DataFrame
    first_ms: int
    last_ms: int
    events: int


def read_lines(lines: DataFrame) -> DataFrame:
    """Capture lines parsed and written once; otherwise every filter on a field would parse them again."""
    return materialize(parse_capture(lines), "capture-lines")


def event_span(events: DataFrame) -> tuple[int, int, int]:
    """First time, last time and number of canonical events."""
    first, last, n = events.agg(F.min("ts_ms"), F.max("ts_ms"), F.count("*")).first()
    if first is None:
        raise ValueError("the canonical rebuild has no events for the capture's assets")
    return first, last, n


def compare_events(events: DataFrame, lines: DataFrame, depth: int) -> Comparison:
    """Samples of the capture beside the books that written canonical ``events`` give.

    The capture is cut at the last event's time.
    """
    first, last, n = event_span(events)
    return Comparison(V.agreement_samples(events, V.normalize_live_events(lines, last), first, depth), first, last, n)


def compare_capture(rows: DataFrame, lines: DataFrame, depth: int) -> Comparison:
    """Rebuild the capture's assets from firehose ``rows``, written once, and compare their books with the capture."""
    checkpoint_dir(rows.sparkSession)
    lines = read_lines(lines)
    events = build.capture_canonical(rows, V.live_asset_map(lines), depth)
    return compare_events(materialize(events, "capture-canonical"), lines, depth)


def report_agreement(found: Comparison, report_path: str, depth: int, limits: dict | None = None) -> DataFrame:
    """Write a comparison's report and return its summary.

    Under ``report_path``: ``summary/`` (one JSON line: counts, rates, time
    bounds, the failed checks as ``threshold_errors`` and ``passed``),
    ``checks/`` (every limit with its outcome) and ``first_mismatches/``.  The
    samples are written once and feed all three.
    """
    samples = materialize(found.samples, "agreement-samples")
    summary = V.book_agreement(samples, depth)
    checks = materialize(V.threshold_checks(summary, limits), "agreement-checks")
    # At most one row per limit: the messages are collected into the summary row.
    errors = [r["message"] for r in checks.where(~F.col("passed")).orderBy("metric").collect()]
    report = summary.select(
        "*", F.lit(found.first_ms).alias("canonical_min_ts_ms"), F.lit(found.last_ms).alias("canonical_max_ts_ms"),
        F.lit(found.events).alias("canonical_rows"),
        F.array(*[F.lit(e) for e in errors]).cast("array<string>").alias("threshold_errors"),
        F.lit(not errors).alias("passed"))
    report.coalesce(1).write.mode("overwrite").json(f"{report_path}/summary")
    checks.coalesce(1).write.mode("overwrite").json(f"{report_path}/checks")
    V.first_mismatches(samples).coalesce(1).write.mode("overwrite").json(f"{report_path}/first_mismatches")
    return samples.sparkSession.read.json(f"{report_path}/summary")


def validate_capture_set(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """Rebuild the hours of a capture set, compare them with its capture and write a report, with the set's own limits."""
    found = read_capture_set(spark, folder)
    return report_agreement(compare_capture(found.rows, found.lines, found.depth), report_path, found.depth, found.limits)


def repair_gain(spark: SparkSession, root: str, depth: int = 5) -> DataFrame:
    """How well each instrument's books match a capture of the same hours, as archived and after the repair.

    The archive lacks some of the deletes that the feed sent, so books replayed
    from it keep stale levels; the repair removes them.  Returns ``instrument``,
    ``repaired`` and the counts and rates of ``book_agreement``.
    """
    checkpoint_dir(spark)
    rows, lines = firehose_rows(read_table(spark, root, "pair_feed")), read_lines(read_table(spark, root, "pair_capture"))
    named = V.live_asset_map(lines).withColumnRenamed("token", "asset_id")
    archived = materialize(FH.translated_events(rows, depth).join(named, "asset_id"), "capture-events")
    streams = {False: archived, True: materialize(repair_books(archived, depth), "capture-canonical")}
    # The repair keeps every event, so both streams cover the same time and the capture is replayed once for both.
    first, last, _ = event_span(archived)
    live = V.live_samples(V.normalize_live_events(lines, last), first)
    samples = [V.judge_samples(events, *live, depth).withColumn("repaired", F.lit(repaired)) for repaired, events in streams.items()]
    return V.book_agreement(samples[0].union(samples[1]), depth, ["instrument", "repaired"])
