"""Capture sets: a live capture and the raw hour files of the same time, kept together to check rebuilds.

A set is a folder with a ``manifest.json``::

    {"date": "2026-03-03", "live_capture": "capture.jsonl.zst", "pmxt_hours": {"14": "hours/14.parquet"},
     "depth": 5, "thresholds": {"missing": 0}}

Paths count from the folder; ``depth`` and ``thresholds`` may be left out.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .capture import read_capture_files
from .firehose import firehose_rows

REQUIRED = ("date", "live_capture", "pmxt_hours")


class CaptureSet(NamedTuple):
    rows: DataFrame  # firehose rows in scan layout
    lines: DataFrame  # capture lines
    depth: int
    limits: dict[str, float] | None


def read_hour_file(spark: SparkSession, path: str, date: dt.date, hour: int) -> DataFrame:
    """One raw hour file with its date, its hour and each row's position in the file."""
    position = F.col("_metadata.row_index")
    return firehose_rows(spark.read.parquet(path).withColumns({"row_no": position, "date": F.lit(date), "hour": F.lit(hour)}))


def read_capture_set(spark: SparkSession, folder: str) -> CaptureSet:
    """The rows, lines and settings that a set's manifest names.

    Fails if the manifest lacks the date, the capture or the hours, or names no hour.
    """
    folder = folder.rstrip("/")
    manifest = json.loads(spark.read.text(f"{folder}/manifest.json", wholetext=True).first()[0])
    if lacking := [name for name in REQUIRED if not manifest.get(name)]:
        raise ValueError(f"{folder}/manifest.json has no {', '.join(lacking)}")
    date = dt.date.fromisoformat(manifest["date"])
    hours = [read_hour_file(spark, f"{folder}/{path}", date, int(hour)) for hour, path in manifest["pmxt_hours"].items()]
    capture = spark.createDataFrame([(f"{folder}/{manifest['live_capture']}",)], "path string")
    return CaptureSet(reduce(DataFrame.unionByName, hours), read_capture_files(spark, capture).drop("path"),
                      int(manifest.get("depth") or 5), manifest.get("thresholds"))
