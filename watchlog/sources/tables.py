"""Event data kept as Parquet tables instead of raw day folders.

``playback_events`` holds one row per data line of a delivered file, with the
file's ``folder``, ``file_name`` and 1-based ``line_no``; ``event_files`` holds
one row per delivered file (the listing of the event root).  The table jobs
treat ``event_files`` as that listing: a missing listing is a missing root and
an empty one an empty root.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import ROOT_EMPTY, ROOT_MISSING
from .selection import read_set

EVENTS_TABLE = "playback_events"
FILES_TABLE = "event_files"
LINES_TABLE = "event_lines"
OPERANDS_TABLE = "operand_pairs"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def load_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered-file listing, failing like a daily job on a missing or empty root."""
    try:
        files = load_table(spark, tables_dir, FILES_TABLE)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(ROOT_MISSING) from exc
        raise
    if files.isEmpty():
        raise FileNotFoundError(ROOT_EMPTY)
    return files


def load_read_set(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date, period=None) -> DataFrame:
    """``playback_events`` rows of the files read for the range."""
    files = load_listing(spark, tables_dir).select("folder", "file_name")
    events = load_table(spark, tables_dir, EVENTS_TABLE)
    return read_set(events, files, start, end, period)
