"""Which delivered files a daily job reads for a date range.

A file is read when it sits in a regular day folder (``temp_<YYYYMMDD>_00001``)
dated within the range, its name is ``events_*.csv``, and no later in-range
day folder holds a file of the same name (a later copy is a redelivery that
replaces the earlier one).  Folder names select the input; event times inside
the files play no part.

The rules work on any DataFrame with ``folder`` and ``file_name`` columns: a
table of delivered files, or the listing of an event root.  An optional period
column restricts superseding to files of the same period, so that daily or
weekly runs can be computed together in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DAY_FOLDER_PATTERN, FILE_NAME_PREFIX, FILE_NAME_SUFFIX


def day_folder_date(folder: Column | str) -> Column:
    """The date of a regular day folder, null for any other folder or an invalid date."""
    f = F.col(folder) if isinstance(folder, str) else folder
    digits = F.regexp_extract(f, DAY_FOLDER_PATTERN, 1)
    return F.when(f.rlike(DAY_FOLDER_PATTERN), F.try_to_date(digits, "yyyyMMdd"))


def matches_file_pattern(file_name: Column | str) -> Column:
    """True for ``events_*.csv`` names (case-sensitive; ``old_events_x.csv`` and ``.csv.tmp`` fail)."""
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    return n.startswith(FILE_NAME_PREFIX) & n.endswith(FILE_NAME_SUFFIX)


def _range(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    return F.lit(start).cast("date"), F.lit(end).cast("date")


def select_event_files(
    files: DataFrame,
    start: dt.date,
    end: dt.date,
    period: Column | None = None,
) -> DataFrame:
    """Mark each delivered file with ``folder_date``, ``read`` and the ``reason``.

    ``reason`` is the first that applies: ``not_day_folder``, ``out_of_range``,
    ``name_pattern``, ``superseded`` (a later in-range day folder holds the
    same name), else ``read``.  ``period``, an expression over ``folder_date``,
    limits superseding to files of the same period and is kept as column
    ``period``.
    """
    lo, hi = _range(start, end)
    dated = files.withColumn("folder_date", day_folder_date("folder"))
    in_range = F.col("folder_date").isNotNull() & (F.col("folder_date") >= lo) & (F.col("folder_date") <= hi)
    candidate = in_range & matches_file_pattern("file_name")
    parts = ["file_name"]
    if period is not None:
        dated = dated.withColumn("period", period)
        parts.append("period")
    latest = F.max(F.when(candidate, F.col("folder_date"))).over(Window.partitionBy(*parts))
    reason = (
        F.when(F.col("folder_date").isNull(), F.lit("not_day_folder"))
        .when(~in_range, F.lit("out_of_range"))
        .when(~matches_file_pattern("file_name"), F.lit("name_pattern"))
        .when(latest > F.col("folder_date"), F.lit("superseded"))
        .otherwise(F.lit("read"))
    )
    return dated.withColumn("reason", reason).withColumn("read", F.col("reason") == "read")


def read_files(files: DataFrame, start: dt.date, end: dt.date, period: Column | None = None) -> DataFrame:
    """Only the ``(folder, file_name[, period], folder_date)`` of files that are read."""
    cols = ["folder", "file_name", "folder_date"] + (["period"] if period is not None else [])
    return select_event_files(files, start, end, period).where("read").select(*cols)


def range_day_folders(start: dt.date, end: dt.date) -> list[str]:
    """Names of the regular day folders of an inclusive range (none for a reversed range)."""
    return [f"temp_{start + dt.timedelta(days=i):%Y%m%d}_00001" for i in range((end - start).days + 1)]


def read_set(events: DataFrame, files: DataFrame, start: dt.date, end: dt.date, period: Column | None = None) -> DataFrame:
    """Rows of ``events`` whose file is read for the range, with its ``folder_date`` (and ``period``).

    Events are first limited to the range's day folders by name, a static
    predicate that prunes partitions of a table stored by ``folder`` and is
    pushed into the scan otherwise.  The file list is then joined on
    ``(folder, file_name)``; it is one row per file, so Spark's adaptive
    planner broadcasts it when its measured size is small and shuffles
    otherwise.
    """
    in_folders = events.where(F.col("folder").isin(range_day_folders(start, end)))
    return in_folders.join(read_files(files, start, end, period), ["folder", "file_name"], "inner")


def week_start(folder_date: Column | str, first_day: dt.date) -> Column:
    """First day of the 7-day block, counted from ``first_day``, holding ``folder_date``."""
    d = F.col(folder_date) if isinstance(folder_date, str) else folder_date
    first = F.lit(first_day).cast("date")
    return F.date_add(first, (F.floor(F.datediff(d, first) / 7) * 7).cast("int"))
