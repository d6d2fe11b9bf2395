"""Audits of deliveries: repeated lines, broken files, late events, headers, ties.

These jobs point an operator at a broken delivery or at a decision that
arrival order made.  Each is a grouped aggregation (partially computed before
the shuffle) or a filter; none collects a group's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import local_hour_of, parse_event_time, parse_usage
from ..functions.properties import extract_audio_language
from ..functions.hashing import line_hash
from ..schema import EVENT_FIELDS, EXPECTED_HEADER
from ..sources.selection import day_folder_date


def duplicate_event_lines(events: DataFrame) -> DataFrame:
    """Groups of two or more rows of one file with all seventeen fields equal (nulls equal)."""
    return (
        events.select("folder", "file_name", "line_no", "userid", "trackingid", line_hash().alias("line"))
        .groupBy("folder", "file_name", "line")
        .agg(
            F.min("line_no").alias("first_line"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("userid").alias("userid"),
            F.any_value("trackingid").alias("trackingid"),
        )
        .where(F.col("copies") >= 2)
        .select("folder", "file_name", "first_line", "copies", "userid", "trackingid")
    )


def event_quality_by_file(events: DataFrame, files: DataFrame) -> DataFrame:
    """Per read file (empty ones included): lines and counts of bad fields and repeated lines.

    Bad fields are flagged where rows are read. Only the flags and a hash of each line go
    on, grouped by file and hash first, so that repeats are counted as ``copies - 1``.
    ``files`` lists the read files.
    """
    flags = {
        "dropped": F.col("userid").isNull() | F.col("content_type").isNull() | local_hour_of("ts").isNull(),
        "bad_time": F.col("ts").isNotNull() & parse_event_time("ts").isNull(),
        "bad_usage": F.col("value").isNotNull() & parse_usage("value").isNull(),
        "no_language": F.coalesce(extract_audio_language("additionalproperties") == "", F.lit(True)),
    }
    rows = events.select("folder", "file_name", line_hash().alias("line"), *[c.alias(name) for name, c in flags.items()])
    flags = rows.groupBy("folder", "file_name", "line").agg(F.count(F.lit(1)).alias("n"), *[F.any_value(name).alias(name) for name in flags])

    def count_of(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).cast("long").alias(flag)

    per_file = flags.groupBy("folder", "file_name").agg(
        F.sum("n").cast("long").alias("lines"),
        count_of("dropped"),
        count_of("bad_time"),
        count_of("bad_usage"),
        count_of("no_language"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_lines"),
    )
    counts = ["lines", "dropped", "bad_time", "bad_usage", "no_language", "repeated_lines"]
    return (
        files.select("folder", "file_name")
        .join(per_file, ["folder", "file_name"], "left")
        .select("folder", "file_name", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts])
    )


def late_events_by_folder(clean: DataFrame) -> DataFrame:
    """Per day folder: clean events, those whose UTC date is before/after the folder date, max delay."""
    utc_date = F.to_date(parse_event_time("ts"))
    delay = F.datediff(F.col("folder_date"), utc_date)
    return (
        clean.select("folder", "folder_date", delay.alias("delay"))
        .groupBy("folder", "folder_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > 0).alias("late_events"),
            F.max(F.when(F.col("delay") > 0, F.col("delay"))).cast("int").alias("max_delay_days"),
            F.count_if(F.col("delay") < 0).alias("early_events"),
        )
    )


def peak_language_ties(clean: DataFrame) -> DataFrame:
    """Pairs whose largest usage is shared by events of two or more distinct own languages.

    Events are first reduced (partially aggregated) to one row per (pair,
    usage, language) with its count and earliest arrival.  A pair then has at
    most one row per distinct usage value and language, however many plays it
    holds, so the pair maximum is a window over those few rows; the tie check
    groups the rows at the maximum without another shuffle.
    """
    ev = clean.where(F.col("content_id").isNotNull() & F.col("mou").isNotNull())
    reduced = ev.groupBy("user_id", "content_id", "mou", "selectedAudioLanguage").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("folder", "file_name", "line_no")).alias("first"),
    )
    pair_max = F.max("mou").over(Window.partitionBy("user_id", "content_id"))
    at_max = reduced.withColumn("max_mou", pair_max).where(F.col("mou") == F.col("max_mou"))
    return (
        at_max.groupBy("user_id", "content_id", "max_mou")
        .agg(
            F.sum("n").cast("long").alias("tied_events"),
            F.array_sort(F.collect_set("selectedAudioLanguage")).alias("languages"),
            F.max(F.col("selectedAudioLanguage").isNull().cast("int")).alias("has_null"),
            F.min_by("selectedAudioLanguage", "first").alias("chosen_language"),
        )
        .where(F.size("languages") + F.col("has_null") >= 2)
        .select("user_id", "content_id", "max_mou", "tied_events", "languages", "chosen_language")
    )


def redelivered_files(files: DataFrame, selection: DataFrame) -> DataFrame:
    """File names held by two or more delivered files, their folders and the copy that is read."""
    kept = selection.where("read").select("file_name", F.col("folder").alias("kept_folder"))
    names = (
        files.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("folder")).alias("folders"))
        .where(F.col("copies") >= 2)
    )
    return names.join(kept, "file_name", "left").select("file_name", "copies", "folders", "kept_folder")


def validate_file_headers(files: DataFrame) -> DataFrame:
    """Delivered files whose header is not the expected one: missing, reordered or other names."""
    expected_sorted = F.array_sort(F.array(*[F.lit(n) for n in EVENT_FIELDS]))
    problem = (
        F.when(F.col("header").isNull(), F.lit("missing"))
        .when(F.array_sort(F.split(F.col("header"), "\t")) == expected_sorted, F.lit("reordered"))
        .otherwise(F.lit("names_differ"))
    )
    return (
        files.where(~F.col("header").eqNullSafe(F.lit(EXPECTED_HEADER)))
        .select("folder", "file_name", "header", problem.alias("problem"))
    )


def folder_rows(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of day folders dated within an inclusive range, with ``folder_date``; names play no part."""
    d = day_folder_date("folder")
    return events.select("folder", "file_name", "line_no", d.alias("folder_date")).where(
        F.col("folder_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def delivery_lateness(files: DataFrame) -> DataFrame:
    """Per delivered file of a day folder: the UTC date it landed and how many days after its folder date.

    ``days_late`` is null when the landing time is unknown; a file landing the
    morning after its day is one day late, as regular deliveries are.
    """
    dated = files.select(
        "folder", "file_name", day_folder_date("folder").alias("folder_date"), F.to_date("delivered_at").alias("delivered_on")
    ).where(F.col("folder_date").isNotNull())
    return dated.withColumn("days_late", F.datediff("delivered_on", "folder_date"))
