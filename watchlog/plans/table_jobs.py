"""Ready-to-run jobs over a directory of Parquet tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; nothing is collected.  The tables are ``playback_events`` (rows of
delivered files), ``event_files`` (the delivered-file listing),
``event_lines`` (raw lines of further files) and ``operand_pairs``.  The
defaults report on the reporting month 2024-03-01 .. 2024-03-28.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arithmetic import column_divide, divisors_are_valid, double_op, long_add, long_multiply, long_subtract
from ..functions.parsing import local_hour_of, parse_event_time, parse_usage, shift_to_local_time
from ..functions.properties import extract_audio_language, python_literal_property
from ..operators import aggregates, audits, language
from ..operators.clean import (
    add_stream_weight,
    clean_events,
    filter_content_type,
    project_columns,
    quarantine_events,
    rename_event_columns,
)
from ..schema import check_content_type
from ..sources.lines import parse_event_lines
from ..sources.selection import day_folder_date, matches_file_pattern, select_event_files, week_start
from ..sources.tables import (
    EVENTS_TABLE,
    LINES_TABLE,
    OPERANDS_TABLE,
    load_listing,
    load_read_set,
    load_table,
)
from ..session import fresh_work_dir
from ..streaming.jobs import merge_day_folders
from ..streaming.store import PlaybackStore
from . import profile, summaries
from .enriched import enriched_events

DEFAULT_START = dt.date(2024, 3, 1)
DEFAULT_END = dt.date(2024, 3, 28)
WEEK_RANGE_START = dt.date(2024, 3, 8)
WEEK_RANGE_END = dt.date(2024, 3, 14)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, EVENTS_TABLE)


def clean_read_set(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, period=None, with_language=True) -> DataFrame:
    """Clean events of the range's read set, keyed by source line, with ``folder_date`` (and ``period``).

    ``with_language=False`` leaves out the own language, so jobs that do not
    need it never read the property bags.
    """
    keep = ("folder", "file_name", "line_no", "folder_date") + (("period",) if period is not None else ())
    return clean_events(load_read_set(spark, tables_dir, start, end, period), keep=keep, language=with_language)


# --- typing of raw fields -------------------------------------------------


def parse_usage_job(spark, tables_dir) -> DataFrame:
    """Every row's usage text with its number (null for anything but a plain number)."""
    return _events(spark, tables_dir).select("folder", "file_name", "line_no", "value", parse_usage("value").alias("mou"))


def parse_event_time_job(spark, tables_dir) -> DataFrame:
    """Every row's time text with its UTC time (null for text that is not a valid time)."""
    return _events(spark, tables_dir).select(
        "folder", "file_name", "line_no", "ts", parse_event_time("ts").alias("event_time")
    )


def shift_to_local_time_job(spark, tables_dir) -> DataFrame:
    """Every row's local play time: UTC plus five and a half hours."""
    return _events(spark, tables_dir).select(
        "folder", "file_name", "line_no", shift_to_local_time(parse_event_time("ts")).alias("local_time")
    )


def hour_segment_job(spark, tables_dir) -> DataFrame:
    """Every row's local hour of day, 0-23 (null for an invalid time)."""
    return _events(spark, tables_dir).select("folder", "file_name", "line_no", local_hour_of("ts").alias("hour_segment"))


def extract_audio_language_job(spark, tables_dir) -> DataFrame:
    """Every row's own selected audio language, read from its Python-literal property bag."""
    return _events(spark, tables_dir).select(
        "folder", "file_name", "line_no", extract_audio_language("additionalproperties").alias("selectedAudioLanguage")
    )


def extract_python_literal_property_job(spark, tables_dir, key: str = "subtitleLanguage") -> DataFrame:
    """Every row's value of one top-level bag property (by default the subtitle language)."""
    return _events(spark, tables_dir).select(
        "folder", "file_name", "line_no", python_literal_property("additionalproperties", key).alias("property")
    )


# --- scans ------------------------------------------------------------------


def scan_date_range_job(spark, tables_dir, start=WEEK_RANGE_START, end=WEEK_RANGE_END) -> DataFrame:
    """Rows of the regular day folders dated within an inclusive range, whatever the file name."""
    return audits.folder_rows(_events(spark, tables_dir), start, end)


def scan_file_pattern_job(spark, tables_dir) -> DataFrame:
    """Rows of files named ``events_*.csv``, the only names the daily jobs read."""
    return _events(spark, tables_dir).where(matches_file_pattern("file_name")).select("folder", "file_name", "line_no")


def scan_latest_file_wins_job(spark, tables_dir) -> DataFrame:
    """Rows of the latest day folder holding each file name (any date, any name)."""
    rows = _events(spark, tables_dir).select(
        "folder", "file_name", "line_no", day_folder_date("folder").alias("folder_date")
    ).where(F.col("folder_date").isNotNull())
    latest = rows.groupBy("file_name").agg(F.max("folder_date").alias("latest"))
    return (
        rows.join(latest, "file_name")
        .where(F.col("folder_date") == F.col("latest"))
        .select("folder", "file_name", "line_no", "folder_date")
    )


def superseded_file_names_job(spark, tables_dir) -> DataFrame:
    """File names whose earlier day-folder copies are skipped, with the skipped folders."""
    files = load_listing(spark, tables_dir).select(
        "folder", "file_name", day_folder_date("folder").alias("folder_date")
    ).where(F.col("folder_date").isNotNull())
    latest = files.groupBy("file_name").agg(F.max("folder_date").alias("latest"))
    return (
        files.join(latest, "file_name")
        .where(F.col("folder_date") < F.col("latest"))
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("folder")).alias("skipped_folders"))
    )


def scan_tsv_job(spark, tables_dir) -> DataFrame:
    """Seventeen text fields per data line of raw-line files with the expected header."""
    rows, _ = parse_event_lines(load_table(spark, tables_dir, LINES_TABLE))
    return rows


def rejected_event_files_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Files of the range's read set whose header is not the expected one, with their row counts.

    These are the files a path-based run skips and reports; the row count says
    how much of the delivery is at stake.
    """
    files = load_listing(spark, tables_dir)
    read = select_event_files(files.select("folder", "file_name"), start, end).where("read").select("folder", "file_name")
    bad = audits.validate_file_headers(files.join(read, ["folder", "file_name"], "left_semi"))
    counts = _events(spark, tables_dir).join(bad.select("folder", "file_name"), ["folder", "file_name"], "left_semi") \
        .groupBy("folder", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    return bad.join(counts, ["folder", "file_name"], "left").select(
        "folder", "file_name", "header", "problem", F.coalesce(F.col("lines"), F.lit(0).cast("long")).alias("lines")
    )


def rejected_line_files_job(spark, tables_dir) -> DataFrame:
    """Raw-line files skipped for a header other than the expected seventeen names."""
    _, rejected = parse_event_lines(load_table(spark, tables_dir, LINES_TABLE))
    return rejected


def union_event_batches_job(spark, tables_dir) -> DataFrame:
    """Typed event rows and parsed raw lines as one set, matched by column name, duplicates kept."""
    events = _events(spark, tables_dir).withColumn("origin", F.lit("events"))
    lines, _ = parse_event_lines(load_table(spark, tables_dir, LINES_TABLE))
    lines = lines.withColumn("origin", F.lit("lines"))
    out = events.unionByName(lines, allowMissingColumns=True)
    return out.select("folder", "file_name", "line_no", "origin", *[c for c in lines.columns if c not in ("folder", "file_name", "line_no", "origin")])


def event_file_selection_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every delivered file with its folder date, whether the range's jobs read it, and why."""
    files = load_listing(spark, tables_dir).select("folder", "file_name")
    return select_event_files(files, start, end).select("folder", "file_name", "folder_date", "read", "reason")


def validate_file_headers_job(spark, tables_dir) -> DataFrame:
    """Delivered files whose header is missing, reordered or has other names."""
    return audits.validate_file_headers(load_listing(spark, tables_dir))


def delivery_lateness_job(spark, tables_dir) -> DataFrame:
    """Per day-folder file: the date it landed and how many days after its folder date."""
    return audits.delivery_lateness(load_listing(spark, tables_dir))


def redelivered_files_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """File names delivered into several folders, their folders and the copy that is read."""
    files = load_listing(spark, tables_dir).select("folder", "file_name")
    return audits.redelivered_files(files, select_event_files(files, start, end))


# --- cleaning -----------------------------------------------------------------

_CLEAN_COLUMNS = ("folder", "file_name", "line_no", "user_id", "content_id", "content_type", "mou", "streams", "hour_segment", "selectedAudioLanguage")


def drop_incomplete_events_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The clean events of the range's read set: typed, with their own language."""
    return clean_read_set(spark, tables_dir, start, end).select(*_CLEAN_COLUMNS)


def add_stream_weight_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every row of the read set with its play weight ``streams = 1.0``."""
    rows = load_read_set(spark, tables_dir, start, end).select("folder", "file_name", "line_no")
    return add_stream_weight(rows)


def rename_columns_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The read set's rows under the job's names (``user_id``, and ``mou`` still as text)."""
    rows = load_read_set(spark, tables_dir, start, end).select("folder", "file_name", "line_no", "userid", "value")
    return rename_event_columns(rows)


def project_columns_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Clean events narrowed to the six columns a profile is built from, with their source line."""
    cols = ("folder", "file_name", "line_no", "user_id", "content_id", "mou", "streams", "hour_segment", "selectedAudioLanguage")
    return project_columns(clean_read_set(spark, tables_dir, start, end), cols)


def event_quarantine_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows of the read set that are not clean events, with the first reason that applies."""
    return quarantine_events(load_read_set(spark, tables_dir, start, end))


def write_validated_events(spark, tables_dir, out_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> tuple[str, str]:
    """Write the read set's clean events and its quarantined rows as two Parquet outputs.

    Returns the two paths.  Every row of the read set lands in exactly one of them.
    """
    clean_path, quarantine_path = f"{out_dir.rstrip('/')}/clean", f"{out_dir.rstrip('/')}/quarantine"
    drop_incomplete_events_job(spark, tables_dir, start, end).write.mode("overwrite").parquet(clean_path)
    event_quarantine_job(spark, tables_dir, start, end).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def filter_content_type_job(spark, tables_dir, content_type: str = "tvepisode") -> DataFrame:
    """Clean events of exactly one content type (``all`` keeps every type)."""
    check_content_type(content_type)
    clean = clean_read_set(spark, tables_dir, with_language=False)
    return filter_content_type(clean, content_type).select("folder", "file_name", "line_no", "content_type")


def duplicate_event_lines_job(spark, tables_dir) -> DataFrame:
    """Groups of identical lines within one delivered file, with their first line and count."""
    return audits.duplicate_event_lines(_events(spark, tables_dir))


def event_quality_by_file_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per read file: lines, dropped rows, bad times, bad usage, missing languages, repeats."""
    files = load_listing(spark, tables_dir).select("folder", "file_name")
    read = select_event_files(files, start, end).where("read")
    events = _events(spark, tables_dir).join(read.select("folder", "file_name"), ["folder", "file_name"], "left_semi")
    return audits.event_quality_by_file(events, read)


def late_events_by_folder_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per read day folder: clean events and those whose UTC date is before or after the folder's."""
    raw = load_read_set(spark, tables_dir, start, end)
    clean = clean_events(raw, keep=("folder", "folder_date", "ts"), language=False)
    return audits.late_events_by_folder(clean)


# --- pair language ------------------------------------------------------------


def window_peak_usage_job(spark, tables_dir) -> DataFrame:
    """Every clean event with the largest usage of its user-title pair."""
    clean = clean_read_set(spark, tables_dir, with_language=False)
    return language.window_peak_usage(clean.select("folder", "file_name", "line_no", "user_id", "content_id", "mou"))


def filter_peak_usage_rows_job(spark, tables_dir) -> DataFrame:
    """Clean events whose usage equals their pair's largest, ties included."""
    clean = clean_read_set(spark, tables_dir).select(
        "folder", "file_name", "line_no", "user_id", "content_id", "mou", "selectedAudioLanguage"
    )
    return language.filter_peak_usage_rows(language.window_peak_usage(clean)).select(
        "folder", "file_name", "line_no", "user_id", "content_id", "mou", "selectedAudioLanguage"
    )


def agg_peak_language_job(spark, tables_dir) -> DataFrame:
    """Per user-title pair, the own language of its largest play (earliest on ties)."""
    return language.pair_language_table(clean_read_set(spark, tables_dir)).select(
        "user_id", "content_id", "selectedAudioLanguage"
    )


def join_pair_language_job(spark, tables_dir) -> DataFrame:
    """Clean events with their own language replaced by the pair's, through a left join."""
    clean = clean_read_set(spark, tables_dir)
    pairs = language.pair_language_table(clean)
    events = clean.select("folder", "file_name", "line_no", "user_id", "content_id", "selectedAudioLanguage")
    return language.join_pair_language(events, pairs)


def assign_peak_language_job(spark, tables_dir) -> DataFrame:
    """Every clean event with its pair's language; rows and other columns unchanged."""
    return language.assign_peak_language(clean_read_set(spark, tables_dir).select(*_CLEAN_COLUMNS))


def peak_language_ties_job(spark, tables_dir) -> DataFrame:
    """Pairs whose largest usage is shared by plays of different languages, and the one chosen."""
    return audits.peak_language_ties(clean_read_set(spark, tables_dir))


def language_override_events_job(spark, tables_dir) -> DataFrame:
    """Clean events whose own language differs from their pair's."""
    return summaries.language_override_events(clean_read_set(spark, tables_dir))


def user_peak_language_job(spark, tables_dir) -> DataFrame:
    """Per user, the own language of their single largest play over all titles."""
    return summaries.user_peak_language(clean_read_set(spark, tables_dir))


# --- per-pair aggregates ------------------------------------------------------


def agg_total_usage_job(spark, tables_dir) -> DataFrame:
    """Per user-title pair, the sum of non-null usage (0.0 if none)."""
    return aggregates.agg_total_usage(clean_read_set(spark, tables_dir, with_language=False))


def agg_stream_count_job(spark, tables_dir) -> DataFrame:
    """Per user-title pair, the number of plays as a double."""
    return aggregates.agg_stream_count(clean_read_set(spark, tables_dir, with_language=False))


def agg_hour_list_job(spark, tables_dir) -> DataFrame:
    """Per user-title pair, every play's local hour in ascending order."""
    return aggregates.agg_hour_list(clean_read_set(spark, tables_dir, with_language=False))


def agg_modal_hour_job(spark, tables_dir) -> DataFrame:
    """Per user-title pair, the most common local hour (smallest on a tie)."""
    return aggregates.agg_modal_hour(clean_read_set(spark, tables_dir, with_language=False))


# --- profiles -----------------------------------------------------------------


def viewing_profile_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, content_type: str = "all") -> DataFrame:
    """The viewing profile of a range: usage, plays, pair language and usual hour per user and title."""
    check_content_type(content_type)
    return profile.viewing_profile(clean_read_set(spark, tables_dir, start, end), content_type)


def viewing_profile_by_type_job(spark, tables_dir, content_type: str = "movie") -> DataFrame:
    """The viewing profile of one content type, with the language chosen over all types."""
    return viewing_profile_job(spark, tables_dir, content_type=content_type)


def viewing_profile_date_range_job(spark, tables_dir) -> DataFrame:
    """The viewing profile of one week of day folders."""
    return viewing_profile_job(spark, tables_dir, WEEK_RANGE_START, WEEK_RANGE_END)


def viewing_profile_all_types_job(spark, tables_dir) -> DataFrame:
    """The movie, tvepisode and vod profiles from one aggregation, tagged with the type."""
    return profile.viewing_profile_all_types(clean_read_set(spark, tables_dir))


def daily_viewing_profile_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each day folder profiled on its own, all days in one job (the day is part of every key)."""
    clean = clean_read_set(spark, tables_dir, start, end, period=F.col("folder_date"))
    prof = profile.viewing_profile(clean, "all", prefix=("period",))
    return prof.withColumnRenamed("period", "folder_date")


def weekly_title_trend_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per title and 7-day block of day folders: viewers, plays, usage and the change in plays since the previous block."""
    clean = clean_read_set(spark, tables_dir, start, end, period=week_start(F.col("folder_date"), start), with_language=False)
    return summaries.weekly_title_trend(clean)


def weekly_viewing_profile_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each 7-day block from ``start`` profiled on its own, all blocks in one job."""
    clean = clean_read_set(spark, tables_dir, start, end, period=week_start(F.col("folder_date"), start))
    prof = profile.viewing_profile(clean, "all", prefix=("period",))
    return prof.withColumnRenamed("period", "week_start")


def enriched_events_job(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, content_type: str = "vod") -> DataFrame:
    """Clean events with usage, play weight, local hour and pair language; the type is only validated."""
    check_content_type(content_type)
    return enriched_events(clean_read_set(spark, tables_dir, start, end), content_type)


# --- summaries ----------------------------------------------------------------


def title_usage_summary_job(spark, tables_dir) -> DataFrame:
    """Per title: distinct viewers, plays and total usage."""
    return summaries.title_usage_summary(clean_read_set(spark, tables_dir, with_language=False))


def user_usage_summary_job(spark, tables_dir) -> DataFrame:
    """Per user: distinct titles, plays, total usage and usual local hour."""
    return summaries.user_usage_summary(clean_read_set(spark, tables_dir, with_language=False))


def hourly_usage_job(spark, tables_dir) -> DataFrame:
    """Per local hour: plays, total usage and distinct viewers."""
    return summaries.hourly_usage(clean_read_set(spark, tables_dir, with_language=False))


def content_type_usage_job(spark, tables_dir) -> DataFrame:
    """Per content type as written: plays, usage, distinct viewers and titles."""
    return summaries.content_type_usage(clean_read_set(spark, tables_dir, with_language=False))


def audio_language_usage_job(spark, tables_dir) -> DataFrame:
    """Per own audio language: plays, usage and distinct viewers."""
    return summaries.audio_language_usage(clean_read_set(spark, tables_dir))


def usage_per_play_job(spark, tables_dir) -> DataFrame:
    """Per profile row, the average usage per play."""
    return summaries.usage_per_play(viewing_profile_job(spark, tables_dir))


def peak_language_distribution_job(spark, tables_dir) -> DataFrame:
    """Per title and pair language: pairs and their share of the title's pairs."""
    return summaries.peak_language_distribution(viewing_profile_job(spark, tables_dir))


# --- arithmetic ---------------------------------------------------------------


def _operands(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, OPERANDS_TABLE)


def column_add_job(spark, tables_dir) -> DataFrame:
    """Row-wise sums of the integer and the real operands."""
    return _operands(spark, tables_dir).select(
        "pair_id", long_add("a", "b").alias("int_sum"), double_op("+", "x", "y").alias("real_sum")
    )


def column_subtract_job(spark, tables_dir) -> DataFrame:
    """Row-wise differences of the integer and the real operands."""
    return _operands(spark, tables_dir).select(
        "pair_id", long_subtract("a", "b").alias("int_difference"), double_op("-", "x", "y").alias("real_difference")
    )


def column_multiply_job(spark, tables_dir) -> DataFrame:
    """Row-wise products; an integer product beyond the long range fails the job."""
    return _operands(spark, tables_dir).select(
        "pair_id", long_multiply("a", "b").alias("int_product"), double_op("*", "x", "y").alias("real_product")
    )


def column_divide_job(spark, tables_dir) -> DataFrame:
    """Row-wise true quotients; any zero divisor fails the job with 'Cannot divide by zero'."""
    return _operands(spark, tables_dir).where(divisors_are_valid("b", "y")).select(
        "pair_id", column_divide("a", "b").alias("int_quotient"), column_divide("x", "y").alias("real_quotient")
    )


# --- stored tables merged one day folder at a time -----------------------------


def merged_store(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> PlaybackStore:
    """A new store with every day folder of the range merged in date order."""
    path = fresh_work_dir(spark, "playback-store")
    store = PlaybackStore(spark, path, start, end, keep_quarantine=False)
    listing = load_listing(spark, tables_dir).select("folder", "file_name")
    merge_day_folders(store, _events(spark, tables_dir), listing, start, end)
    return store


def incremental_profile_upsert_job(spark, tables_dir) -> DataFrame:
    """The profile table after merging each day folder of the range in date order."""
    return merged_store(spark, tables_dir).profile()


def incremental_enriched_events_upsert_job(spark, tables_dir) -> DataFrame:
    """The enriched events table after merging each day folder in date order."""
    return merged_store(spark, tables_dir).enriched_events()
