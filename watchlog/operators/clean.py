"""Typing, validation and splitting of raw event rows.

A raw row has the seventeen text fields.  Typing renames ``userid`` to
``user_id``, turns ``value`` into the usage ``mou``, adds the play weight
``streams = 1.0``, derives the local ``hour_segment`` from ``ts`` and reads the
event's own ``selectedAudioLanguage`` from its property bag.  A row is a clean
event when it has a user, a content type and a valid time; the others are set
aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import local_hour_of, parse_usage
from ..functions.properties import python_literal_property
from ..schema import LANGUAGE_KEY, LOCAL_OFFSET_MINUTES, check_content_type

TYPED_COLUMNS = (
    "user_id",
    "content_id",
    "content_type",
    "mou",
    "streams",
    "hour_segment",
    "selectedAudioLanguage",
)


def add_stream_weight(df: DataFrame) -> DataFrame:
    """Add the play weight ``streams = 1.0`` to every row; summing it counts plays."""
    return df.withColumn("streams", F.lit(1.0))


def rename_event_columns(df: DataFrame) -> DataFrame:
    """The job's names for raw fields: ``userid`` becomes ``user_id`` and ``value`` becomes ``mou``."""
    return df.withColumnsRenamed({"userid": "user_id", "value": "mou"})


def project_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Narrow rows to the given columns, in that order."""
    return df.select(*columns)


def typed_event_columns(
    keep: tuple[str, ...] = ("folder", "file_name", "line_no"),
    language: bool = True,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    language_key: str = LANGUAGE_KEY,
) -> list[Column]:
    """What makes typed events of raw ones: ``keep`` columns, then user, title, type, usage, weight, hour and own language.

    ``offset_minutes`` leads from UTC to the viewers' time, and ``language_key`` names the language in a property bag.
    """
    cols = [F.col(c) for c in keep]
    cols += [
        F.col("userid").alias("user_id"),
        F.col("content_id"),
        F.col("content_type"),
        parse_usage("value").alias("mou"),
        F.lit(1.0).alias("streams"),
        local_hour_of("ts", offset_minutes).alias("hour_segment"),
    ]
    if language:
        cols.append(python_literal_property("additionalproperties", language_key).alias("selectedAudioLanguage"))
    return cols


def type_events(
    raw: DataFrame,
    keep: tuple[str, ...] = ("folder", "file_name", "line_no"),
    language: bool = True,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    language_key: str = LANGUAGE_KEY,
) -> DataFrame:
    """Typed events; see :func:`typed_event_columns`."""
    return raw.select(*typed_event_columns(keep, language, offset_minutes, language_key))


def is_complete(typed: DataFrame):
    return F.col("user_id").isNotNull() & F.col("content_type").isNotNull() & F.col("hour_segment").isNotNull()


def drop_incomplete_events(typed: DataFrame) -> DataFrame:
    """Clean events: rows with a user, a content type and a valid local hour.

    Null usage, title or bag stay, and so do repeated lines.
    """
    return typed.where(is_complete(typed))


def clean_events(
    raw: DataFrame,
    keep: tuple[str, ...] = ("folder", "file_name", "line_no"),
    language: bool = True,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    language_key: str = LANGUAGE_KEY,
) -> DataFrame:
    """Typing and the completeness filter in one step.

    The filter only needs ``userid``, ``content_type`` and ``ts``, so Spark
    evaluates it before reading the property bag of dropped rows.
    """
    return drop_incomplete_events(type_events(raw, keep, language, offset_minutes, language_key))


def quarantine_reason(rejected_flag: str | None = None):
    """The first missing piece of a raw row, or null for a complete row; see :func:`quarantine_events` for the flag."""
    reason = (
        F.when(F.col("userid").isNull(), F.lit("missing_user"))
        .when(F.col("content_type").isNull(), F.lit("missing_content_type"))
        .when(local_hour_of("ts").isNull(), F.lit("bad_time"))
    )
    return reason if rejected_flag is None else F.coalesce(reason, F.when(~F.col(rejected_flag), F.lit("bad_header")))


def quarantine_events(
    raw: DataFrame, keep: tuple[str, ...] = ("folder", "file_name", "line_no"), rejected_flag: str | None = None
) -> DataFrame:
    """Rows the completeness filter drops, with the first reason that applies and the raw fields.

    With ``rejected_flag``, rows of files whose flag is false (set aside for an
    unexpected header) are quarantined too: with the reason their fields give
    by position, or ``bad_header`` when those fields are complete.
    """
    return (
        raw.withColumn("reason", quarantine_reason(rejected_flag))
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason", "userid", "content_type", "ts")
    )


def filter_content_type(events: DataFrame, content_type: str) -> DataFrame:
    """Events of exactly ``content_type`` (case- and space-sensitive); ``all`` keeps every type."""
    check_content_type(content_type)
    if content_type == "all":
        return events
    return events.where(F.col("content_type") == F.lit(content_type))
