"""The daily jobs run straight from a project's event root of TSV day folders.

``project_directory`` holds ``events/overall_events/temp_<YYYYMMDD>_00001/``
folders of ``events_*.csv`` files.  Dates are keyword-only: the range is
``start`` to ``end``, both inclusive, and selects day folders by name.
``offset_minutes`` leads from UTC to the viewers' time, and ``language_key`` names
the language in an event's property bag.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.clean import clean_events
from ..schema import LANGUAGE_KEY, LOCAL_OFFSET_MINUTES, check_content_type
from ..sources.files import read_event_root
from .enriched import enriched_events
from .profile import viewing_profile


@dataclass
class RootJobResult:
    """A job's result, the chosen files it rejected for an unexpected header, and earlier copies it skipped."""

    result: DataFrame
    rejected_files: DataFrame
    superseded_files: DataFrame


def _clean_from_root(spark, project_directory, start, end, offset_minutes, language_key):
    read = read_event_root(spark, project_directory, start, end)
    clean = clean_events(
        read.rows, keep=("folder", "file_name", "line_no", "folder_date"), offset_minutes=offset_minutes, language_key=language_key
    )
    return clean, read.rejected, read.superseded


def read_events_data(
    spark: SparkSession,
    project_directory: str,
    *,
    start: dt.date,
    end: dt.date,
    content_type: str = "all",
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    language_key: str = LANGUAGE_KEY,
) -> RootJobResult:
    """Viewing profile of the range's event files, restricted to ``content_type``."""
    check_content_type(content_type)
    clean, *reports = _clean_from_root(spark, project_directory, start, end, offset_minutes, language_key)
    return RootJobResult(viewing_profile(clean, content_type), *reports)


def read_enriched_events_data(
    spark: SparkSession,
    project_directory: str,
    *,
    start: dt.date,
    end: dt.date,
    content_type: str = "all",
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    language_key: str = LANGUAGE_KEY,
) -> RootJobResult:
    """Enriched events of the range's event files; ``content_type`` is validated but does not filter."""
    check_content_type(content_type)
    clean, *reports = _clean_from_root(spark, project_directory, start, end, offset_minutes, language_key)
    return RootJobResult(enriched_events(clean, content_type), *reports)
