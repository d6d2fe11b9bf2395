"""Enriched events: every clean event with typed usage, play weight, local hour
and its pair's audio language, without aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..operators.language import assign_peak_language
from ..schema import ENRICHED_COLUMNS, PAIR_KEY, check_content_type


def enriched_events(clean: DataFrame, content_type: str = "all", keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Clean events with the pair language in place of their own.

    ``content_type`` is validated but does not filter: enriched events cover
    every type, unlisted ones included.
    """
    check_content_type(content_type)
    return assign_peak_language(clean, keys).select(*ENRICHED_COLUMNS)
