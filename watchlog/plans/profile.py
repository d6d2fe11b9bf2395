"""Viewing profiles: per user and title, usage, plays, language and usual hour.

The profile of a set of clean events has one row per ``(content_id, user_id)``
among the kept events with

* ``selectedAudioLanguage``: the pair's language, chosen over **all** of the
  pair's clean events before any content-type filter (null for a null title);
* ``mou``: sum of non-null usage of kept events, 0.0 if none;
* ``streams``: number of kept events, as a double;
* ``hour_segment``: the most frequent local hour of kept events, smallest on a tie.

All four are computed by one grouped aggregation with conditional
aggregates: one shuffle on the pair key, partially aggregated on the map side,
and no join or window.  The type filter becomes the condition of the
aggregates, which keeps the language choice over every type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import modal_hour, stream_count, total_usage
from ..operators.language import peak_language_expr
from ..schema import PROFILE_COLUMNS, SOURCE_KEY, check_content_type

PROFILE_TYPES = ("movie", "tvepisode", "vod")


def _pair_language():
    return F.when(F.col("content_id").isNotNull(), peak_language_expr("selectedAudioLanguage", SOURCE_KEY))


def viewing_profile(clean: DataFrame, content_type: str = "all", prefix: Sequence[str] = ()) -> DataFrame:
    """Profile of clean events, restricted to ``content_type`` (``all`` keeps every type).

    ``prefix`` columns (for example a day or week) are added to the group key,
    so several independent profiles come out of one job.
    """
    check_content_type(content_type)
    keep = None if content_type == "all" else (F.col("content_type") == F.lit(content_type))
    prof = clean.groupBy(*prefix, "content_id", "user_id").agg(
        _pair_language().alias("selectedAudioLanguage"),
        total_usage(keep).alias("mou"),
        stream_count(keep).alias("streams"),
        modal_hour(keep).alias("hour_segment"),
    )
    if keep is not None:
        prof = prof.where(F.col("streams") > 0)
    return prof.select(*prefix, *PROFILE_COLUMNS)


def viewing_profile_all_types(clean: DataFrame, types: Sequence[str] = PROFILE_TYPES) -> DataFrame:
    """Per-type profiles for several content types from one aggregation.

    Each pair's language is chosen once over all its events; the per-type
    usage, plays and hour are conditional aggregates of the same pass, then
    unpivoted to one row per (type, pair) with at least one play of the type.
    """
    for t in types:
        check_content_type(t)
    aggs = [_pair_language().alias("selectedAudioLanguage")]
    for i, t in enumerate(types):
        cond = F.col("content_type") == F.lit(t)
        aggs += [
            total_usage(cond).alias(f"mou_{i}"),
            stream_count(cond).alias(f"streams_{i}"),
            modal_hour(cond).alias(f"hour_{i}"),
        ]
    wide = clean.groupBy("content_id", "user_id").agg(*aggs)
    per_type = F.array(
        *[
            F.struct(
                F.lit(t).alias("content_type"),
                F.col(f"mou_{i}").alias("mou"),
                F.col(f"streams_{i}").alias("streams"),
                F.col(f"hour_{i}").alias("hour_segment"),
            )
            for i, t in enumerate(types)
        ]
    )
    return (
        wide.select("content_id", "user_id", "selectedAudioLanguage", F.inline(per_type))
        .where(F.col("streams") > 0)
        .select("content_type", *PROFILE_COLUMNS)
    )
