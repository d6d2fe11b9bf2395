"""Usage summaries over clean events and viewing profiles.

Distinct viewer and title counts are exact.  Spark plans a single distinct
aggregate as two partially aggregated stages (first on the group and the
distinct value, then on the group), so a hot title is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregates import modal_hour, total_usage
from ..operators.language import agg_peak_language, pair_language_table
from ..schema import PAIR_KEY


def _plays():
    return F.count(F.lit(1)).alias("plays")


def title_usage_summary(clean: DataFrame) -> DataFrame:
    """Per non-null title: distinct viewers, plays and total usage."""
    return (
        clean.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.count_distinct("user_id").alias("viewers"), _plays(), total_usage().alias("total_mou"))
    )


def user_usage_summary(clean: DataFrame) -> DataFrame:
    """Per user: distinct non-null titles, plays, total usage and most common local hour."""
    return clean.groupBy("user_id").agg(
        F.count_distinct("content_id").alias("titles"),
        _plays(),
        total_usage().alias("total_mou"),
        modal_hour().alias("hour_segment"),
    )


def hourly_usage(clean: DataFrame) -> DataFrame:
    """Per local hour: plays, total usage and distinct viewers."""
    return clean.groupBy("hour_segment").agg(
        _plays(), total_usage().alias("total_mou"), F.count_distinct("user_id").alias("viewers")
    )


def content_type_usage(clean: DataFrame) -> DataFrame:
    """Per content type as written: plays, usage, distinct viewers and distinct titles."""
    return clean.groupBy("content_type").agg(
        _plays(),
        total_usage().alias("total_mou"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_distinct("content_id").alias("titles"),
    )


def audio_language_usage(clean: DataFrame) -> DataFrame:
    """Per own audio language ('' and null are values of their own): plays, usage, viewers."""
    return clean.groupBy("selectedAudioLanguage").agg(
        _plays(), total_usage().alias("total_mou"), F.count_distinct("user_id").alias("viewers")
    )


def user_peak_language(clean: DataFrame) -> DataFrame:
    """Per user, the own language of their single largest play across all titles."""
    return agg_peak_language(clean, keys=("user_id",))


def usage_per_play(profile: DataFrame) -> DataFrame:
    """Average usage per play of each profile row."""
    return profile.select("content_id", "user_id", (F.col("mou") / F.col("streams")).alias("avg_mou"))


def peak_language_distribution(profile: DataFrame) -> DataFrame:
    """Per title and pair language: number of pairs and their share of the title's pairs.

    The per-title total is a window over the already aggregated
    (title, language) rows, which hold at most one row per language.
    """
    counts = (
        profile.where(F.col("content_id").isNotNull())
        .groupBy("content_id", "selectedAudioLanguage")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    total = F.sum("pairs").over(Window.partitionBy("content_id"))
    return counts.withColumn("share", F.col("pairs") / total)


def language_override_events(clean: DataFrame) -> DataFrame:
    """Clean events whose own language differs from their pair's (null-aware comparison).

    The event keeps its own language and receives the pair's through one left
    join, so both sit on the same row without a second join on the source line.
    """
    pair = pair_language_table(clean).withColumnRenamed("selectedAudioLanguage", "pair_language")
    joined = clean.withColumnRenamed("selectedAudioLanguage", "own_language").join(pair, list(PAIR_KEY), "left")
    return joined.where(~F.col("own_language").eqNullSafe(F.col("pair_language"))).select(
        "folder", "file_name", "line_no", "user_id", "content_id", "own_language", "pair_language"
    )


def weekly_title_trend(clean: DataFrame) -> DataFrame:
    """Per title and 7-day block: viewers, plays, usage, and the change in plays against the title's previous block.

    ``clean`` carries the block start as ``period``.  The change is a window
    over the already aggregated rows of a title, at most one per block.
    """
    weekly = (
        clean.where(F.col("content_id").isNotNull())
        .groupBy("content_id", F.col("period").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("viewers"), _plays(), total_usage().alias("total_mou"))
    )
    previous = F.lag("plays").over(Window.partitionBy("content_id").orderBy("week_start"))
    return weekly.withColumn("plays_change", F.col("plays") - previous)
