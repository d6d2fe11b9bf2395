"""The audio language of a user-title pair: that of its single largest play.

Among a pair's events the one with the largest ``mou`` decides; on equal
``mou`` the earliest in arrival order (folder, then file name, then line
number) wins.  Null usage never wins, so a pair whose usage is all null gets a
null language; ``''`` is an ordinary value and can win.  It is the largest
single event, not the language with the largest total.

Skew: one pair may hold a large share of all rows.  The language is computed
with a partially aggregated ``min_by`` (each map task sends one candidate per
pair to the shuffle), and is joined back to the events with a sort-merge join
whose skewed partitions the adaptive planner splits.  No step puts a whole
pair into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import PAIR_KEY, SOURCE_KEY


def peak_order(mou: str = "mou", arrival: Sequence[str] = SOURCE_KEY) -> Column:
    """Ordering key whose minimum is the pair's largest play, earliest first; null for null usage."""
    return F.when(
        F.col(mou).isNotNull(),
        F.struct((-F.col(mou)).alias("neg_mou"), *[F.col(c) for c in arrival]),
    )


def peak_language_expr(language: str = "selectedAudioLanguage", arrival: Sequence[str] = SOURCE_KEY) -> Column:
    """Aggregate: the language of the group's largest play (null if every usage is null)."""
    return F.min_by(F.col(language), peak_order("mou", arrival))


def agg_peak_language(
    events: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    arrival: Sequence[str] = SOURCE_KEY,
    out: str = "selectedAudioLanguage",
) -> DataFrame:
    """One row per ``keys`` group with the language of its largest play.

    Groups with a null ``content_id`` are kept here; callers that assign
    languages to events give those events null.
    """
    return events.groupBy(*keys).agg(peak_language_expr("selectedAudioLanguage", arrival).alias(out))


def pair_language_table(events: DataFrame, keys: Sequence[str] = PAIR_KEY, arrival: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Pairs with a non-null title and their language, ready to be joined to events."""
    return agg_peak_language(events.where(F.col("content_id").isNotNull()), keys, arrival)


def join_pair_language(events: DataFrame, languages: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Replace each event's own language by its pair's through a many-to-one left join.

    Events without a match (a null ``content_id`` never matches) get null.
    Row count and all other columns are unchanged.
    """
    cols = [c for c in events.columns if c != "selectedAudioLanguage"]
    return events.drop("selectedAudioLanguage").join(languages, list(keys), "left").select(*cols, "selectedAudioLanguage")


def assign_peak_language(events: DataFrame, keys: Sequence[str] = PAIR_KEY, arrival: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Give every event its pair's language, leaving rows and other columns unchanged."""
    return join_pair_language(events, pair_language_table(events, keys, arrival), keys)


def window_peak_usage(events: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Every event with ``max_mou_in_group``, the largest non-null usage of its pair.

    Null ``content_id`` events of one user form one group, so the join is
    null-safe on the title.  The maxima are partially aggregated before the
    shuffle, so a hot pair costs one row per map task.
    """
    maxima = events.groupBy(*keys).agg(F.max("mou").alias("max_mou_in_group"))
    maxima = maxima.select(*[F.col(k).alias(f"group_{k}") for k in keys], "max_mou_in_group")
    cond = [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys]
    return events.join(maxima, cond, "left").select(*events.columns, "max_mou_in_group")


def filter_peak_usage_rows(with_max: DataFrame) -> DataFrame:
    """Events whose usage equals their pair's largest; ties stay, null usage never does."""
    return with_max.where(F.col("mou") == F.col("max_mou_in_group"))
