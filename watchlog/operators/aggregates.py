"""Per-group aggregates of clean events.

Groups are exact text: case and spaces make different users and titles, and a
null ``content_id`` forms one group per user.  Every aggregate here is
partially computed before the shuffle, so a hot group costs one small buffer
per map task rather than one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_GROUP = ("content_id", "user_id")


def total_usage(cond: Column | None = None) -> Column:
    """Sum of non-null usage (of rows meeting ``cond``), 0.0 when there is none."""
    mou = F.col("mou") if cond is None else F.when(cond, F.col("mou"))
    return F.coalesce(F.sum(mou), F.lit(0.0))


def stream_count(cond: Column | None = None) -> Column:
    """Number of plays (rows meeting ``cond``) as a double; null usage and repeats count."""
    return (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("double")


def modal_hour(cond: Column | None = None, hour: str = "hour_segment") -> Column:
    """Most frequent hour among plays (meeting ``cond``), counted by plays; smallest hour on a tie.

    Spark's ``mode`` keeps one counter per distinct hour, at most 24 per group.
    """
    h = F.col(hour) if cond is None else F.when(cond, F.col(hour))
    return F.mode(h, True)


def agg_total_usage(events: DataFrame, keys: Sequence[str] = PROFILE_GROUP) -> DataFrame:
    return events.groupBy(*keys).agg(total_usage().alias("mou"))


def agg_stream_count(events: DataFrame, keys: Sequence[str] = PROFILE_GROUP) -> DataFrame:
    return events.groupBy(*keys).agg(stream_count().alias("streams"))


def agg_modal_hour(events: DataFrame, keys: Sequence[str] = PROFILE_GROUP) -> DataFrame:
    return events.groupBy(*keys).agg(modal_hour().alias("hour_segment"))


def agg_hour_list(events: DataFrame, keys: Sequence[str] = PROFILE_GROUP) -> DataFrame:
    """Every play's hour per group, repeats kept, ascending.

    Plays are first counted per (group, hour), so at most 24 small rows per
    group reach the final step, which expands them into the ordered list.
    """
    per_hour = events.groupBy(*keys, "hour_segment").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("hour_segment", "n"))),
                lambda s: F.array_repeat(s["hour_segment"], s["n"].cast("int")),
            )
        ).alias("hours")
    )
