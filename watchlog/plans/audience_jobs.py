"""Jobs on viewers and redeliveries over a directory of Parquet tables, for the reporting month by default."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_event_time
from ..operators.clean import clean_events
from ..schema import SOURCE_KEY
from ..session import fresh_work_dir
from ..sources.selection import range_day_folders
from ..sources.tables import EVENTS_TABLE, load_listing, load_read_set, load_table
from . import audience, erasure, recommendations, redeliveries, returns
from .table_jobs import DEFAULT_END, DEFAULT_START, viewing_profile_job


def timed_events(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Clean events of the range's read set with user, title, usage and UTC time."""
    clean = clean_events(load_read_set(spark, tables_dir, start, end), keep=("ts",), language=False)
    return clean.select("user_id", "content_id", "mou", parse_event_time("ts").alias("event_time"))


def profile_of_titles(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Profile rows of the range that name a title."""
    return viewing_profile_job(spark, tables_dir, start, end).where(F.col("content_id").isNotNull())


def viewing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's viewing sessions: start, end, plays, titles and usage."""
    return audience.viewing_sessions(timed_events(spark, tables_dir))


def also_watched_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each title the ten others with the most similar audience."""
    return audience.also_watched_titles(profile_of_titles(spark, tables_dir).select("user_id", "content_id"))


def viewer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in each week, how many watch again in each later week."""
    return audience.viewer_retention(timed_events(spark, tables_dir))


def rolling_active_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active viewers for each date."""
    return audience.rolling_active_viewers(timed_events(spark, tables_dir), DEFAULT_START, DEFAULT_END)


def concurrent_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local hour the most plays running at once, when, and the minutes watched."""
    return audience.concurrent_plays(timed_events(spark, tables_dir))


def language_switch_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose titles were watched in different languages."""
    return audience.language_switch_users(profile_of_titles(spark, tables_dir))


def redelivery_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each file copy that a later delivery replaced."""
    events = load_table(spark, tables_dir, EVENTS_TABLE).where(F.col("folder").isin(range_day_folders(DEFAULT_START, DEFAULT_END)))
    return redeliveries.redelivery_changes(events, load_listing(spark, tables_dir), DEFAULT_START, DEFAULT_END)


def pair_language_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the pairs whose language changed when that day's deliveries were added."""
    copies = redeliveries.copies_in_force(load_listing(spark, tables_dir), DEFAULT_START, DEFAULT_END)
    events = load_table(spark, tables_dir, EVENTS_TABLE).where(F.col("folder").isin(range_day_folders(DEFAULT_START, DEFAULT_END)))
    clean = clean_events(events.join(copies, ["folder", "file_name"]), keep=(*SOURCE_KEY, "since", "until"))
    return redeliveries.pair_language_changes(clean)


LEARNED_UNTIL = dt.date(2024, 3, 21)


def _viewers(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    return profile_of_titles(spark, tables_dir, start, end).select("user_id", "content_id")


def recommended_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titles for each user that they are likely to watch next, learned from three weeks."""
    viewers = _viewers(spark, tables_dir, DEFAULT_START, LEARNED_UNTIL)
    return recommendations.recommend_titles(viewers, recommendations.title_affinities(viewers))


def recommendation_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many titles that users took up in the following week were recommended, beside what the most-watched titles find."""
    viewers = _viewers(spark, tables_dir, DEFAULT_START, LEARNED_UNTIL)
    later = _viewers(spark, tables_dir, LEARNED_UNTIL + dt.timedelta(days=1), DEFAULT_END)
    affinities = recommendations.title_affinities(viewers)
    judged = [
        recommendations.new_pairs_found(recommendations.recommend_titles(viewers, model), viewers, later).select(F.lit(name).alias("recommended_by"), "new_pairs", "found")
        for name, model in (("learned preference", affinities), ("most watched", affinities.limit(0)))
    ]
    return judged[0].union(judged[1])


def _dated_events(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    return clean_events(load_read_set(spark, tables_dir, start, end), keep=("folder_date",), language=False).select("user_id", "folder_date")


def viewer_return_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's chance to watch again in the week after the three weeks learned from."""
    return returns.forecast_returns(_dated_events(spark, tables_dir, DEFAULT_START, LEARNED_UNTIL), LEARNED_UNTIL)


def return_forecast_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of the return forecast in the following week, beside that of one constant chance for all."""
    later = _dated_events(spark, tables_dir, LEARNED_UNTIL + dt.timedelta(days=1), DEFAULT_END)
    return returns.forecast_error(viewer_return_forecast_job(spark, tables_dir), later)


ACTIVE_SINCE = dt.date(2024, 3, 22)


def erase_inactive_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept and erased per file copy when viewers not seen since the cut-off date are erased."""
    return erasure.erase_inactive_viewers(load_table(spark, tables_dir, EVENTS_TABLE), ACTIVE_SINCE, fresh_work_dir(spark, "erasure"))
