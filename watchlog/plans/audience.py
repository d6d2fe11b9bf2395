"""What viewers do over time and which titles they share.

All functions take clean events (with ``event_time``, the UTC time) or profile
rows, and keep every row: very active accounts are split or reduced before any
step that works per user or per title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import shift_to_local_time

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MINUTE, HOUR = 60_000_000, 3_600_000_000
#: Titles of one user that are paired one by one; the pairs of a user with more are not listed.
TITLES_AT_ONCE = 1000
DAY_MINUTES = 1440


def micros(time: Column) -> Column:
    """Microseconds from 1970 to a time without zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), time)


def slot_of(moment: Column, length: int) -> Column:
    """Number of the slot of ``length`` microseconds that holds a moment."""
    return ((moment - F.pmod(moment, F.lit(length))) / length).cast("long")


def viewing_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's plays; one ends where the next play is more than ``gap_minutes`` later.

    Plays of a user within one slot of the clock as long as the gap always belong
    together, so slots are aggregated first.  What is put in order per user is one
    row per slot with plays, however many plays there are.
    """
    slot = slot_of(micros(F.col("event_time")), gap_minutes * MINUTE)
    plays = clean.withColumn("slot", slot).groupBy("user_id", "slot", "content_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("plays"), F.sum("mou").alias("mou")
    )
    slots = plays.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES")), F.col("first"))
    slots = slots.withColumn("starts", starts).select("user_id", "slot", F.last("starts", ignorenulls=True).over(in_order).alias("start"))
    return plays.join(slots, ["user_id", "slot"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"),
        F.sum("plays").alias("plays"),
        F.count_distinct("content_id").alias("titles"),
        F.coalesce(F.sum("mou"), F.lit(0.0)).alias("total_mou"),
    ).select(
        "user_id",
        shift_to_local_time(F.col("start")).alias("session_start"),
        shift_to_local_time(F.col("end")).alias("session_end"),
        "plays",
        "titles",
        "total_mou",
    )


def _pair(x: Column, y: Column, both: Column, one: int) -> list[Column]:
    """Two titles as ``a < b`` with the viewers of each, the common ones with very many titles, and ``one`` further."""
    first = x["content_id"] < y["content_id"]
    side = lambda field, yes, no: F.when(first, yes[field]).otherwise(no[field])
    return [
        side("content_id", x, y).alias("a"),
        side("content_id", y, x).alias("b"),
        side("n", x, y).alias("viewers_a"),
        side("n", y, x).alias("viewers_b"),
        both.alias("both"),
        F.lit(one).alias("one"),
    ]


def title_overlaps(viewers: DataFrame, most: int) -> DataFrame:
    """Titles ``a < b`` with common viewers: how many, ``common``, and the viewers of each, ``viewers_a`` and ``viewers_b``.

    ``viewers`` has one row per user and title.  Every pair is there that is among the
    ``most`` best of one of its titles, by any measure that rises with the common viewers
    and falls with those of the other title, equals in order of their titles.

    The titles of most users are paired one by one.  The pairs of a user with more than
    ``TITLES_AT_ONCE`` would grow with the square of these.  Such users count in every
    pair, but list none: among the titles that share equally many of them with a given
    one, only those with the fewest viewers can be among its best.
    """
    users = viewers.groupBy("user_id").agg(F.count("*").alias("titles"))
    told = viewers.join(users.where("titles > 1"), "user_id")
    avid = F.col("titles") > TITLES_AT_ONCE
    held = told.where(avid).groupBy("content_id").agg(F.array_sort(F.collect_list(F.xxhash64("user_id"))).alias("held"))
    titles = viewers.groupBy("content_id").agg(F.count("*").alias("n")).join(held, "content_id", "left")
    titles = titles.withColumn("held", F.coalesce("held", F.array().cast("array<bigint>")))

    lists = told.where(~avid).join(titles, "content_id").groupBy("user_id").agg(F.collect_list(F.struct("content_id", "n", "held")).alias("own"))
    pairs = lists.select(F.explode("own").alias("x"), "own").select("x", F.explode("own").alias("y")).where("x.content_id < y.content_id")
    listed = pairs.select(*_pair(F.col("x"), F.col("y"), F.size(F.array_intersect("x.held", "y.held")), 1))

    # Titles with the same avid viewers stand for each other, those with the fewest viewers first.
    shared = titles.where("size(held) > 0")
    fewest = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("n", "content_id")) <= most + 1
    first = shared.withColumn("first", fewest("held")).where("first").drop("first")
    sets = shared.select("held").distinct().select("held", F.explode("held").alias("user"))
    met = sets.join(sets.select(F.col("held").alias("other"), "user"), "user").groupBy("held", "other").agg(F.count("*").cast("int").alias("both"))
    best = met.join(first.withColumnRenamed("held", "other"), "other").withColumn("first", fewest("held", "both")).where("first")
    best = best.select("held", "both", F.struct("content_id", "n").alias("y"))
    implied = shared.select("held", F.struct("content_id", "n").alias("x")).join(best, "held").where("x.content_id != y.content_id")
    implied = implied.select(*_pair(F.col("x"), F.col("y"), F.col("both"), 0))

    keys = ("a", "b", "viewers_a", "viewers_b", "both")
    counted = listed.union(implied).groupBy(*keys).agg(F.sum("one").alias("one"))
    return counted.select("a", "b", (F.col("one") + F.col("both")).alias("common"), "viewers_a", "viewers_b")


def also_watched_titles(viewers: DataFrame, most: int = 10) -> DataFrame:
    """For each title the ``most`` others whose audience is most similar to its own: common viewers over those of either."""
    overlaps = title_overlaps(viewers, most).withColumn("similarity", F.col("common") / (F.col("viewers_a") + F.col("viewers_b") - F.col("common")))
    both = F.array(*[F.struct(F.col(x).alias("content_id"), F.col(y).alias("related_content_id")) for x, y in (("a", "b"), ("b", "a"))])
    related = overlaps.select(F.inline(both), F.col("common").alias("common_viewers"), "similarity")
    best_first = Window.partitionBy("content_id").orderBy(F.desc("similarity"), "related_content_id")
    ranked = related.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.select("content_id", "rank", "related_content_id", "common_viewers", "similarity")


def viewer_retention(clean: DataFrame) -> DataFrame:
    """Per week of first play and later week: how many of the users first seen in the one play in the other."""
    week = F.date_trunc("week", shift_to_local_time(F.col("event_time"))).cast("date")
    users = clean.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week_start"))
    counts = active.groupBy("cohort_week", "week_start").agg(F.count("*").alias("viewers"))
    size = F.max(F.when(F.col("cohort_week") == F.col("week_start"), F.col("viewers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_viewers", size).select(
        "cohort_week", "week_start", "cohort_viewers", "viewers", (F.col("viewers") / F.col("cohort_viewers")).alias("retention")
    )


def rolling_active_viewers(clean: DataFrame, start: dt.date, end: dt.date, week: int = 7, month: int = 28) -> DataFrame:
    """Exact distinct users per date of a range, and in the ``week`` and ``month`` dates that end with it.

    A user counts for a date by how long ago they last played, so each user has one row per
    date, whatever the window.
    """
    days = clean.select("user_id", F.to_date(shift_to_local_time(F.col("event_time"))).alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    until = F.least(F.date_add("day", month - 1), F.date_sub(next_day, 1), F.lit(end))
    seen = days.withColumn("until", until).where(F.col("until") >= F.greatest("day", F.lit(start)))
    seen = seen.select("day", F.explode(F.sequence(F.greatest("day", F.lit(start)), "until")).alias("activity_date"))
    ago = F.datediff("activity_date", "day")
    counts = seen.groupBy("activity_date").agg(
        F.count_if(ago == 0).alias("daily_viewers"), F.count_if(ago < week).alias("weekly_viewers"), F.count("*").alias("monthly_viewers")
    )
    dates = clean.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("activity_date"))
    filled = dates.join(counts, "activity_date", "left").na.fill(0)
    return filled.withColumn("stickiness", F.when(F.col("monthly_viewers") > 0, F.col("daily_viewers") / F.col("monthly_viewers")))


def concurrent_plays(clean: DataFrame) -> DataFrame:
    """Per local hour: the most plays running at one moment, the first such moment, and the minutes watched.

    Plays last ``mou`` minutes; those of no length or above a day are left out.  Starts and
    ends are counted per minute first: the plays running as a minute begins follow from one
    small row per minute, and the moments within a minute are looked at by themselves.
    """
    begin = micros(shift_to_local_time(F.col("event_time")))
    plays = clean.where((F.col("mou") > 0) & (F.col("mou") <= DAY_MINUTES)).select(
        begin.alias("begin"), (begin + F.round(F.col("mou") * MINUTE).cast("long")).alias("end")
    )
    turns = plays.select(F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("begin", 1), ("end", -1))])))
    turns = turns.groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", slot_of(F.col("at"), MINUTE))
    minutes = turns.groupBy("minute").agg(F.sum("change").alias("change"))
    minutes = minutes.select("minute", (F.sum("change").over(Window.orderBy("minute")) - F.col("change")).alias("before"))
    within = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    levels = turns.join(minutes, "minute").select(slot_of(F.col("at"), HOUR).alias("hour"), "at", (F.col("before") + within).alias("level"))

    hours = F.sequence(slot_of(F.col("begin"), HOUR), slot_of(F.col("end") - 1, HOUR))
    opens = F.col("hour") * HOUR
    watched = plays.where("end > begin").select("begin", "end", F.explode(hours).alias("hour")).groupBy("hour").agg(
        F.sum(F.least("end", opens + HOUR) - F.greatest("begin", opens)).alias("watched"), F.count_if(F.col("begin") <= opens).alias("level")
    )
    moments = levels.unionByName(watched.select("hour", opens.alias("at"), "level"))
    peaks = moments.groupBy("hour").agg(F.max(F.struct("level", (-F.col("at")).alias("back"))).alias("peak"))
    time = lambda moment: F.timestamp_add("MICROSECOND", moment, F.expr(EPOCH))
    return watched.join(peaks, "hour").select(
        time(opens).alias("hour_start"),
        F.col("peak.level").alias("peak_plays"),
        time(-F.col("peak.back")).alias("peak_time"),
        (F.col("watched") / MINUTE).alias("watched_minutes"),
    )


def language_switch_users(profile: DataFrame) -> DataFrame:
    """Users whose titles were watched in different languages, told apart without case and outer spaces, with these."""
    known = profile.where(F.col("content_id").isNotNull()).select("user_id", F.lower(F.trim("selectedAudioLanguage")).alias("language")).where("language != ''")
    users = known.groupBy("user_id").agg(F.array_sort(F.collect_set("language")).alias("languages"), F.count("*").alias("titles"))
    return users.where(F.size("languages") > 1)
