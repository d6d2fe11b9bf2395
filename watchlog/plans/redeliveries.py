"""What later deliveries changed: lines of replaced file copies, and the languages of pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import line_hash
from ..functions.parsing import parse_usage
from ..operators.language import peak_order
from ..schema import SOURCE_KEY
from ..sources.selection import select_event_files


def redelivery_changes(events: DataFrame, files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For each copy of a file that a later delivery replaced: lines kept, lost and added, and usage before and after.

    Equal lines are matched one to one.  Only hashes of lines are compared, counted per
    file first, so no step carries whole lines.
    """
    marked = select_event_files(files.select("folder", "file_name"), start, end)
    kept = marked.where("read").select("file_name", F.col("folder").alias("kept_folder"))
    old = marked.where("reason = 'superseded'").select("folder", "file_name").join(kept, "file_name")
    copies = old.select("folder", "file_name").union(old.select("kept_folder", "file_name")).distinct()
    rows = events.join(copies, ["folder", "file_name"], "left_semi").select("folder", "file_name", line_hash().alias("line"), parse_usage("value").alias("mou"))
    lines = rows.groupBy("folder", "file_name", "line").agg(F.count("*").alias("n"), F.sum("mou").alias("mou"))
    totals = lines.groupBy("folder", "file_name").agg(F.sum("n").alias("lines"), F.sum("mou").alias("mou"))
    now = lines.select("file_name", "line", F.col("folder").alias("kept_folder"), F.col("n").alias("kept_n"))
    same = old.join(lines, ["folder", "file_name"]).join(now, ["file_name", "kept_folder", "line"])
    same = same.groupBy("folder", "file_name").agg(F.sum(F.least("n", "kept_n")).alias("unchanged"))
    found = old.join(same, ["folder", "file_name"], "left")
    for side, folder in (("old", "folder"), ("kept", "kept_folder")):
        own = totals.select(F.col("folder").alias(folder), "file_name", F.col("lines").alias(f"{side}_lines"), F.col("mou").alias(f"{side}_mou"))
        found = found.join(own, [folder, "file_name"], "left")
    found = found.na.fill(0, ["unchanged", "old_lines", "kept_lines", "old_mou", "kept_mou"])
    lost, added = (F.col(f"{side}_lines") - F.col("unchanged") for side in ("old", "kept"))
    return found.select("folder", "file_name", "kept_folder", "unchanged", lost.alias("lost"), added.alias("added"), "old_mou", "kept_mou")


def copies_in_force(files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The file copies that daily runs of a range read, with the dates ``since`` and ``until`` (exclusive, null: for good) in which they do."""
    marked = select_event_files(files.select("folder", "file_name"), start, end).where("reason IN ('read', 'superseded')")
    later = F.lead("folder_date").over(Window.partitionBy("file_name").orderBy("folder_date"))
    return marked.select("folder", "file_name", F.col("folder_date").alias("since"), later.alias("until"))


def pair_language_changes(clean: DataFrame) -> DataFrame:
    """Per date and pair, the pair's language before and after the day was added, where it differs.

    ``clean`` holds the clean events of all copies in force at some time, with ``since``
    and ``until``.  A pair's candidates are first reduced to one for each span of dates,
    so the rows of a pair are as few as its days, and each day's language follows from those.
    """
    best = F.min_by(F.struct(peak_order().alias("rank"), F.col("selectedAudioLanguage").alias("language")), peak_order())
    spans = clean.where(F.col("content_id").isNotNull()).groupBy("content_id", "user_id", "since", "until").agg(best.alias("best"))
    pairs = spans.groupBy("content_id", "user_id").agg(F.collect_list(F.struct("since", "until", "best")).alias("spans")).where(F.size("spans") > 1)
    days = F.array_distinct(F.concat(F.transform("spans", lambda s: s.since), F.array_compact(F.transform("spans", lambda s: s.until))))
    dated = pairs.select("*", F.explode(days).alias("folder_date"))

    def language_on(day: Column) -> Column:
        """The language of the largest play among those in force, and whether there are any."""
        held = F.filter("spans", lambda s: (s.since <= day) & (s.until.isNull() | (s.until > day)))
        return F.struct((F.size(held) > 0).alias("present"), F.array_min(F.filter(F.transform(held, lambda s: s.best), lambda b: b["rank"].isNotNull())).language.alias("language"))

    dated = dated.select("folder_date", "content_id", "user_id", language_on(F.date_sub("folder_date", 1)).alias("old"), language_on(F.col("folder_date")).alias("new"))
    changed = F.col("old.present") & F.col("new.present") & ~F.col("old.language").eqNullSafe(F.col("new.language"))
    return dated.where(changed).select("folder_date", "content_id", "user_id", F.col("old.language").alias("old_language"), F.col("new.language").alias("new_language"))
