"""Erasing viewers from every delivered file copy, as rules on keeping personal data demand.

Lines are counted per copy and viewer first, which tells both who is inactive and which
copies lose lines.  Only those copies are written anew; all others stay where they are.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Folders of any delivery slot of a day; they show when a viewer was last seen.
DELIVERY_FOLDER_PATTERN = r"^temp_([0-9]{8})_[0-9]{5}\z"
COPY = ["folder", "file_name"]


def viewer_of(userid: str) -> Column:
    """The viewer a user id names: outer spaces and the case of A-Z make no difference."""
    return F.translate(F.trim(userid), string.ascii_uppercase, string.ascii_lowercase)


def seen_since(folder: str, cutoff: dt.date) -> Column:
    """Whether a folder is a delivery of ``cutoff`` or a later day."""
    day = F.when(F.col(folder).rlike(DELIVERY_FOLDER_PATTERN), F.try_to_date(F.regexp_extract(folder, DELIVERY_FOLDER_PATTERN, 1), "yyyyMMdd"))
    return F.coalesce(day >= F.lit(cutoff), F.lit(False))


def erase_inactive_viewers(events: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Erase all lines of viewers without a line in a delivery since ``cutoff``; lines without a user stay.

    Writes two tables under ``path``, which must be new: ``copies`` with ``kept_lines`` and
    ``erased_lines`` of every file copy, those that become empty included, and ``rewritten``
    with the kept lines of the copies that lose any.  Returns ``copies``.
    """
    spark = events.sparkSession
    lines = events.groupBy(*COPY, viewer_of("userid").alias("viewer")).agg(F.count("*").alias("lines"))
    inactive = lines.where("viewer IS NOT NULL").groupBy("viewer").agg(F.max(seen_since("folder", cutoff)).alias("active")).where("NOT active").select("viewer")
    inactive.write.parquet(f"{path}/inactive")
    inactive = spark.read.parquet(f"{path}/inactive")

    marked = lines.join(inactive.withColumn("erased", F.lit(True)), "viewer", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("lines"))), F.lit(0))
    marked.groupBy(*COPY).agg(count(~F.col("erased")).alias("kept_lines"), count(F.col("erased")).alias("erased_lines")).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")

    touched = events.join(copies.where("erased_lines > 0").select(*COPY), COPY, "left_semi")
    touched.join(inactive, viewer_of("userid") == inactive["viewer"], "left_anti").write.parquet(f"{path}/rewritten")
    return copies


def after_erasure(events: DataFrame, path: str) -> DataFrame:
    """The table with the copies that :func:`erase_inactive_viewers` wrote anew under ``path`` in place of the old ones."""
    spark = events.sparkSession
    touched = spark.read.parquet(f"{path}/copies").where("erased_lines > 0").select(*COPY)
    return events.join(touched, COPY, "left_anti").unionByName(spark.read.parquet(f"{path}/rewritten"))
