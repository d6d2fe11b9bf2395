"""Titles that users are likely to watch next.

The model is learned from who watched what: each title's number of viewers, and for
each title the others that share more of its viewers than chance would have it.  A
user's preference for a title is the logarithm of its viewers plus what the user's own
titles say for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .audience import title_overlaps

#: Titles that a title speaks for, those with the highest lift.
NEIGHBOURS = 50
#: Common viewers added to those found and those expected, so that a few say little.
PRIOR_VIEWERS = 10


def title_affinities(viewers: DataFrame) -> DataFrame:
    """``content_id, related_content_id, lift``: the log of common viewers over those expected by chance, where above 0."""
    users = viewers.select("user_id").distinct().count()
    expected = F.col("viewers_a") * F.col("viewers_b") / max(users, 1)
    lifted = title_overlaps(viewers, NEIGHBOURS).withColumn("lift", F.log((F.col("common") + PRIOR_VIEWERS) / (expected + PRIOR_VIEWERS))).where("lift > 0")
    both = F.array(*[F.struct(F.col(x).alias("content_id"), F.col(y).alias("related_content_id")) for x, y in (("a", "b"), ("b", "a"))])
    best_first = Window.partitionBy("content_id").orderBy(F.desc("lift"), "related_content_id")
    ranked = lifted.select(F.inline(both), "lift").withColumn("place", F.row_number().over(best_first))
    return ranked.where(F.col("place") <= NEIGHBOURS).drop("place")


def recommend_titles(viewers: DataFrame, affinities: DataFrame, most: int = 10) -> DataFrame:
    """For each user the ``most`` titles with the highest score among those not watched: user_id, rank, content_id, score.

    ``viewers`` has one row per user and title.  Only titles that the user's own ones speak
    for, and the most watched ones, can rank high enough, so no others are scored: among
    the first ``most`` plus as many as the user has watched, enough are new to the user.
    """
    by_viewers = Window.orderBy(F.desc("n"), "content_id")
    titles = viewers.groupBy("content_id").agg(F.count("*").alias("n")).withColumn("place", F.row_number().over(by_viewers))
    users = viewers.groupBy("user_id").agg(F.count("*").alias("watched"))
    popular = users.select("user_id", "watched", F.explode(F.sequence(F.lit(1), (F.col("watched") + most).cast("int"))).alias("place"))
    popular = popular.join(titles, "place").select("user_id", "watched", F.array("place").alias("place"), F.array("n").alias("n"), F.array(F.lit(0.0)).alias("lift"))

    # What each title says stays one row per viewer until all rows of a user are together.
    related = affinities.join(titles.withColumnRenamed("content_id", "related_content_id"), "related_content_id")
    related = related.groupBy("content_id").agg(F.collect_list(F.struct("place", "n", "lift")).alias("related"))
    says = titles.join(related, "content_id", "left").withColumn("related", F.coalesce("related", F.array()))
    # A watched title speaks against itself without limit.
    itself = {"place": F.col("place"), "n": F.col("n"), "lift": F.lit(float("-inf"))}
    says = says.select("content_id", *[F.array_append(F.col("related")[c], own).alias(c) for c, own in itself.items()])
    spoken_for = viewers.join(users, "user_id").join(says, "content_id").select("user_id", "watched", "place", "n", "lift")

    heard = popular.union(spoken_for).repartition("user_id").select("user_id", "watched", F.inline(F.arrays_zip("place", "n", "lift")))
    fresh = heard.groupBy("user_id", "watched", "place", "n").agg(F.sum("lift").alias("lift")).where(F.col("lift") > float("-inf"))
    scored = fresh.withColumn("score", F.log("n") + F.col("lift") / F.sqrt("watched"))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most).select("user_id", "rank", "place", "score")
    return ranked.join(titles.select("place", "content_id"), "place").select("user_id", "rank", "content_id", "score")


def new_pairs_found(recommended: DataFrame, viewers: DataFrame, later: DataFrame) -> DataFrame:
    """How many pairs of ``later`` that are not in ``viewers``, though their user and title are, are recommended: one row, ``new_pairs`` and ``found``."""
    new = later.join(viewers, ["user_id", "content_id"], "left_anti")
    for key in ("user_id", "content_id"):
        new = new.join(viewers.select(key), key, "left_semi")
    hits = recommended.select("user_id", "content_id", F.lit(1).alias("hit"))
    return new.join(hits, ["user_id", "content_id"], "left").agg(F.count("*").alias("new_pairs"), F.count("hit").alias("found"))
