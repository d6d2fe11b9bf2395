"""How likely viewers are to watch again, learned from their habits.

The model is a logistic regression fitted by Spark on one row per viewer: habits up to a
day, and whether the viewer came back within the following week.  The same habits, taken
a week later, then give each viewer's chance for the week to come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
#: Days whose activity counts as a habit.
HABIT_DAYS = 14
HABITS = ["away", "active_days", "recent_days", "seen_once", "plays"]


def viewer_habits(clean: DataFrame, until: dt.date) -> DataFrame:
    """One row per user seen up to ``until``, by ``folder_date``: days away, days active, and plays.

    Days are counted back from ``until``, so habits taken at different dates compare.
    """
    days = clean.where(F.col("folder_date") <= F.lit(until)).groupBy("user_id", "folder_date").agg(F.count("*").alias("plays"))
    ago = F.datediff(F.lit(until), "folder_date")
    active = F.count_if(ago < HABIT_DAYS)
    return days.groupBy("user_id").agg(
        F.min(ago).cast("double").alias("away"),
        F.log1p(active).alias("active_days"),
        F.log1p(F.count_if(ago < WEEK)).alias("recent_days"),
        (active <= 1).cast("double").alias("seen_once"),
        F.log1p(F.coalesce(F.sum(F.when(ago < HABIT_DAYS, F.col("plays"))), F.lit(0))).alias("plays"),
    )


def with_return(viewers: DataFrame, later: DataFrame) -> DataFrame:
    """``viewers`` with ``returned``: 1.0 if the user is among the events ``later``, else 0.0."""
    back = later.select("user_id").distinct().withColumn("returned", F.lit(1.0))
    return viewers.join(back, "user_id", "left").na.fill(0.0, ["returned"])


def forecast_returns(clean: DataFrame, until: dt.date) -> DataFrame:
    """``user_id, return_probability``: the chance to watch in the week after ``until``, for every user seen up to then.

    ``clean`` holds clean events with their ``folder_date``.  The week that ends with
    ``until`` serves as outcome for learning.  Without users before that week nothing can be
    learned, and every chance is 0.5.
    """
    before = until - dt.timedelta(days=WEEK)
    week = clean.where((F.col("folder_date") > F.lit(before)) & (F.col("folder_date") <= F.lit(until)))
    known = with_return(viewer_habits(clean, before), week)
    viewers = viewer_habits(clean, until)
    if known.isEmpty():
        return viewers.select("user_id", F.lit(0.5).alias("return_probability"))
    steps = [VectorAssembler(inputCols=HABITS, outputCol="habits"), LogisticRegression(featuresCol="habits", labelCol="returned", regParam=0.001)]
    model = Pipeline(stages=steps).fit(known)
    return model.transform(viewers).select("user_id", vector_to_array("probability")[1].alias("return_probability"))


def forecast_error(forecast: DataFrame, later: DataFrame) -> DataFrame:
    """One row: ``viewers``, those who ``returned``, and the mean squared ``error`` beside ``constant_error``, that of giving all the true share."""
    share = F.avg("returned")
    return with_return(forecast, later).agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("returned") == 1).alias("returned"),
        F.avg(F.pow(F.col("return_probability") - F.col("returned"), 2)).alias("error"),
        (share * (1 - share)).alias("constant_error"),
    )
