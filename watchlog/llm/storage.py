"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost, and values such as generated ids stay as they were written.
    """
    return _written(df, fresh_work_dir(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted when the block ends.

    What the block returns must not read them any more, so its result has to be stored itself.
    """
    made = []

    def keep_for_now(df: DataFrame, name: str) -> DataFrame:
        made.append(fresh_work_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield keep_for_now
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
