"""Session helpers: a tuned SparkSession and the shared folder for written state.

Jobs that write tables (stand-in files, incremental state, streaming sinks and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  The setting is read
from the session; without it the warehouse folder is used, which a cluster has
to keep on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "watchlog") -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Adaptive execution coalesces small shuffle partitions, turns joins with a
    small measured side into broadcasts and splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written state.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) names it;
    without one, the session's warehouse folder, which a cluster keeps on
    shared storage, is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
