"""Session defaults the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pegboard",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A SparkSession with UTC session time, AQE and skew-join handling on.

    On a cluster pass ``master=None`` and let the launcher choose; the shuffle
    partition count then follows AQE's coalescing from the configured default.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def freeze(df, spark: SparkSession | None = None):
    """Pin ``df`` so every later step reads the same rows, computed once.

    With a shared checkpoint folder configured (``spark.checkpoint.dir``),
    the rows are written there and the lineage is cut, so a lost executor
    never forces a recomputation of the upstream jobs. Without one, the rows
    are persisted to executor memory and local disk; a lost block is then
    recomputed from the immutable input files, which yields the same rows.
    Either way downstream plans start from the frozen rows instead of
    re-planning the whole upstream lineage.
    """
    spark = spark or df.sparkSession
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files a job writes for itself (stream checkpoints, states).

    Under the shared checkpoint folder when the session names one, so every
    executor and a restarted driver see it; in local mode, where there is one
    machine, otherwise a new temporary folder.
    """
    root = checkpoint_dir(spark)
    if root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=f"{name}-")
