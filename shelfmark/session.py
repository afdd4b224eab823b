"""Spark session settings used by every job, and the shared checkpoint folder.

The settings turn on adaptive query execution (runtime coalescing of shuffle
partitions, skew-join splitting and runtime broadcast choice, which is Spark's own
size-checked broadcast), fix the session time zone to UTC and keep ANSI mode on so
bad casts and divisions raise instead of silently producing nulls.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shelfmark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master`` is left to ``spark-submit`` when None. ``conf`` entries override the
    defaults, e.g. ``spark.sql.shuffle.partitions`` sized for the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` or, where that is not set, from the folder
    given to ``setCheckpointDir``. On a cluster one of the two must name a shared folder;
    a local-mode session without either gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        context.setCheckpointDir(root)
        return root
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-checkpoints-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the checkpoint folder and read again, for results that several
    later steps use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def work_partitions(spark: SparkSession) -> int:
    """Partition count for shuffles whose output is much larger than their input
    (pair joins, block products): ``spark.sql.shuffle.partitions``, which the user
    sizes for the cluster. An explicit count is not coalesced by adaptive execution,
    which would otherwise shrink a small input to one task before it explodes."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
