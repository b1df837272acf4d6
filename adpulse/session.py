"""Session settings and the shared state folder.

Jobs that keep state (streaming checkpoints, landed tables, saved indexes)
write under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering of timestamps, adaptive
# execution (runtime coalescing, skew-join splitting, broadcast conversion
# from measured sizes) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state, from ``spark.checkpoint.dir``.

    When neither the setting nor a checkpoint folder of the session exists,
    a subfolder of ``spark.sql.warehouse.dir`` serves, in every deploy mode:
    saved tables already have to be shared there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` once under the shared checkpoint folder and continue from
    the saved rows, so that later reads and lost executors do not recompute it.

    Spark deletes the files when the result is no longer referenced
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared state root.

    Runs that must start from empty state (a whole-log replay) take a new
    folder each time; a long-running job that resumes passes its own fixed
    folder instead.
    """
    return os.path.join(checkpoint_root(spark), "adpulse", "runs", job, uuid.uuid4().hex)
