"""Session settings and shared working folders.

All times in the order data are UTC, so every entry point pins the session
time zone. Intermediate tables and streaming checkpoints live under the
shared folder that the cluster names in ``spark.checkpoint.dir``; a folder
of our own is only chosen when that setting is unset (local runs, tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on.

    Besides UTC and adaptive execution this makes sure the SparkContext has
    a checkpoint folder (the shared one), which ``DataFrame.checkpoint()``
    needs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    shared_root(spark)
    return spark


def build_session(app_name: str = "orderlake", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings used by the jobs."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set on a local session, a new private folder is created
    and registered as the context's checkpoint folder; on a cluster the
    setting is required, since a machine-local folder would not be shared.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="orderlake-")
        context.setCheckpointDir(root)
    elif not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"
