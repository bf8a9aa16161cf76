"""Session settings and the shared folder where jobs write their outputs.

Jobs write their tables under a workspace folder. It comes from the session
setting ``tillsight.workspace`` when present, else from a ``tillsight`` folder
inside the checkpoint directory the cluster names in ``spark.checkpoint.dir``.
Both are shared storage on a cluster, so outputs and checkpoints survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tillsight.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set up when needed.

    On a cluster the directory must be configured; a local session without
    one gets a fresh private folder, which is what tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="tillsight-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs (shared storage)."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/tillsight"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark), *parts])


def fresh_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
