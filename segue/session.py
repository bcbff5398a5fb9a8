"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "segue", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that joins switch to broadcast only after the real size of a side
    has been measured, skewed join partitions are split, and small shuffle partitions
    are coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only a local-mode session without one gets a private temporary
    folder, because there the local disk is the only disk.  A cluster session without
    the setting is an error: a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="segue-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"segue-{name}-{uuid.uuid4().hex[:12]}")
