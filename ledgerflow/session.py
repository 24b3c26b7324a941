"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerflow", driver_memory: str = "8g"
) -> SparkSession:
    """Session with adaptive execution on, for local runs and tests.

    On a cluster, submit with the cluster's own settings instead; nothing in the
    library depends on the values set here.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Python call-site capture costs several JVM round trips per column expression;
        # the export builds thousands of them, so it is off here.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The export checkpoints several tables per run (and per micro-batch when streaming);
        # let the context cleaner remove checkpoint files once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only if none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used when present. Only a local session (``local[...]`` master) falls back
    to a private temporary folder; on a cluster a machine-local folder would not
    survive the loss of an executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on storage every executor shares (HDFS, S3, ...)"
        )
    local = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def shared_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's side outputs."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "ledgerflow-out", f"{name}-{uuid.uuid4().hex[:12]}")
