"""Session helpers: building a session for command-line use and tests, and
locating the shared storage root that jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that skewed shuffle partitions are split
    and small ones coalesced at run time; timestamps are read and shown in UTC.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only
    when a local session names none.  On a cluster executors could not reach
    such a folder, so there the setting is required."""
    master = spark.conf.get("spark.master", "")
    local = master.startswith("local") and not master.startswith("local-cluster")
    current = checkpoint_root(spark, required=not local)
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="marquee-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts below it, so on
    a cluster everything lands on storage every executor can reach.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get(CHECKPOINT_KEY, None)
        if value:
            spark.sparkContext.setCheckpointDir(value)
            value = spark.sparkContext.getCheckpointDir() or value
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return value
