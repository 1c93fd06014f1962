"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  driver_memory: str = "4g") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    In local mode the driver's memory is all there is; it counts only if no
    session runs yet.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables under it. On a cluster the
    setting must be supplied; only a local-mode session without it gets a
    fresh temporary folder, so single-machine runs and tests work too.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="tessera-")
        try:
            spark.conf.set(CHECKPOINT_KEY, value)
        except Exception:
            pass  # a core setting some deployments lock; the context setting below still applies
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
