"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write intermediate or result files put them under the folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, object store); a machine-local temporary folder is only used when the
session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "rowsmith", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on, UTC clocks and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small shuffles stay split over the local cores instead of coalescing into one
        # task, which matters for sort- and window-heavy stages on one machine.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for files that jobs write: ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh folder under the system
    temporary directory is created and registered as the checkpoint folder.  On a
    cluster an unset value is an error, because executors cannot share local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write files")
    root = tempfile.mkdtemp(prefix="rowsmith-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the work root, unique per call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
