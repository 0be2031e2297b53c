"""Spark session settings and per-run working folders.

Jobs that write (versioned tables, stream checkpoints, landing folders) need a
folder every executor can reach. They take it from the session's
``spark.checkpoint.dir`` so that on a cluster all writes land on shared
storage. Only a local-mode session without that setting gets a private temporary
folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and the RocksDB state store so
# streaming aggregation state spills to disk instead of the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "lakeshore",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this application's writes.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local-mode session gets a fresh temporary folder; any
    other master must be configured, because a machine-local folder is not
    visible to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) before running jobs that write")
    local = tempfile.mkdtemp(prefix="lakeshore-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/lakeshore-runs/{name}-{uuid.uuid4().hex[:12]}"


def set_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps display as stored."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
