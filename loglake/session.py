"""Session settings and the shared work folder.

All time rules of the lake are stated in UTC, so every job pins the session
time zone.  Jobs that must materialise intermediate tables (stream outputs,
rewritten tables, lineage cuts) write them under the folder the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: What Delta tables need besides the connector's jar.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}
#: Streaming state off the JVM heap, committed as changelogs: scales to many keys.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: days and windows are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or join) a session configured for the lake's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **STATE_ON_DISK,
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    The setting also becomes the context's reliable checkpoint folder, used
    by ``DataFrame.checkpoint()``.  A local-mode session without the setting
    gets a fresh temporary folder (local mode has one machine, so its disk is
    shared by every task).  On a cluster the setting is required, because a
    machine-local folder would neither be visible to the executors nor
    survive their loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster; "
                "intermediate tables and stream checkpoints are written there"
            )
        configured = tempfile.mkdtemp(prefix="loglake-")
        spark.conf.set(CHECKPOINT_DIR_KEY, configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read.

    Resolving a text source lists the path without running a job; a missing
    path fails with Spark's path-not-found error.
    """
    try:
        spark.read.format("text").load(path)
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
