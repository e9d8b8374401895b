"""Session helpers: a tuned session for command-line jobs and shared working folders.

Jobs never pick a machine-local folder for data that must outlive a task. Streaming
progress and state, staged files and any lineage cut live under the folder the cluster
names in ``spark.checkpoint.dir``; only when that is unset does a job fall back to a
folder inside the catalog's warehouse, so on a cluster set one of the two to shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans shuffles at run time,
# coalesces small partitions and splits skewed ones; streaming state lives in RocksDB,
# off the JVM heap, so large de-duplication state does not pressure executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Zone-less times are read as session time; UTC has no hour that does not exist.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf`` and the Hive
    catalog, whose tables outlive the process."""
    builder = SparkSession.builder.appName(app_name).enableHiveSupport()
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the context if it was not yet.

    Order: the context's checkpoint folder, then ``spark.checkpoint.dir``, then
    ``<warehouse>/_checkpoints``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{_warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one use."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(base: str) -> str:
    """``base`` plus a unique suffix: a table name no earlier run has used, so a new
    managed table never lands on a folder an earlier session left in the warehouse."""
    return f"{base}_{uuid.uuid4().hex[:10]}"
