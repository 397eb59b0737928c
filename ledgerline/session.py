"""Session settings and the shared work folder.

Jobs that cut lineage (row positions) or write intermediate tables (ledgers,
quarantines, state tables) use the folder the cluster names in
``spark.checkpoint.dir``. It must be a shared file system path on a cluster;
this module never picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package at any scale: adaptive execution
# re-plans joins and coalesces small shuffle partitions, and splits skewed join
# partitions (one proposal or lead may hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    # Checkpoint files of row positions are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one row per delivered feed row) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the SparkContext's folder when set, else ``spark.checkpoint.dir``.
    Raises when neither is set, rather than falling back to a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3) "
            "so that row positions and ledgers survive executor loss"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared work folder for a table called ``name``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerline/{name}-{uuid.uuid4().hex}"
