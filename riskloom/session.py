"""Session settings and the shared work folder.

Jobs that publish tables (the risk profile, staging tables, quarantined rows,
streaming state) write below one shared folder that every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; a caller
only supplies its own folder where that setting is unset, as tests do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions.
# Broadcasts chosen from estimated sizes are switched off; a join side is
# broadcast only when an explicit, size-checked hint asks for it or when the
# runtime statistics of a finished shuffle prove it small.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Rows go to Python workers in batches of bounded size, whatever the length of their texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
    # Streaming state (one entry per applicant for the payment features) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def dataset_folder(workspace: str, source: str, job: str) -> str:
    """A stable sub-folder of ``workspace`` for one job over one input folder."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace.rstrip('/')}/riskloom/{tag}/{job}"


def work_folder(spark: SparkSession) -> str:
    """Where jobs publish their tables: the shared checkpoint folder, else the session's warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        folder = ctx_dir.rsplit("/", 1)[0] if ctx_dir else None
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")
