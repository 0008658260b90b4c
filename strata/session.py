"""Spark session settings and the shared folder used for written tables.

Written tables and checkpoints live under a folder every executor can reach. On a
cluster that folder is the one named in ``spark.checkpoint.dir`` (or the more specific
``strata.warehouse.dir``); the library never falls back to a machine-local folder unless
the session runs in local mode, where the driver's disk is the only disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "strata.warehouse.dir"

# Settings the jobs are designed for. AQE re-plans joins from runtime sizes (a join
# side becomes a broadcast only when its measured size is under the threshold), splits
# skewed shuffle partitions, and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables, checkpoints and stream state.

    Order of preference: ``strata.warehouse.dir``, then ``spark.checkpoint.dir``. When
    neither is set and the session is local, a fresh folder is made and registered as
    the checkpoint folder; on a cluster the missing setting is an error.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current if current else None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or strata.warehouse.dir) to a folder shared by "
            "all executors")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    path = f"{shared_dir(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
