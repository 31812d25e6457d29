"""Where jobs keep their outputs, checkpoints and logs.

Every job that writes takes its output location from the session: the shared folder named by
``spark.checkpoint.dir`` (``SparkContext.setCheckpointDir``). On a cluster that folder lives on
shared storage, so outputs and streaming checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    In local mode, where every executor runs inside one process, a session naming no folder
    gets a fresh temporary one. On a cluster a missing setting is an error: a machine-local
    folder would not be seen by the other executors.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidepool-")
        spark.sparkContext.setCheckpointDir(folder)
        logger("session").info("local mode: using %s as the shared folder", folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach."
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidepool/{label}-{uuid.uuid4().hex[:12]}"


def logger(name: str) -> logging.Logger:
    """A module logger under the ``tidepool`` namespace; handlers are left to the application."""
    return logging.getLogger(f"tidepool.{name}")


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for running the jobs over large inputs on a cluster.

    Shuffles get about one partition per ``partition_bytes`` of input (adaptive execution then
    merges small ones and splits skewed ones), file splits are ``partition_bytes``, automatic
    broadcasts stay small, and stream state lives in RocksDB so a large state spills to disk
    instead of filling executor memory. Apply them before the session starts, or with
    ``spark.conf.set`` for the SQL ones; state-store settings only take effect for new
    checkpoints.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
