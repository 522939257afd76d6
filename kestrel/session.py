"""Session construction and shared scratch locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Adaptive execution: shuffle partitions are merged to the advisory size at
    # run time, skewed join partitions are split, and a join side that turns
    # out small after a shuffle is broadcast on its measured size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (seen record ids, running counts) can outgrow executor
    # memory: keep it in RocksDB and commit changelogs instead of snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "kestrel", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and RocksDB state.

    ``master`` is left to ``spark-submit`` unless given. Extra settings in
    ``conf`` override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` or from a checkpoint folder already
    set on the context. Jobs write durable intermediate tables, stream
    checkpoints and sink tables below it, so every executor and a restarted
    driver see them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing path for one run of ``job`` below the checkpoint root.

    Writers create it; nothing else is ever written there.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "kestrel", f"{job}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a plain filesystem path (for embedded databases)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
