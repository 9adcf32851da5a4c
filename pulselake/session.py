"""Session helpers: shared scratch space and sensible configuration.

Jobs that write tables (staging, outbox, warehouse snapshots) put them below
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only when that setting is absent on a local session is a private
folder created, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on: adaptive execution with skew-join
    splitting and partitions coalesced to about 256 MB, scan splits of the
    same size, dynamic partition overwrite for idempotent re-writes, and
    RocksDB for streaming state."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="pulselake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/pulselake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries in this block are deleted when their query ends.

    For jobs of many steps that each write a checkpoint: nothing reads the
    shuffles behind a checkpoint again, yet Spark keeps them until the driver
    collects garbage. The session's own setting returns after the block.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
