"""Session settings every job relies on, and where jobs may write scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    * ``spark.sql.session.timeZone=UTC``: instants are read and shown as UTC
      wall clocks, so localised wall clocks do not depend on the machine.
    * Adaptive execution stays on, so skewed join keys (a referrer with a
      tenth of all referrals, the text ``null`` in half the transaction ids)
      are split at run time and small shuffle outputs become broadcasts.
    * Such a key is split as soon as it outgrows an ordinary task. Spark's own
      threshold of 256 MB leaves a task with several times the others' share.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32m")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). Only a local-mode session with neither set gets a fresh
    temporary folder, since there the local disk is the shared disk; a
    cluster session without the setting is an error rather than a silent
    write to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="clubflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/clubflow/{name}-{uuid.uuid4().hex[:12]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB instead of on the JVM heap.

    The keyed streams keep one state row per referral for good (a log row
    weeks late must still win), so their state grows with the data; RocksDB
    holds it on local disk and checkpoints only changed files. The setting is
    recorded in a query's checkpoint when the query first starts.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
