"""Spark session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast of small join sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed stream state off the JVM heap, with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict:
    """Shuffle sizing for a cluster run: about three shuffle partitions per core,
    more when the input is large (aiming at ~256 MB per partition), and input
    splits of 256 MB.  Adaptive execution coalesces what turns out small."""
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (256 << 20))
    return {"spark.sql.shuffle.partitions": str(int(partitions)),
            "spark.sql.files.maxPartitionBytes": "256m",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4"}


def build_session(app_name: str = "eventloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder; a cluster job without it fails,
    since a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="eventloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "eventloom", f"{job_name}-{uuid.uuid4().hex[:12]}")
    if "://" not in root or root.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
