"""Spark session and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "candlewick",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Times are computed in UTC, adaptive execution re-plans joins and
    coalesces shuffle partitions at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lake tables written by the jobs and lineage cuts
    all live under it, so that any executor (or a restarted driver) sees them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming and lake jobs need a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/candlewick/{name}-{uuid.uuid4().hex[:12]}"


# Target bytes per shuffle partition and per file split: large enough that task overhead stays
# small, small enough that a sort or hash table for one partition fits an executor with room left.
PARTITION_BYTES = 256 * 1024 * 1024

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_scale_settings(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict:
    """Session settings for batch jobs over ``input_bytes`` of input on ``cores`` executor cores.

    Shuffles start with one partition per ``partition_bytes`` of input (at
    least two per core); adaptive execution then merges partitions that came
    out small and splits skewed ones, so a symbol or trade id holding a third
    of the rows is cut into several tasks rather than one.  File splits are
    capped at half a partition, since decoded rows are larger than their
    compressed Parquet.
    """
    partitions = max(2 * int(cores), -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(partition_bytes) // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(int(partition_bytes) // 2),
    }


def stream_settings(cores: int) -> dict:
    """Session settings for the streaming queries, applied before their first start.

    The number of shuffle partitions of a stateful query is fixed by its
    checkpoint for good, and every micro-batch touches every state partition,
    so it is sized by the cluster, not by the data: two per core.  State
    lives in RocksDB, off the JVM heap, because the exact dedup remembers
    every trade id it has seen.
    """
    return {
        "spark.sql.shuffle.partitions": str(2 * int(cores)),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
