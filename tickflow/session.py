"""Session settings and the shared work folder.

Jobs never hard-code storage locations.  Output that a job must write (stream
sinks, checkpoints, rewritten tables) goes below the folder that the cluster
names in ``spark.checkpoint.dir``; only when that setting is absent (a laptop
or a test) does :func:`work_root` fall back to the SQL warehouse folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and write zoneless times as UTC; dates of epoch times are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def tune_for_scale(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew handling, unless the cluster's configuration says otherwise.

    Settings given explicitly when the application was launched are kept;
    the others are switched on (safe to call repeatedly).
    """
    launched = spark.sparkContext.getConf()
    for key in ADAPTIVE_SETTINGS:
        if not launched.contains(key):
            spark.conf.set(key, "true")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def disk_backed_state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings that keep streaming state in RocksDB, unless the session already chose a state store.

    Several jobs keep state that never expires (message digests, every bar);
    RocksDB holds it on local disk with incremental checkpoints instead of in
    the executor heap.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current and not current.endswith("HDFSBackedStateStoreProvider"):
        return {}
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """Apply runtime SQL settings for the duration of a block, then restore the previous values.

    A streaming query copies the session's settings when it starts, so
    starting it inside the block is enough to give it these settings.
    """
    previous = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; one is chosen only when the session names none.

    ``spark.checkpoint.dir`` is read from the session.  When it is absent the
    SparkContext's checkpoint folder is set below the SQL warehouse folder
    (shared storage on a configured cluster).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_tickflow_checkpoints")
        configured = sc.getCheckpointDir()
    return configured


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and streaming checkpoints."""
    return checkpoint_root(spark).rstrip("/") + "/tickflow"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (nothing is created yet)."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that arrives in fewer splits than the cluster has cores.

    A table stored as one large file or row group is read by a single task,
    and everything up to the first shuffle (JSON parsing, tokenizing) would
    run on one core.  Inputs with enough splits - any large table stored as
    many files - are returned unchanged and pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
