"""A keyed table kept as a log of versioned micro-batch writes.

Streaming jobs upsert rows by key.  Each micro-batch writes its rows into its
own folder ``batch=<id>``; writing a batch again (a replay after a failure)
overwrites that folder, so a replayed batch id changes nothing.  Readers take,
per key, the row of the highest batch id - one partially aggregated
``max_by``.  Because batch ids continue across restarts from the checkpoint,
newer writes always win.

Compaction folds every batch up to some id into one snapshot next to the log
(``<root>_snapshots/upto=<id>``).  Readers then combine the newest snapshot
with only the later batch folders, and partition pruning skips the many small
folders the snapshot replaces.  Nothing is deleted; old folders can be removed
by whoever owns the storage once a snapshot covers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def snapshot_root(root: str) -> str:
    """Folder holding the compacted snapshots of a keyed table."""
    return root.rstrip("/") + "_snapshots"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; rewriting the same batch id replaces them."""
    rows.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _newest_snapshot(spark: SparkSession, root: str) -> int | None:
    snaps = snapshot_root(root)
    if not _exists(spark, snaps):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(snaps)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and _exists(spark, status.getPath().toString() + "/_SUCCESS"):
            ids.append(int(name[len("upto="):]))
    return max(ids) if ids else None


def _log(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows (as batch = snapshot id) plus every batch written after the snapshot."""
    log = spark.read.parquet(root)
    upto = _newest_snapshot(spark, root)
    if upto is None:
        return log
    snap = spark.read.parquet(f"{snapshot_root(root)}/upto={upto:012d}").withColumn("batch", F.lit(upto))
    return snap.unionByName(log.where(F.col("batch") > upto), allowMissingColumns=True)


def read_latest(spark: SparkSession, root: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """Per key, the columns of the row written by the highest batch id.

    With ``schema`` (the rows' columns), a table that never received a batch
    reads as empty instead of failing.
    """
    if schema is not None and not _exists(spark, root):
        return spark.createDataFrame([], schema)
    log = _log(spark, root)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: list[str]) -> int:
    """Write the current table as a snapshot covering every batch written so far; return its batch id.

    With no batch written since the newest snapshot, that snapshot is kept and nothing is written.
    """
    log = _log(spark, root)
    upto = log.agg(F.max("batch")).first()[0]
    if upto is None:
        raise ValueError(f"nothing to compact under {root}")
    if _newest_snapshot(spark, root) == int(upto):
        return int(upto)
    latest = read_latest(spark, root, keys)
    latest.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(
        f"{snapshot_root(root)}/upto={int(upto):012d}"
    )
    return int(upto)
