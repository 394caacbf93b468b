"""Storage of the keyed statistics table.

The table is a Parquet log of puts (``rowkey``, ``totalPrice``,
``totalVolume``, ``timeStamp``, ``cell_ts``).  This module registers it as an
external catalog table, writes micro-batch puts idempotently, merges newly
arrived puts, and compacts the many small per-batch files into day
partitions sorted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.stats import merge_puts
from tickflow.sources.files import path_exists
from tickflow.sources.partials import PartialTable
from tickflow.tables import STATS_PUT_SCHEMA

# Hash buckets of the keyed table: a merge rewrites only the buckets its new puts touch.
DEFAULT_BUCKETS = 64

STATS_DDL_COLUMNS = "rowkey STRING, totalPrice STRING, totalVolume STRING, timeStamp STRING, cell_ts BIGINT"


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def register_external_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Drop any older definition (never the data) and register an external table over the puts."""
    ident = _quote_ident(name)
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.sql(f"CREATE TABLE {ident} ({STATS_DDL_COLUMNS}) USING parquet LOCATION {_quote_path(location)}")
    return spark.table(ident)


def create_table_if_absent(spark: SparkSession, name: str, location: str) -> None:
    """Register the put log at ``location`` as a catalog table unless a table of that name exists.

    The log's per-batch folders are read as one table (files are listed
    recursively), so SQL sees every put; resolve with the newest-put rule.
    Spark caches a table's file listing per session: the stream job refreshes
    it in the session that started the stream; readers in other sessions call
    ``spark.catalog.refreshTable`` to see batches written since their last read.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_ident(name)} ({STATS_DDL_COLUMNS}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_path(location)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog table if it exists (only on an explicit call; an external table's data stays)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_ident(name)}")


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create an empty stats table at ``path`` when none exists there yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], STATS_PUT_SCHEMA).write.mode("ignore").parquet(path + "/day=1970-01-01/part=000000000000")


def streamed_puts(path: str) -> PartialTable:
    """The stats table as a stream writes it: puts by day, of which the newest one for a key counts."""
    newest = {c: f"max_by({c}, cell_ts)" for c in ("totalPrice", "totalVolume", "timeStamp")}
    return PartialTable(path, ("rowkey",), STATS_DDL_COLUMNS, newest | {"cell_ts": "max(cell_ts)"})


def interval_sums(path: str) -> PartialTable:
    """Sums and counts per arrival interval and symbol, kept next to the stats table at ``path``."""
    columns = {"price": "double", "n_price": "long", "volume": "double", "n_volume": "long"}
    schema = ", ".join(["interval_end timestamp, symbol string", *(f"{c} {kind}" for c, kind in columns.items())])
    return PartialTable(path.rstrip("/") + "_sums", ("interval_end", "symbol"), schema, {c: f"sum({c})" for c in columns})


def read_puts(spark: SparkSession, path: str) -> DataFrame:
    """The put log stored at ``path``."""
    return spark.read.schema(STATS_PUT_SCHEMA).parquet(path)


def write_puts(puts: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of puts into its own folder; a replayed batch replaces its folder."""
    puts.select(*STATS_PUT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:012d}")


def write_compacted(visible_with_date: DataFrame, table_root: str, version: str) -> str:
    """Rewrite visible rows into ``<table_root>/<version>`` partitioned by stat_date, sorted by rowkey.

    Rows are range-partitioned on (stat_date, rowkey) so files hold disjoint
    key ranges and a busy day is spread over many tasks.  The new version is
    written next to the old one; readers switch by pointing at the new folder
    only after the write has completed (see :func:`publish_version`).
    """
    target = f"{table_root.rstrip('/')}/{version}"
    (
        visible_with_date.repartitionByRange("stat_date", "rowkey")
        .sortWithinPartitions("stat_date", "rowkey")
        .write.mode("errorifexists")
        .partitionBy("stat_date")
        .parquet(target)
    )
    return target


def publish_version(spark: SparkSession, table_name: str, location: str) -> None:
    """Point the catalog table at a fully written folder (the old files stay until removed on purpose)."""
    ident = _quote_ident(table_name)
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.sql(
        f"CREATE TABLE {ident} (rowkey STRING, totalPrice STRING, totalVolume STRING, timeStamp STRING, stat_date DATE) "
        f"USING parquet PARTITIONED BY (stat_date) LOCATION {_quote_path(location)}"
    )
    spark.sql(f"MSCK REPAIR TABLE {ident}")


COMPACTED_SCHEMA = "rowkey string, totalPrice string, totalVolume string, timeStamp string, stat_date date"


def read_compacted(spark: SparkSession, location: str) -> DataFrame:
    """The rows of a compacted, date-partitioned stats table (empty when it holds none)."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(location).select(
        "rowkey", "totalPrice", "totalVolume", "timeStamp", F.col("stat_date")
    )


def key_bucket(rowkey, buckets: int):
    """Stable hash bucket of a row key."""
    return F.pmod(F.xxhash64(rowkey), F.lit(buckets)).cast("int")


def write_bucketed(visible: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write a resolved stats table partitioned by key bucket, each bucket sorted by key."""
    (
        visible.withColumn("bucket", key_bucket(F.col("rowkey"), buckets))
        .repartitionByRange("bucket", "rowkey")
        .sortWithinPartitions("bucket", "rowkey")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(path)
    )


def merge_into_bucketed(
    spark: SparkSession, path: str, new_puts: DataFrame, staging: str, buckets: int = DEFAULT_BUCKETS
) -> list[int]:
    """Merge new puts into a bucketed stats table, rewriting only the buckets they touch.

    The touched buckets (at most ``buckets`` numbers) are read with partition
    pruning, merged with the newest-version rule, staged, and then swapped in
    with a dynamic partition overwrite; untouched buckets are never read or
    written.  Merging the same puts again writes the same rows.
    """
    keyed = new_puts.withColumn("bucket", key_bucket(F.col("rowkey"), buckets))
    touched = sorted(r["bucket"] for r in keyed.select("bucket").distinct().collect())
    if not touched:
        return []
    stored = spark.read.parquet(path).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = merge_puts(stored, keyed.drop("bucket")).withColumn("bucket", key_bucket(F.col("rowkey"), buckets))
    merged.repartitionByRange("bucket", "rowkey").sortWithinPartitions("bucket", "rowkey").write.mode(
        "errorifexists"
    ).partitionBy("bucket").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
    return touched
