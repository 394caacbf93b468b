"""Reading the named input tables of a data location.

A data location is either a folder holding one Parquet file (or folder) per
table, named ``<table>.parquet``, or ``catalog:<database>`` for tables of
that name in the session catalog (``catalog:`` alone for the current
database).  Schemas are declared here, never inferred, so a job fails fast
when a table drifts and the scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("offset", LongType()),
        StructField("partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

STATS_PUT_SCHEMA = StructType(
    [
        StructField("rowkey", StringType()),
        StructField("totalPrice", StringType()),
        StructField("totalVolume", StringType()),
        StructField("timeStamp", StringType()),
        StructField("cell_ts", LongType()),
    ]
)

TEXT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

WATCHLIST_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("venue", StringType()),
        StructField("asset_class", StringType()),
        StructField("active", BooleanType()),
        StructField("added_at", TimestampType()),
    ]
)

DENYLIST_SCHEMA = StructType(
    [
        StructField("rowkey", StringType()),
        StructField("reason", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

SCHEMAS = {
    "tick_messages": TOPIC_RECORD_SCHEMA,
    "stock_stats": STATS_PUT_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "stats_denylist": DENYLIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema, from a folder or from the catalog."""
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{name}" if database else name)
        if name in SCHEMAS:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return df
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
