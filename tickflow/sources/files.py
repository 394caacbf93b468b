"""Reading back folders a job wrote, including folders that received no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _located(spark: SparkSession, path: str):
    """A path's file system, whatever store it is in, and the path as that takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    store, hpath = _located(spark, path)
    return store.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    store, hpath = _located(spark, path)
    return [status.getPath().getName() for status in store.listStatus(hpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    store, hpath = _located(spark, path)
    store.delete(hpath, True)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written Parquet folder read with its known schema; empty when nothing was written there.

    A write of zero rows leaves no data files to infer a schema from, and a
    keyed table that never received a batch has no folder at all.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
