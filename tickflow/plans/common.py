"""Shared inputs of the named jobs: tables of a data folder and the lenient trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.trades import parse_trades
from tickflow.session import fresh_folder, spread_small_input, tune_for_scale, use_utc
from tickflow.sources.files import read_written
from tickflow.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC times, adaptive execution, and the last of repeated JSON members."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tune_for_scale(spark)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records of a data folder."""
    return table(spark, data_dir, "tick_messages")


def trades(spark: SparkSession, data_dir: str, mode: str = "compat") -> DataFrame:
    """The trades of a data folder's topic records, parsed in the given mode."""
    return parse_trades(records(spark, data_dir), mode)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for jobs that read it several times."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return read_written(df.sparkSession, folder, df.schema)


# Tables whose rows feed CPU-heavy per-row work (JSON parsing, tokenizing).
WIDE_WORK_TABLES = {"tick_messages", "text_lines"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of a data folder (spread over the cores when it arrives in too few splits)."""
    prepare(spark)
    df = read_table(spark, data_dir, name)
    return spread_small_input(df) if name in WIDE_WORK_TABLES else df
