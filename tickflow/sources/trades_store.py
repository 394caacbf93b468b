"""Landed trades: the feed parsed once into a date-partitioned Parquet table.

Re-parsing the raw topic for every report would repeat the most expensive
step (JSON parsing) on the largest table.  Landing writes typed trades
partitioned by ``trade_date`` and range-sorted by (symbol, trade_ms) inside
each day, so later jobs read only the days and columns they need and Parquet
row-group statistics skip symbols they filter out.  The analytics operators
take any trades DataFrame, so they run unchanged on the landed table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.cells import epoch_ms_to_date

LANDED_COLUMNS = ["partition", "offset", "pos", "symbol", "price", "volume", "trade_ms", "arrival", "trade_date"]


def land_trades(trades: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write trades partitioned by UTC trade date, each day range-sorted by symbol and time."""
    dated = trades.withColumn("trade_date", epoch_ms_to_date(F.col("trade_ms")))
    (
        dated.select(*LANDED_COLUMNS)
        .repartitionByRange("trade_date", "symbol", "trade_ms")
        .sortWithinPartitions("trade_date", "symbol", "trade_ms")
        .write.mode(mode)
        .partitionBy("trade_date")
        .parquet(path)
    )


def read_landed(
    spark: SparkSession, path: str, first: datetime.date | None = None, last: datetime.date | None = None
) -> DataFrame:
    """Landed trades, optionally only the days from ``first`` to ``last`` (pruned to those partitions)."""
    df = spark.read.parquet(path)
    if first is not None:
        df = df.where(F.col("trade_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("trade_date") <= F.lit(last))
    return df
