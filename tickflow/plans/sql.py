"""Ad hoc Spark SQL over the feed and the statistics table.

``register_views`` names every input table and the main derived tables as
temporary views, so analysts can query them with ``spark.sql`` the way the
statistics table has always been queried, with Catalyst pushing filters and
column selections down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import stats as S
from tickflow.operators.aggregates import ohlc_bars
from tickflow.plans.common import table, trades
from tickflow.plans.stats import CUTOFF
from tickflow.sources.trades_store import read_landed

INPUT_TABLES = ["tick_messages", "stock_stats", "text_lines", "watchlist", "stats_denylist"]


def register_views(spark: SparkSession, data_dir: str, prefix: str = "", landed: str | None = None) -> list[str]:
    """Register the inputs plus ``trades``, ``bars_1m``, ``stats_visible``, ``stats_scan`` and ``stats_clean``.

    With ``landed`` (a folder written by ``land_trades``) the ``trades`` view
    reads the landed table, so queries skip JSON parsing and prune by day.
    """
    views: dict[str, DataFrame] = {name: table(spark, data_dir, name) for name in INPUT_TABLES}
    views["trades"] = read_landed(spark, landed) if landed else trades(spark, data_dir)
    views["bars_1m"] = ohlc_bars(views["trades"])
    views["stats_visible"] = S.stats_latest(views["stock_stats"])
    views["stats_scan"] = S.stats_scan(views["stats_visible"])
    views["stats_clean"] = S.clean_stats(views["stats_visible"], views["stats_denylist"], CUTOFF)
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def run_sql(
    spark: SparkSession, data_dir: str, sql: str, args: dict | None = None, landed: str | None = None
) -> DataFrame:
    """Register the views and run one SQL statement with bound parameters."""
    register_views(spark, data_dir, landed=landed)
    return spark.sql(sql, args=args or {})
