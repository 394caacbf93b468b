"""Named modelling jobs over the trade feed (results are model outputs, not fixed figures)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import aggregates as A
from tickflow.operators import models as M
from tickflow.plans.common import stored, trades

# The feed's week of data starts on this UTC date.
WEEK_START = datetime.date(2025, 11, 3)


def symbol_kmeans_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols grouped into four clusters of similar price level, volume, activity and dispersion."""
    return M.kmeans_profiles(trades(spark, data_dir), k=4, seed=1)


def volume_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trade-count forecast for the week's last trading day, per symbol."""
    return M.hourly_forecast(trades(spark, data_dir), WEEK_START)


def next_minute_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down probability of each symbol's next one-minute close on the last day.

    Training reads the bars several times, so they are stored once; they are far smaller than the feed.
    """
    return M.next_minute_direction(stored(A.ohlc_bars(trades(spark, data_dir), 60_000), "minute_bars"))


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusualness of each one-minute bar's return and volume for its symbol."""
    return M.anomaly_scores(A.ohlc_bars(trades(spark, data_dir), 60_000))
