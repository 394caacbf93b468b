"""Model jobs: the hourly forecast must not lose to the same-hour-yesterday baseline."""

import pytest
from pyspark.sql import functions as F

from tickflow.plans import models


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_yesterday(spark, data_root, sf):
    from tickflow.plans.common import trades

    fc = models.volume_forecast_hourly(spark, f"{data_root}/{sf}")
    t = trades(spark, f"{data_root}/{sf}")
    ms = F.unix_millis("hour")
    prev = t.select(
        "symbol",
        (F.col("trade_ms") - F.pmod("trade_ms", F.lit(3_600_000)) + 86_400_000).alias("h"),
    ).groupBy("symbol", "h").agg(F.count(F.lit(1)).alias("base"))
    joined = fc.withColumn("h", ms).join(prev, ["symbol", "h"], "left").fillna(0, ["base"])
    m = joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("base") - F.col("actual"))).alias("base_mae"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("symbol").alias("symbols"),
    ).first()
    assert m["rows"] == 24 * m["symbols"]
    assert m["mae"] <= m["base_mae"]
    assert fc.where("predicted < 0").count() == 0


def test_kmeans_assigns_every_symbol(spark, data_root):
    out = models.symbol_kmeans_profiles(spark, f"{data_root}/sf0.01")
    from tickflow.plans.common import trades

    assert out.count() == trades(spark, f"{data_root}/sf0.01").select("symbol").distinct().count()
    assert out.select("cluster").distinct().count() <= 4


def test_anomaly_scores_cover_every_bar(spark, data_root):
    from tickflow.operators.aggregates import ohlc_bars
    from tickflow.plans.common import trades

    sf = f"{data_root}/sf0.01"
    scores = models.price_anomaly_scores(spark, sf)
    assert scores.count() == ohlc_bars(trades(spark, sf)).count()
    assert scores.where("score < 0 OR score IS NULL").count() == 0


def test_models_cope_with_a_single_day(spark):
    from tickflow.operators import aggregates as A
    from tickflow.operators import models as M

    # Made-up trades of one symbol on one day only.
    rows = [(0, i, 0, "S", 10.0 + (i % 3), 1.0, 1_762_128_000_000 + i * 60_000, None) for i in range(30)]
    schema = "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint, arrival timestamp"
    trades = spark.createDataFrame(rows, schema)
    out = M.next_minute_direction(A.ohlc_bars(trades))
    assert out.count() == 29 and {r["prob_up"] for r in out.collect()} == {0.5}
    empty = spark.createDataFrame([], schema)
    assert M.kmeans_profiles(empty).count() == 0
