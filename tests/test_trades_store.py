"""Landing trades once and reading them back by day."""

import datetime

from tickflow.operators.aggregates import ohlc_bars
from tickflow.plans.common import trades
from tickflow.sources.trades_store import land_trades, read_landed
from tickflow.testing import diff_rows


def test_landed_trades_give_the_same_bars(spark, data_root, scratch_dir):
    t = trades(spark, f"{data_root}/sf0.01")
    path = scratch_dir + "/landed"
    land_trades(t, path)
    landed = read_landed(spark, path)
    assert landed.count() == t.count()
    # Sums may differ in the last bits because rows are added in another order.
    assert not diff_rows(ohlc_bars(landed).collect(), ohlc_bars(t).collect())


def test_reading_some_days_prunes_partitions(spark, data_root, scratch_dir):
    path = scratch_dir + "/landed"
    land_trades(trades(spark, f"{data_root}/sf0.001"), path)
    day = datetime.date(2025, 11, 4)
    df = read_landed(spark, path, day, day)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert {r["trade_date"] for r in df.select("trade_date").distinct().collect()} <= {day}
