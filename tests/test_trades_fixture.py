"""Aggregates over the hand-made trade fixture: buckets, bars, batch independence."""

import pytest
from pyspark.sql import functions as F

from tickflow.operators import aggregates as A
from tickflow.operators.stats import batch_averages

# Trades made up for the test; times are offsets from BASE.
BASE = 1727107420000  # 2024-09-23 16:03:40 UTC; bucket boundaries fall at multiples of 10 s
TRADES = [
    (0, "AAPL", 10.0, 1.0, 0),
    (1, "AAPL", 20.0, 3.0, 4000),
    (2, "AMZN", 100.0, 2.0, 5000),
    (3, "AAPL", 6.0, 2.0, 2000),
    (4, "AAPL", 12.0, 2.0, 4000),
    (5, "AAPL", 30.0, 5.0, 10000),
    (6, "IC MARKETS:1", 1.25, 0.0, 11000),
    (7, "IC MARKETS:1", 1.75, 0.0, 19999),
]


@pytest.fixture(scope="module")
def trades(spark):
    rows = [(0, seq, 0, s, p, v, BASE + off, None) for seq, s, p, v, off in TRADES]
    schema = "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint, arrival timestamp"
    return spark.createDataFrame(rows, schema)


def test_ten_second_buckets(trades):
    got = {
        (r["symbol"], int(r["window_end"].timestamp() * 1000) - BASE): (r["n"], r["avg_price"], r["avg_volume"])
        for r in A.tumbling_averages(trades, 10_000).collect()
    }
    assert got == {
        ("AAPL", 10000): (4, 12.0, 2.0),
        ("AAPL", 20000): (1, 30.0, 5.0),
        ("AMZN", 10000): (1, 100.0, 2.0),
        ("IC MARKETS:1", 20000): (2, 1.5, 0.0),
    }


def test_bars(trades):
    rows = A.ohlc_bars(trades, 10_000).collect()
    got = {
        (r["symbol"], int(r["bar_start"].timestamp() * 1000) - BASE): (
            r["open"], r["high"], r["low"], r["close"], r["total_price"], r["total_volume"], r["n"], r["latest_ms"] - BASE
        )
        for r in rows
    }
    assert got[("AAPL", 0)] == (10.0, 20.0, 6.0, 12.0, 48.0, 8.0, 4, 4000)
    assert got[("AAPL", 10000)] == (30.0, 30.0, 30.0, 30.0, 30.0, 5.0, 1, 10000)
    assert got[("IC MARKETS:1", 10000)] == (1.25, 1.75, 1.25, 1.75, 3.0, 0.0, 2, 19999)


def test_bars_true_extremes_for_negative_prices(spark):
    rows = [(0, 0, 0, "X", -3.0, 1.0, 5, None), (0, 0, 1, "X", -1.0, 1.0, 5, None)]
    schema = "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint, arrival timestamp"
    bar = A.ohlc_bars(spark.createDataFrame(rows, schema)).first()
    assert (bar["open"], bar["high"], bar["low"], bar["close"]) == (-3.0, -1.0, -3.0, -1.0)


def test_sums_averages_totals(trades):
    sums = {r["symbol"]: tuple(r)[1:] for r in A.symbol_sums(trades).collect()}
    avgs = {r["symbol"]: tuple(r)[1:] for r in A.symbol_averages(trades).collect()}
    totals = {r["symbol"]: tuple(r)[1:] for r in A.symbol_totals(trades).collect()}
    assert sums["AAPL"] == (78.0, 13.0, 5)
    assert avgs["AAPL"] == (78.0 / 5, 13.0 / 5)
    assert totals["AAPL"] == (78.0, 13.0)


def test_batches_do_not_share_state(trades):
    # Trades 0-2 arrive in one 10 s interval, trades 3-7 in the next.
    arrival = F.when(F.col("offset") <= 2, F.lit(BASE + 1000)).otherwise(F.lit(BASE + 11000))
    staged = trades.withColumn("arrival", F.timestamp_millis(arrival))
    rows = {r["rowkey"]: (float(r["totalPrice"]), float(r["totalVolume"])) for r in batch_averages(staged).collect()}
    aapl = sorted(v for k, v in rows.items() if k.startswith("AAPL|"))
    assert aapl == [(15.0, 2.0), (16.0, 3.0)]
    assert all(k.split("|", 1)[1].endswith(".000") for k in rows)


def test_sliding_windows_match_brute_force(trades):
    got = {
        (r["symbol"], int(r["window_start"].timestamp() * 1000)): (r["n"], r["avg_price"])
        for r in A.sliding_window_averages(trades, 20_000, 10_000).collect()
    }
    expected = {}
    for _, s, p, _, off in TRADES:
        t = BASE + off
        for start in range(t - t % 10000 - 10000, t - t % 10000 + 1, 10000):
            n, sp = expected.get((s, start), (0, 0.0))
            expected[(s, start)] = (n + 1, sp + p)
    assert got == {k: (n, sp / n) for k, (n, sp) in expected.items()}


def test_symbol_measures_keep_only_what_statistics_use(trades):
    from tickflow.operators.trades import symbol_measures

    assert symbol_measures(trades).columns == ["symbol", "price", "volume"]


def test_watchlist_mismatches_suggest_the_feed_symbol(spark, trades):
    from tickflow.operators.aggregates import watchlist_coverage, watchlist_mismatches

    # A made-up watchlist: an exact entry listed twice, a trailing space, a lower-case variant, an unknown symbol.
    wl = spark.createDataFrame(
        [("AAPL", True), ("AAPL", None), ("AMZN ", True), ("ic markets:1", False), ("ZZZ", True)],
        "symbol string, active boolean",
    )
    got = {r["symbol"]: r["suggestion"] for r in watchlist_mismatches(trades, wl).collect()}
    assert got == {"AMZN ": "AMZN", "ic markets:1": "IC MARKETS:1", "ZZZ": None}
    cov = {r["symbol"]: (r["active"], r["n"]) for r in watchlist_coverage(trades, wl).collect()}
    assert cov["AAPL"] == (True, 5) and cov["ZZZ"] == (True, 0) and cov["ic markets:1"] == (False, 0)
