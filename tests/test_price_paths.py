"""The watchlist index and drawdowns against brute force, and times that are no dates.  All prices are made up for the tests."""

import random

import pytest

from tickflow.operators import aggregates as A
from tickflow.operators import timeseries as T

DAY = 86_400_000
TRADES = "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint"


@pytest.fixture(scope="module")
def closes():
    """(symbol, minute in ms) to close over four days, with equal prices, days without bars and prices of 0 and below."""
    rnd = random.Random(5)
    rows = {(s, day * DAY + rnd.randrange(1440) * 60_000): float(rnd.randint(1, 30)) for s in "ABCD" for day in range(4) for _ in range(40) if (s, day) != ("B", 2)}
    rows |= {("A", 60_000): 0.0, ("B", 120_000): -3.0, ("E", DAY): 5.0, ("F", DAY): 1.0, ("F", 2 * DAY): 2.0, ("A", -60_000): 900.0, ("G", 0): 0.0}
    return rows


@pytest.fixture(scope="module")
def bars(spark, closes):
    rows = [(s, t, c) for (s, t), c in closes.items()] + [("A", None, 7.0)]
    return spark.createDataFrame(rows, "symbol string, t bigint, close double").selectExpr("symbol", "timestamp_millis(t) AS bar_start", "close")


def test_index_equals_brute_force(bars, closes):
    expected = {}
    used = {k: c for k, c in closes.items() if k[1] >= 0 and c > 0}
    for day in range(4):
        own = {k: c for k, c in used.items() if k[1] // DAY == day}
        members = {s for s, _ in own}
        for t in sorted({t for _, t in own}):
            ratios = []
            for s in members:
                past = [c for (m, at), c in sorted(own.items()) if m == s and at <= t]
                ratios.append(past[-1] / past[0] if past else 1)
            expected[t] = (len(members), sum(at == t for _, at in own), 100 * sum(ratios) / len(members))
    rows = T.equal_weight_index(bars).selectExpr("unix_millis(minute) AS t", "n_members", "n_traded", "level").collect()
    got = {r.t: (r.n_members, r.n_traded, r.level) for r in rows}
    assert len(rows) == len(expected) and got.keys() == expected.keys()
    assert all(got[t] == pytest.approx(expected[t]) for t in expected) and got[min(got)][2] == 100


def test_drawdowns_equal_brute_force(bars, closes):
    expected = {}
    for symbol in "ABCDEFG":
        peak, worst = None, (0.0, None, None)
        for t, c in sorted((t, c) for (s, t), c in closes.items() if s == symbol and t >= 0 and c > 0):
            peak = (c, t) if peak is None or c > peak[0] else peak
            if (peak[0] - c) / peak[0] > worst[0]:
                worst = ((peak[0] - c) / peak[0], peak[1], t)
            expected[symbol] = worst
    got = T.drawdowns(bars).selectExpr("symbol", "max_drawdown", "unix_millis(peak_at) AS peak", "unix_millis(trough_at) AS trough").collect()
    assert {r.symbol: (r.max_drawdown, r.peak, r.trough) for r in got} == expected and "G" not in expected


def test_times_in_nanoseconds_are_times_too(spark):
    ns = 1_762_387_200_000_000_000
    times = [1_000, 2_000, 700_000, ns, ns + 1_000, ns + 400_000, -400_000, -1]
    trades = spark.createDataFrame([(0, i, 0, "A", 10.0 + 10 * (i % 2), 1.0, t) for i, t in enumerate(times)], TRADES)
    gaps = {(r.gap_start, r.gap_end) for r in T.trade_gaps(trades).collect()}
    assert gaps == {(-400_000, -1), (2_000, 700_000), (700_000, ns), (ns + 1_000, ns + 400_000)}
    assert sorted(r.n for r in T.symbol_sessions(trades).collect()) == [1, 1, 1, 2, 3]
    spikes = {r.trade_ms: r.ref_mean for r in T.price_spike_trades(trades).collect()}
    assert spikes == {1_000: 20.0, 2_000: 15.0, ns + 1_000: 20.0} or spikes == {2_000: 20.0, 1_000: 20.0, ns + 1_000: 20.0}
    assert A.tumbling_averages(trades).count() > 0
