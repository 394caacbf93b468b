"""The breakout rule, portfolio weights and statistics known at a bar against brute force.  All prices and statistics are made up for the tests."""

import random

import numpy as np
import pytest

from tickflow.operators import portfolio as P
from tickflow.operators.known_stats import known_at_bars
from tickflow.tables import STATS_PUT_SCHEMA

BARS = "symbol string, t bigint, close double"
HOUR = 3_600_000


def as_bars(spark, rows):
    return spark.createDataFrame(rows, BARS).selectExpr("symbol", "timestamp_millis(t) AS bar_start", "close")


@pytest.mark.parametrize("chunk_bars", [3, 7, 1024])
def test_breakout_equals_brute_force(spark, chunk_bars):
    rnd = random.Random(3)
    prices = {s: [(60_000 * t, float(rnd.randint(1, 12))) for t in sorted(rnd.sample(range(6000), n))] for s, n in (("A", 90), ("B", 41), ("C", 3), ("D", 1), ("E", 7))}
    prices["F"] = [(60_000 * t, t + 1.0) for t in range(30)]
    expected = {}
    for symbol, bars in prices.items():
        close, held, buys, growth = [c for _, c in bars], False, 0, 1.0
        for i, c in enumerate(close):
            if i >= 3 and c > max(close[i - 3 : i]):
                buys, held = buys + (not held), True
            elif i >= 3 and c < min(close[i - 3 : i]):
                held = False
            if held and i + 1 < len(close):
                growth *= close[i + 1] / c
        expected[symbol] = (len(close), buys, pytest.approx(growth), close[-1] / close[0])
    rows = [(s, t, c) for s, bars in prices.items() for t, c in bars] + [("A", 1, 0.0), ("G", 0, -1.0), ("A", None, 9.0)]
    assert {r[0]: tuple(r)[1:] for r in P.breakout_results(as_bars(spark, rows), 3, chunk_bars).collect()} == expected


def test_no_other_weights_have_less_risk(spark):
    rnd = random.Random(4)
    members = "ABCDEF"
    prices = {(s, h * HOUR + 60_000 * rnd.randrange(60)): 100 + k * rnd.random() for k, s in enumerate(members, 1) for h in rnd.sample(range(80), 40)}
    rows = [(s, t, c) for (s, t), c in prices.items()] + [("few", h * HOUR, 5.0) for h in range(19)]
    returns, last = np.zeros((80, 6)), {}
    for (s, t), _ in sorted(prices.items(), key=lambda x: x[0][1]):
        hour = t // HOUR
        before = [c for (m, at), c in sorted(prices.items()) if m == s and at < hour * HOUR]
        now = [c for (m, at), c in sorted(prices.items()) if m == s and at < (hour + 1) * HOUR]
        returns[hour, members.index(s)] = now[-1] / before[-1] - 1 if before else 0
    got = {r.symbol: r.weight for r in P.lowest_risk_weights(as_bars(spark, rows)).collect()}
    assert sorted(got) == list(members) and min(got.values()) >= 0 and sum(got.values()) == pytest.approx(1, abs=1e-9)
    weights = np.array([got[s] for s in members])
    risk = ((returns @ weights) ** 2).sum()
    others = np.random.default_rng(0).dirichlet(np.ones(6) * 0.5, 20_000)
    assert risk <= ((others @ returns.T) ** 2).sum(axis=1).min() * 1.001
    slope = returns.T @ (returns @ weights)
    assert slope.min() >= risk * 0.999  # so no shift of weight helps
    assert P.lowest_risk_weights(as_bars(spark, rows[-19:])).count() == 0
    assert P.lowest_risk_weights(as_bars(spark, [("A", h * HOUR, 1.0 + h) for h in range(20)])).collect()[0].weight == 1


def test_weights_of_members_that_cancel_out_or_never_move():
    assert P.least_risk(np.array([[1.0, -1.0], [-1.0, 1.0]])) == pytest.approx([0.5, 0.5])
    assert P.least_risk(np.array([[1.0, 0.0], [0.0, 0.0]])) == pytest.approx([0, 1])
    assert P.least_risk(np.zeros((3, 3))).sum() == 1


def test_known_statistics_equal_brute_force(spark):
    rnd = random.Random(7)
    stamps = [None, "bad", *(f"2025-11-0{d}T00:00" for d in range(1, 7))]
    versions = rnd.sample(range(6 * 24 * HOUR), 160)
    puts = [(f"{rnd.choice('AB')}|{rnd.randrange(12)}", rnd.choice([None, "1.5", " 2 ", "x"]), rnd.choice([None, "3"]), rnd.choice(stamps), v - v % rnd.choice([1, 60_000])) for v in versions]
    puts = list({(p[0], p[4]): p for p in puts}.values())
    bars = [(s, 60_000 * m, 1.0) for s in "ABC" for m in rnd.sample(range(6 * 1440), 60)] + [(p[0][0], p[4], 2.0) for p in puts if p[4] % 60_000 == 0]
    bars = list({b[:2]: b for b in bars}.values())
    expected = {}
    for symbol, t, _ in bars:
        rows = {}
        for key, price, volume, stamp, version in sorted(puts, key=lambda p: p[4]):
            if version <= t and key[0] == symbol:
                old = rows.get(key, (None,) * 3)
                rows[key] = tuple(o if n is None else n for o, n in zip(old, (price, volume, stamp)))
        read = [(c[2], k, c) for k, c in rows.items() if c[2] and c[2] != "bad"]
        stamp, key, cells = max(read) if read else (None, None, (None,) * 3)
        expected[symbol, t] = (key, stamp, {"1.5": 1.5, " 2 ": 2.0}.get(cells[0]), cells[1] and 3.0)
    got = known_at_bars(as_bars(spark, bars), spark.createDataFrame(puts, STATS_PUT_SCHEMA))
    rows = got.selectExpr("symbol", "unix_millis(bar_start)", "known_key", "date_format(known_at, \"yyyy-MM-dd'T'HH:mm\")", "known_price", "known_volume").collect()
    assert len(rows) == len(bars) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected
    assert len({v[0] for v in expected.values()}) > 5
