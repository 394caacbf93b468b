"""Time-bucketed window operators against brute-force versions in plain Python."""

import math
import random

import pytest

from tickflow.operators import aggregates as A
from tickflow.operators import timeseries as T
from tickflow.operators.trades import sample_trades

SCHEMA = "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint, arrival timestamp"


def make_trades(seed=7, n=600):
    """Random trades made up for the test, with repeated times, long gaps, zero and negative prices."""
    rnd = random.Random(seed)
    rows = []
    t = {"A": 1_000_000, "B": 1_000_000, "C": 5_000}
    for i in range(n):
        s = rnd.choice("AAB C")
        s = "C" if s == " " else s
        t[s] += rnd.choice([0, 1, 500, 20_000, 61_000, 310_000, 299_999, 300_000])
        price = 0.0 if rnd.random() < 0.02 else round(rnd.uniform(-1, 100), 2)
        rows.append((0, i, 0, s, price, float(rnd.randint(0, 9)), t[s], None))
    rows.append((0, n, 0, "A", 5.0, 1.0, 0, None))  # a coerced zero trade time
    return rows


@pytest.fixture(scope="module")
def trades(spark):
    return spark.createDataFrame(make_trades(), SCHEMA)


@pytest.fixture(scope="module")
def rows():
    return make_trades()


def python_bars(rows, interval=60_000):
    bars = {}
    for part, off, pos, s, p, v, t, _ in sorted(rows, key=lambda r: (r[6], r[0], r[1], r[2])):
        b = t - t % interval
        bars.setdefault((s, b), []).append(p)
    return {k: v[-1] for k, v in bars.items()}


def test_ewma_matches_recurrence_across_chunks(spark, trades, rows):
    bars = A.ohlc_bars(trades)
    got = {(r["symbol"], int(r["bar_start"].timestamp() * 1000)): r["ewma"] for r in T.ewma_close(bars, 0.1, chunk_bars=4).collect()}
    closes = python_bars(rows)
    expected = {}
    for s in {k[0] for k in closes}:
        e = None
        for b in sorted(k[1] for k in closes if k[0] == s):
            c = closes[(s, b)]
            e = c if e is None else 0.1 * c + 0.9 * e
            expected[(s, b)] = e
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9)


def test_moving_average_by_time(trades, rows):
    bars = A.ohlc_bars(trades)
    got = {(r["symbol"], int(r["bar_start"].timestamp() * 1000)): (r["n_bars"], r["ma_60"]) for r in T.price_moving_average(bars).collect()}
    closes = python_bars(rows)
    for (s, b), (n, ma) in got.items():
        window = [c for (s2, b2), c in closes.items() if s2 == s and b - 3_600_000 < b2 <= b]
        assert n == len(window) and ma == pytest.approx(sum(window) / len(window))


def test_spikes_brute_force(trades, rows):
    got = {(r["offset"]): (r["ref_mean"], r["deviation"]) for r in T.price_spike_trades(trades).collect()}
    expected = {}
    for _, off, _, s, p, _, t, _ in rows:
        ref = [r[4] for r in rows if r[3] == s and t - 60_000 <= r[6] < t]
        if ref:
            m = sum(ref) / len(ref)
            if m != 0 and abs((p - m) / m) > 0.05:
                expected[off] = (m, (p - m) / m)
    assert got.keys() == expected.keys()
    for k, (m, d) in expected.items():
        assert got[k][0] == pytest.approx(m) and got[k][1] == pytest.approx(d)


def test_gaps_and_sessions(trades, rows):
    gaps = {(r["symbol"], r["gap_start"]): r["gap_ms"] for r in T.trade_gaps(trades).collect()}
    sessions = {(r["symbol"], int(r["session_start"].timestamp() * 1000)): r["n"] for r in T.symbol_sessions(trades).collect()}
    exp_gaps, exp_sessions = {}, {}
    for s in "ABC":
        times = sorted(r[6] for r in rows if r[3] == s)
        distinct = sorted(set(times))
        for a, b in zip(distinct, distinct[1:]):
            if b - a > 300_000:
                exp_gaps[(s, a)] = b - a
        start, prev = None, None
        for t in times:
            if prev is None or t - prev >= 300_000:
                start = t
                exp_sessions[(s, start)] = 0
            exp_sessions[(s, start)] += 1
            prev = t
    assert gaps == exp_gaps
    assert sessions == exp_sessions


def test_return_correlations(spark):
    rnd = random.Random(3)
    rows, i = [], 0
    for m in range(200):
        for s in ("X", "Y", "Z"):
            if s == "Z" and m % 7 == 0:
                continue
            rows.append((0, i, 0, s, 10 + rnd.random() + (m % 5), 1.0, m * 60_000 + 5, None))
            i += 1
    trades = spark.createDataFrame(rows, SCHEMA)
    got = {(r["sym_a"], r["sym_b"]): (r["n"], r["corr"]) for r in T.return_correlations(A.ohlc_bars(trades), ["Z", "X", "Y"]).collect()}
    closes = {(r[3], r[6] // 60_000): r[4] for r in rows}
    rets = {k: math.log(c / closes[(k[0], k[1] - 1)]) for k, c in closes.items() if (k[0], k[1] - 1) in closes}
    for a, b in [("X", "Y"), ("X", "Z"), ("Y", "Z")]:
        pairs = [(rets[(a, m)], rets[(b, m)]) for m in range(200) if (a, m) in rets and (b, m) in rets]
        xs, ys = zip(*pairs)
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        cov = sum((x - mx) * (y - my) for x, y in pairs)
        corr = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
        assert got[(a, b)][0] == len(pairs) and got[(a, b)][1] == pytest.approx(corr)


def test_percentiles_within_rank_error(spark, trades, rows):
    got = {r["symbol"]: r for r in A.median_price_daily(trades.where("trade_ms > 0")).collect()}
    for s, r in got.items():
        prices = sorted(x[4] for x in rows if x[3] == s and x[6] > 0 and x[6] // 86_400_000 == r["trade_date"].toordinal() - 719163)
        n = len(prices)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r["median_price"]]
        assert r["n"] == n and any(abs(k - math.ceil(n / 2)) <= 0.01 * n for k in ranks)


def test_sample_is_repeatable_and_sized(spark):
    rows = [(0, i, 0, "S", 1.0, 1.0, i, None) for i in range(20_000)]
    trades = spark.createDataFrame(rows, SCHEMA)
    a = {r["offset"] for r in sample_trades(trades, 0.01, 42).collect()}
    b = {r["offset"] for r in sample_trades(trades.repartition(3), 0.01, 42).collect()}
    n = 20_000
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_ewma_history_horizon_changes_nothing(spark):
    # A long made-up series with a fast decay, so old chunks fall outside the look-back horizon.
    rnd = random.Random(11)
    closes = [50 + rnd.random() * 10 for _ in range(1500)]
    bars = spark.createDataFrame(
        [("S", i * 60_000, c) for i, c in enumerate(closes)], "symbol string, t bigint, close double"
    ).selectExpr("symbol", "timestamp_millis(t) AS bar_start", "close")
    got = [r["ewma"] for r in T.ewma_close(bars, alpha=0.9, chunk_bars=4).orderBy("bar_start").collect()]
    e, expected = None, []
    for c in closes:
        e = c if e is None else 0.9 * c + 0.1 * e
        expected.append(e)
    assert got == pytest.approx(expected, rel=1e-12)
