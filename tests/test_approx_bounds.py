"""Approximate and sampled jobs on real tables, checked against exact figures and their stated bounds."""

import math

import duckdb
import pytest

from tickflow.plans import feed, text
from tickflow.plans.feed_sql import COMPAT_TRADES_CTE
from tickflow.plans.text_sql import TOKENS_CTE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["tick_messages", "text_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def within_rank(values_sorted, v, q, n):
    target = math.ceil(q * n)
    return any(abs((i + 1) - target) <= 0.01 * n for i, x in enumerate(values_sorted) if x == v)


def test_lag_percentiles(spark, duck, folder):
    lags = {}
    for s, lag in duck.execute(f"WITH {COMPAT_TRADES_CTE} SELECT symbol, epoch_us(arrival) // 1000 - trade_ms FROM compat_trades").fetchall():
        lags.setdefault(s, []).append(lag)
    got = feed.approx_lag_percentiles(spark, folder).collect()
    assert {r["symbol"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["symbol"]])
        assert r["n"] == len(values)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            assert within_rank(values, r[col], q, len(values)), (r["symbol"], col)


def test_median_price(spark, duck, folder):
    prices = {}
    rows = duck.execute(
        f"WITH {COMPAT_TRADES_CTE} SELECT symbol, CAST(make_timestamp(trade_ms * 1000) AS DATE), price FROM compat_trades"
    ).fetchall()
    for s, d, p in rows:
        prices.setdefault((s, d), []).append(p)
    got = feed.approx_median_price_daily(spark, folder).collect()
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[(r["symbol"], r["trade_date"])])
        assert r["n"] == len(values) and within_rank(values, r["median_price"], 0.5, len(values))


def test_distinct_words_per_file(spark, duck, folder):
    exact = dict(duck.execute(f"WITH {TOKENS_CTE} SELECT path, count(DISTINCT word) FROM words GROUP BY path").fetchall())
    counts = dict(duck.execute(f"WITH {TOKENS_CTE} SELECT path, count(*) FROM words GROUP BY path").fetchall())
    for r in text.approx_distinct_words_per_file(spark, folder).collect():
        assert r["n_tokens"] == counts[r["path"]]
        assert abs(r["approx_distinct"] - exact[r["path"]]) <= 0.05 * exact[r["path"]]


def test_heavy_hitters(spark, duck, folder):
    counts = dict(duck.execute(f"WITH {TOKENS_CTE} SELECT word, count(*) FROM words GROUP BY word").fetchall())
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in text.heavy_hitter_words(spark, folder).collect()}
    for w, c in counts.items():
        if c > 0.001 * total:
            assert w in got
        if c <= 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert counts[w] - 0.0005 * total <= est <= counts[w]


def test_trade_sample_size_and_subset(spark, duck, folder):
    n = duck.execute(f"WITH {COMPAT_TRADES_CTE} SELECT count(*) FROM compat_trades").fetchone()[0]
    sample = feed.trade_sample(spark, folder)
    again = feed.trade_sample(spark, folder)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(again).count() == 0
    assert sample.exceptAll(feed.parse_trades_compat(spark, folder)).count() == 0
