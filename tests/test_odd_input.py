"""Jobs on trade times, texts and symbols that a feed rarely sends; all rows are made up for the tests."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tickflow.operators import timeseries as TS
from tickflow.functions.cells import measure, stamp_to_timestamp
from tickflow.functions.tokens import tokens
from tickflow.plans import feed, text
from tickflow.tables import TOPIC_RECORD_SCHEMA

TIMES = [1_762_300_000_000, 1_762_300_000_000_000_000, 2**63 - 1, -(2**63), 0]


@pytest.fixture(scope="module")
def odd_feed(spark, tmp_path_factory):
    """One message per time, and one that repeats a member name."""
    messages = [json.dumps({"type": "trade", "data": [{"s": "T", "p": 10.0 + i, "v": 1, "t": t}]}) for i, t in enumerate(TIMES)]
    messages.append('{"type":"ping","type":"trade","data":[{"s":"t","p":1,"v":1,"t":1762300000000}]}')
    at = dt.datetime(2025, 11, 5)
    rows = [(i, 0, "market_ticks", None, m.encode(), at, 0) for i, m in enumerate(messages)]
    folder = tmp_path_factory.mktemp("odd_feed")
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(folder / "tick_messages.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job",
    ["ohlc_bars_1m", "sliding_window_averages", "vwap_minute", "daily_symbol_summary", "top_symbols_daily", "approx_median_price_daily",
     "symbol_sessions", "trade_gaps", "price_spike_trades", "price_moving_average", "ewma_price", "late_trade_report", "top_movers_daily"],
)
def test_jobs_survive_any_trade_time(spark, odd_feed, job):
    getattr(feed, job)(spark, odd_feed).collect()


def test_no_trade_is_lost_from_the_buckets(spark, odd_feed):
    rows = feed.tumbling_averages_10s(spark, odd_feed).where("symbol = 'T'").collect()
    assert sum(r["n"] for r in rows) == len(TIMES)
    assert sorted(r["n"] for r in rows if r["window_start"] is None) == [3]


def test_last_of_repeated_members_counts(spark, odd_feed):
    assert feed.parse_trades_compat(spark, odd_feed).where("symbol = 't'").count() == 1


def test_only_decimal_forms_are_measures(spark):
    texts = ["12d", "1.5f", "0x1p3", "inf", "nan", " 1.2E-4\t", "NaN", "-Infinity", "12,5", "", None, "7"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(measure(F.col("t"))).collect()]
    assert got[:5] == [None] * 5 and got[5] == 1.2e-4 and math.isnan(got[6]) and got[7:] == [-math.inf, None, None, None, 7.0]


def test_patterns_end_with_the_text(spark):
    row = spark.createDataFrame([("a  ", " \u0085", "2025-11-03T00:06\n")], "a string, b string, c string")
    a, b, c = row.select(tokens(F.col("a")), tokens(F.col("b")), stamp_to_timestamp(F.col("c"))).first()
    assert a == ["a", " "] and b == ["", "\u0085"] and c is None


def test_returned_word_counts_are_sorted(spark, tmp_path):
    lines = [(i, "f", i, f"w{i * 7919 % 5000:04d}") for i in range(5000)]
    spark.createDataFrame(lines, "line_id long, path string, line_no long, value string").write.parquet(str(tmp_path / "text_lines.parquet"))
    words = [r["word"] for r in text.word_count_job(spark, str(tmp_path)).collect()]
    assert words == sorted(words) and len(words) == 5000


def test_ewma_with_a_large_alpha(spark):
    start = dt.datetime(2025, 11, 3)
    bars = spark.createDataFrame([("A", start + dt.timedelta(minutes=i), float(i % 7 + 1)) for i in range(1100)], "symbol string, bar_start timestamp, close double")
    want, state = [], None
    for i in range(1100):
        close = float(i % 7 + 1)
        state = close if state is None else 0.7 * close + 0.3 * state
        want.append(state)
    got = [r["ewma"] for r in TS.ewma_close(bars, alpha=0.7).orderBy("bar_start").collect()]
    assert got == pytest.approx(want)


def test_correlations_of_symbols_that_differ_in_case(spark):
    start = dt.datetime(2025, 11, 3)
    rows = [(s, start + dt.timedelta(minutes=i), 10.0 + (i * k) % 5) for k, s in enumerate(["T", "t", "X"], 1) for i in range(20)]
    bars = spark.createDataFrame(rows, "symbol string, bar_start timestamp, close double")
    assert {(r["sym_a"], r["sym_b"]) for r in TS.return_correlations(bars, ["T", "t", "X"]).collect()} == {("T", "X"), ("T", "t"), ("X", "t")}
