"""Property tests: encoding round trips, token laws and partition invariance."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.messages import encode_trade_message
from tickflow.operators.aggregates import symbol_sums
from tickflow.operators.trades import parse_trades
from tickflow.operators.words import word_counts

SETTINGS = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

symbols = st.text(alphabet=st.sampled_from(list("AZaz09:_% |-ÄλИ字")), min_size=0, max_size=8)
prices = st.floats(allow_nan=False, allow_infinity=False, width=64, min_value=-1e12, max_value=1e12)
times = st.integers(min_value=-(2**53), max_value=2**53)
trade = st.tuples(symbols, prices, prices, times)


@SETTINGS
@given(st.lists(st.lists(trade, min_size=1, max_size=5), min_size=1, max_size=6))
def test_encode_then_parse_is_lossless(spark, messages):
    rows = [(0, off, pos, s, p, v, t) for off, msg in enumerate(messages) for pos, (s, p, v, t) in enumerate(msg)]
    trades = spark.createDataFrame(rows, "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint")
    enc = trades.groupBy("partition", "offset").agg(
        F.array_sort(F.collect_list(F.struct("pos", "symbol", "price", "volume", "trade_ms"))).alias("ts")
    ).select("partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.encode(encode_trade_message(F.col("ts")), "UTF-8").alias("value"))
    back = sorted(tuple(r) for r in parse_trades(enc).select("partition", "offset", "pos", "symbol", "price", "volume", "trade_ms").collect())
    assert back == sorted(rows)


WS = "[ \t\n\x0b\x0c\r]"
line_text = st.text(alphabet=st.sampled_from(list("ab. \t\n\x0b\x0c\r\xa0　İ")), max_size=20)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=10))
def test_token_counts_match_a_plain_splitter(spark, lines):
    df = spark.createDataFrame([(i, "p", i, v) for i, v in enumerate(lines)], "line_id bigint, path string, line_no bigint, value string")
    expected = Counter()
    for v in lines:
        if re.fullmatch(WS + "+", v):
            continue
        expected.update(re.split(WS + "+", re.sub(WS + "+$", "", v)))
    got = {r["word"]: r["n"] for r in word_counts(df).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())


small = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), small, small), min_size=1, max_size=40), st.integers(1, 7))
def test_partitioning_does_not_change_sums(spark, rows, parts):
    df = spark.createDataFrame(
        [(0, i, 0, s, p, v, 0, None) for i, (s, p, v) in enumerate(rows)],
        "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint, arrival timestamp",
    )
    a = {r["symbol"]: r for r in symbol_sums(df).collect()}
    b = {r["symbol"]: r for r in symbol_sums(df.repartition(parts)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["n"] == b[k]["n"]
        for c in ["sum_price", "sum_volume"]:
            assert math.isclose(a[k][c], b[k][c], rel_tol=1e-9, abs_tol=1e-6)
