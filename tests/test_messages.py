"""Trade-message parsing in lenient and strict mode, and the encode/parse round trip."""

import math

import pytest
from pyspark.sql import functions as F

from tickflow.operators.trades import dedup_trades, first_copies, parse_trades, trade_messages_only
from tickflow.functions.messages import encode_trade_message

G = '{"s":"A","p":1,"v":2,"t":3}'
g = ("A", 1.0, 2.0, 3)

# Messages made up for the test, many deliberately malformed: (message, lenient trades, strict trades).
CASES = [
    ('{"type":"trade","data":[%s]}' % G, [g], [g]),
    ('{"type":"trade","data":[%s,%s,%s,%s]}' % (G, G, G, G), [g] * 4, [g] * 4),
    ('{"type":"trade","data":[{"c":["7"],"s":"A","p":1,"v":2,"t":3}]}', [g], [g]),
    ('{"type":"ping"}', [], []),
    ('{"type":"Trade","data":[%s]}' % G, [], []),
    ('{"data":[%s]}' % G, [], []),
    ('{"type":"trade"}', [], []),
    ('{"type":"trade","data":[]}', [], []),
    ("not json", [], []),
    ('{"type":"trade","data":[%s]' % G, [], []),
    ('{"type":"trade","data":[%s,{"s":"B","v":2,"t":3},%s]}' % (G, G), [g], [g, g]),
    ('{"type":"trade","data":[%s,7,%s]}' % (G, G), [g], [g, g]),
    ('{"type":"trade","data":[{"s":"A","p":"1.5","v":2,"t":3}]}', [("A", 1.5, 2.0, 3)], [("A", 1.5, 2.0, 3)]),
    ('{"type":"trade","data":[{"s":"A","p":"abc","v":2,"t":3}]}', [("A", 0.0, 2.0, 3)], []),
    ('{"type":"trade","data":[{"s":"A","p":null,"v":2,"t":3}]}', [("A", 0.0, 2.0, 3)], []),
    ('{"type":"trade","data":[{"s":null,"p":1,"v":2,"t":3}]}', [("null", 1.0, 2.0, 3)], []),
    ('{"type":"trade","data":[{"s":"A","p":true,"v":2,"t":3.9}]}', [g], []),
    ('{"type":"trade","data":[{"s":"A","p":1,"v":2,"t":-3.9}]}', [("A", 1.0, 2.0, -3)], []),
    ('{"type":"trade","data":[{"s":"A","p":1,"v":2,"t":"12"}]}', [("A", 1.0, 2.0, 12)], [("A", 1.0, 2.0, 12)]),
    ('{"type":"trade","data":{"0":%s}}' % G, [], []),
    ("", [], []),
    (None, [], []),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, i, None if m is None else bytearray(m.encode()), None) for i, (m, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")


def _by_record(df):
    out = {}
    for r in df.orderBy("offset", "pos").collect():
        out.setdefault(r["offset"], []).append((r["symbol"], r["price"], r["volume"], r["trade_ms"]))
    return out


@pytest.mark.parametrize("mode,column", [("compat", 1), ("strict", 2)])
def test_fixture_messages(records, mode, column):
    got = _by_record(parse_trades(records, mode))
    for i, case in enumerate(CASES):
        assert got.get(i, []) == case[column], f"{mode} case {i}: {case[0]!r}"


def test_strict_positions_keep_gaps(records):
    rows = parse_trades(records, "strict").where(F.col("offset") == 11).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [0, 2]


def test_invalid_utf8_never_fails(spark):
    # A made-up message with a deliberately invalid UTF-8 byte.
    df = spark.createDataFrame(
        [(0, 0, bytearray(b'{"type":"trade","data":[{"s":"\xff","p":1,"v":2,"t":3}]}'), None)],
        "partition int, offset bigint, value binary, timestamp timestamp",
    )
    rows = parse_trades(df).collect()
    assert len(rows) == 1 and rows[0]["symbol"] == "�"


def test_one_parse_and_no_python_in_plan(records):
    plan = parse_trades(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trade_messages_only_ignores_data(records):
    kept = sorted(r["offset"] for r in trade_messages_only(records).collect())
    expected = [i for i, (m, _, _) in enumerate(CASES) if m and m.startswith('{"type":"trade"') and m.endswith("}")]
    assert kept == expected


def test_first_copy_wins_and_inner_repeats_stay(spark):
    msg = bytearray(('{"type":"trade","data":[%s,%s]}' % (G, G)).encode())
    df = spark.createDataFrame(
        [(1, 5, msg, None), (0, 9, msg, None), (0, 3, msg, None), (0, 4, bytearray(b'{"type":"ping"}'), None)],
        "partition int, offset bigint, value binary, timestamp timestamp",
    )
    firsts = {(r["partition"], r["offset"]) for r in first_copies(df).collect()}
    assert firsts == {(0, 3), (0, 4)}
    trades = dedup_trades(df).collect()
    assert {(r["partition"], r["offset"]) for r in trades} == {(0, 3)} and len(trades) == 2


def test_encode_round_trip(spark):
    # Made-up trades with awkward values: the text symbol 'null', tiny, negative and non-finite numbers.
    trades = spark.createDataFrame(
        [
            (0, 1, 0, "null", 1.2e-4, 0.0, 0),
            (0, 1, 1, "IC MARKETS:1", -5.5, 1e7, -1),
            (0, 1, 2, "ÄB_%", float("nan"), float("inf"), 1762128110915),
            (0, 2, 0, "A", 63000.5, 0.5, 3),
        ],
        "partition int, offset bigint, pos int, symbol string, price double, volume double, trade_ms bigint",
    )
    enc = trades.groupBy("partition", "offset").agg(
        F.array_sort(F.collect_list(F.struct("pos", "symbol", "price", "volume", "trade_ms"))).alias("ts")
    ).select("partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.encode(encode_trade_message(F.col("ts")), "UTF-8").alias("value"))
    back = parse_trades(enc).select("partition", "offset", "pos", "symbol", "price", "volume", "trade_ms")

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect())) == sorted(map(key, trades.collect()))
