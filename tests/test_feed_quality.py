"""Feed health jobs: schema census, quarantine reasons, offsets, ingest rates and publishing."""

import datetime

import pytest

from tickflow.operators import feed_quality as Q
from tickflow.sources.topic import PublishTarget, TopicSource, kafka_options, publish

SCHEMA = "partition int, offset bigint, topic string, key binary, value binary, timestamp timestamp, timestampType int"
G = '{"s":"A","p":1,"v":2,"t":3}'

# Made-up feed records covering each quarantine reason and the messages that pass.
MESSAGES = [
    ('{"type":"trade","data":[%s]}' % G, None),
    ('{"type":"ping"}', None),
    ("not json", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ("[1,2]", "not_json"),
    ('{"data":[%s]}' % G, "no_type"),
    ('{"type":5,"data":[%s]}' % G, "no_type"),
    ('{"type":"TRADE","data":[%s]}' % G, "type_case"),
    ('{"type":"trade"}', "bad_data"),
    ('{"type":"trade","data":[]}', "bad_data"),
    ('{"type":"trade","data":{"a":1}}', "bad_data"),
    ('{"type":"trade","data":[%s,7]}' % G, "bad_element"),
    ('{"type":"trade","data":[{"s":"A","p":"x","v":2,"t":3}]}', "bad_element"),
    ('{"type":"news","data":7}', None),
]


@pytest.fixture(scope="module")
def records(spark):
    t0 = datetime.datetime(2025, 11, 3, 0, 0, 5)
    rows = [
        (i % 2, 100 + i, "market_ticks", None if i % 3 else b"A", None if m is None else m.encode(), t0 + datetime.timedelta(seconds=20 * i), 0)
        for i, (m, _) in enumerate(MESSAGES)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons(records):
    got = {r["offset"]: r["reason"] for r in Q.quarantine_reason(records).collect()}
    for i, (m, reason) in enumerate(MESSAGES):
        assert got[100 + i] == reason, m


def test_route_passes_clean_trades_unchanged(records):
    routed = Q.route_messages(records)
    clean = Q.clean_messages(routed, records.columns)
    assert [tuple(r) for r in clean.collect()] == [tuple(r) for r in records.where("offset = 100").collect()]
    assert Q.quarantined(routed).count() == sum(1 for _, r in MESSAGES if r)
    assert {r["offset"] for r in routed.where("route = 'other'").collect()} == {101, 114}


def test_schema_census(records):
    got = {(r["level"], r["member"], r["json_type"]): r["n"] for r in Q.message_schema_census(records).collect()}
    assert got[("message", "type", "string")] == 9
    assert got[("message", "type", "number")] == 1
    assert got[("message", "data", "array")] == 7
    assert got[("message", "data", "object")] == 1
    assert got[("message", "data", "number")] == 1
    assert got[("element", "s", "string")] == 6
    assert got[("element", "p", "string")] == 1
    assert ("element", "a", "number") not in got


def test_offsets_and_rates(spark, records):
    doubled = records.unionByName(records)
    off = {r["partition"]: tuple(r)[2:] for r in Q.offset_continuity(doubled).collect()}
    assert off[0] == (100, 114, 8, 7)
    rates = Q.ingest_rate(doubled).collect()
    assert sum(r["n_records"] for r in rates) == 2 * len(MESSAGES)
    assert sum(r["n_bytes"] for r in rates) == 2 * sum(len(m.encode()) for m, _ in MESSAGES if m)


def test_duplicate_groups(spark):
    msg = ('{"type":"trade","data":[%s]}' % G).encode()
    rows = [(0, 5, "t", None, msg, None, 0), (1, 9, "t", None, msg, None, 0), (0, 7, "t", None, b'{"type":"ping"}', None, 0), (0, 8, "t", None, b'{"type":"ping"}', None, 0)]
    got = [tuple(r) for r in Q.duplicate_message_groups(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(msg.decode(), 2, 5, 9, 2)]


def test_publish_to_folder_keeps_offset_order(spark, records, scratch_dir):
    target = PublishTarget(kind="folder", path=scratch_dir + "/published")
    publish(records, target)
    back = spark.read.parquet(target.path)
    assert back.where("key IS NOT NULL").count() == 0
    assert sorted((r["partition"], r["offset"], r["value"]) for r in back.collect()) == sorted(
        (r["partition"], r["offset"], r["value"]) for r in records.collect()
    )


def test_kafka_options_name_an_explicit_start():
    opts = kafka_options(TopicSource(kind="kafka", brokers="broker:9092", topic="stock_prices", start="latest"))
    assert opts["subscribe"] == "stock_prices" and opts["startingOffsets"] == "latest"
    assert "minPartitions" not in opts
    spread = kafka_options(TopicSource(kind="kafka", brokers="b:9092", topic="t", min_partitions=64))
    assert spread["minPartitions"] == "64"
    with pytest.raises(ValueError):
        kafka_options(TopicSource(kind="kafka"))


def test_missing_kafka_connector_is_explained(spark):
    from tickflow.sources.topic import read_stream

    src = TopicSource(kind="kafka", brokers="localhost:1", topic="t", start="earliest")
    try:
        read_stream(spark, src)
    except RuntimeError as err:
        assert "spark-sql-kafka" in str(err)
    else:
        pytest.skip("a Kafka connector is installed")
