"""Filling and repairing: missing statistics, quarantined messages, the word index and a market's reports.  All messages are made up."""

import re

import pytest
from pyspark.sql import functions as F

from tickflow.operators import feed_quality as Q
from tickflow.operators import stats as S
from tickflow.operators import words as W
from tickflow.operators.trades import parse_trades
from tickflow.plans import feed, stats, streams
from tickflow.sources import stats_store
from tickflow.sources.text import look_up, write_word_index
from tickflow.sources.topic import TopicSource
from tickflow.tables import STATS_PUT_SCHEMA, TOPIC_RECORD_SCHEMA, read_table

TRADES = "symbol string, price double, volume double, arrival_ms bigint"


def test_backfill_adds_only_missing_batches(spark, scratch_dir):
    base = 1_762_387_200_000
    stored = [
        ("A|2025-11-06T00:00:10.000", " 1,5", None, None, 1),  # by key
        ("B|2025-11-06T00:00:13.5", "2.0", "", "x", 1),  # stamped 3.5 s after the batch ended
        ("C|2025-11-06T00:00:09.999", "2.0", "1.0", "x", 1),  # belongs to the batch before
        ("D-1762387210000", "2.0", "1.0", "x", 1),  # older key shape, counts as another key
        ("A|B|2025-11-06T00:00:12", "2.0", "1.0", "x", 1),  # a symbol with a pipe is read as A
    ]
    table = scratch_dir + "/table"
    spark.createDataFrame(stored, STATS_PUT_SCHEMA).write.parquet(table + "/origin=stored")
    trades = spark.createDataFrame([(s, p, 1.0, base + t) for s, t in (("A", 0), ("B", 1), ("C", 9_999), ("D", 5), ("E", 10_000)) for p in (1.0, 4.0)], TRADES)
    trades = trades.withColumn("arrival", F.timestamp_millis("arrival_ms"))
    for _ in range(2):
        stats.backfill_table(spark, table, trades)
        rows = spark.read.parquet(table)
        added = {(r.rowkey, r.totalPrice, r.totalVolume) for r in rows.where("origin = 'backfilled'").collect()}
        assert added == {(f"{s}|2025-11-06T00:00:{e}.000", "2.5", "1.0") for s, e in (("C", 10), ("D", 10), ("E", 20))}
        assert sorted(map(tuple, rows.where("origin = 'stored'").drop("origin").collect()), key=repr) == sorted(stored, key=repr)


def record(offset, value):
    return (offset, 0, "t", None, value.encode(), None, 0)


def test_repaired_messages_read_the_same(spark, scratch_dir):
    good, text = '{"s":"A","p":1.25,"v":2,"t":5,"c":[1]}', '{"s":"B","p":"1e2","v":" 3.0 ","t":"77"}'
    values = [
        f'{{"type":"TRADE","data":[{good},{text}]}}',
        f'{{"type":"trade","data":[{good},7,{{"s":"A"}},{text}]}}',
        f'{{"type":"trade","data":[{good}]}}',  # clean, so not in quarantine
        '{"type":"trade","data":[{"s":null,"p":1,"v":1,"t":1}]}',
        '{"type":"trade","data":[{"s":"A","p":"12 ","v":1,"t":1}]}',
        "broken {", "", f'{{"data":[{good}]}}', '{"type":"Trade","data":{}}',
    ]
    records = spark.createDataFrame([record(i, v) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA)
    quarantine = Q.route_messages(records).where("route = 'quarantine'")
    assert sorted(r.offset for r in quarantine.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]
    for _ in range(2):
        feed.publish_repaired(spark, quarantine, scratch_dir + "/published")
        found = spark.read.parquet(scratch_dir + "/published")
        assert {r.offset: r.n_trades for r in found.collect()} == {0: 2, 1: 2} and found.count() == 2
    again = found.select("offset", "partition", F.lit("t").alias("topic"), F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    assert Q.route_messages(again).where("route = 'clean'").count() == 2
    read = sorted((r.offset, r.pos, r.symbol, r.price, r.volume, r.trade_ms) for r in parse_trades(again, "strict").collect())
    assert read == [(o, k, *v) for o in (0, 1) for k, v in enumerate([("A", 1.25, 2.0, 5), ("B", 100.0, 3.0, 77)])]


@pytest.mark.parametrize("job", [feed.message_schema_census, feed.encode_trade_messages, feed.quarantine_reasons_per_minute])
def test_messages_are_parsed_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.I)) == 1


def test_a_look_up_reads_little_of_the_index(spark, data_root, scratch_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "text_lines")
    index = W.word_line_index(lines)
    write_word_index(index.limit(3), scratch_dir + "/index")
    write_word_index(index, scratch_dir + "/index")  # takes the place of the first one
    counts = {r.word: r.n for r in W.word_counts(lines).collect()}
    totals = {r.word: r.n for r in spark.read.parquet(scratch_dir + "/index").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert totals == {w: n for w, n in counts.items() if w}
    word = max(totals, key=totals.get)
    found = look_up(spark, scratch_dir + "/index", word)
    rows = found.collect()
    held = {(r.path, r.line_no) for r in lines.collect() if word in re.findall(r"[^ \t\n\x0b\f\r]+", r.value)}
    assert {(r.path, n) for r in rows for n in r.line_nos} == held and all(r.line_nos == sorted(set(r.line_nos)) and r.n >= len(r.line_nos) for r in rows)
    plan = found._jdf.queryExecution().executedPlan()
    leaf = plan.collectLeaves().head()
    assert leaf.metrics().get("numFiles").get().value() <= 2 < len(spark.read.parquet(scratch_dir + "/index").inputFiles())


def test_refreshing_a_report_takes_new_records_only(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.001"
    records, denylist = read_table(spark, source, "tick_messages"), read_table(spark, source, "stats_denylist")
    expected = S.clean_stats(S.stats_latest(S.batch_averages(parse_trades(records)).withColumn("cell_ts", F.lit(1))), denylist, "2025")
    expected = expected.where("rowkey LIKE 'KOINVALE%'").groupBy("timestamp").agg(F.sum("totalprice").alias("p")).collect()
    for half in range(2):
        records.where(F.col("offset") % 2 == half).write.mode("append").parquet(scratch_dir + "/topic")
        for _ in range(2):
            report = streams.refresh_market_report(spark, TopicSource(folder=scratch_dir + "/topic"), denylist, scratch_dir + "/report", "KOINVALE", "2025").collect()
            puts = stats_store.read_puts(spark, scratch_dir + "/report/stats").count()
            assert half == 0 or len(report) == len(expected)
    assert {r.timestamp: r.sum_price for r in report} == pytest.approx({r.timestamp: r.p for r in expected}) and puts > len(report)
    assert [r.timestamp for r in report] == sorted(r.timestamp for r in report)
    assert spark.read.parquet(scratch_dir + "/report/reports/price_total").first()[0] == pytest.approx(sum(r.sum_price for r in report))


def test_keys_move_once_and_survive_a_broken_run(spark, scratch_dir):
    ms = 1_762_387_200_000
    puts = [
        ("A-B-1762387200000", "1", None, None, 5),
        ("C-1762387201000", "1", "", "old", 5), ("C|2025-11-06T00:00:01", None, None, "new", 9),
        ("D-1762387201020", "1", "2", "s", 5), ("E-0123", "1", "2", "s", 5), ("F-253402300800000", "1", "2", "s", 5),
        ("G-99999999999999999999999", "1", "2", "s", 5), (f"H-{ms}", "1", "2", "s", 5), ("I", "1", "2", "s", 5),
    ]
    expected = {
        "A-B|2025-11-06T00:00": ("1", None, "2025-11-06T00:00"), "C|2025-11-06T00:00:01": ("1", "", "new"), "D|2025-11-06T00:00:01.020": ("1", "2", "s"),
    } | {k: ("1", "2", "s") for k in ("E-0123", "F-253402300800000", "G-99999999999999999999999", f"H-{ms}", "I")}
    table, denylist = scratch_dir + "/table", spark.createDataFrame([(f"H-{ms}",)], "rowkey string")
    spark.createDataFrame(puts, STATS_PUT_SCHEMA).write.parquet(table + "/origin=stored")
    # A run that broke off after its new rows were stored, but before the older keys were marked
    S.key_moves(S.stats_latest(stats_store.read_puts(spark, table)), denylist).write.parquet(table + "/origin=moved-before")
    for _ in range(2):
        stats.migrate_keys(spark, table, denylist)
        moves = stats.moved_keys(spark, table)
        rows = S.stats_latest(S.without_moved(stats_store.read_puts(spark, table), moves)).collect()
        assert {r.rowkey: (r.totalPrice, r.totalVolume, r.timeStamp) for r in rows} == expected
        assert sorted(r.moved_from for r in moves.collect()) == ["A-B-1762387200000", "C-1762387201000", "D-1762387201020"]
