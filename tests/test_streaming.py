"""Streaming jobs: restarts neither lose nor repeat data, and final tables equal the batch jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickflow.operators import aggregates as A
from tickflow.operators.stats import batch_averages, stats_latest
from tickflow.operators.trades import parse_trades, trade_messages_only
from tickflow.sources import keyed_store, stats_store
from tickflow.sources.topic import TopicSource, read_records, read_stream
from tickflow.streaming import jobs
from tickflow.tables import TOPIC_RECORD_SCHEMA

RUN = {"availableNow": True}


@pytest.fixture()
def topic(data_root, scratch_dir):
    """The sf0.001 topic split into three record files; the third is delivered later by ``deliver``."""
    table = pq.read_table(f"{data_root}/sf0.001/tick_messages.parquet").sort_by("offset")
    folder = scratch_dir + "/topic"
    import os

    os.makedirs(folder)
    third = table.num_rows // 3
    chunks = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    pq.write_table(chunks[0], folder + "/part-0.parquet")
    pq.write_table(chunks[1], folder + "/part-1.parquet")

    def deliver():
        pq.write_table(chunks[2], folder + "/part-2.parquet")

    return folder, deliver


def source(folder):
    return TopicSource(kind="files", folder=folder, glob="*.parquet", max_files_per_trigger=1)


def run_twice(spark, topic, start_job):
    folder, deliver = topic
    for step in range(2):
        q = start_job(read_stream(spark, source(folder)))
        q.awaitTermination()
        assert q.exception() is None
        if step == 0:
            deliver()
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(folder)


def test_trade_landing_exactly_once(spark, topic, scratch_dir):
    out, ck = scratch_dir + "/trades", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.trade_landing_stream(s, out, ck, RUN))
    landed = spark.read.parquet(out).select("partition", "offset", "pos", "symbol", "price", "volume", "trade_ms")
    batch = parse_trades(records).select("partition", "offset", "pos", "symbol", "price", "volume", "trade_ms")
    assert landed.count() == batch.count()
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
    assert set(spark.read.parquet(out).columns) >= {"trade_date"}


def test_running_averages_survive_restart(spark, topic, scratch_dir):
    root, ck = scratch_dir + "/running", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.running_symbol_averages_stream(s, root, ck, RUN))
    got = {r["symbol"]: (r["n"], r["avg_price"], r["avg_volume"]) for r in jobs.running_averages_table(spark, root).collect()}
    t = parse_trades(records)
    sums = {r["symbol"]: r["n"] for r in A.symbol_sums(t).collect()}
    avgs = {r["symbol"]: (r["avg_price"], r["avg_volume"]) for r in A.symbol_averages(t).collect()}
    assert got.keys() == sums.keys()
    for s in sums:
        assert got[s][0] == sums[s]
        assert got[s][1] == pytest.approx(avgs[s][0]) and got[s][2] == pytest.approx(avgs[s][1])


def test_bar_upserts_equal_batch_bars(spark, topic, scratch_dir):
    root, ck = scratch_dir + "/bars", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.ohlc_bars_stream_upsert(s, root, ck, trigger=RUN))
    got = jobs.streamed_bars(spark, root)
    batch = A.ohlc_bars(parse_trades(records))
    key = ["symbol", "bar_start"]
    joined = got.alias("g").join(batch.alias("b"), key, "full_outer")
    assert joined.where(F.col("g.n").isNull() | F.col("b.n").isNull()).count() == 0
    for c in ["open", "high", "low", "close", "n", "latest_ms"]:
        assert joined.where(~F.col(f"g.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c


def test_batch_averages_stream_equals_batch(spark, topic, scratch_dir):
    table, ck = scratch_dir + "/stats", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.stream_batch_averages(s, table, ck, trigger=RUN))
    got = {r["rowkey"]: (float(r["totalPrice"]), float(r["totalVolume"]), r["timeStamp"]) for r in stats_latest(stats_store.read_puts(spark, table)).collect()}
    expected = {r["rowkey"]: (float(r["totalPrice"]), float(r["totalVolume"]), r["timeStamp"]) for r in batch_averages(parse_trades(records)).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][:2] == pytest.approx(expected[k][:2], rel=1e-9) and got[k][2] == expected[k][2]


def test_batch_averages_take_records_hours_behind(spark, data_root, scratch_dir):
    """Every interval's records are dealt over four micro-batches, between others that are up to nine hours newer."""
    hours = (F.floor(F.col("offset") / 4) % 4 * 3).cast("int")
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{data_root}/sf0.001/tick_messages.parquet")
    records = records.withColumn("timestamp", F.timestamp_add("HOUR", hours, F.col("timestamp")))
    folder, table = scratch_dir + "/shuffled", scratch_dir + "/stats"
    for part in range(4):
        records.where(F.col("offset") % 4 == part).coalesce(1).write.mode("append").parquet(folder)
    query = jobs.stream_batch_averages(read_stream(spark, source(folder)), table, scratch_dir + "/ck", trigger=RUN)
    query.awaitTermination()
    got = {r["rowkey"]: float(r["totalPrice"]) for r in stats_latest(stats_store.read_puts(spark, table)).collect()}
    expected = {r["rowkey"]: float(r["totalPrice"]) for r in batch_averages(parse_trades(spark.read.parquet(folder))).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("k", "1.0", "2.0", "t", 5)], "rowkey string, totalPrice string, totalVolume string, timeStamp string, cell_ts bigint")
    path = scratch_dir + "/replay"
    stats_store.write_puts(rows, path, 7)
    stats_store.write_puts(rows, path, 7)
    assert stats_store.read_puts(spark, path).count() == 1


def test_distinct_messages_survive_restart(spark, topic, scratch_dir):
    out, ck = scratch_dir + "/distinct", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.stream_distinct_messages(s, out, ck, RUN))
    got = sorted(r["value"] for r in spark.read.parquet(out).collect())
    expected = sorted(r["v"] for r in trade_messages_only(records).select(F.col("value").cast("string").alias("v")).distinct().collect())
    assert got == expected


def test_batch_reader_matches_stream_source(spark, topic):
    folder, deliver = topic
    deliver()
    assert read_records(spark, source(folder)).count() == spark.read.parquet(folder).count()


def test_tumbling_stream_emits_closed_buckets_once(spark, topic, scratch_dir):
    out, ck = scratch_dir + "/tumbling", scratch_dir + "/ck"
    records = run_twice(spark, topic, lambda s: jobs.tumbling_averages_stream(s, out, ck, delay="1 hour", trigger=RUN))
    emitted = spark.read.parquet(out)
    assert emitted.count() == emitted.select("symbol", "window_start").distinct().count()
    batch = {(r["symbol"], r["window_start"]): (r["n"], r["avg_price"]) for r in A.tumbling_averages(parse_trades(records)).collect()}
    for r in emitted.collect():
        n, avg = batch[(r["symbol"], r["window_start"])]
        assert r["n"] <= n
        if r["n"] == n:
            assert r["avg_price"] == pytest.approx(avg)


def test_keyed_compaction_keeps_the_table(spark, scratch_dir):
    root = scratch_dir + "/keyed"
    schema = "symbol string, n bigint"
    keyed_store.write_batch(spark.createDataFrame([("A", 1), ("B", 1)], schema), root, 0)
    keyed_store.write_batch(spark.createDataFrame([("A", 2)], schema), root, 1)
    before = sorted(map(tuple, keyed_store.read_latest(spark, root, ["symbol"]).collect()))
    assert keyed_store.compact(spark, root, ["symbol"]) == 1
    assert keyed_store.compact(spark, root, ["symbol"]) == 1
    assert sorted(map(tuple, keyed_store.read_latest(spark, root, ["symbol"]).collect())) == before
    keyed_store.write_batch(spark.createDataFrame([("B", 5), ("C", 1)], schema), root, 2)
    after = sorted(map(tuple, keyed_store.read_latest(spark, root, ["symbol"]).collect()))
    assert after == [("A", 2), ("B", 5), ("C", 1)]
    assert keyed_store.compact(spark, root, ["symbol"]) == 2
    assert sorted(map(tuple, keyed_store.read_latest(spark, root, ["symbol"]).collect())) == after


def test_forwarded_messages_are_unchanged_and_keyless(spark, topic, scratch_dir):
    from tickflow.sources.topic import PublishTarget

    target = PublishTarget(kind="folder", path=scratch_dir + "/forwarded")
    records = run_twice(spark, topic, lambda s: jobs.forward_messages(s, target, scratch_dir + "/ck", RUN))
    out = spark.read.parquet(target.path)
    assert out.where("key IS NOT NULL").count() == 0
    got = out.select("partition", "offset", "value")
    want = records.select("partition", "offset", "value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_creates_the_stats_table_once(spark, topic, scratch_dir):
    table, ck = scratch_dir + "/stats_tbl", scratch_dir + "/ck"
    folder, deliver = topic
    q = jobs.stream_batch_averages(read_stream(spark, source(folder)), table, ck, trigger=RUN, table_name="streamed_stats")
    q.awaitTermination()
    first = spark.table("streamed_stats").count()
    deliver()
    q = jobs.stream_batch_averages(read_stream(spark, source(folder)), table, ck, trigger=RUN, table_name="streamed_stats")
    q.awaitTermination()
    assert spark.table("streamed_stats").count() == stats_store.read_puts(spark, table).count() > first
    spark.sql("DROP TABLE streamed_stats")


def test_quarantine_stream_matches_batch_routing(spark, topic, scratch_dir):
    from tickflow.operators.feed_quality import quarantined, route_messages

    out = scratch_dir + "/routed"
    records = run_twice(spark, topic, lambda s: jobs.quarantine_stream(s, out, scratch_dir + "/ck", RUN))
    streamed = spark.read.parquet(out)
    got = quarantined(streamed).collect()
    want = quarantined(route_messages(records)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    clean = streamed.where("route = 'clean'").select("partition", "offset", "value")
    expected_clean = route_messages(records).where("route = 'clean'").select("partition", "offset", "value")
    assert clean.exceptAll(expected_clean).count() == 0 and expected_clean.exceptAll(clean).count() == 0


def test_watched_trade_stream_equals_batch_filter(spark, topic, scratch_dir, data_root):
    from tickflow.operators.trades import watched_trades
    from tickflow.tables import read_table

    watchlist = read_table(spark, f"{data_root}/sf0.001", "watchlist")
    out = scratch_dir + "/watched"
    records = run_twice(spark, topic, lambda s: jobs.watched_trade_stream(s, watchlist, out, scratch_dir + "/ck", RUN))
    got = spark.read.parquet(out)
    want = watched_trades(parse_trades(records), watchlist)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_records_without_trades_create_the_table_and_write_nothing(spark, scratch_dir):
    import os

    import pyarrow as pa

    folder = scratch_dir + "/pings"
    os.makedirs(folder)
    # Made-up control messages only: records arrive but no trade does.
    pq.write_table(
        pa.table({
            "offset": pa.array([1, 2], pa.int64()), "partition": pa.array([0, 0], pa.int32()),
            "topic": ["t", "t"], "key": pa.array([None, None], pa.binary()),
            "value": pa.array([b'{"type":"ping"}', b'{"type":"subscribe"}'], pa.binary()),
            "timestamp": pa.array([0, 1000], pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0, 0], pa.int32()),
        }),
        folder + "/part-0.parquet",
    )
    table = scratch_dir + "/stats_pings"
    q = jobs.stream_batch_averages(read_stream(spark, source(folder)), table, scratch_dir + "/ck", trigger=RUN)
    q.awaitTermination()
    assert q.exception() is None
    assert stats_store.read_puts(spark, table).count() == 0


def test_reads_after_compaction_prune_covered_batches(spark, scratch_dir):
    root = scratch_dir + "/keyed_prune"
    schema = "symbol string, n bigint"
    for b in range(3):
        keyed_store.write_batch(spark.createDataFrame([("A", b)], schema), root, b)
    keyed_store.compact(spark, root, ["symbol"])
    keyed_store.write_batch(spark.createDataFrame([("B", 9)], schema), root, 3)
    df = keyed_store.read_latest(spark, root, ["symbol"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "(batch#" in plan
    assert sorted(map(tuple, df.collect())) == [("A", 2), ("B", 9)]
