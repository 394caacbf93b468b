"""Streamed tables: alerts that late records change, compaction between runs, and topics stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from tickflow.operators.stats import batch_averages, stats_latest
from tickflow.operators.trades import parse_trades, watched_trades
from tickflow.plans import streams
from tickflow.sources import stats_store
from tickflow.sources.topic import TopicSource, read_stream
from tickflow.streaming import jobs
from tickflow.tables import TOPIC_RECORD_SCHEMA, read_table

RUN = {"availableNow": True}


@pytest.fixture()
def scattered(spark, data_root, scratch_dir):
    """Each interval's records dealt over three files that are read one at a time; the last is delivered later."""
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{data_root}/sf0.001/tick_messages.parquet").persist()
    folder = scratch_dir + "/topic"

    def deliver(part):
        records.where(F.pmod(F.hash("offset"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)

    deliver(0)
    deliver(1)
    yield records, folder, lambda: deliver(2)
    records.unpersist()


def run(spark, folder, start):
    query = start(read_stream(spark, TopicSource(folder=folder, max_files_per_trigger=1)))
    query.awaitTermination()
    assert query.exception() is None


def files(path):
    return sorted(os.path.join(top, name) for top, _, names in os.walk(path) for name in names if name.endswith(".parquet"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_alerts_follow_late_records_over_a_restart(spark, scattered, scratch_dir, data_root):
    records, folder, deliver = scattered
    watchlist = read_table(spark, f"{data_root}/sf0.001", "watchlist")
    table = scratch_dir + "/alerts"
    for step in range(2):
        run(spark, folder, lambda s: jobs.price_alert_stream(s, watchlist, table, scratch_dir + "/ck", trigger=RUN, compact_every=2))
        if step == 0:
            first = {tuple(r)[:2] for r in jobs.price_alerts(spark, table).collect()}
            deliver()
    prices: dict = {}
    for r in watched_trades(parse_trades(records), watchlist).select("symbol", "price", F.unix_millis("arrival").alias("ms")).collect():
        prices.setdefault((r.symbol, r.ms // 10_000), []).append(r.price)
    expected, last = {}, {}
    for (symbol, k), values in sorted(prices.items()):
        mean = sum(values) / len(values)
        if last.get(symbol) and abs((mean - last[symbol]) / last[symbol]) > 0.02:
            expected[symbol, (k + 1) * 10] = (mean, last[symbol])
        last[symbol] = mean
    found = jobs.price_alerts(spark, table).select("symbol", F.unix_seconds("batch_end").alias("end"), "avg_price", "prev_price", "change").collect()
    assert len(found) == len(expected) > 0 and {(r.symbol, r.end) for r in found} == expected.keys()
    for r in found:
        assert (r.avg_price, r.prev_price) == pytest.approx(expected[r.symbol, r.end]) and r.change == pytest.approx(r.avg_price / r.prev_price - 1)
    assert first - {tuple(r)[:2] for r in jobs.price_alerts(spark, table).collect()}, "late records should have taken some alerts back"


def test_compaction_keeps_rows_and_lets_late_records_in(spark, scattered, scratch_dir):
    records, folder, deliver = scattered
    table = scratch_dir + "/stats"

    def visible():
        return rows(stats_latest(stats_store.read_puts(spark, table)).select("rowkey", "totalPrice", "totalVolume", "timeStamp"))

    def start(s):
        return jobs.stream_batch_averages(s, table, scratch_dir + "/ck", trigger=RUN, compact_every=0)

    run(spark, folder, start)
    before, sums = visible(), stats_store.interval_sums(table)
    day = sums.days(spark)[0]
    replayed = sums.batch(spark, [day], 0).persist()
    replayed.count()
    many = len(files(table))
    jobs.compact_streamed_stats(spark, table)
    compacted = files(scratch_dir)
    assert visible() == before and len(files(table)) < many
    jobs.compact_streamed_stats(spark, table)
    assert files(scratch_dir) == compacted, "without new data nothing is written"
    merged = rows(sums.read(spark))
    sums.add(replayed, 0)
    assert rows(sums.read(spark)) == merged, "a batch from before the compaction may run again"
    deliver()
    run(spark, folder, start)
    jobs.compact_streamed_stats(spark, table)
    got = {k: (float(p), float(v)) for k, p, v, _ in visible()}
    expected = {r.rowkey: (float(r.totalPrice), float(r.totalVolume)) for r in batch_averages(parse_trades(records)).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)


def test_interrupted_compaction_changes_nothing(spark, scattered, scratch_dir):
    _, folder, _ = scattered
    table = scratch_dir + "/stats"
    run(spark, folder, lambda s: jobs.stream_batch_averages(s, table, scratch_dir + "/ck", trigger=RUN, compact_every=0))
    sums = stats_store.interval_sums(table)
    before = rows(sums.read(spark))
    day = sums.days(spark)[0]
    sums.read(spark, [day]).drop("day").write.parquet(f"{sums.root}/day={day}/part=upto-000000000001")
    os.remove(f"{sums.root}/day={day}/part=upto-000000000001/_SUCCESS")  # as if the write had stopped halfway
    assert rows(sums.read(spark)) == before


def test_totals_instead_of_averages(spark, scattered, scratch_dir):
    records, folder, deliver = scattered
    deliver()
    table = scratch_dir + "/totals"
    run(spark, folder, lambda s: jobs.stream_batch_averages(s, table, scratch_dir + "/ck", trigger=RUN, statistic="total"))
    total = sum(float(r.totalPrice) for r in stats_latest(stats_store.read_puts(spark, table)).collect())
    assert total == pytest.approx(parse_trades(records).agg(F.sum("price")).first()[0])


def test_a_topic_stored_as_a_folder_reads_like_one_file(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.001"
    for name in ("tick_messages", "watchlist"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{scratch_dir}/data/{name}.parquet")
    for job in (streams.message_stream, streams.ohlc_bars_stream_upsert, streams.stream_distinct_messages, streams.trade_landing_stream):
        assert job(spark, f"{scratch_dir}/data").count() == job(spark, source).count() > 0, job.__name__


def test_late_trades_restate_published_averages(spark, scattered, scratch_dir):
    records, folder, deliver = scattered
    root = scratch_dir + "/restated"
    for step in range(2):
        run(spark, folder, lambda s: jobs.restated_averages_stream(s, root, root + "/ck", trigger=RUN, compact_every=2))
        if step == 0:
            deliver()
    expected: dict = {}
    n_late = 0
    for r in parse_trades(records).select("symbol", "trade_ms", "price", F.unix_millis("arrival").alias("at")).collect():
        bucket = r.trade_ms - r.trade_ms % 10_000
        late = r.at >= bucket + 70_000
        n_late += late
        expected.setdefault((r.symbol, bucket), ([], []))[late].append(r.price)
    got = {(r.symbol, r.bucket_ms): r for r in jobs.restated_averages(spark, root).collect()}
    assert got.keys() == expected.keys() and n_late > 0
    for key, (on_time, late) in expected.items():
        r = got[key]
        assert (r.n_on_time, r.n_late) == (len(on_time), len(late))
        assert r.published_price == (pytest.approx(sum(on_time) / len(on_time)) if on_time else None)
        assert r.restated_price == pytest.approx(sum(on_time + late) / len(on_time + late))
    assert spark.read.parquet(root + "/late").count() == n_late
    published = spark.read.parquet(root + "/published")
    newest = records.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    assert published.count() == published.select("symbol", "bucket_ms").distinct().count() > 0, "a bucket closes once"
    assert {(r.symbol, r.bucket_ms) for r in published.collect()} <= {k for k, (on_time, _) in expected.items() if on_time and k[1] + 70_000 <= newest}


def test_a_batch_of_many_days_writes_few_files(spark, scratch_dir):
    day = F.date_add(F.lit("2025-11-03").cast("date"), (F.col("id") % 7).cast("int"))
    sums = spark.range(0, 700, 1, 8).select(
        F.timestamp_seconds("id").alias("interval_end"), F.lit("A").alias("symbol"), F.lit(1.0).alias("price"), F.lit(1).cast("long").alias("n_price"),
        F.lit(2.0).alias("volume"), F.lit(1).cast("long").alias("n_volume"), day.alias("day"),
    )
    table = stats_store.interval_sums(scratch_dir + "/stats")
    assert len(table.add(sums, 0)) == 7
    assert len(files(scratch_dir + "/stats_sums")) == 7 and table.read(spark).count() == 700
