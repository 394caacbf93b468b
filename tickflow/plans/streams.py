"""Named streaming jobs, replayed over the topic table to completion.

Each job streams the topic folder (``availableNow``: everything present, then
stop), writes to a fresh run folder below the cluster's checkpoint folder, and
returns the table its sink holds.  On a live feed the same job functions run
with a processing-time trigger against Kafka until stopped.  The replays keep
state in RocksDB (unless the session chose a state store) and update-mode
replays skip the trailing batch that would only evict state; both settings
apply to the started query only, never to the caller's session afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.cells import measure
from tickflow.operators import aggregates as A
from tickflow.operators import stats as S
from tickflow.operators.stats import stats_latest
from tickflow.operators.trades import parse_trades, trade_messages_only
from tickflow.sources.files import child_names, read_written
from tickflow.sources.topic import decoded
from tickflow.plans.common import prepare
from tickflow.session import disk_backed_state_settings, fresh_folder, session_settings
from tickflow.sources import stats_store
from tickflow.sources.topic import TopicSource, read_stream
from tickflow.streaming import jobs
from tickflow.tables import CATALOG_PREFIX, TOPIC_RECORD_SCHEMA, read_table, table_path

RUN_TO_END = {"availableNow": True}


def _no_records(spark: SparkSession) -> DataFrame:
    """An empty topic table: applying a job's batch operators to it gives the job's output schema."""
    return spark.createDataFrame([], TOPIC_RECORD_SCHEMA)
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def topic_replay(data_dir: str, min_partitions: int | None = None) -> TopicSource:
    """The topic table of a data folder, one file or a folder of files, as a replayable stream source."""
    # As a pattern, the path may name either; a plain path would have to be a folder.
    table = table_path(data_dir, "{tick_messages}")
    return TopicSource(kind="files", folder=table, glob="*", start="earliest", min_partitions=min_partitions)


def _replay(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame], StreamingQuery], update_mode: bool = False
) -> None:
    """Start a job on the replayed topic with replay-only settings and wait for it to finish."""
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError("streaming replays read the topic's record files; pass a data folder, not a catalog")
    _run(spark, topic_replay(data_dir, spark.sparkContext.defaultParallelism), start, update_mode)


def _run(spark: SparkSession, source: TopicSource, start: Callable[[DataFrame], StreamingQuery], update_mode: bool = False) -> None:
    prepare(spark)
    stream = read_stream(spark, source)
    settings = disk_backed_state_settings(spark)
    if update_mode:
        # An update-mode query has written every row once its data batches are done.
        settings.update(NO_EMPTY_BATCHES)
    with session_settings(spark, settings):
        query = start(stream)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest record, values decoded as text."""
    root = fresh_folder(spark, "message_stream")
    _replay(spark, data_dir, lambda s: jobs.message_stream(s, root + "/out", root + "/checkpoint", RUN_TO_END))
    return read_written(spark, root + "/out", decoded(_no_records(spark)).schema)


def stream_batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol averages of each 10-second arrival interval, streamed into the stats table as string cells."""
    root = fresh_folder(spark, "stream_batch_averages")
    table = root + "/stats"
    _replay(spark, data_dir, lambda s: jobs.stream_batch_averages(s, table, root + "/checkpoint", trigger=RUN_TO_END))
    return stats_latest(stats_store.read_puts(spark, table)).select("rowkey", "totalPrice", "totalVolume", "timeStamp")


def streamed_stats_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of the streamed stats table between two runs of the stream, and return its visible rows.

    The first run ends with the first half of the records; the second one resumes from its checkpoint.
    Each half arrives in up to four micro-batches.  Any of them may hold records of every interval, so a
    number that grew with the feed would have the stored sums read ever more often.
    """
    root = fresh_folder(spark, "streamed_stats_compaction")
    table = root + "/stats"
    halves = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    seen = 0
    for half in range(2):
        table_records = read_table(spark, data_dir, "tick_messages").where(halves == half)
        table_records.write.mode("append").parquet(root + "/topic")
        files = sum(name.startswith("part-") for name in child_names(spark, root + "/topic"))
        source = TopicSource(
            kind="files", folder=root + "/topic", max_files_per_trigger=max(2, -(-(files - seen) // 4)), min_partitions=spark.sparkContext.defaultParallelism
        )
        seen = files
        _run(spark, source, lambda s: jobs.stream_batch_averages(s, table, root + "/checkpoint", trigger=RUN_TO_END))
        jobs.compact_streamed_stats(spark, table)
    rows = stats_latest(stats_store.read_puts(spark, table))
    return rows.select("rowkey", measure(F.col("totalPrice")).alias("totalprice"), measure(F.col("totalVolume")).alias("totalvolume"), "timeStamp")


def market_report_refresh(spark: SparkSession, data_dir: str, market: str = "KOINVALE", cutoff: str = "2025-11-03T12:00:00.000", statistic: str = "total") -> DataFrame:
    """A market's dashboard from the feed: stream it into a stats table, clean that, and write the three reports; returns the one by timestamp."""
    root = fresh_folder(spark, "market_report")
    source = topic_replay(data_dir, spark.sparkContext.defaultParallelism)
    return refresh_market_report(spark, source, read_table(spark, data_dir, "stats_denylist"), root, market, cutoff, statistic)


def refresh_market_report(
    spark: SparkSession, source: TopicSource, denylist: DataFrame, root: str, market: str = "IC", cutoff: str = "", statistic: str = "average"
) -> DataFrame:
    """Bring the reports under ``root`` up to date with the topic and return the one by timestamp.

    The stream resumes from its checkpoint there, so only new records are read.  Without any, nothing changes.
    """
    table = root + "/stats"
    _run(spark, source, lambda s: jobs.stream_batch_averages(s, table, root + "/checkpoint", trigger=RUN_TO_END, statistic=statistic))
    view = "market_report_" + re.sub(r"\W", "_", root.rstrip("/").rpartition("/")[2])
    S.clean_stats(S.stats_latest(stats_store.read_puts(spark, table)), denylist, cutoff).createOrReplaceTempView(view)
    sheets = {"price_total": S.PRICE_TOTAL_SQL, "by_timestamp": S.BY_TIMESTAMP_SQL, "price_series": S.PRICE_SERIES_SQL}
    for name, sql in sheets.items():
        S.report(spark, sql, view, market).write.mode("overwrite").parquet(f"{root}/reports/{name}")
    return spark.read.parquet(f"{root}/reports/by_timestamp").orderBy("timestamp")


def price_alert_stream(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """Alerts on active watchlist symbols whose average price jumps from one 10-second batch to their next."""
    table = fresh_folder(spark, "price_alerts")
    watchlist = read_table(spark, data_dir, "watchlist")
    _replay(spark, data_dir, lambda s: jobs.price_alert_stream(s, watchlist, table + "/alerts", table + "/checkpoint", threshold, trigger=RUN_TO_END))
    return jobs.price_alerts(spark, table + "/alerts", threshold)


def trade_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades streamed exactly once into a Parquet folder partitioned by trade date."""
    root = fresh_folder(spark, "trade_landing")
    _replay(spark, data_dir, lambda s: jobs.trade_landing_stream(s, root + "/trades", root + "/checkpoint", RUN_TO_END))
    cols = ["partition", "offset", "pos", "symbol", "price", "volume", "trade_ms"]
    schema = A.with_trade_date(parse_trades(_no_records(spark)).select(*cols)).schema
    return read_written(spark, root + "/trades", schema).select(*cols, "trade_date")


def running_symbol_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-symbol trade count and mean price/volume since the stream began."""
    root = fresh_folder(spark, "running_averages")
    _replay(
        spark,
        data_dir,
        lambda s: jobs.running_symbol_averages_stream(s, root + "/table", root + "/checkpoint", RUN_TO_END),
        True,
    )
    schema = A.symbol_sums(parse_trades(_no_records(spark))).schema
    return jobs.running_averages_table(spark, root + "/table", schema)


def ohlc_bars_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars kept current by streaming upserts, late trades included."""
    root = fresh_folder(spark, "ohlc_upsert")
    _replay(spark, data_dir, lambda s: jobs.ohlc_bars_stream_upsert(s, root + "/table", root + "/checkpoint", trigger=RUN_TO_END))
    return jobs.streamed_bars(spark, root + "/table")


def restated_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second averages published as each interval closes, and restated with the trades that came a minute late or more."""
    root = fresh_folder(spark, "restated_averages")
    _replay(spark, data_dir, lambda s: jobs.restated_averages_stream(s, root, root + "/checkpoint", trigger=RUN_TO_END))
    return jobs.restated_averages(spark, root)


def tumbling_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermarked 10-second trade-time averages, each bucket emitted once when it closes."""
    root = fresh_folder(spark, "tumbling_stream")
    _replay(spark, data_dir, lambda s: jobs.tumbling_averages_stream(s, root + "/out", root + "/checkpoint", trigger=RUN_TO_END))
    return read_written(spark, root + "/out", A.tumbling_averages(parse_trades(_no_records(spark))).schema)


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade messages streamed with retried copies removed."""
    root = fresh_folder(spark, "distinct_messages")
    _replay(spark, data_dir, lambda s: jobs.stream_distinct_messages(s, root + "/out", root + "/checkpoint", RUN_TO_END))
    schema = decoded(trade_messages_only(_no_records(spark))).select("value").schema
    return read_written(spark, root + "/out", schema)
