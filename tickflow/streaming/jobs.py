"""Structured Streaming jobs over the trade topic.

Every job takes a streaming DataFrame of topic records, a sink location and a
checkpoint location, and returns the started ``StreamingQuery``.  Progress and
operator state live in the checkpoint, so a restarted job resumes exactly
where it stopped; sinks are either Spark's exactly-once file sink or keyed
tables written per micro-batch with idempotent overwrites (a replayed batch
id rewrites the same folder).  A micro-batch that needs two actions (an
emptiness check and a write) is persisted for their duration so the batch is
computed once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickflow.functions.cells import epoch_ms_to_date
from tickflow.functions.messages import decode_utf8
from tickflow.operators.aggregates import BAR_MERGE, PARTIAL_BAR, bar_parts, finished_bars, ms_to_ts, symbol_sums
from tickflow.operators.feed_quality import route_messages
from tickflow.operators.stats import stats_rows
from tickflow.operators.trades import parse_trades, trade_messages_only, watched_trades
from tickflow.sources import keyed_store, stats_store
from tickflow.sources.partials import PartialTable
from tickflow.sources.topic import PublishTarget, decoded


def _start(writer, trigger: dict | None):
    if trigger is None:
        trigger = {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def interval_sums_of(trades: DataFrame, interval: str) -> DataFrame:
    """Price and volume sums and counts per arrival interval and symbol, with the UTC day of the interval's end."""
    end = F.window("arrival", interval).getField("end").alias("interval_end")
    sums = trades.groupBy(end, "symbol").agg(
        F.sum("price").alias("price"), F.count("price").alias("n_price"), F.sum("volume").alias("volume"), F.count("volume").alias("n_volume")
    )
    return sums.withColumn("day", F.to_date("interval_end"))


def stream_batch_averages(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    interval: str = "10 seconds",
    trigger: dict | None = None,
    table_name: str | None = None,
    statistic: str = "average",
    compact_every: int = 360,
) -> StreamingQuery:
    """Average price and volume per symbol per arrival interval, written as string cells into the stats table.

    A batch is the set of records whose arrival time falls in one interval
    [k*interval, (k+1)*interval).  Each micro-batch stores its sums and counts
    per interval and symbol next to the table, then adds up all stored sums of the
    intervals it touched and writes their averages as puts into the stats table.
    So records may come in any order and any time late, and no state is held.
    Replaying a batch rewrites what it wrote, and readers take the newest put per key.
    A put's version is the number of its micro-batch, so a table belongs to one checkpoint.
    With ``statistic='total'`` the cells hold the sums instead of the averages.

    The small files of the days at hand are merged every ``compact_every`` micro-batches (0: never).
    The table is created (and, with ``table_name``, registered in the catalog) if absent
    before the first batch; batches without trades put nothing into it.
    """
    if statistic not in ("average", "total"):
        raise ValueError(f"unknown statistic {statistic!r}")
    trades = parse_trades(records, "compat").select("arrival", "symbol", "price", "volume")
    # The table exists from the start, so a batch with records but no trades finds it and writes nothing.
    spark = records.sparkSession
    stats_store.ensure_table(spark, table_path)
    if table_name:
        stats_store.create_table_if_absent(spark, table_name, table_path)
    sums, puts = stats_store.interval_sums(table_path), stats_store.streamed_puts(table_path)

    def value(measure: str):
        return F.col(measure) if statistic == "total" else F.try_divide(measure, f"n_{measure}")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = sums.add(interval_sums_of(batch, interval), batch_id)
        if not days:
            return
        touched = sums.batch(session, days, batch_id).select("interval_end", "symbol")
        totals = sums.read(session, days).join(touched, ["interval_end", "symbol"], "left_semi")
        cells = totals.select("day", "interval_end", "symbol", value("price").alias("avg_price"), value("volume").alias("avg_volume"))
        rows = stats_rows(cells, F.unix_millis("interval_end"), "day").withColumn("cell_ts", F.lit(batch_id).cast("bigint"))
        puts.add(rows, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            sums.compact(session, days)
            puts.compact(session, days)
        if table_name:
            # The stream runs in a copy of the starting session; refresh the starting session's
            # view of the table so its readers see the new files.
            spark.catalog.refreshTable(table_name)

    return _start(trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert), trigger)


def compact_streamed_stats(spark: SparkSession, table_path: str) -> None:
    """Merge the small files that ``stream_batch_averages`` left, between two runs of the stream.

    Readers see the same rows before, during and after it.
    """
    stats_store.interval_sums(table_path).compact(spark)
    stats_store.streamed_puts(table_path).compact(spark)


def price_alert_stream(
    records: DataFrame,
    watchlist: DataFrame,
    table_path: str,
    checkpoint: str,
    threshold: float = 0.02,
    interval: str = "10 seconds",
    trigger: dict | None = None,
    compact_every: int = 360,
) -> StreamingQuery:
    """Alerts on watched symbols whose average price jumps from one arrival interval to their next.

    A late record changes an average, and with it the alerts of its own interval and of the next one.  So
    a micro-batch finds all alerts of the symbols and days it touched anew, from stored sums,
    and writes them as one row per symbol and day, which replaces the earlier row.  The row also keeps the day's first and last average;
    :func:`price_alerts` compares them across days.
    """
    trades = watched_trades(parse_trades(records, "compat"), watchlist).select("arrival", "symbol", "price", "volume")
    sums, alerts = stats_store.interval_sums(table_path), daily_alerts(table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = sums.add(interval_sums_of(batch, interval), batch_id)
        if not days:
            return
        touched = sums.batch(session, days, batch_id).select("day", "symbol").distinct()
        totals = sums.read(session, days).join(touched, ["day", "symbol"], "left_semi")
        averages = totals.select("day", "symbol", F.col("interval_end").alias("batch_end"), F.try_divide("price", "n_price").alias("avg_price"))
        before = F.lag("avg_price").over(Window.partitionBy("day", "symbol").orderBy("batch_end"))
        jumps = with_jump(averages.withColumn("prev_price", before), threshold)
        point = F.struct("batch_end", "avg_price")
        alert = F.when(F.col("jump"), F.struct("batch_end", "avg_price", "prev_price", "change"))
        rows = jumps.groupBy("day", "symbol").agg(F.min(point).alias("first"), F.max(point).alias("last"), F.collect_list(alert).alias("alerts"))
        alerts.add(rows.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            sums.compact(session, days)
            alerts.compact(session, days)

    return _start(trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert), trigger)


def with_jump(averages: DataFrame, threshold: float) -> DataFrame:
    """Relative ``change`` from prev_price to avg_price, and whether it is a ``jump`` above the threshold."""
    change = F.try_divide(F.col("avg_price") - F.col("prev_price"), F.col("prev_price"))
    return averages.withColumn("change", change).withColumn("jump", F.coalesce((F.abs("change") > threshold) & ~F.isnan("change"), F.lit(False)))


def daily_alerts(path: str) -> PartialTable:
    """The table that ``price_alert_stream`` keeps: alerts per symbol and day, of which the newest row counts."""
    columns = {"first": "struct<batch_end: timestamp, avg_price: double>", "last": "struct<batch_end: timestamp, avg_price: double>"}
    columns["alerts"] = "array<struct<batch_end: timestamp, avg_price: double, prev_price: double, change: double>>"
    schema = ", ".join(["symbol string", *(f"{c} {kind}" for c, kind in columns.items()), "version bigint"])
    return PartialTable(path, ("symbol",), schema, {c: f"max_by({c}, version)" for c in columns} | {"version": "max(version)"})


def price_alerts(spark: SparkSession, table_path: str, threshold: float = 0.02) -> DataFrame:
    """All alerts raised so far and not taken back: symbol, batch_end, avg_price, prev_price and change."""
    daily = daily_alerts(table_path).read(spark)
    inside = daily.select("symbol", F.inline("alerts"))
    before = F.lag("last.avg_price").over(Window.partitionBy("symbol").orderBy("day"))
    across = with_jump(daily.select("symbol", "first.batch_end", "first.avg_price", before.alias("prev_price")), threshold)
    return inside.unionByName(across.where("jump").drop("jump"))


def trade_landing_stream(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten trade messages and append them to a Parquet folder partitioned by trade_date, exactly once."""
    trades = parse_trades(records, "compat").select(
        "partition",
        "offset",
        "pos",
        "symbol",
        "price",
        "volume",
        "trade_ms",
        epoch_ms_to_date(F.col("trade_ms")).alias("trade_date"),
    )
    writer = (
        trades.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("trade_date")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    return _start(writer, trigger)


def _keyed_upsert(root: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                keyed_store.write_batch(batch, root, batch_id)
        finally:
            batch.unpersist()

    return upsert


def running_symbol_averages_stream(
    records: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running per-symbol sums since the stream began, upserted by symbol every micro-batch."""
    sums = symbol_sums(parse_trades(records, "compat"))
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _keyed_upsert(table_root)
    )
    return _start(writer, trigger)


def running_averages_table(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame:
    """Current running averages per symbol from the keyed table the running-average stream keeps."""
    latest = keyed_store.read_latest(spark, table_root, ["symbol"], schema)
    return latest.select(
        "symbol",
        "n",
        (F.col("sum_price") / F.col("n")).alias("avg_price"),
        (F.col("sum_volume") / F.col("n")).alias("avg_volume"),
    )


def ohlc_bars_stream_upsert(
    records: DataFrame, table_root: str, checkpoint: str, interval_ms: int = 60_000, trigger: dict | None = None, compact_every: int = 360
) -> StreamingQuery:
    """One-minute bars that every micro-batch's trades are merged into, however late they come.

    A partial bar carries the place of its open and close in the order of trades, so partial bars can be merged
    in any order, and no state is held.  :func:`streamed_bars` reads the bars over all trades so far.
    """
    trades = parse_trades(records, "compat").drop("arrival")
    table = partial_bars(table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = table.add(bar_parts(batch, interval_ms).withColumn("day", epoch_ms_to_date(F.col("b"))), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact(batch.sparkSession, days)

    return _start(trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert), trigger)


def partial_bars(path: str) -> PartialTable:
    """The table that ``ohlc_bars_stream_upsert`` keeps."""
    return PartialTable(path, ("symbol", "b"), PARTIAL_BAR, BAR_MERGE)


def streamed_bars(spark: SparkSession, table_root: str) -> DataFrame:
    """The bars over all trades streamed so far, with the columns of :func:`ohlc_bars`."""
    return finished_bars(partial_bars(table_root).read(spark))


def restated_averages_stream(
    records: DataFrame, root: str, checkpoint: str, interval_ms: int = 10_000, delay_ms: int = 60_000, trigger: dict | None = None, compact_every: int = 360
) -> StreamingQuery:
    """Averages per symbol and trade-time bucket: published when the bucket closes, restated when trades come late.

    A bucket closes when its end is ``delay_ms`` ago by the newest arrival read.  A trade that arrives
    at that time or later is late, whatever was read before it, so results don't depend on how records are grouped.
    Below ``root``, ``published`` has the averages as published, one folder for each micro-batch,
    ``late`` the late trades, and ``sums`` what :func:`restated_averages` reads.
    """
    trades = parse_trades(records, "compat")
    sums, clock = bucket_sums(root), PartialTable(root + "/clock", ("one",), "one int, newest long", {"newest": "max(newest)"})

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        start = F.try_subtract("trade_ms", F.pmod("trade_ms", F.lit(interval_ms).cast("bigint")))
        closing = F.try_add("bucket_ms", F.lit(interval_ms + delay_ms).cast("bigint"))
        arrived = F.unix_millis("arrival")
        timed = batch.withColumn("bucket_ms", start).withColumn("late", F.coalesce(arrived >= closing, F.lit(False)))
        before = clock.read(session).agg(F.max("newest")).first()[0]
        newest = batch.agg(F.max(arrived)).first()[0]
        if newest is None:
            return
        timed.where("late").drop("late").write.mode("overwrite").parquet(f"{root}/late/batch={batch_id:012d}")
        aggregates = [
            agg(F.when(F.col("late") == late, value)).alias(f"{name}_{part}")
            for late, part in ((False, "on_time"), (True, "late"))
            for name, value, agg in (("n", F.lit(1), F.count), ("price", F.col("price"), F.sum), ("volume", F.col("volume"), F.sum))
        ]
        days = sums.add(timed.groupBy("symbol", "bucket_ms").agg(*aggregates).withColumn("day", epoch_ms_to_date(F.col("bucket_ms"))), batch_id)
        clock.add(session.createDataFrame([(1, newest)], "one int, newest long").withColumn("day", F.lit("1970-01-01").cast("date")), batch_id)
        closed = closing <= newest if before is None else (closing <= newest) & (closing > before)
        until = [day for day in sums.days(session) if day is not None and (before is None or _ms(day) > before - delay_ms - interval_ms - 86_400_000)]
        published = sums.read(session, until).where(closed & (F.col("n_on_time") > 0))
        averages = published.select("symbol", "bucket_ms", F.col("n_on_time").alias("n"), *(F.try_divide(f"{m}_on_time", "n_on_time").alias(f"avg_{m}") for m in ("price", "volume")))
        averages.write.mode("overwrite").parquet(f"{root}/published/batch={batch_id:012d}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            sums.compact(session, days)
            clock.compact(session)

    return _start(trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert), trigger)


def _ms(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400_000


def bucket_sums(root: str) -> PartialTable:
    """The sums that ``restated_averages_stream`` keeps, of trades on time and of late ones."""
    columns = {f"{name}_{part}": kind for part in ("on_time", "late") for name, kind in (("n", "long"), ("price", "double"), ("volume", "double"))}
    schema = ", ".join(["symbol string, bucket_ms long", *(f"{c} {kind}" for c, kind in columns.items())])
    return PartialTable(root + "/sums", ("symbol", "bucket_ms"), schema, {c: f"sum({c})" for c in columns})


def restated_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and bucket: trades on time and late, and the means over those on time (published) and over all (restated)."""
    rows = bucket_sums(root).read(spark)
    n = F.col("n_on_time") + F.col("n_late")
    means = [
        mean.alias(f"{name}_{m}")
        for name, of in (("published", lambda m: F.try_divide(f"{m}_on_time", "n_on_time")), ("restated", lambda m: F.try_divide(F.coalesce(f"{m}_on_time", F.lit(0.0)) + F.coalesce(f"{m}_late", F.lit(0.0)), n)))
        for m in ("price", "volume")
        for mean in (of(m),)
    ]
    return rows.select("symbol", "bucket_ms", "n_on_time", "n_late", *means)


def tumbling_averages_stream(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str = "10 seconds",
    delay: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-symbol averages in tumbling trade-time buckets, each emitted once when the watermark closes it.

    Trades later than ``delay`` behind the newest trade time are dropped, as
    any watermarked append-mode aggregation does, and so are those timed outside the years 1 to 9999.
    :func:`restated_averages_stream` keeps them.
    """
    trades = parse_trades(records, "compat").withColumn("trade_ts", ms_to_ts(F.col("trade_ms")))
    agg = (
        trades.withWatermark("trade_ts", delay)
        .groupBy("symbol", F.window("trade_ts", interval).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"), F.avg("volume").alias("avg_volume"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            "avg_price",
            "avg_volume",
        )
    )
    writer = (
        agg.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", folder)
    )
    return _start(writer, trigger)


def stream_distinct_messages(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Trade messages with retried copies removed: each distinct value passes once, ever.

    State holds a SHA-256 digest per distinct value instead of the value
    itself, keeping state small; it never expires, so copies any distance
    apart are caught, and it is checkpointed so a restart lets no copy through.
    """
    msgs = trade_messages_only(records).select(F.sha2(F.col("value"), 256).alias("digest"), "value")
    distinct = msgs.dropDuplicates(["digest"]).select(decode_utf8(F.col("value")).alias("value"))
    writer = (
        distinct.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", folder)
    )
    return _start(writer, trigger)


def message_stream(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Record identity, arrival time and the value decoded as text, appended to a Parquet folder."""
    writer = (
        decoded(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    return _start(writer, trigger)


def forward_messages(records: DataFrame, target: PublishTarget, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward every received record's value unchanged, with a null key, to a topic (or a folder offline).

    Nothing is filtered or parsed.  The Kafka sink writes each micro-batch with
    at-least-once delivery.  The folder sink is exactly once and keeps the
    source partition and offset next to the value.
    """
    if target.kind == "kafka":
        out = records.select(F.lit(None).cast("binary").alias("key"), "value")
        writer = (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.brokers)
            .option("topic", target.topic)
            .option("checkpointLocation", checkpoint)
        )
        return _start(writer, trigger)
    out = records.select("partition", "offset", F.lit(None).cast("binary").alias("key"), "value")
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target.path)
    return _start(writer, trigger)


def quarantine_stream(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route every record as it arrives: quarantine (with a reason), clean trade messages, or neither.

    One exactly-once file sink partitioned by ``route`` holds both the
    quarantine table (``route=quarantine``) and the clean feed
    (``route=clean``, records unchanged), so bad records never stop the feed.
    """
    routed = route_messages(records).where(F.col("route") != "other")
    writer = (
        routed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    return _start(writer, trigger)


def watched_trade_stream(
    records: DataFrame, watchlist: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land only the trades of actively watched symbols, as they arrive.

    The watchlist is a static table joined to every micro-batch (a stream-static
    left-semi join, broadcast when Spark measures it small); each trade passes
    once however many watchlist rows name its symbol.
    """
    trades = watched_trades(parse_trades(records, "compat"), watchlist)
    writer = (
        trades.select("partition", "offset", "pos", "symbol", "price", "volume", "trade_ms", "arrival")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    return _start(writer, trigger)
