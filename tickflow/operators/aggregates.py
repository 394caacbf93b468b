"""Per-symbol aggregates over typed trades.

All of these are partially aggregated group-bys: Spark combines rows inside
each input task and shuffles only one small row per (task, key), so a symbol
holding a large share of all trades costs no more than any other.  Time
buckets are integer arithmetic on epoch milliseconds, which keeps them exact
and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.cells import dated_ms, epoch_ms_to_date

# Order of trades inside a symbol: trade time, then record position, then element position.
TRADE_ORDER = ["trade_ms", "partition", "offset", "pos"]


def bucket_start(ms: Column, interval_ms: int) -> Column:
    """Start of the fixed bucket [k*interval, (k+1)*interval) holding an epoch-ms time.

    Times outside the years 1 to 9999 share one null bucket.
    """
    ms = dated_ms(ms)
    return ms - F.pmod(ms, F.lit(interval_ms).cast("bigint"))


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(dated_ms(ms))


def symbol_sums(trades: DataFrame) -> DataFrame:
    """Price sum, volume sum and trade-row count per symbol."""
    return trades.groupBy("symbol").agg(
        F.sum("price").alias("sum_price"), F.sum("volume").alias("sum_volume"), F.count(F.lit(1)).alias("n")
    )


def symbol_averages(trades: DataFrame) -> DataFrame:
    """Unweighted mean price and mean volume per symbol."""
    return trades.groupBy("symbol").agg(F.avg("price").alias("avg_price"), F.avg("volume").alias("avg_volume"))


def symbol_totals(trades: DataFrame) -> DataFrame:
    """Price total and volume total per symbol."""
    return trades.groupBy("symbol").agg(F.sum("price").alias("total_price"), F.sum("volume").alias("total_volume"))


def tumbling_averages(trades: DataFrame, interval_ms: int = 10_000, time_col: str = "trade_ms") -> DataFrame:
    """Mean price and volume per symbol in fixed buckets of an epoch-ms time column."""
    start = bucket_start(F.col(time_col), interval_ms)
    agg = trades.groupBy("symbol", start.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"), F.avg("volume").alias("avg_volume")
    )
    return agg.select(
        "symbol",
        ms_to_ts(F.col("b")).alias("window_start"),
        ms_to_ts(F.col("b") + interval_ms).alias("window_end"),
        "n",
        "avg_price",
        "avg_volume",
    )


def sliding_window_averages(trades: DataFrame, length_ms: int = 60_000, slide_ms: int = 10_000) -> DataFrame:
    """Count and mean price/volume per symbol over windows of ``length_ms`` sliding by ``slide_ms``.

    Trades are first summed per slide-sized bucket; each bucket sum is then
    added to the ``length/slide`` windows that cover it, so the expansion
    happens on pre-aggregated rows rather than on every trade.
    """
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    per_bucket = trades.groupBy("symbol", bucket_start(F.col("trade_ms"), slide_ms).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"), F.sum("volume").alias("sv")
    )
    spread = per_bucket.select(
        "symbol",
        "n",
        "sp",
        "sv",
        F.explode(F.sequence(F.col("b") - (length_ms - slide_ms), F.col("b"), F.lit(slide_ms).cast("bigint"))).alias(
            "w"
        ),
    )
    agg = spread.groupBy("symbol", "w").agg(F.sum("n").alias("n"), F.sum("sp").alias("sp"), F.sum("sv").alias("sv"))
    return agg.select(
        "symbol",
        ms_to_ts(F.col("w")).alias("window_start"),
        ms_to_ts(F.col("w") + length_ms).alias("window_end"),
        "n",
        (F.col("sp") / F.col("n")).alias("avg_price"),
        (F.col("sv") / F.col("n")).alias("avg_volume"),
    )


PLACED_PRICE = "struct<trade_ms: bigint, partition: int, offset: bigint, pos: int, price: double>"
PARTIAL_BAR = (
    f"symbol string, b bigint, open {PLACED_PRICE}, high double, low double, close {PLACED_PRICE},"
    " total_price double, total_volume double, n bigint, latest_ms bigint"
)
#: How partial bars of one symbol and minute become one.
BAR_MERGE = {
    "open": "min(open)", "high": "max(high)", "low": "min(low)", "close": "max(close)",
    "total_price": "sum(total_price)", "total_volume": "sum(total_volume)", "n": "sum(n)", "latest_ms": "max(latest_ms)",
}


def bar_parts(trades: DataFrame, interval_ms: int = 60_000) -> DataFrame:
    """Partial bars, which :data:`BAR_MERGE` can merge with those of other trades: open and close keep their place in the order of trades."""
    placed = F.struct(*TRADE_ORDER, "price")
    return trades.groupBy("symbol", bucket_start(F.col("trade_ms"), interval_ms).alias("b")).agg(
        F.min(placed).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(placed).alias("close"),
        F.sum("price").alias("total_price"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("n"),
        F.max("trade_ms").alias("latest_ms"),
    )


def finished_bars(parts: DataFrame) -> DataFrame:
    """Bars as :func:`ohlc_bars` gives them, from merged partial bars."""
    return parts.select(
        "symbol", ms_to_ts(F.col("b")).alias("bar_start"), F.col("open.price").alias("open"), "high", "low", F.col("close.price").alias("close"),
        "total_price", "total_volume", "n", "latest_ms",
    )


def ohlc_bars(trades: DataFrame, interval_ms: int = 60_000) -> DataFrame:
    """Open, high, low, close, totals, count and latest trade time per symbol and bar.

    Open and close are the prices of the first and last trade in
    (trade_ms, partition, offset, pos) order; high and low are true extremes.
    """
    return finished_bars(bar_parts(trades, interval_ms))


def vwap(trades: DataFrame, interval_ms: int = 60_000) -> DataFrame:
    """Volume-weighted average price per symbol and bucket; null when no volume traded."""
    agg = trades.groupBy("symbol", bucket_start(F.col("trade_ms"), interval_ms).alias("b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("volume").alias("total_volume"),
        F.sum(F.col("price") * F.col("volume")).alias("pv"),
    )
    return agg.select(
        "symbol",
        ms_to_ts(F.col("b")).alias("minute"),
        "n",
        "total_volume",
        F.when(F.col("total_volume") != 0, F.col("pv") / F.col("total_volume")).alias("vwap"),
    )


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Trades with their UTC trade date."""
    return trades.withColumn("trade_date", epoch_ms_to_date(F.col("trade_ms")))


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count, price range, mean price, volume total, first and last trade time."""
    return with_trade_date(trades).groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        F.min("trade_ms").alias("first_ms"),
        F.max("trade_ms").alias("last_ms"),
    )


def venue_of(symbol: Column) -> Column:
    """Text before the first ':' of a symbol, or '' when it has none."""
    return F.when(F.instr(symbol, ":") > 0, F.substring_index(symbol, ":", 1)).otherwise(F.lit(""))


def venue_summary(trades: DataFrame) -> DataFrame:
    """Distinct symbols, trade rows and volume per venue (two-level aggregation, no distinct count)."""
    per_symbol = trades.groupBy(venue_of(F.col("symbol")).alias("venue"), "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v")
    )
    return per_symbol.groupBy("venue").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.sum("n").alias("n"), F.sum("v").alias("total_volume")
    )


def arrival_lag_ms(trades: DataFrame) -> Column:
    """Arrival time minus trade time, in milliseconds; null where the difference exceeds 64 bits."""
    return F.try_subtract(F.unix_millis(F.col("arrival")), F.col("trade_ms"))


def late_trade_report(trades: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Per symbol: trade rows, rows lagging more than ``threshold_ms``, and the largest and smallest lag."""
    lag = arrival_lag_ms(trades)
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lag > threshold_ms, True)).alias("n_late"),
        F.max(lag).alias("max_lag_ms"),
        F.min(lag).alias("min_lag_ms"),
    )


def lag_percentiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 50th/95th/99th arrival-lag percentiles per symbol (rank error at most n/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is partially aggregated and never collects a symbol's lags.  Sketch
    size grows with ``accuracy``; 1,000 gives a rank error of 0.1% of n, ten
    times inside a 1% requirement, with sketches small enough for one per
    (symbol, day) group at scale.
    """
    q = F.percentile_approx(arrival_lag_ms(trades), [0.5, 0.95, 0.99], accuracy)
    agg = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "symbol",
        "n",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def median_price_daily(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Trade rows and approximate median price per symbol and UTC day (rank error 1/accuracy)."""
    return with_trade_date(trades).groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", 0.5, accuracy).alias("median_price")
    )


def top_symbols_daily(trades: DataFrame, k: int = 5) -> DataFrame:
    """The k most traded symbols of each UTC day (ties by symbol).

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task ships at most k rows per day.
    """
    counts = with_trade_date(trades).groupBy("trade_date", "symbol").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("trade_date").orderBy(F.desc("n"), F.asc("symbol"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("trade_date", "rank", "symbol", "n")


def top_movers_daily(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k symbols with the largest absolute percent move from first to last trade."""
    order = F.struct(*TRADE_ORDER)
    daily = with_trade_date(trades).groupBy("symbol", "trade_date").agg(
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close")
    )
    moved = daily.select(
        "trade_date",
        "symbol",
        "open",
        "close",
        F.when(F.col("open") != 0, (F.col("close") - F.col("open")) / F.col("open") * 100).alias("change_pct"),
    ).where(F.col("change_pct").isNotNull() & ~F.isnan("change_pct"))
    w = Window.partitionBy("trade_date").orderBy(F.desc(F.abs("change_pct")), F.asc("symbol"))
    ranked = moved.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("trade_date", "rank", "symbol", "open", "close", "change_pct")


def watchlist_coverage(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per distinct watchlist symbol: active flag, its trade count and last trade time."""
    listed = watchlist.groupBy("symbol").agg(F.coalesce(F.bool_or("active"), F.lit(False)).alias("active"))
    per_symbol = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.max("trade_ms").alias("last_trade_ms"))
    joined = listed.join(per_symbol, on="symbol", how="left")
    return joined.select("symbol", "active", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "last_trade_ms")


# Leading and trailing white space, ASCII and Unicode separators alike.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _normal_symbol(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))


def watchlist_mismatches(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist symbols that match no feed symbol exactly, with the feed symbol they likely mean."""
    feed = trades.select("symbol").distinct()
    listed = watchlist.select("symbol").distinct()
    unmatched = listed.join(feed, on="symbol", how="left_anti")
    feed_norm = feed.select(F.col("symbol").alias("suggestion"), _normal_symbol(F.col("symbol")).alias("norm"))
    cand = unmatched.withColumn("norm", _normal_symbol(F.col("symbol")))
    joined = cand.join(feed_norm, on="norm", how="left")
    return joined.groupBy("symbol").agg(F.min("suggestion").alias("suggestion"))


def symbol_presence_changes(trades: DataFrame) -> DataFrame:
    """Symbols that start or stop trading from one UTC day to the next.

    ``appeared``: traded on the day but not the day before; ``disappeared``:
    traded the day before but not on the day.  Days are compared only inside
    the span of days holding trades, so the first day reports no appearances.
    """
    days = with_trade_date(trades).select("symbol", "trade_date").distinct()
    span = days.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    if span["lo"] is None:
        return days.select("trade_date", "symbol", F.lit("").alias("change")).limit(0)
    today = days.withColumn("today", F.lit(True))
    before = days.select("symbol", F.date_add("trade_date", 1).alias("trade_date"), F.lit(True).alias("before"))
    j = today.join(before, ["symbol", "trade_date"], "full_outer")
    j = j.where((F.col("trade_date") > F.lit(span["lo"])) & (F.col("trade_date") <= F.lit(span["hi"])))
    change = F.when(F.col("before").isNull(), F.lit("appeared")).when(F.col("today").isNull(), F.lit("disappeared"))
    return j.select("trade_date", "symbol", change.alias("change")).where(F.col("change").isNotNull())
