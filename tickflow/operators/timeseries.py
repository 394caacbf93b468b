"""Time-series analytics on trades and one-minute bars.

No window here is partitioned by symbol alone over trades: a single symbol may
carry a large share of the feed.  Windows are instead partitioned by symbol
*and* a time bucket, and the few values that must cross bucket boundaries are
carried over by a second, much smaller step over per-bucket summaries.  Every
window partition is therefore bounded by a span of time, not by data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.cells import epoch_ms_to_date
from tickflow.operators.aggregates import ms_to_ts

# Natural log of the smallest positive double: weights below exp(LOG_MIN_DOUBLE) are exactly zero.
LOG_MIN_DOUBLE = math.log(5e-324)


def bucket_number(ms: Column, length_ms: int) -> Column:
    """``ms`` divided by the bucket length and rounded down, exact for all 64-bit numbers."""
    length = F.lit(length_ms).cast("bigint")
    return F.call_function("div", ms, length) - (ms % length < 0).cast("bigint")


def bar_ms(bars: DataFrame) -> Column:
    """A bar's start as epoch milliseconds."""
    return F.unix_millis(F.col("bar_start"))


def trailing_window(
    rows: DataFrame,
    key: str,
    time_col: str,
    length_ms: int,
    value_col: str,
    include_current: bool,
) -> DataFrame:
    """Add ``w_n`` and ``w_sum``: count and sum of ``value_col`` over a trailing time window.

    With ``include_current`` the window of a row at time t is (t - length, t];
    otherwise it is [t - length, t).  Rows are bucketed by ``length``; a window
    reaches back at most one bucket, so every row is also copied once into the
    next bucket as a look-back row.  Each window partition then spans two
    buckets of one key, whatever the key's share of the data.  Times are plain numbers
    here, so those sent in nanoseconds have windows too.  Rows without a time, or beyond 2**62, are left out.
    """
    b = bucket_number(F.col(time_col), length_ms)
    own = rows.where(F.col(time_col).between(-(1 << 62), 1 << 62)).withColumn("_b", b).withColumn("_real", F.lit(True))
    ghosts = own.select(
        F.col(key), F.col(time_col), F.col(value_col), (F.col("_b") + 1).alias("_b"), F.lit(False).alias("_real")
    )
    cols = [key, time_col, value_col, "_b", "_real"]
    extra = [c for c in rows.columns if c not in (key, time_col, value_col)]
    ghosts = ghosts.select(*cols, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in extra])
    both = own.select(*cols, *extra).unionByName(ghosts)
    # The window is the end of the previous bucket and the start of this one.  Look-back rows are sorted by the
    # time at which they leave the window, so both parts are running sums, whatever the number of rows in a bucket.
    at = F.when(F.col("_real"), F.col(time_col)).otherwise(F.col(time_col) + length_ms)
    group = Window.partitionBy(key, "_b")
    now, past = (0, -1) if include_current else (-1, 0)
    start = group.orderBy(at).rangeBetween(Window.unboundedPreceding, now)
    end = group.orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, past)
    current, earlier = F.when(F.col("_real"), F.col(value_col)), F.when(~F.col("_real"), F.col(value_col))
    n = F.count(current).over(start) + F.count(earlier).over(end)
    total = F.coalesce(F.sum(current).over(start), F.lit(0)) + F.coalesce(F.sum(earlier).over(end), F.lit(0))
    out = both.select(*cols, *extra, n.alias("w_n"), F.when(n > 0, total).alias("w_sum"))
    return out.where(F.col("_real")).drop("_b", "_real")


def price_moving_average(bars: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Mean close over the bars with bar_start in (t - window, t] for every bar (time window, no filling)."""
    rows = bars.select("symbol", bar_ms(bars).alias("t"), "bar_start", "close")
    out = trailing_window(rows, "symbol", "t", window_minutes * 60_000, "close", include_current=True)
    return out.select(
        "symbol", "bar_start", "close", F.col("w_n").alias("n_bars"), (F.col("w_sum") / F.col("w_n")).alias("ma_60")
    )


def price_spike_trades(trades: DataFrame, threshold: float = 0.05, lookback_ms: int = 60_000) -> DataFrame:
    """Trades departing more than ``threshold`` from the symbol's mean price over [t - lookback, t)."""
    rows = trades.select("symbol", "trade_ms", "price", "partition", "offset", "pos")
    out = trailing_window(rows, "symbol", "trade_ms", lookback_ms, "price", include_current=False)
    ref = F.col("w_sum") / F.col("w_n")
    scored = out.where(F.col("w_n") > 0).select(
        "partition", "offset", "pos", "symbol", "trade_ms", "price", ref.alias("ref_mean")
    )
    scored = scored.where(F.col("ref_mean") != 0).withColumn(
        "deviation", (F.col("price") - F.col("ref_mean")) / F.col("ref_mean")
    )
    return scored.where(F.abs(F.col("deviation")) > threshold)


def ewma_close(bars: DataFrame, alpha: float = 0.1, chunk_bars: int = 1024, interval_ms: int = 60_000) -> DataFrame:
    """Exponentially weighted moving average of closes, per symbol in bar_start order.

    ewma_0 = close_0 and ewma_i = alpha * close_i + (1 - alpha) * ewma_(i-1).
    The recurrence is linear, so it is split by time chunks of at most
    ``chunk_bars`` bars: inside a chunk a running sum gives the chunk-local
    average started from zero, and the state entering each chunk is combined
    from the per-chunk summaries of the symbol (a handful of rows per symbol),
    looking back only as far as a weight can stay above the smallest double.
    """
    beta = 1.0 - alpha
    log_beta = math.log(beta)
    chunk_bars = max(1, min(chunk_bars, int(600 / -log_beta)))  # keeps exp(k * -log_beta) within a double
    t = bar_ms(bars)
    rows = bars.select("symbol", "bar_start", "close", t.alias("t"), F.floor(t / F.lit(chunk_bars * interval_ms)).alias("chunk"))
    w_chunk = Window.partitionBy("symbol", "chunk").orderBy("t")
    local = rows.withColumn("k", F.row_number().over(w_chunk) - 1)
    local = local.withColumn(
        "s",
        F.sum(F.lit(alpha) * F.col("close") * F.exp(-F.col("k") * log_beta)).over(
            w_chunk.rowsBetween(Window.unboundedPreceding, 0)
        ),
    ).withColumn("local", F.exp(F.col("k") * log_beta) * F.col("s"))
    summary = local.groupBy("symbol", "chunk").agg(
        F.count(F.lit(1)).alias("m"),
        F.max_by("local", "k").alias("last_local"),
        F.min_by("close", "t").alias("first_close"),
    )
    w_sym = Window.partitionBy("symbol").orderBy("chunk")
    summary = summary.withColumn("cum_m", F.sum("m").over(w_sym.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("c0", F.first("first_close").over(w_sym.rowsBetween(Window.unboundedPreceding, 0)))
    # A chunk more than `horizon` bars back is weighted below the smallest double (its term is exactly 0),
    # so each chunk gathers only the summaries within that many bars: bounded work however long the history.
    horizon = math.ceil(-LOG_MIN_DOUBLE / -log_beta) + 1
    w_hist = Window.partitionBy("symbol").orderBy("cum_m").rangeBetween(-horizon, 0)
    summary = summary.withColumn("hist", F.collect_list(F.struct("cum_m", "last_local")).over(w_hist))
    end_state = F.aggregate(
        F.col("hist"),
        F.exp(F.col("cum_m") * log_beta) * F.col("c0"),
        lambda acc, x: acc + F.exp((F.col("cum_m") - x["cum_m"]) * log_beta) * x["last_local"],
    )
    summary = summary.withColumn("end_state", end_state)
    summary = summary.withColumn("enter_state", F.coalesce(F.lag("end_state").over(w_sym), F.col("c0")))
    joined = local.join(summary.select("symbol", "chunk", "enter_state"), on=["symbol", "chunk"])
    ewma = F.exp((F.col("k") + 1) * log_beta) * F.col("enter_state") + F.col("local")
    return joined.select("symbol", "bar_start", "close", ewma.alias("ewma"))


def minute_returns_by_day(bars: DataFrame) -> DataFrame:
    """Log return of each bar against the previous bar of the same symbol and UTC day."""
    day = epoch_ms_to_date(bar_ms(bars))
    rows = bars.select("symbol", "bar_start", "close", day.alias("trade_date"))
    w = Window.partitionBy("symbol", "trade_date").orderBy("bar_start")
    prev = F.lag("close").over(w)
    return rows.select(
        "symbol",
        "trade_date",
        "bar_start",
        F.when((F.col("close") > 0) & (prev > 0), F.log(F.col("close") / prev)).alias("ret"),
    )


def minute_return_volatility(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day: number of one-minute log returns and their sample standard deviation."""
    rets = minute_returns_by_day(bars)
    return rets.groupBy("symbol", "trade_date").agg(
        F.count("ret").alias("n_returns"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"),
    )


def adjacent_minute_returns(bars: DataFrame, interval_ms: int = 60_000) -> DataFrame:
    """ln(close_m / close_(m-1)) where both adjacent bars exist with positive closes (an equi-join, no window)."""
    cur = bars.select("symbol", bar_ms(bars).alias("t"), "close")
    prev = cur.select("symbol", (F.col("t") + interval_ms).alias("t"), F.col("close").alias("prev_close"))
    j = cur.join(prev, on=["symbol", "t"])
    return j.where((F.col("close") > 0) & (F.col("prev_close") > 0)).select(
        "symbol", "t", F.log(F.col("close") / F.col("prev_close")).alias("ret")
    )


def most_traded_symbols(trades: DataFrame, k: int = 10) -> list[str]:
    """The k symbols with most trade rows, ties by symbol (a distributed top-k; k names reach the driver)."""
    top = trades.groupBy("symbol").count().orderBy(F.desc("count"), F.asc("symbol")).limit(k)
    return [r["symbol"] for r in top.collect()]


def return_correlations(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Pearson correlation of one-minute returns for every pair of the given symbols.

    Returns are pivoted into one row per minute with a column per symbol; all
    pair correlations are then one global aggregation with partial
    aggregation, instead of joining every pair of return rows.
    """
    symbols = sorted(symbols)
    rets = adjacent_minute_returns(bars.where(F.col("symbol").isin(symbols)))
    pairs = [(a, b) for i, a in enumerate(symbols) for b in symbols[i + 1 :]]
    if not pairs:
        return bars.sparkSession.createDataFrame([], "sym_a string, sym_b string, n bigint, corr double")
    # Columns are named by position, since symbols may differ only in case or equal another column's name.
    wide = rets.groupBy("t").agg(*(F.first(F.when(F.col("symbol") == s, F.col("ret")), ignorenulls=True).alias(f"s{i}") for i, s in enumerate(symbols)))
    aggs = []
    for i, pair in enumerate(pairs):
        a, b = (F.col(f"s{symbols.index(symbol)}") for symbol in pair)
        both = a.isNotNull() & b.isNotNull()
        aggs.append(F.count(F.when(both, True)).alias(f"n{i}"))
        aggs.append(F.corr(F.when(both, a), F.when(both, b)).alias(f"c{i}"))
    stats = wide.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("sym_a"), F.lit(b).alias("sym_b"), F.col(f"n{i}").alias("n"), F.col(f"c{i}").alias("corr"))
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    out = stats.select(rows.alias("r")).select("r.*")
    return out.select(
        "sym_a",
        "sym_b",
        "n",
        F.when((F.col("n") >= 2) & ~F.isnan("corr"), F.col("corr")).alias("corr"),
    )


def _activity_buckets(trades: DataFrame, bucket_ms: int) -> DataFrame:
    """Per symbol and time bucket: first and last trade time, trade rows and price sum."""
    return trades.groupBy("symbol", bucket_number(F.col("trade_ms"), bucket_ms).alias("b")).agg(
        F.min("trade_ms").alias("lo"),
        F.max("trade_ms").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("sp"),
    )


def trade_gaps(trades: DataFrame, threshold_ms: int = 300_000) -> DataFrame:
    """Quiet periods longer than ``threshold_ms`` between consecutive distinct trade times of a symbol.

    Two times inside one bucket of ``threshold_ms`` differ by less than the
    threshold, so every long gap runs from the last trade of a non-empty
    bucket to the first trade of the next one.  Only per-bucket summaries
    are ordered per symbol.
    """
    buckets = _activity_buckets(trades, threshold_ms)
    w = Window.partitionBy("symbol").orderBy("b")
    prev_hi = F.lag("hi").over(w)
    g = buckets.select("symbol", prev_hi.alias("gap_start"), F.col("lo").alias("gap_end"))
    g = g.where(F.col("gap_start").isNotNull()).withColumn(
        "gap_ms", F.coalesce(F.try_subtract("gap_end", "gap_start"), F.lit((1 << 63) - 1))
    )
    return g.where(F.col("gap_ms") > threshold_ms)


def symbol_sessions(trades: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Activity sessions per symbol: a gap of ``gap_ms`` or more between trades starts a new one."""
    buckets = _activity_buckets(trades, gap_ms)
    w = Window.partitionBy("symbol").orderBy("b")
    pause = F.try_subtract(F.col("lo"), F.lag("hi").over(w))  # null before the first bucket, or beyond 64 bits
    starts = F.when(pause < gap_ms, 0).otherwise(1)
    flagged = buckets.withColumn("new", starts)
    flagged = flagged.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s = flagged.groupBy("symbol", "session").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"), F.sum("sp").alias("sp")
    )
    return s.select(
        "symbol",
        ms_to_ts(F.col("lo")).alias("session_start"),
        ms_to_ts(F.try_add(F.col("hi"), F.lit(gap_ms))).alias("session_end"),
        "n",
        (F.col("sp") / F.col("n")).alias("avg_price"),
    )


def filled_minutes(bars: DataFrame) -> DataFrame:
    """One row per minute from a symbol's first one-minute bar of a UTC date to its last, carrying the last close.

    Each bar is repeated up to the next one of its date, so no grid of minutes
    is joined.  ``n`` is 0 in minutes without a bar, and ``age_min`` tells how
    many minutes old the close is.  Bars before 1970 or without a time are left out.
    """
    start = F.unix_millis("bar_start")
    timed = bars.select("symbol", "close", "n", start.alias("b")).where("b >= 0")
    day = Window.partitionBy("symbol", F.expr("b div 86400000")).orderBy("b")
    until = F.coalesce(F.lead("b").over(day) - 60_000, F.col("b"))
    filled = timed.withColumn("until", until).select("*", F.explode(F.expr("sequence(b, until, 60000L)")).alias("m"))
    return filled.select(
        "symbol",
        F.timestamp_millis("m").alias("minute"),
        "close",
        F.when(F.col("m") == F.col("b"), F.col("n")).otherwise(0).alias("n"),
        F.expr("(m - b) div 60000").alias("age_min"),
    )


def priced_bars(bars: DataFrame) -> DataFrame:
    """symbol, b (start in epoch milliseconds), day and close of the one-minute bars from 1970 on whose close is above 0."""
    start = F.unix_millis("bar_start")
    rows = bars.select("symbol", start.alias("b"), F.expr("unix_millis(bar_start) div 86400000").alias("day"), "close")
    return rows.where((F.col("b") >= 0) & (F.col("close") > 0) & ~F.isnan("close"))


def equal_weight_index(bars: DataFrame) -> DataFrame:
    """Mean price of the symbols of ``bars``, as a percentage of each one's first price of the day, minute by minute.

    A symbol stays at its last price until its next bar, and at 100 before its first one.  So the index only
    moves by the bars of a minute: their changes are added up along the day, and no grid of minutes and symbols is built.
    """
    day = Window.partitionBy("symbol", "day").orderBy("b")
    first = F.first("close").over(day)
    moves = priced_bars(bars).withColumn("move", F.col("close") / first - F.coalesce(F.lag("close").over(day), first) / first)
    members = moves.groupBy("day").agg(F.count_distinct("symbol").alias("n_members"))
    minutes = moves.groupBy("day", "b").agg(F.sum("move").alias("move"), F.count(F.lit(1)).alias("n_traded"))
    upto = F.sum("move").over(Window.partitionBy("day").orderBy("b"))
    level = 100 * (1 + F.col("moved") / F.col("n_members"))
    return minutes.withColumn("moved", upto).join(members, "day").select(F.timestamp_millis("b").alias("minute"), "n_members", "n_traded", level.alias("level"))


def drawdowns(bars: DataFrame) -> DataFrame:
    """Each symbol's largest fall from an earlier high, as a share of that high, with the times of both.

    A day of bars is summed up by its highest close, its lowest close and its own worst fall.  The worst fall over
    all days is one of these, or leads from the highest close of the days before to a day's lowest.
    So only summaries are put in order for a symbol, however long its history.  Of equal falls the earliest counts.  A symbol that never fell has 0 and no times.
    """
    rows = priced_bars(bars)
    high = F.struct("close", (-F.col("b")).alias("minus_at"))  # of equal highs the earliest is the greatest
    along = Window.partitionBy("symbol", "day").orderBy("b")

    def fall(peak: str, close: str, at: str) -> Column:
        share = (F.col(f"{peak}.close") - F.col(close)) / F.col(f"{peak}.close")
        return F.struct(share.alias("share"), (-F.col(at)).alias("minus_trough"), F.col(f"{peak}.minus_at").alias("minus_peak"))

    inside = rows.withColumn("peak", F.max(high).over(along)).withColumn("fall", fall("peak", "close", "b"))
    days = inside.groupBy("symbol", "day").agg(F.max("peak").alias("high"), F.min(F.struct("close", "b")).alias("low"), F.max("fall").alias("fall"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    across = days.withColumn("before", F.max("high").over(earlier))
    worst = F.greatest("fall", F.when(F.col("before").isNotNull(), fall("before", "low.close", "low.b")))
    found = across.select("symbol", worst.alias("fall")).groupBy("symbol").agg(F.max("fall").alias("fall"))
    fell = F.col("fall.share") > 0
    return found.select(
        "symbol",
        F.greatest(F.col("fall.share"), F.lit(0.0)).alias("max_drawdown"),
        F.when(fell, F.timestamp_millis(-F.col("fall.minus_peak"))).alias("peak_at"),
        F.when(fell, F.timestamp_millis(-F.col("fall.minus_trough"))).alias("trough_at"),
    )
