"""Named jobs over the trade feed: parsing, per-symbol statistics, bars and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import aggregates as A
from tickflow.operators import feed_quality as Q
from tickflow.operators import portfolio as P
from tickflow.operators import timeseries as T
from tickflow.operators import trades as TR
from tickflow.plans.common import records, stored, table, trades
from tickflow.session import fresh_folder
from tickflow.sources.files import read_written
from tickflow.sources.topic import PublishTarget, publish


def parse_trades_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of every message under the lenient rules."""
    return trades(spark, data_dir, "compat")


def parse_trades_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-typed trade element; bad elements are dropped one by one."""
    return trades(spark, data_dir, "strict")


def trade_messages_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity of every record whose value is a JSON object with type exactly 'trade' (data not inspected)."""
    return TR.trade_messages_only(records(spark, data_dir)).select("partition", "offset")


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient trades after dropping retried copies of whole messages (the first copy of each value wins)."""
    return TR.dedup_trades(records(spark, data_dir))


def watchlist_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient trades of the symbols an active watchlist entry names exactly."""
    return TR.watched_trades(trades(spark, data_dir), table(spark, data_dir, "watchlist"))


def trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of trades for quick exploration."""
    return TR.sample_trades(trades(spark, data_dir), fraction=0.01, seed=42)


def encode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One re-encoded trade message per record holding trades, its trades in position order."""
    return TR.reencoded_messages(records(spark, data_dir))


def symbol_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sum, volume sum and trade count per symbol over the whole feed."""
    return A.symbol_sums(trades(spark, data_dir))


def symbol_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean price and volume per symbol over the whole feed."""
    return A.symbol_averages(trades(spark, data_dir))


def symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price total and volume total per symbol (the alternative per-batch statistic)."""
    return A.symbol_totals(trades(spark, data_dir))


def tumbling_averages_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and volume per symbol in fixed 10-second buckets of trade time (replayable stream result)."""
    return A.tumbling_averages(trades(spark, data_dir), 10_000)


def sliding_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and mean price/volume per symbol over one-minute windows sliding every 10 seconds."""
    return A.sliding_window_averages(trades(spark, data_dir), 60_000, 10_000)


def ohlc_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars with totals, trade count and latest trade time per symbol."""
    return A.ohlc_bars(trades(spark, data_dir), 60_000)


def vwap_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and minute (null when no volume traded)."""
    return A.vwap(trades(spark, data_dir), 60_000)


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: trade count, price range, mean price, total volume, first and last trade."""
    return A.daily_symbol_summary(trades(spark, data_dir))


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade activity per venue (the symbol text before its first ':')."""
    return A.venue_summary(trades(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trades arriving more than a minute after their trade time, and the worst and best lag."""
    return A.late_trade_report(trades(spark, data_dir), 60_000)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th/95th/99th percentiles of arrival lag per symbol."""
    return A.lag_percentiles(trades(spark, data_dir))


def approx_median_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trade price per symbol and UTC day."""
    return A.median_price_daily(trades(spark, data_dir))


def top_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most traded symbols of each UTC day."""
    return A.top_symbols_daily(trades(spark, data_dir), 5)


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols whose price moved most in percent from first to last trade, per UTC day."""
    return A.top_movers_daily(trades(spark, data_dir), 10)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist symbol: whether it is active, its trade count and last trade time."""
    return A.watchlist_coverage(trades(spark, data_dir), table(spark, data_dir, "watchlist"))


def watchlist_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist symbols that match no feed symbol exactly, with the feed symbol they probably mean."""
    return A.watchlist_mismatches(trades(spark, data_dir), table(spark, data_dir, "watchlist"))


def feed_symbol_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that appeared in or disappeared from the feed, day by day."""
    return A.symbol_presence_changes(trades(spark, data_dir))


def ewma_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted moving average (alpha 0.1) of one-minute closes per symbol."""
    return T.ewma_close(A.ohlc_bars(trades(spark, data_dir), 60_000), alpha=0.1)


def filled_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute closes per symbol and day without gaps: minutes without trades carry the last price."""
    return T.filled_minutes(strict_bars(spark, data_dir))


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of one-minute closes over the trailing hour, for every bar."""
    return T.price_moving_average(A.ohlc_bars(trades(spark, data_dir), 60_000), 60)


def minute_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility per symbol: sample standard deviation of one-minute log returns."""
    return T.minute_return_volatility(A.ohlc_bars(trades(spark, data_dir), 60_000))


def return_correlation_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of one-minute returns among the ten most traded symbols."""
    t = trades(spark, data_dir)
    top = T.most_traded_symbols(t, 10)
    return T.return_correlations(A.ohlc_bars(t, 60_000), top)


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades more than 5% away from their symbol's mean price over the preceding minute."""
    return T.price_spike_trades(trades(spark, data_dir), 0.05, 60_000)


def trade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet periods longer than five minutes between consecutive trade times of a symbol."""
    return T.trade_gaps(trades(spark, data_dir), 300_000)


def symbol_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per symbol, split at quiet gaps of five minutes or more."""
    return T.symbol_sessions(trades(spark, data_dir), 300_000)


def message_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of JSON member names and value types in messages and trade elements (schema drift)."""
    return Q.message_schema_census(records(spark, data_dir))


def offset_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range read and how many offsets are missing."""
    return Q.offset_continuity(records(spark, data_dir))


def ingest_rate_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and keyless records per topic partition and arrival minute."""
    return Q.ingest_rate(records(spark, data_dir))


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes, trades and symbols of every 10-second arrival interval, to size the stream trigger."""
    recs = records(spark, data_dir)
    return Q.batch_load_profile(recs, TR.parse_trades(recs), 10_000)


def quarantine_reasons_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each quarantine reason per arrival minute, to spot a producer sending malformed messages."""
    return Q.quarantine_reasons_per_minute(records(spark, data_dir))


def duplicate_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade messages delivered more than once, with copy count and offset span."""
    return Q.duplicate_message_groups(records(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records in one pass to a quarantine table (with reasons) and a clean feed; return the quarantine."""
    recs = records(spark, data_dir)
    root = fresh_folder(spark, "routed")
    routed = Q.route_messages(recs).where(F.col("route") != "other")
    routed.write.mode("errorifexists").partitionBy("route").parquet(root)
    written = read_written(spark, root, routed.schema)
    return Q.quarantined(written.where(F.col("route") == "quarantine"))


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record unchanged and keyless to a folder; return what the folder holds."""
    target = PublishTarget(kind="folder", path=fresh_folder(spark, "published"))
    recs = records(spark, data_dir)
    publish(recs, target)
    schema = recs.select("partition", "offset", F.lit(None).cast("binary").alias("key"), "value").schema
    return read_written(spark, target.path, schema).orderBy("partition", "offset").select("key", "value")


def strict_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars over well-typed trades only."""
    return A.ohlc_bars(trades(spark, data_dir, "strict"), 60_000)


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """``strict_bars`` written once, for jobs that read them several times.  The bars are far smaller than the feed."""
    return stored(strict_bars(spark, data_dir).select("symbol", "bar_start", "close"), "minute_bars")


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted price index of the active watchlist, minute by minute within each day, starting at 100."""
    return T.equal_weight_index(TR.watched_trades(strict_bars(spark, data_dir), table(spark, data_dir, "watchlist")))


def symbol_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's worst fall from an earlier high, with when it began and ended."""
    return T.drawdowns(strict_bars(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each symbol would have done under a breakout rule over 20 bars, compared with just holding it."""
    return P.breakout_results(stored_bars(spark, data_dir), k=20)


def lowest_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to spread money over the active watchlist so that the portfolio's value swings least from hour to hour."""
    return P.lowest_risk_weights(TR.watched_trades(stored_bars(spark, data_dir), table(spark, data_dir, "watchlist")))


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readable trades of quarantined records as clean messages; what can't be repaired stays in quarantine."""
    root = fresh_folder(spark, "quarantine_repair")
    quarantine = Q.route_messages(records(spark, data_dir)).where(F.col("route") == "quarantine")
    quarantine.write.parquet(root + "/quarantine")
    publish_repaired(spark, spark.read.schema(quarantine.schema).parquet(root + "/quarantine"), root + "/published")
    return read_written(spark, root + "/published", REPAIRED)


REPAIRED = "partition int, offset long, n_trades long, value string"


def publish_repaired(spark: SparkSession, quarantine: DataFrame, folder: str) -> None:
    """Append the repaired messages of ``quarantine`` to the published ones, except those published before."""
    published = read_written(spark, folder, REPAIRED).select("partition", "offset")
    Q.repaired_messages(quarantine).join(published, ["partition", "offset"], "left_anti").write.mode("append").parquet(folder)
