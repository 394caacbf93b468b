"""From topic records to typed trades.

Input is a DataFrame shaped like a topic source: ``partition``, ``offset``,
``timestamp`` (arrival) and a binary ``value`` holding a JSON trade message.
Output trades carry the record identity (``partition``, ``offset``), the
element position ``pos``, ``symbol``, ``price``, ``volume``, ``trade_ms`` and
``arrival``.  Each message is parsed exactly once (a single VARIANT parse feeds
both the type test and the element extraction) and flattened with one
generator, so the plan is a narrow scan -> project -> generate pipeline with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import messages as M

def with_message(records: DataFrame) -> DataFrame:
    """Record identity, arrival time and the message parsed as VARIANT (null when not JSON)."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        M.parse_json(M.decode_utf8(F.col("value"))).alias("msg"),
    )


def _trade_elements(msg_col) -> F.Column:
    is_trade = M.message_type(msg_col) == "trade"
    return F.when(is_trade, M.element_structs(M.data_array(msg_col)))


def parse_trades(records: DataFrame, mode: str = "compat") -> DataFrame:
    """Flatten trade messages into one row per trade.

    ``mode='compat'`` applies the lenient rules (coerce odd fields, stop a
    message at its first unusable element); ``mode='strict'`` keeps exactly the
    elements whose fields all have the right JSON type.
    """
    if mode not in ("compat", "strict"):
        raise ValueError(f"unknown parse mode {mode!r}")
    parsed = with_message(records).select(
        "partition", "offset", "arrival", _trade_elements(F.col("msg")).alias("els")
    )
    if mode == "compat":
        flat = parsed.select(
            "partition", "offset", "arrival", F.posexplode(M.compat_prefix(F.col("els"))).alias("pos", "el")
        )
        return flat.select(
            "partition",
            "offset",
            "pos",
            M.compat_symbol(F.col("el.s")).alias("symbol"),
            M.compat_double(F.col("el.p")).alias("price"),
            M.compat_double(F.col("el.v")).alias("volume"),
            M.compat_long(F.col("el.t")).alias("trade_ms"),
            "arrival",
        )
    flat = parsed.select("partition", "offset", "arrival", F.posexplode(F.col("els")).alias("pos", "el"))
    ok = F.col("el").isNotNull() & M.strict_element_ok(
        F.col("el.s"), F.col("el.p"), F.col("el.v"), F.col("el.t")
    )
    return flat.where(ok).select(
        "partition",
        "offset",
        "pos",
        F.call_function("variant_get", F.col("el.s"), F.lit("$"), F.lit("string")).alias("symbol"),
        F.call_function("try_variant_get", F.col("el.p"), F.lit("$"), F.lit("double")).alias("price"),
        F.call_function("try_variant_get", F.col("el.v"), F.lit("$"), F.lit("double")).alias("volume"),
        M.compat_long_exact(F.col("el.t")).alias("trade_ms"),
        "arrival",
    )


def reencoded_messages(records: DataFrame) -> DataFrame:
    """One clean trade message per record with at least one lenient trade, rebuilt for replay.

    The trades of a message all come from its own record, so the new message
    is built from that record's parsed elements in one narrow step - no
    flattening, no regrouping, no shuffle.
    """
    els = M.compat_prefix(_trade_elements(F.col("msg")))
    parsed = with_message(records).select("partition", "offset", M.once(els).alias("els"))
    coerced = F.transform(
        "els",
        lambda e: F.struct(
            M.compat_symbol(e["s"]).alias("symbol"),
            M.compat_double(e["p"]).alias("price"),
            M.compat_double(e["v"]).alias("volume"),
            M.compat_long(e["t"]).alias("trade_ms"),
        ),
    )
    return parsed.where(F.size("els") > 0).select("partition", "offset", M.encode_trade_message(coerced).alias("value"))


def symbol_measures(trades: DataFrame) -> DataFrame:
    """Narrow trades to what the per-symbol statistics use: symbol, price and volume."""
    return trades.select("symbol", "price", "volume")


def trade_messages_only(records: DataFrame) -> DataFrame:
    """Records whose value is one JSON object with ``type`` equal to the string ``trade``."""
    msg = M.parse_json(M.decode_utf8(F.col("value")))
    # Only the JSON string reads as this text, so the member's type needs no test that would parse the message again.
    return records.where(F.call_function("try_variant_get", msg, F.lit("$.type"), F.lit("string")) == "trade")


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct value: the copy with the smallest (partition, offset).

    Retried deliveries repeat a value at later offsets.  The first copy is
    found with an aggregation on the value (partial aggregation before the
    shuffle absorbs heavily repeated values), never a window over all copies.
    """
    first = records.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("first")
    )
    return first.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        "value",
    )


def dedup_trades(records: DataFrame) -> DataFrame:
    """Lenient trades of the first copy of every distinct message value."""
    return parse_trades(first_copies(records), mode="compat")


def watched_trades(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades whose symbol is byte-equal to a watchlist symbol with ``active`` true.

    A left-semi join keeps each trade once however many watchlist rows match;
    Spark broadcasts the watchlist only when its measured size is under the
    broadcast threshold and otherwise shuffles both sides.
    """
    watched = watchlist.where(F.col("active") == F.lit(True)).select("symbol")
    return trades.join(watched, on="symbol", how="left_semi").select(*trades.columns)


def sample_trades(trades: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each trade is kept with probability ``fraction``.

    The keep decision is a hash of the trade's identity and the seed, so the
    same seed and input give the same rows however the data is partitioned.
    """
    h = F.xxhash64(F.lit(seed), "partition", "offset", "pos")
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return trades.where(u < F.lit(fraction))
