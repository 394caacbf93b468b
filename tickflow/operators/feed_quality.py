"""Health checks on the raw topic records.

These jobs look at the feed itself rather than at trades: what JSON shapes
arrive, which records cannot be used and why, whether offsets are complete,
how fast data arrives and which messages were delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import messages as M
from tickflow.operators.trades import trade_messages_only


def message_schema_census(records: DataFrame) -> DataFrame:
    """Occurrences of (level, member, JSON type) over messages and trade elements.

    Level ``message`` counts the top-level members of every record that is one
    JSON object; level ``element`` counts the members of every object directly
    inside a ``data`` array.  Members are exploded from VARIANT maps and
    counted with a partially aggregated group-by.
    """
    obj = M.as_object(M.parse_json(M.decode_utf8(F.col("value"))))
    msgs = records.select(M.once(obj).alias("obj")).where("obj IS NOT NULL")
    inner = F.call_function("try_variant_get", F.col("obj")["data"], F.lit("$"), F.lit("array<variant>"))
    elements = F.transform(F.coalesce(inner, F.array().cast("array<variant>")), lambda e: F.struct(F.lit("element").alias("level"), M.as_object(e).alias("of")))
    objects = F.concat(F.array(F.struct(F.lit("message").alias("level"), F.col("obj").alias("of"))), elements)
    members = msgs.select(F.explode(objects).alias("o")).select("o.level", F.explode("o.of").alias("member", "value"))
    typed = members.select("level", "member", M.json_kind(F.col("value")).alias("json_type"))
    return typed.groupBy("level", "member", "json_type").agg(F.count(F.lit(1)).alias("n"))


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Every record with the first reason it cannot be read as a clean trade message (null when clean).

    Reasons, in order: ``not_json`` (null, empty, or not one JSON object),
    ``no_type`` (no string ``type``), ``type_case`` (``trade`` only ignoring
    case), ``bad_data`` (a trade message whose ``data`` is missing, not an
    array or empty) and ``bad_element`` (some element the strict rules drop).
    Other message types are not quarantined.
    """
    return _tagged(records).drop("msg")


def _tagged(records: DataFrame) -> DataFrame:
    """Parse once and attach the quarantine reason (the parsed message is kept for routing)."""
    text = M.decode_utf8(F.col("value"))
    parsed = records.select("*", M.once(F.struct(text.alias("text"), M.parse_json(text).alias("msg"))).alias("read")).select(*records.columns, "read.text", "read.msg")
    obj = M.as_object(F.col("msg"))
    mtype = M.message_type(F.col("msg"))
    data = M.data_array(F.col("msg"))
    els = M.element_structs(data)
    bad_element = F.exists(F.transform(els, M.with_kinds), lambda y: ~M.strict_struct_ok(y))
    reason = (
        F.when(obj.isNull(), F.lit("not_json"))
        .when(mtype.isNull(), F.lit("no_type"))
        .when((mtype != "trade") & (F.lower(mtype) == "trade"), F.lit("type_case"))
        .when((mtype == "trade") & (data.isNull() | (F.size(data) == 0)), F.lit("bad_data"))
        .when((mtype == "trade") & bad_element, F.lit("bad_element"))
    )
    return parsed.select("*", M.once(reason).alias("reason"))


def route_messages(records: DataFrame) -> DataFrame:
    """Tag every record with its route: ``quarantine`` (with a reason), ``clean`` trade messages, or ``other``.

    One pass decides all routes, so a single write partitioned by ``route``
    produces both the quarantine table and the clean feed.  Clean records keep
    their original columns unchanged; quarantined ones also carry the reason
    and the value decoded as text.
    """
    tagged = _tagged(records)
    msg_type = M.message_type(F.col("msg"))
    route = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
        .when(F.coalesce(msg_type == "trade", F.lit(False)), F.lit("clean"))
        .otherwise(F.lit("other"))
    )
    return tagged.withColumn("route", route).drop("msg")


def quarantined(routed: DataFrame) -> DataFrame:
    """The quarantine table of routed records: identity, reason and decoded value."""
    return routed.where(F.col("route") == "quarantine").select("partition", "offset", "reason", F.col("text").alias("value"))


def repaired_messages(quarantine: DataFrame) -> DataFrame:
    """partition, offset, n_trades and value: a clean message with the readable trades of each quarantined record.

    Readable are the elements that the strict rules keep, whatever the case of the message's ``type``.  Their
    fields are passed on as they were sent, so they read the same.  Records without such an element give no row.
    """
    msg = M.parse_json(M.decode_utf8(F.col("value")))
    read = quarantine.select("partition", "offset", M.once(msg).alias("msg"))
    data = F.when(F.lower(M.message_type(F.col("msg"))) == "trade", M.readable_elements(M.data_array(F.col("msg"))))
    kept = read.select("partition", "offset", M.once(data).alias("data")).where(F.size("data") > 0)
    value = F.to_json(F.struct(F.lit("trade").alias("type"), "data"))
    return kept.select("partition", "offset", F.size("data").cast("bigint").alias("n_trades"), value.alias("value"))


def clean_messages(routed: DataFrame, columns: list[str]) -> DataFrame:
    """The clean trade messages of routed records, with the given original columns."""
    return routed.where(F.col("route") == "clean").select(*columns)


def offset_continuity(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range read, distinct offsets and how many inside the range are missing."""
    distinct = records.select("topic", "partition", "offset").distinct()
    agg = distinct.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("n_records")
    )
    return agg.withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))


def ingest_rate(records: DataFrame) -> DataFrame:
    """Records, bytes and keyless records per topic partition and UTC minute of arrival."""
    return records.groupBy("partition", F.date_trunc("minute", F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
        F.count(F.when(F.col("key").isNull(), True)).alias("n_keyless"),
    )


def duplicate_message_groups(records: DataFrame) -> DataFrame:
    """Trade messages whose exact bytes were delivered more than once, with count and offset span."""
    trades_only = trade_messages_only(records)
    agg = trades_only.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.size(F.collect_set("partition")).cast("bigint").alias("n_partitions"),
    )
    return agg.where(F.col("n") >= 2).select(
        M.decode_utf8(F.col("value")).alias("value"), "n", "first_offset", "last_offset", "n_partitions"
    )


def batch_load_profile(records: DataFrame, trades: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Load of each arrival interval a micro-batch would cover: records, bytes, trades and symbols.

    Sizing a streaming trigger means knowing the busiest intervals; records
    and trades are aggregated separately per interval (partial aggregation)
    and joined on the interval, a unique key.
    """
    def start(ts: F.Column) -> F.Column:
        ms = F.unix_millis(ts)
        return ms - F.pmod(ms, F.lit(interval_ms).cast("bigint"))

    per_records = records.groupBy(start(F.col("timestamp")).alias("b")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
    )
    per_symbol = trades.groupBy(start(F.col("arrival")).alias("b"), "symbol").agg(F.count(F.lit(1)).alias("n"))
    per_trades = per_symbol.groupBy("b").agg(F.sum("n").alias("n_trades"), F.count(F.lit(1)).alias("n_symbols"))
    joined = per_records.join(per_trades, "b", "left")
    return joined.select(
        F.timestamp_millis(F.col("b")).alias("interval_start"),
        "n_records",
        "n_bytes",
        F.coalesce("n_trades", F.lit(0).cast("bigint")).alias("n_trades"),
        F.coalesce("n_symbols", F.lit(0).cast("bigint")).alias("n_symbols"),
    )


def quarantine_reasons_per_minute(records: DataFrame) -> DataFrame:
    """Count of each quarantine reason per UTC arrival minute (only minutes and reasons that occur)."""
    tagged = quarantine_reason(records).where(F.col("reason").isNotNull())
    return tagged.groupBy(F.date_trunc("minute", F.col("timestamp")).alias("minute"), "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
