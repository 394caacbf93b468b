"""Laws the jobs must satisfy on real tables: round trips, invariances and held-out accuracy."""

from pyspark.sql import functions as F

import pytest

from tickflow.operators.trades import parse_trades
from tickflow.plans import feed, models, streams, text
from tickflow.plans.common import records


@pytest.fixture(params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def test_encoded_messages_parse_back_to_the_same_trades(spark, sf):
    enc = feed.encode_trade_messages(spark, sf)
    as_records = enc.select(
        "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.encode("value", "UTF-8").alias("value")
    )
    cols = ["partition", "offset", "pos", "symbol", "price", "volume", "trade_ms"]
    back = parse_trades(as_records).select(*cols)
    original = feed.parse_trades_compat(spark, sf).select(*cols)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_case_folding_laws(spark, sf):
    folded = text.case_folded_word_counts(spark, sf)
    exact = text.word_count_job(spark, sf)
    assert folded.agg(F.sum("n")).first()[0] == exact.agg(F.sum("n")).first()[0]
    assert folded.where(F.col("word") != F.lower("word")).count() == 0
    upper = text.lines(spark, sf).withColumn("value", F.upper("value"))
    from tickflow.operators.words import case_folded_word_counts

    again = case_folded_word_counts(upper)
    # Upper-casing first may merge a few extra forms (e.g. final sigma), never split one: totals agree.
    assert again.agg(F.sum("n")).first()[0] == folded.agg(F.sum("n")).first()[0]


def test_message_stream_equals_decoded_table(spark, sf):
    streamed = streams.message_stream(spark, sf)
    batch = records(spark, sf).select(
        "partition", "offset", "timestamp", F.call_function("make_valid_utf8", F.col("value").cast("string")).alias("value")
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_direction_model_is_scored_on_the_held_out_day(spark, sf):
    out = models.next_minute_direction(spark, sf)
    days = out.select(F.to_date("bar_start")).distinct().count()
    assert days == 1
    r = out.agg(
        F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias("acc"),
        F.avg(F.col("actual_up").cast("double")).alias("up"),
        F.min("prob_up").alias("lo"),
        F.max("prob_up").alias("hi"),
    ).first()
    assert 0.0 <= r["lo"] <= r["hi"] <= 1.0
    assert r["acc"] >= max(r["up"], 1 - r["up"]) - 0.02
