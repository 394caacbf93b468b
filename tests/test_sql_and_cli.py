"""Ad hoc SQL views, the command line, and the put-latency job."""

import datetime

from tickflow.__main__ import jobs, main
from tickflow.operators.stats import put_latency
from tickflow.plans.sql import register_views, run_sql


def test_views_answer_sql(spark, data_root):
    names = register_views(spark, f"{data_root}/sf0.001")
    assert {"trades", "bars_1m", "stats_visible", "stats_scan", "stats_clean"} <= set(names)
    top = run_sql(
        spark,
        f"{data_root}/sf0.001",
        "SELECT symbol, count(*) AS n FROM trades WHERE symbol LIKE :p GROUP BY symbol ORDER BY n DESC LIMIT 3",
        {"p": "K%"},
    ).collect()
    assert all(r["symbol"].startswith("K") for r in top)


def test_command_line_lists_and_runs(spark, data_root, capsys, scratch_dir):
    main(["list"])
    listed = capsys.readouterr().out
    assert "symbol_sums:" in listed and "word_count_job:" in listed
    main(["run", "symbol_sums", "--data", f"{data_root}/sf0.001", "--out", scratch_dir + "/sums"])
    assert spark.read.parquet(scratch_dir + "/sums").count() > 0
    assert "stream_batch_averages" in jobs()


def test_put_latency(spark):
    t = int(datetime.datetime(2025, 11, 3, 0, 0, 10, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    puts = spark.createDataFrame(
        [
            ("A|2025-11-03T00:00:10.000", "1", "1", "x", t + 50),
            ("A|2025-11-03T00:00:10.000", "2", "1", "x", t + 90_000),
            ("A|2025-11-03T00:00:20", "1", "1", "x", t + 10_000 + 20_000),
            ("A-1762128010000", "1", "1", None, t),
            ("B|garbage", "1", "1", "x", t),
        ],
        "rowkey string, totalPrice string, totalVolume string, timeStamp string, cell_ts bigint",
    )
    rows = {r["symbol"]: tuple(r)[1:] for r in put_latency(puts).collect()}
    assert rows == {"A": (2, 50, 20_000, 1)}


def test_command_line_streams_a_folder(spark, data_root, scratch_dir):
    main([
        "stream", "running_symbol_averages_stream", "--folder", f"{data_root}/sf0.001", "--glob", "tick_messages.parquet",
        "--sink", scratch_dir + "/running", "--checkpoint", scratch_dir + "/ck", "--once",
    ])
    from tickflow.streaming.jobs import running_averages_table

    assert running_averages_table(spark, scratch_dir + "/running").count() > 0


def test_command_line_lands_trades(spark, data_root, scratch_dir):
    from tickflow.plans.common import trades
    from tickflow.sources.trades_store import read_landed

    main(["land", "--data", f"{data_root}/sf0.001", "--out", scratch_dir + "/landed"])
    assert read_landed(spark, scratch_dir + "/landed").count() == trades(spark, f"{data_root}/sf0.001").count()


def test_command_line_word_count(spark, scratch_dir):
    import glob
    import os

    src = scratch_dir + "/texts"
    os.makedirs(src)
    with open(src + "/a.txt", "w", encoding="utf-8") as f:
        f.write("b a\na\n")
    main(["wordcount", "--input", src, "--out", scratch_dir + "/wc", "--single-file"])
    main(["wordcount", "--input", src, "--out", scratch_dir + "/wc", "--single-file"])
    (part,) = glob.glob(scratch_dir + "/wc/part-*")
    assert open(part, encoding="utf-8").read() == "a\t2\nb\t1\n"


def test_command_line_streams_watched_trades(spark, data_root, scratch_dir):
    main([
        "stream", "watched_trade_stream", "--folder", f"{data_root}/sf0.001", "--glob", "tick_messages.parquet",
        "--watchlist", f"{data_root}/sf0.001", "--sink", scratch_dir + "/watched", "--checkpoint", scratch_dir + "/ck",
        "--once",
    ])
    assert spark.read.parquet(scratch_dir + "/watched").count() > 0


def test_views_can_read_landed_trades(spark, data_root, scratch_dir):
    from tickflow.plans.common import trades
    from tickflow.sources.trades_store import land_trades

    land_trades(trades(spark, f"{data_root}/sf0.001"), scratch_dir + "/landed")
    register_views(spark, f"{data_root}/sf0.001", prefix="l_", landed=scratch_dir + "/landed")
    a = spark.sql("SELECT symbol, count(*) AS n FROM l_trades GROUP BY symbol").collect()
    register_views(spark, f"{data_root}/sf0.001", prefix="p_")
    b = spark.sql("SELECT symbol, count(*) AS n FROM p_trades GROUP BY symbol").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
