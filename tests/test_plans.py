"""Physical plans: filters reach the scan, scans read only needed columns, no Python runs per row."""

import re

import pytest

from tickflow.plans import feed, stats, text


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet [^\n]*", plan)


@pytest.mark.parametrize(
    "job",
    [feed.symbol_sums, feed.ohlc_bars_1m, feed.price_spike_trades, text.word_count_job, stats.report_by_timestamp, feed.message_schema_census],
)
def test_no_python_evaluation(spark, data_root, job):
    plan = executed(job(spark, f"{data_root}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_symbol_sums_reads_only_the_message_bytes(spark, data_root):
    plan = executed(feed.symbol_sums(spark, f"{data_root}/sf0.001"))
    (scan,) = scans(plan)
    assert "ReadSchema: struct<value:binary>" in scan


def test_market_pattern_reaches_the_scan(spark, data_root):
    plan = executed(stats.market_rows(spark, f"{data_root}/sf0.001"))
    assert any("StringStartsWith(rowkey,ORVANE M)" in s for s in scans(plan))


def test_merge_reads_only_new_puts(spark, data_root):
    from pyspark.sql import functions as F

    from tickflow.plans.common import table

    new = table(spark, f"{data_root}/sf0.001", "stock_stats").where(F.col("cell_ts") > stats.MERGE_VERSION_MARK)
    assert any("GreaterThan(cell_ts," in s for s in scans(executed(new)))


def test_daily_top_k_limits_before_the_shuffle(spark, data_root):
    plan = executed(feed.top_symbols_daily(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    df = feed.top_symbols_daily(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_word_top_k_is_a_distributed_limit(spark, data_root):
    assert "TakeOrderedAndProject" in executed(text.top_words(spark, f"{data_root}/sf0.001"))


def test_small_tables_join_by_size_checked_broadcast(spark, data_root):
    df = feed.watchlist_trades(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "CartesianProduct" not in final and "BroadcastNestedLoopJoin" not in final


def test_parsing_and_aggregation_run_in_generated_code(spark, data_root):
    df = feed.symbol_sums(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    # Operators inside whole-stage code generation carry a "*(stage)" prefix.
    assert re.search(r"\*\(\d+\) HashAggregate\(keys=\[symbol#\d+\], functions=\[partial_sum", final)
    assert re.search(r"\*\(\d+\) Project \[", final)


@pytest.mark.parametrize("job,col", [(stats.stats_sql_preview, "key"), (stats.report_by_timestamp, "timestamp"), (stats.report_price_series, "timestamp")])
def test_ordered_outputs_arrive_in_binary_order(spark, data_root, job, col):
    rows = [r[col] for r in job(spark, f"{data_root}/sf0.01").collect()]
    assert rows == sorted(rows, key=lambda v: v.encode("utf-8"))
    if job is stats.stats_sql_preview:
        assert len(rows) == 20


@pytest.mark.parametrize("job", [feed.price_spike_trades, feed.price_moving_average])
def test_trailing_windows_partition_by_symbol_and_bucket(spark, data_root, job):
    plan = executed(job(spark, f"{data_root}/sf0.001"))
    specs = re.findall(r"Window \[[^\n]*?\], \[(symbol#\d+[^\]]*)\], \[", plan)
    assert specs, plan
    assert all(re.fullmatch(r"symbol#\d+, _b#\d+L?", spec) for spec in specs), specs
