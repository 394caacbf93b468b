"""Every job runs on tables that exist but hold no rows (a new deployment, a quiet day)."""

import pytest

from tickflow.__main__ import jobs
from tickflow.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty_tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    out = jobs()[name](spark, empty_dir)
    rows = out.collect()
    if name in ("stats_quality_report",):
        assert len(rows) == 3
    elif name == "report_price_total":
        assert len(rows) == 1 and rows[0]["total_price"] is None
    else:
        assert rows == []


@pytest.fixture(scope="module")
def one_row_dir(spark, tmp_path_factory):
    import datetime

    folder = str(tmp_path_factory.mktemp("one_row_tables"))
    t = datetime.datetime(2025, 11, 3, 9, 30, tzinfo=datetime.timezone.utc)
    # One made-up record of each table.
    rows = {
        "tick_messages": [(1, 0, "t", b"A", b'{"type":"trade","data":[{"s":"A","p":10,"v":1,"t":1762162200000}]}', t, 0)],
        "stock_stats": [("A|2025-11-03T09:30:10.000", "10.0", "1.0", "2025-11-03T09:30:10.000", 1762162210000)],
        "text_lines": [(1, "f.txt", 1, "a b a")],
        "watchlist": [("A", "US", "equity", True, t)],
        "stats_denylist": [("B|x", "test", t)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_runs_on_one_row_tables(spark, one_row_dir, name):
    jobs()[name](spark, one_row_dir).collect()
