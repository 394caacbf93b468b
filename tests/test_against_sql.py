"""Every job that has a DuckDB statement of its result must match it (sf0.01 and the odd-row tables)."""

import os

import duckdb
import pytest

from tickflow.plans import feed, feed_sql, stats, stats_sql, streams, text, text_sql
from tickflow.testing import diff_rows

TABLES = ["tick_messages", "stock_stats", "text_lines", "watchlist", "stats_denylist"]

CASES = (
    [(name, feed if hasattr(feed, name) else streams, sql) for name, sql in feed_sql.ORACLES.items()]
    + [(name, stats, sql) for name, sql in stats_sql.ORACLES.items()]
    + [(name, text, sql) for name, sql in text_sql.ORACLES.items()]
)


FOLDERS = ["sf0.01", "odd"]


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, module, sql):
    path = f"{data_root}/{folder}"
    if not os.path.exists(f"{path}/tick_messages.parquet"):
        pytest.skip(f"no {folder} tables")
    result = getattr(module, name)(spark, path)
    cur = duck_over(path).execute(sql)
    expected_columns = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert result.columns == expected_columns
    problems = diff_rows(result.collect(), expected)
    assert not problems, "\n".join(problems)
