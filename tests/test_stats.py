"""The keyed statistics table: resolving puts, the cleaned view, reports and cell parsing."""

import datetime

import pytest

from tickflow.operators import stats as S
from tickflow.sources import stats_store

PUT_SCHEMA = "rowkey string, totalPrice string, totalVolume string, timeStamp string, cell_ts bigint"

# Stats rows made up for the test, shaped like the stream job's and older writers' rows, with bad cells.
STATS = [
    ("AAPL|2024-09-22T15:25:00.211", "10.0", "1.0", "2024-09-22T15:25:00.211"),
    ("AAPL|2024-09-22T15:25:10.100", "12.0", "2.0", "2024-09-22T15:25:10.100"),
    ("AMZN|2024-09-22T15:25:10.100", "12.0", "3.0", "2024-09-22T15:25:10.100"),
    ("AMZN|2024-09-22T15:26", "abc", "", "2024-09-22T15:26"),
    ("BINANCE:BTCUSDT-1727042569122", "1.0E7", "5.0", None),
    ("BINANCE:BTCUSDT|2024-09-22T15:05:51", "63000.0", "0.5", "2024-09-22T15:05:51"),
    ("BINANCE:BTCUSDT|2024-09-22T15:25:20", "63000.5", "1.2E-4", "2024-09-22T15:25:20"),
    ("IC MARKETS:1|2024-09-22T15:25:10.100", "1.25", "0.0", "2024-09-22T15:25:10.100"),
    ("IC MARKETS:1|2024-09-22T15:25:20.100", "1.5", "0.0", "2024-09-22T15:25:20.100"),
]

# The cleaned view's original excluded keys and cutoff: a legacy key, test writes and a September 2024 cut.
DENYLIST = [
    "BINANCE:BTCUSDT-1727042569122",
    "BINANCE:BTCUSDT|2024-09-22T15:03:18.171",
    "BINANCE:BTCUSDT|2024-09-22T15:05:51",
    "BINANCE:BTCUSDT|2024-09-22T15:05:51",
    "BINANCE:BTCUSDT|2024-09-22T15:05:51.504",
]
CUTOFF = "2024-09-22T15:25:00.211"


@pytest.fixture(scope="module")
def visible(spark):
    puts = spark.createDataFrame([(*r, 1) for r in STATS], PUT_SCHEMA)
    return S.stats_latest(puts)


@pytest.fixture(scope="module")
def denylist(spark):
    return spark.createDataFrame([(k, "listed", None) for k in DENYLIST], "rowkey string, reason string, listed_at timestamp")


def ids(df, col="rowkey"):
    keys = {r[col] for r in df.collect()}
    return sorted(i + 1 for i, r in enumerate(STATS) if r[0] in keys)


def test_denylist_and_cutoff_alone(visible, denylist):
    assert ids(S.without_denylisted(visible, denylist)) == [1, 2, 3, 4, 7, 8, 9]
    assert ids(S.after_cutoff(visible, CUTOFF)) == [2, 3, 4, 7, 8, 9]


@pytest.mark.parametrize(
    "market,rows,total,n_by_ts,n_series",
    [
        ("IC", [8, 9], 2.75, 2, 2),
        ("A", [2, 3, 4], 24.0, 2, 2),
        ("A_Z", [3, 4], 12.0, 2, 2),
        ("", [2, 3, 4, 7, 8, 9], 63027.25, 4, 5),
        ("ic", [], None, 0, 0),
    ],
)
def test_reports(spark, visible, denylist, market, rows, total, n_by_ts, n_series):
    view = "fixture_clean_stats"
    S.clean_stats(visible, denylist, CUTOFF).createOrReplaceTempView(view)
    assert ids(S.report(spark, S.MARKET_ROWS_SQL, view, market)) == rows
    got_total = S.report(spark, S.PRICE_TOTAL_SQL, view, market).first()["total_price"]
    assert got_total == pytest.approx(total) if total is not None else got_total is None
    by_ts = S.report(spark, S.BY_TIMESTAMP_SQL, view, market).collect()
    assert len(by_ts) == n_by_ts
    assert [r["timestamp"] for r in by_ts] == sorted(r["timestamp"] for r in by_ts)
    series = S.report(spark, S.PRICE_SERIES_SQL, view, market).collect()
    assert len(series) == n_series and all(r["market"] == market for r in series)


def test_market_parameter_is_bound_not_spliced(spark, visible, denylist):
    view = "fixture_clean_stats"
    S.clean_stats(visible, denylist, CUTOFF).createOrReplaceTempView(view)
    assert S.report(spark, S.MARKET_ROWS_SQL, view, "' OR '1'='1").count() == 0


def test_clean_measures(visible, denylist):
    clean = {r["rowkey"]: (r["totalprice"], r["totalvolume"]) for r in S.clean_stats(visible, denylist, CUTOFF).collect()}
    assert clean["AMZN|2024-09-22T15:26"] == (None, None)
    assert clean["BINANCE:BTCUSDT|2024-09-22T15:25:20"] == (63000.5, 1.2e-4)


def test_newest_write_per_cell_wins(spark):
    puts = spark.createDataFrame(
        [
            ("k", "1.0", "2.0", "2025-11-03T00:00", 10),
            ("k", "1.5", None, None, 20),
            ("k", "1.5", None, None, 20),
            ("k", None, "", None, 15),
            ("j", None, None, None, 5),
        ],
        PUT_SCHEMA,
    )
    rows = {r["rowkey"]: tuple(r)[1:] for r in S.stats_latest(puts).collect()}
    assert rows["k"] == ("1.5", "", "2025-11-03T00:00", 20)
    assert rows["j"] == (None, None, None, 5)


def test_merge_is_newest_version_and_idempotent(spark):
    old = spark.createDataFrame([("k", "1.0", "2.0", "t1", 10), ("only_old", "5", "5", "t0", 3)], PUT_SCHEMA)
    new = spark.createDataFrame([("k", None, "9.0", None, 30), ("fresh", "7", "7", "t2", 40)], PUT_SCHEMA)
    once = S.merge_puts(S.stats_latest(old), new)
    twice = S.merge_puts(once, new)
    expected = {("k", "1.0", "9.0", "t1", 30), ("only_old", "5", "5", "t0", 3), ("fresh", "7", "7", "t2", 40)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


STAMPS = [
    ("2025-11-03T00:06", datetime.datetime(2025, 11, 3, 0, 6)),
    ("2025-11-03T00:05:51", datetime.datetime(2025, 11, 3, 0, 5, 51)),
    ("2025-11-03T00:05:51.504", datetime.datetime(2025, 11, 3, 0, 5, 51, 504000)),
    ("2025-11-03 00:05:51.1234567", datetime.datetime(2025, 11, 3, 0, 5, 51, 123456)),
    ("2025-02-30T00:00", None),
    ("2025-11-03T24:00", None),
    ("2025-11-03T00:00:60", None),
    ("2025-11-03T00:60", None),
    ("2025-11-03T00:06Z", None),
    ("2025-11-03", None),
    (None, None),
]


def test_stamp_reading(spark):
    df = spark.createDataFrame([(f"k{i}", None, None, s, 1) for i, (s, _) in enumerate(STAMPS)], PUT_SCHEMA)
    got = {r["rowkey"]: r["ts"] for r in S.stamp_normalize(df).collect()}
    for i, (_, expected) in enumerate(STAMPS):
        assert got[f"k{i}"] == expected, STAMPS[i][0]


def test_key_parts(spark):
    keys = ["A|x|y", "IC MARKETS:1-1727042569122", "A-B-12", "plain", "A-12x", "-5"]
    df = spark.createDataFrame([(k, None, None, None, 1) for k in keys], PUT_SCHEMA)
    got = {r["rowkey"]: tuple(r)[1:] for r in S.key_parts(df).collect()}
    assert got["A|x|y"] == ("pipe", "A", "x|y", None)
    assert got["IC MARKETS:1-1727042569122"] == ("legacy", "IC MARKETS:1", None, 1727042569122)
    assert got["A-B-12"] == ("legacy", "A-B", None, 12)
    assert got["plain"] == ("other", "plain", None, None)
    assert got["A-12x"] == ("other", "A-12x", None, None)
    assert got["-5"] == ("legacy", "", None, 5)


def test_quality_report(spark):
    df = spark.createDataFrame(
        [("a", "NaN", " 1.5", "2025-11-03T00:00", 1), ("b", "12,5", None, "bad", 1), ("c", "Infinity", "-1", None, 1)],
        PUT_SCHEMA,
    )
    got = {r["column"]: tuple(r)[1:] for r in S.quality_report(df).collect()}
    assert got == {"totalPrice": (3, 0, 1, 2), "totalVolume": (3, 1, 0, 0), "timeStamp": (3, 1, 1, 0)}


def test_external_table_drop_keeps_data(spark, scratch_dir):
    path = scratch_dir + "/puts"
    spark.createDataFrame([(*STATS[0], 1)], PUT_SCHEMA).write.parquet(path)
    stats_store.register_external_table(spark, "fixture_stats", path)
    stats_store.register_external_table(spark, "fixture_stats", path)
    assert spark.table("fixture_stats").count() == 1
    stats_store.drop_table(spark, "fixture_stats")
    stats_store.drop_table(spark, "fixture_stats")
    assert not spark.catalog.tableExists("fixture_stats")
    assert spark.read.parquet(path).count() == 1


def test_compaction_keeps_visible_rows(spark, scratch_dir, visible):
    dated = S.with_stat_date(visible)
    loc = stats_store.write_compacted(dated, scratch_dir + "/compacted", "v1")
    back = stats_store.read_compacted(spark, loc)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, dated.collect()))


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    old = spark.createDataFrame([(f"k{i}", "1", "1", "t", 10) for i in range(40)], PUT_SCHEMA)
    new = spark.createDataFrame([("k3", None, "9", None, 30), ("fresh", "7", "7", "t2", 40)], PUT_SCHEMA)
    path = scratch_dir + "/bucketed"
    stats_store.write_bucketed(S.stats_latest(old), path, buckets=8)
    touched = stats_store.merge_into_bucketed(spark, path, new, scratch_dir + "/stage1", buckets=8)
    assert 1 <= len(touched) <= 2
    once = sorted(tuple(r) for r in spark.read.parquet(path).drop("bucket").collect())
    stats_store.merge_into_bucketed(spark, path, new, scratch_dir + "/stage2", buckets=8)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).drop("bucket").collect())
    expected = sorted(tuple(r) for r in S.stats_latest(old.unionByName(new)).collect())
    assert once == expected and twice == expected


def test_clean_view_from_compacted_table_equals_clean_view_from_puts(spark, scratch_dir, visible, denylist):
    loc = stats_store.write_compacted(S.with_stat_date(visible), scratch_dir + "/compacted2", "v1")
    from_compacted = S.clean_stats(stats_store.read_compacted(spark, loc), denylist, CUTOFF)
    from_puts = S.clean_stats(visible, denylist, CUTOFF)
    assert sorted(map(tuple, from_compacted.collect()), key=str) == sorted(map(tuple, from_puts.collect()), key=str)
