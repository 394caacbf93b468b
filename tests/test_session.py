"""Session helpers: shared work folders and spreading of inputs with too few splits."""

from tickflow.session import checkpoint_root, fresh_folder, spread_small_input, work_root


def test_small_inputs_are_spread_and_large_ones_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread_small_input(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread_small_input(many) is many


def test_work_folder_follows_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark).startswith(root)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")


def test_replay_settings_do_not_leak_into_the_session(spark, data_root):
    from tickflow.plans import streams

    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = (spark.conf.get(key, None), spark.conf.get(provider, None))
    assert streams.running_symbol_averages_stream(spark, f"{data_root}/sf0.001").count() > 0
    assert (spark.conf.get(key, None), spark.conf.get(provider, None)) == before



def test_jobs_read_catalog_tables(spark, data_root):
    from tickflow.plans import feed, stats
    from tickflow.tables import SCHEMAS, read_table

    for name in SCHEMAS:
        read_table(spark, f"{data_root}/sf0.001", name).createOrReplaceTempView(name)
    a = sorted(map(tuple, feed.symbol_sums(spark, "catalog:").collect()))
    b = sorted(map(tuple, feed.symbol_sums(spark, f"{data_root}/sf0.001").collect()))
    assert [r[0] for r in a] == [r[0] for r in b] and [r[3] for r in a] == [r[3] for r in b]
    assert stats.stats_scan(spark, "catalog:").count() == stats.stats_scan(spark, f"{data_root}/sf0.001").count()
    assert sorted(map(tuple, stats.report_by_timestamp(spark, "catalog:").collect()), key=str) == sorted(
        map(tuple, stats.report_by_timestamp(spark, f"{data_root}/sf0.001").collect()), key=str
    )


def test_adaptive_execution_is_on_unless_launched_otherwise(spark):
    from tickflow.session import ADAPTIVE_SETTINGS, tune_for_scale

    tune_for_scale(spark)
    launched = spark.sparkContext.getConf()
    for key in ADAPTIVE_SETTINGS:
        if not launched.contains(key):
            assert spark.conf.get(key) == "true"
