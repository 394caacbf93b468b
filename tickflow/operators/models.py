"""Models over trades and one-minute bars, trained with Spark ML or plain aggregations.

Features are computed with group-bys and windows bounded by (symbol, day), so
training data is built in parallel; fitting uses Spark ML's distributed
estimators.  Only a handful of summary numbers (a chosen method, a target
day) ever reach the driver.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.cells import epoch_ms_to_date


def symbol_profiles(trades: DataFrame) -> DataFrame:
    """Per symbol: price level, mean volume, activity and price dispersion."""
    return trades.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"),
        F.avg("volume").alias("avg_volume"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop("price").alias("price_std"),
    )


def kmeans_profiles(trades: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster symbols by log price level, log volume, log activity and relative dispersion with k-means."""
    prof = symbol_profiles(trades)
    feats = prof.select(
        "symbol",
        "avg_price",
        "avg_volume",
        "n",
        F.log1p(F.abs("avg_price")).alias("f_price"),
        F.log1p(F.abs("avg_volume")).alias("f_volume"),
        F.log1p("n").alias("f_activity"),
        F.coalesce(F.col("price_std") / F.greatest(F.abs("avg_price"), F.lit(1e-9)), F.lit(0.0)).alias("f_dispersion"),
    )
    if len(feats.take(2)) < 2:
        # Spark's k-means can't be fitted to a single row; one symbol forms a group of its own.
        return feats.select(
            "symbol", F.lit(0).alias("cluster"), "avg_price", "avg_volume", "n", F.lit(0.0).alias("distance")
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_price", "f_volume", "f_activity", "f_dispersion"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    centre_rows = feats.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>"
    )
    # Exactly k centre rows: a broadcast whose size is fixed by the parameter, not by the data.
    scored = out.join(F.broadcast(centre_rows), "cluster").withColumn("x", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(F.zip_with("x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    return scored.select("symbol", F.col("cluster").cast("int"), "avg_price", "avg_volume", "n", dist.alias("distance"))


def hourly_forecast(trades: DataFrame, week_start: datetime.date) -> DataFrame:
    """Forecast each symbol's trade count per hour of the last trading day of a week.

    Candidates are yesterday's count in the same hour, the mean of that hour
    over all earlier days, and their average.  The method that would have
    predicted the day before the target day best (a backtest using only
    earlier days) is used for the target day; only trades before the target
    day inform the forecast.
    """
    start_ms = int(datetime.datetime(week_start.year, week_start.month, week_start.day, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    end_ms = start_ms + 7 * 86_400_000
    week = trades.where((F.col("trade_ms") >= start_ms) & (F.col("trade_ms") < end_ms)).select(
        "symbol",
        F.floor((F.col("trade_ms") - start_ms) / 86_400_000).cast("int").alias("day"),
        F.floor(F.pmod(F.col("trade_ms"), F.lit(86_400_000)) / 3_600_000).cast("int").alias("hour"),
    )
    counts = week.groupBy("symbol", "day", "hour").agg(F.count(F.lit(1)).alias("c"))
    target = week.agg(F.max("day")).first()[0]
    if target is None:
        return trades.sparkSession.createDataFrame([], "symbol string, hour timestamp, actual bigint, predicted double")
    symbols = week.select("symbol").distinct()
    grid = symbols.select(
        "symbol", F.explode(F.sequence(F.lit(0), F.lit(target))).alias("day")
    ).select("symbol", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(counts, ["symbol", "day", "hour"], "left").fillna(0, ["c"])

    def at(day: int) -> F.Column:
        return F.sum(F.when(F.col("day") == day, F.col("c")).otherwise(0))

    def mean_before(day: int) -> F.Column:
        return F.avg(F.when(F.col("day") < day, F.col("c")))

    per_hour = filled.groupBy("symbol", "hour").agg(
        at(target).alias("actual"),
        at(target - 1).alias("yesterday"),
        mean_before(target).alias("mean_prev"),
        at(target - 1).alias("bt_actual"),
        at(target - 2).alias("bt_yesterday"),
        mean_before(target - 1).alias("bt_mean_prev"),
    )
    methods = {
        "yesterday": (F.col("bt_yesterday"), F.col("yesterday")),
        "mean": (F.coalesce("bt_mean_prev", "bt_yesterday"), F.coalesce("mean_prev", "yesterday")),
        "blend": (
            (F.col("bt_yesterday") + F.coalesce("bt_mean_prev", "bt_yesterday")) / 2,
            (F.col("yesterday") + F.coalesce("mean_prev", "yesterday")) / 2,
        ),
    }
    if target >= 2:
        errs = per_hour.agg(*[F.avg(F.abs(bt - F.col("bt_actual"))).alias(m) for m, (bt, _) in methods.items()]).first()
        best = min(methods, key=lambda m: (errs[m], m != "yesterday"))
    else:
        best = "yesterday"
    prediction = methods[best][1]
    return per_hour.select(
        "symbol",
        F.timestamp_millis(F.lit(start_ms) + F.lit(target) * 86_400_000 + F.col("hour") * 3_600_000).alias("hour"),
        F.col("actual").cast("bigint").alias("actual"),
        F.greatest(prediction.cast("double"), F.lit(0.0)).alias("predicted"),
    )


def bar_features(bars: DataFrame) -> DataFrame:
    """Per bar: returns over the last 1 and 5 bars, log volume and range, within each symbol and UTC day."""
    t = F.unix_millis("bar_start")
    rows = bars.select("symbol", "bar_start", "close", "high", "low", "total_volume", epoch_ms_to_date(t).alias("d"))
    w = Window.partitionBy("symbol", "d").orderBy("bar_start")
    safe = F.greatest(F.abs("close"), F.lit(1e-9))
    return rows.select(
        "symbol",
        "bar_start",
        "d",
        "close",
        "total_volume",
        F.coalesce((F.col("close") - F.lag("close").over(w)) / safe, F.lit(0.0)).alias("r1"),
        F.coalesce((F.col("close") - F.lag("close", 5).over(w)) / safe, F.lit(0.0)).alias("r5"),
        F.log1p(F.abs("total_volume")).alias("lv"),
        ((F.col("high") - F.col("low")) / safe).alias("rng"),
        F.lead("close").over(w).alias("next_close"),
    )


def next_minute_direction(bars: DataFrame) -> DataFrame:
    """Probability that the next one-minute close is above the current one, by logistic regression.

    Trained on all days before the last one and scored on the last day.
    """
    feats = bar_features(bars).where(F.col("next_close").isNotNull())
    feats = feats.withColumn("label", (F.col("next_close") > F.col("close")).cast("double"))
    last_day = feats.agg(F.max("d")).first()[0]
    train = feats.where(F.col("d") < F.lit(last_day))
    test = feats.where(F.col("d") == F.lit(last_day))
    if last_day is None or train.limit(1).count() == 0:
        # Nothing earlier to learn from: no model, an even chance for every bar.
        return test.select(
            "symbol",
            "bar_start",
            "close",
            F.lit(0.5).alias("prob_up"),
            F.lit(False).alias("predicted_up"),
            (F.col("label") == 1.0).alias("actual_up"),
        )
    assembler = VectorAssembler(inputCols=["r1", "r5", "lv", "rng"], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "symbol",
        "bar_start",
        "close",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )


def anomaly_scores(bars: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each bar by how far its return and log volume lie from its symbol's typical values.

    The per-symbol model is the mean and standard deviation of each feature
    (a group-by); the score is the Euclidean norm of the two z-scores.
    """
    feats = bar_features(bars)
    model = feats.groupBy("symbol").agg(
        F.avg("r1").alias("m_r"),
        F.stddev_pop("r1").alias("s_r"),
        F.avg("lv").alias("m_v"),
        F.stddev_pop("lv").alias("s_v"),
    )
    z_r = F.when(F.col("s_r") > 0, (F.col("r1") - F.col("m_r")) / F.col("s_r")).otherwise(0.0)
    z_v = F.when(F.col("s_v") > 0, (F.col("lv") - F.col("m_v")) / F.col("s_v")).otherwise(0.0)
    scored = feats.join(model, "symbol").withColumn("score", F.sqrt(z_r * z_r + z_v * z_v))
    return scored.select(
        "symbol",
        "bar_start",
        "close",
        "total_volume",
        F.col("r1").alias("ret"),
        "score",
        (F.col("score") > threshold).alias("is_anomaly"),
    )
