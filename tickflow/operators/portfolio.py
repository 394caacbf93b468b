"""Trading rules tested on price history, and weights for a portfolio.  Bars are one-minute bars."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.timeseries import priced_bars


def numbered_bars(bars: DataFrame) -> DataFrame:
    """``priced_bars`` with ``i``, a bar's place in its symbol's history from 0.  Only days are put in order for a whole history."""
    rows = priced_bars(bars)
    days = rows.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("symbol").orderBy("day")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("symbol", "day").orderBy("b")) - 1
    numbered = rows.withColumn("place", place).join(days.select("symbol", "day", before.alias("before")), ["symbol", "day"])
    return numbered.select("symbol", "b", "close", (F.col("before") + F.col("place")).alias("i"))


def breakout_results(bars: DataFrame, k: int = 20, chunk_bars: int = 1024) -> DataFrame:
    """Growth under a breakout rule and under plain holding, per symbol.

    At a bar with ``k`` earlier ones the rule buys if the close is above all of theirs, and sells if it is below all of them.

    A history is cut into chunks, each with the ``k`` bars before it.  Inside a chunk everything is known but for
    the time before its first signal, when the rule still does what the chunk before ended with.  So a chunk is
    summed up by its first and last signal and the growth before and after the first, and only these summaries are put in order for a symbol.
    """
    size = max(chunk_bars, k)
    own = numbered_bars(bars).withColumn("chunk", F.expr(f"i div {size}")).withColumn("own", F.lit(True))
    ahead = own.where(F.col("i") % size >= size - k).withColumn("chunk", F.col("chunk") + 1).withColumn("own", F.lit(False))
    along = Window.partitionBy("symbol", "chunk").orderBy("i")
    earlier = along.rowsBetween(-k, -1)
    signal = F.when(F.col("close") > F.max("close").over(earlier), True).when(F.col("close") < F.min("close").over(earlier), False)
    rows = own.unionByName(ahead).select(
        "symbol", "chunk", "i", "close", "own",
        F.when(F.col("own") & (F.col("i") >= k), signal).alias("signal"),
        F.ln(F.col("close") / F.lag("close").over(along)).alias("growth"),
    )
    held = F.last("signal", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("held", held).where("own")
    chunks = rows.groupBy("symbol", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("close", "i").alias("first_close"),
        F.max_by("close", "i").alias("last_close"),
        F.min_by("signal", F.when(F.col("signal").isNotNull(), F.col("i"))).alias("first_signal"),
        F.max_by("signal", F.when(F.col("signal").isNotNull(), F.col("i"))).alias("last_signal"),
        F.count(F.when(F.col("signal") & ~F.col("held"), True)).alias("buys"),
        F.sum(F.when(F.col("held").isNull(), F.col("growth"))).alias("open_growth"),
        F.sum(F.when(F.col("held"), F.col("growth"))).alias("held_growth"),
    )
    order = Window.partitionBy("symbol").orderBy("chunk")
    entered = F.coalesce(F.last("last_signal", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    growth = F.coalesce("held_growth", F.lit(0.0)) + F.when(F.col("entered"), F.coalesce("open_growth", F.lit(0.0))).otherwise(0.0)
    return chunks.withColumn("entered", entered).groupBy("symbol").agg(
        F.sum("n").alias("n_bars"),
        F.sum(F.col("buys") + F.when(F.col("first_signal") & ~F.col("entered"), 1).otherwise(0)).alias("n_buys"),
        F.exp(F.sum(growth)).alias("rule_growth"),
        (F.max_by("last_close", "chunk") / F.min_by("first_close", "chunk")).alias("hold_growth"),
    )


def hourly_returns(bars: DataFrame) -> DataFrame:
    """symbol, hour and ret: change of the last price against that of the symbol's hour with bars before; 0 in its first one.

    Hours without bars are left out.  The price doesn't change in them.
    """
    closes = priced_bars(bars).groupBy("symbol", F.expr("b div 3600000").alias("hour")).agg(F.max_by("close", "b").alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("hour"))
    return closes.select("symbol", "hour", F.coalesce(F.col("close") / before - 1, F.lit(0.0)).alias("ret"))


def least_risk(products: np.ndarray, precision: float = 1e-6) -> np.ndarray:
    """Weights of at least 0 with sum 1 for which ``w @ products @ w`` is smallest.

    Moves weight from the member that adds most risk to the one that adds least, as far as
    it helps.  How far these two are apart limits what is still to be gained, which ends the search.
    """
    weights = np.zeros(len(products))
    weights[np.argmin(np.diag(products))] = 1.0
    slope = products @ weights
    while True:
        risk = weights @ slope
        to, out = np.argmin(slope), np.argmax(np.where(weights > 0, slope, -np.inf))
        if 2 * (risk - slope[to]) <= max(precision * risk, 1e-14):
            return weights / weights.sum()
        bend = products[to, to] + products[out, out] - 2 * products[to, out]
        gain = slope[out] - slope[to]
        step = weights[out] if bend * weights[out] <= gain else gain / bend
        weights[to] += step
        weights[out] = 0.0 if step == weights[out] else weights[out] - step
        slope = products @ weights


def lowest_risk_weights(bars: DataFrame, least_hours: int = 20) -> DataFrame:
    """Weight of every symbol with bars in ``least_hours`` hours, for the portfolio whose hourly returns have the smallest sum of squares.

    The sums of products of two members' returns are added up by Spark.  The driver gets that
    matrix alone, whose size depends on the number of members and not on the history, so ``bars`` should be those of a watchlist.
    """
    spark = bars.sparkSession
    returns = hourly_returns(bars)
    often = returns.groupBy("symbol").count().where(F.col("count") >= least_hours)
    members = sorted(row.symbol for row in often.select("symbol").collect())
    if not members:
        return spark.createDataFrame([], "symbol string, weight double")
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(members)), "member int, symbol string"))
    hours = returns.join(numbers, "symbol").groupBy("hour").agg(F.map_from_entries(F.collect_list(F.struct("member", "ret"))).alias("rets"))
    row = F.transform(F.sequence(F.lit(0), F.lit(len(members) - 1)), lambda i: F.coalesce(F.try_element_at("rets", i), F.lit(0.0)))
    vectors = MLUtils.convertVectorColumnsFromML(hours.select(array_to_vector(row).alias("returns")), "returns")
    weights = least_risk(RowMatrix(vectors).computeGramianMatrix().toArray() if len(members) > 1 else np.ones((1, 1)))
    return spark.createDataFrame([(s, float(w)) for s, w in zip(members, weights)], "symbol string, weight double")
