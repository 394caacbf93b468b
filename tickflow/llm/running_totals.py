"""Running totals over a whole sorted table, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import store


def with_running_total(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """``df`` with ``before``, the sum of ``size`` over all earlier rows, and ``position``, their number.

    Rows are range-partitioned by ``order`` and stored.  One total per partition
    is summed up in a tiny table; each partition then adds its own rows.
    ``order`` should tell rows apart that must not be interchanged.
    """
    parts = store(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "sorted")
    along = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_size").over(along), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("before", F.sum(size).over(upto) - F.col(size))
        .withColumn("position", F.row_number().over(inside) - F.lit(1))
        .join(offsets, "_part")
        .withColumn("before", F.col("before") + F.col("_size_before"))
        .withColumn("position", F.col("position") + F.col("_rows_before"))
        .drop("_part", "_size_before", "_rows_before")
    )
