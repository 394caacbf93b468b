"""What both vector searches share: distinct vectors, blocks of work, and answers per query.

A search compares distinct vectors only.  A class of equal vectors keeps its
``k + 1`` smallest ids: enough to answer any query with ``k`` others, itself
left out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Finds (query number, row number, score) of the best rows for each query, from two matrices.
BlockSearch = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def first_rows(df: DataFrame, group: str, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of each group; map tasks drop the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def vector_classes(vectors: DataFrame, k: int) -> DataFrame:
    """Distinct vectors of ``vectors`` (vec_id, vector): class_id (the smallest id), vector and ids."""
    few = first_rows(vectors.select("vec_id", "vector").distinct(), "vector", ["vec_id"], k + 1)
    ids = F.sort_array(F.collect_list("vec_id"))
    return few.groupBy("vector").agg(ids.alias("ids")).select(F.col("ids")[0].alias("class_id"), "vector", "ids")


def search_in_blocks(queries: DataFrame, rows: DataFrame, search: BlockSearch, block_queries: int, block_rows: int) -> DataFrame:
    """Run ``search`` for all queries of a list against all rows of that list.

    ``queries`` and ``rows`` hold ``list``, class_id and vector, ``rows`` also ids.  A list is
    cut into blocks of about ``block_rows`` rows and ``block_queries`` queries, and every
    pair of blocks is one group, so no list is too large for a task.
    Returns class_id (of the query), score and ids (of the row).
    """
    blocks = (
        rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("row_blocks"))
        .join(queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block_queries).cast("int").alias("query_blocks")), "list")
    )

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("class_id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return df.join(blocks, "list").withColumns({f"{own}_block": mine, f"{other}_block": every}).drop("row_blocks", "query_blocks")

    keys = ["list", "row_block", "query_block"]
    kind = dict(rows.dtypes)["class_id"]
    schema = f"class_id {kind}, score double, ids array<{kind}>"

    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asked) or not len(there):
            return pa.table({"class_id": [], "score": [], "ids": []}, pa.schema([("class_id", asked.schema.field("class_id").type), ("score", pa.float64()), ("ids", there.schema.field("ids").type)]))
        there = there.sort_by("class_id")  # ties go to the smaller row, so to the smaller id
        query, row, score = search(matrix(asked["vector"]), matrix(there["vector"]))
        return pa.table({"class_id": asked["class_id"].take(pa.array(query)), "score": score, "ids": there["ids"].take(pa.array(row))})

    asked = dealt(queries.select("list", "class_id", "vector"), "query", "row")
    there = dealt(rows.select("list", "class_id", "vector", "ids"), "row", "query")
    return asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(run, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column, all of one length, as a float64 matrix."""
    flat = pa.chunked_array([c.flatten() for c in column.chunks]).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def best(query: np.ndarray, row: np.ndarray, score: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` highest scores of every query, ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < n
    return query[keep], row[order][keep], score[order][keep]


def answers(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows for each of ``queries`` (query_id, class_id)."""
    each = found.select("class_id", "score", F.explode("ids").alias("vec_id")).distinct()
    top = first_rows(each, "class_id", [F.col("score").desc(), "vec_id"], k + 1)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(top.groupBy("class_id").agg(ranked.alias("all")), "class_id")
        .select("query_id", F.posexplode(others).alias("at", "one"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.minus")).alias("score"))
    )
