"""Components of similar items from an index of keys that similar items share.

In a large group of near copies all items share keys, and testing all pairs
would take the square of its size.  Instead, every item is first tested with
the most typical item it shares keys with.  That joins most of a group.  If
many pairs are left, the items of each key are dealt into small random groups
and tested within them, as long as that brings the number of pairs down.
Then all pairs that share a key but are still in different components are
tested, so no component is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.tables import store, stored_result

GROUP = 16  # items tested with one another in a round


def _apart(shared: DataFrame, details: DataFrame, components: DataFrame) -> DataFrame:
    """Entries of the keys whose items are in several components; ``size`` counts a key's entries, ``pairs`` its pairs to test."""
    named = shared.join(components, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("root", "id")).drop("node", "root")
    parts = named.groupBy("key", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    keys = parts.groupBy("key").agg(F.sum("n").alias("size"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return store(named.join(keys.where("pairs > 0"), "key").join(details, "id"), "apart")


def _pairs_left(apart: DataFrame) -> float:
    """Pairs to test for each entry, on average."""
    return apart.agg(F.avg(F.col("pairs") / F.col("size"))).first()[0] or 0.0


def _pairs(apart: DataFrame, possible: str, group: Column) -> DataFrame:
    """Distinct pairs (a, b) of different components that share a key and, for it, a ``group``."""
    entries = apart.withColumn("group", group).drop("size", "pairs")
    left, right = (entries.withColumnsRenamed({c: f"{c}_{side}" for c in entries.columns}) for side in "xy")
    same = (F.col("key_x") == F.col("key_y")) & (F.col("group_x") == F.col("group_y"))
    both = left.join(right, same & (F.col("component_x") < F.col("component_y")) & F.expr(possible))
    return both.select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()


@stored_result
def linked_components(index: DataFrame, items: DataFrame, similar: Callable[[DataFrame], DataFrame], possible: str) -> DataFrame:
    """node and root for every item that is linked with a smaller one.

    ``index`` holds key and id, ``items`` id and oddness, a number that is smaller for more typical
    items.  ``similar`` keeps those of the pairs (a, b) it is given that are similar enough.
    ``possible`` is a condition on further columns of two items and their entries for the same
    key, named ``..._x`` and ``..._y``, that holds for at least one common key of every similar pair.
    """
    keys = index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    shared = store(index.join(keys, "key").distinct().join(items.select("id", "oddness"), "id"), "shared_keys")

    typical = shared.groupBy("key").agg(F.min(F.struct("oddness", "id")).alias("first"))
    with_first = shared.join(typical, "key").select("id", F.col("first.id").alias("other"), F.col("first.oddness").alias("rank")).where("id != other")
    often = with_first.groupBy("id", "other", "rank").agg(F.count(F.lit(1)).alias("n"))
    one_each = often.groupBy("id").agg(F.min(F.struct(-F.col("n"), "rank", "other")).alias("best"))
    links = similar(one_each.select(F.least("id", "best.other").alias("a"), F.greatest("id", "best.other").alias("b")).distinct())
    groups = connected_components(links)

    def joined(more: DataFrame) -> DataFrame:
        return connected_components(more.unionByName(groups.select(F.col("root").alias("a"), F.col("node").alias("b"))))

    shared, details = shared.drop("oddness"), items.drop("oddness")
    apart = _apart(shared, details, groups)
    deal, before, left = 0, float("inf"), _pairs_left(apart)
    while left > GROUP and left < 0.9 * before:
        deal += 1
        group = F.pmod(F.xxhash64("id", F.lit(deal)), F.ceil(F.col("size") / GROUP))
        groups = joined(similar(_pairs(apart, possible, group)))
        apart = _apart(shared, details, groups)
        before, left = left, _pairs_left(apart)
    return joined(similar(_pairs(apart, possible, F.lit(0))))
