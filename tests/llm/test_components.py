"""Connected components of random and chained graphs, with few and with many edges per task."""

import random

import pytest

from tickflow.llm import components, linking


@pytest.mark.parametrize("task_edges", [100_000, 40])
def test_components_equal_union_find(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(pick.randrange(100, 300), pick.randrange(100, 300)) for _ in range(90)]
    pick.shuffle(edges)
    label = {x: x for e in edges for x in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert sorted((r.node, r.root) for r in found) == sorted((x, low) for x, low in label.items() if x != low)


def test_no_link_is_missed_when_one_key_is_shared_by_all(spark):
    """Numbers link if they are at most 2 apart; 0 to 89 and 200 to 289 hang together, the rest stand alone."""
    numbers = [*range(90), *range(200, 290), *range(400, 700, 10)]
    index = spark.createDataFrame([(key, x) for x in numbers for key in (1, 1000 + x // 3)], "key long, id long")
    items = index.select("id", (-index.id).alias("oddness"), index.id.alias("value")).distinct()
    tested = []

    def similar(pairs):
        tested.append(pairs.count())
        return pairs.where("b - a <= 2")

    found = linking.linked_components(index, items, similar, "abs(value_x - value_y) < 150").collect()
    assert sorted((r.node, r.root) for r in found) == [(x, 0) for x in range(1, 90)] + [(x, 200) for x in range(201, 290)]
    assert len(tested) > 2  # some pairs were tested in small groups first
