"""Connected components against a sequential search, with edges held by one task and by many."""

import random

import pytest

from keyflow.llm.components import connected_components


def made_up_edges() -> list[tuple[int | None, int | None]]:
    rng = random.Random(5)
    ids = rng.sample(range(-(10**12), 10**12), 1500)
    chain = list(zip(ids[:600], ids[1:600]))
    hub = [(ids[600], x) for x in ids[601:900]]
    loose = [(rng.choice(ids[900:]), rng.choice(ids[900:])) for _ in range(350)]
    return [*chain, *hub, *loose, *chain[:50], *((b, a) for a, b in hub[:50]), (7, 7), (None, ids[0]), (ids[0], None), (None, None)]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_components_equal_search(spark, coalesce):
    edges = made_up_edges()
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        waiting = [] if node in expected else [node]
        while waiting:
            x = waiting.pop()
            if x not in expected:
                expected[x] = node
                waiting += near[x]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.node, r.parent) for r in found) == sorted((x, root) for x, root in expected.items() if x != root)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
