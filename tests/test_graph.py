"""Connected components against union-find, on long chains in awkward orders."""

from __future__ import annotations

import random

from ledgerlens.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def components(spark, edges):
    frame = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(frame).collect()}


def test_long_chain_in_shuffled_and_zigzag_order(spark):
    names = list(range(500))
    random.Random(3).shuffle(names)
    zigzag = [x for pair in zip(range(250), reversed(range(250, 500))) for x in pair]
    for order in (names, zigzag):
        edges = list(zip(order, order[1:]))
        assert components(spark, edges) == dict.fromkeys(range(500), 0)


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    assert components(spark, edges) == union_find(edges)


def test_empty_null_and_self_edges(spark):
    assert components(spark, []) == {}
    assert components(spark, [(None, 1), (4, 4), (7, 9)]) == {4: 4, 7: 7, 9: 7}
