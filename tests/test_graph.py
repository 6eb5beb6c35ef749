"""Connected components against union-find on random graphs, and on a long chain."""

from __future__ import annotations

import random

from ledgerlake.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_chain_of_300_nodes_is_one_component(spark):
    ids = list(range(1000, 1300))
    random.Random(3).shuffle(ids)
    got = _components(spark, list(zip(ids, ids[1:])))
    assert set(got) == set(ids) and set(got.values()) == {1000}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += edges[:20] + [(500, 500), (7, 7)]
    got = _components(spark, edges + [(None, 3), (4, None)])
    assert got == _union_find(edges)


def test_no_edges(spark):
    assert _components(spark, []) == {}
