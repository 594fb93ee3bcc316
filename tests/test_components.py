import random

import pytest

from cardsieve.operators.components import connected_components


def brute_force(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if None not in (a, b) and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


rng = random.Random(5)
GRAPHS = {
    "long chain": [(i, i + 1) for i in range(600)],
    "one node with very many edges": [(7, i) for i in range(8, 4000)] + [(5000, 5001)],
    "random": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
    "repeats, loops and nulls": [(1, 2), (2, 1), (3, 3), (None, 4), (2, -5), (9, 8)],
    "no edges": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    got = connected_components(spark.createDataFrame(GRAPHS[name], "src long, dst long")).collect()
    assert len({r.node for r in got}) == len(got)
    assert {r.node: r.component for r in got} == brute_force(GRAPHS[name])
