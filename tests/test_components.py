import random

from switchyard.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = sorted((root(a), root(b)))
            parent[rb] = ra
    return {x: root(x) for x in parent}


def test_chain_stars_and_odd_edges(spark):
    rng = random.Random(5)
    chain = list(range(200))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, n) for n in range(1001, 1400)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges += [(7, 7), (None, 3), (5000, None), (9000, 9000), edges[0], edges[0][::-1]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)
    assert {got[n] for n in range(200)} == {0}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []
