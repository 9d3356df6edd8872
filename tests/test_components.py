"""Connected components against a union-find model."""

import random

from rollcall.operators.components import connected_components


def _model(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _components(spark, links):
    edges = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(edges, "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_in_shuffled_order(spark):
    nodes = list(range(300))
    random.Random(3).shuffle(nodes)
    links = list(zip(nodes, nodes[1:]))
    assert set(_components(spark, links).values()) == {0}


def test_random_graph_with_nulls_repeats_and_loops(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)]
    links += links[:20] + [(7, 7), (None, 3), (3, None)]
    assert _components(spark, links) == _model(links)


def test_no_links(spark):
    assert _components(spark, []) == {}
