import random

import pytest

from haulcheck.operators import graph
from haulcheck.operators.graph import shared_key_components
from haulcheck.session import store


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for key, node in pairs:
        a, b = find(first.setdefault(key, node)), find(node)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def chain(n, order):
    """Loads in a row, each sharing one order with the next."""
    return [(i, order[i + d]) for i in range(n - 1) for d in (0, 1)]


@pytest.mark.parametrize("n", [100, 1000])
@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_get_one_label(spark, n, shuffled):
    order = list(range(n))[::-1]
    if shuffled:
        random.Random(n).shuffle(order)
    pairs = chain(n, order)
    got = {r.loadnum: r.label for r in shared_key_components(
        spark.createDataFrame(pairs, "ordernum long, loadnum long"), "ordernum", "loadnum").collect()}
    assert got == union_find(pairs) == {i: 0 for i in range(n)}


def test_random_graph_with_nulls_repeats_and_a_hub(spark):
    r = random.Random(3)
    pairs = [(r.randrange(300), r.randrange(400)) for _ in range(350)] + [(999, i) for i in range(0, 400, 3)]
    rows = pairs + pairs[:20] + [(None, 1), (1, None)]
    got = {x.loadnum: x.label for x in shared_key_components(
        spark.createDataFrame(rows, "ordernum long, loadnum long"), "ordernum", "loadnum").collect()}
    assert got == union_find(pairs)


def test_no_links(spark):
    empty = spark.createDataFrame([], "ordernum long, loadnum long")
    assert shared_key_components(empty, "ordernum", "loadnum").collect() == []


def test_stars_are_recognised_without_a_further_round(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "store", lambda df, label: steps.append(label) or store(df, label))
    stars = spark.createDataFrame([(1, 2), (3, 1), (1, 4), (7, 5)], "a long, b long")
    got = {(r.node, r.root) for r in graph.connected_components(stars, "a", "b").frame.collect()}
    assert got == {(2, 1), (3, 1), (4, 1), (7, 5)} and steps == ["edges"]
