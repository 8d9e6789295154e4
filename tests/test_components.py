"""Connected components: chains, stars, repeated edges, loops and NULL ends."""

from __future__ import annotations

import random

from cablescope.functions.components import connected_components


def plain(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 80)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges += [(7, 8), (8, 7), (5000, 5000), (None, 3), (4, None)]
    rng.shuffle(edges)
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == plain(edges)


def test_components_of_text_and_of_nothing(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "a string, b string")
    assert {tuple(r) for r in connected_components(df, "a", "b").collect()} == {
        ("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert connected_components(df.limit(0), "a", "b").count() == 0
