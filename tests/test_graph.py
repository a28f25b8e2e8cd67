"""Connected components against a union-find brute force."""

from __future__ import annotations

import random

from dunning.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for n, t in edges:
        by_token.setdefault(t, []).append(n)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), f"t{rng.randint(0, 90)}") for _ in range(110)]
    # a long chain, so several propagation rounds are needed
    edges += [(f"n{i:03d}", f"chain{i}") for i in range(100, 119)] + [(f"n{i + 1:03d}", f"chain{i}") for i in range(100, 119)]
    n_df = spark.createDataFrame([(n, n) for n in nodes], "node string, label string")
    e_df = spark.createDataFrame(edges, "node string, token string")
    got = {r["node"]: r["label"] for r in connected_components(n_df, e_df).collect()}
    assert got == union_find(nodes, edges)
