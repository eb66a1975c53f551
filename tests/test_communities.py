"""Communities against a step-by-step greedy division and a direct computation of modularity."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from hirelens.operators.communities import communities


def modularity(edges, home):
    weight = sum(w for *_, w in edges)
    inside = sum(w for a, b, w in edges if home[a] == home[b]) / weight
    total = {}
    for a, b, w in edges:
        for node in (a, b):
            total[home[node]] = total.get(home[node], 0) + w
    return inside - sum((t / (2 * weight)) ** 2 for t in total.values())


def greedy(edges):
    home = {n: n for a, b, _ in edges for n in (a, b)}
    reached = modularity(edges, home)
    while True:
        unions = ({n: x if h == y else h for n, h in home.items()} for x, y in combinations(sorted(set(home.values())), 2))
        scored = max(((modularity(edges, u), sorted(u.items())) for u in unions), default=(reached, None))
        if scored[0] <= reached + 1e-12:
            return reached
        reached, home = scored[0], dict(scored[1])


def divide(spark, nodes, edges, parts=3):
    out = communities(
        spark.createDataFrame([(n,) for n in nodes], "node string").repartition(parts),
        spark.createDataFrame(edges, "a string, b string, w long").repartition(parts)).collect()
    assert len(out) == len(set(nodes)) and len({r["modularity"] for r in out}) == 1
    return {r["node"]: r["community"] for r in out}, out[0]["modularity"]


@pytest.mark.parametrize("seed", [1, 2])
def test_as_good_as_greedy_and_repeatable(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(16)]
    edges = [(a, b, rng.randint(1, 9)) for a, b in combinations(nodes, 2) if rng.random() < 0.3]
    home, value = divide(spark, [*nodes, "alone"], edges)
    assert home.pop("alone") == "alone"
    assert value == pytest.approx(modularity(edges, home)) and value >= 0.9 * greedy(edges)
    assert all(c == min(n for n in home if home[n] == c) for c in home.values())
    again = divide(spark, [*nodes, "alone"], [(b, a, w) for a, b, w in reversed(edges)], parts=7)
    assert again == ({**home, "alone": "alone"}, value)


def test_separate_stacks_are_found(spark):
    # Skills made up for the test: three trades with one skill in common.
    trades = [["css", "html", "react", "vue"], ["airflow", "dbt", "spark"], ["c", "rtos", "verilog"]]
    edges = [(a, b, 5) for t in trades for a, b in combinations(t, 2)] + [("css", "dbt", 1), ("c", "dbt", 1)]
    assert divide(spark, sum(trades, []), edges)[0] == {s: t[0] for t in trades for s in t}


def test_graphs_without_edges(spark):
    assert divide(spark, ["a", "b"], []) == ({"a": "a", "b": "b"}, 0.0)
    assert communities(spark.createDataFrame([], "node string"), spark.createDataFrame([], "a string, b string, w long")).count() == 0
