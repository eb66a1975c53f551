"""Approximate aggregates stay within their stated error; graph jobs match brute-force versions."""

from __future__ import annotations

import re
from itertools import takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions.fields import skill_tokens
from hirelens.operators import approx as ap
from hirelens.operators import graph as gr
from hirelens.operators.skills import pair_counts


def test_top_skills_keep_both_error_bounds(spark):
    counts = {f"skill{i}": 4000 // (i + 1) for i in range(1500)}
    df = spark.createDataFrame(list(counts.items()), "s string, n int").select(
        F.explode(F.array_repeat("s", F.col("n"))).alias("skills")).repartition(7)
    got = {r["skill"]: r["count"] for r in ap.approx_top_skills(df).collect()}
    total, fifteenth = sum(counts.values()), sorted(counts.values())[-15]
    assert len(got) == 15 and all(abs(c - counts[s]) <= 0.001 * total for s, c in got.items())
    assert all(s in got for s, c in counts.items() if c > fifteenth + 0.002 * total)


def test_components_match_union_find(spark):
    rows = [(i, f"u{i // 3}" if i % 2 else f"v{i}", f"t{i % 4}" if i < 6 else f"x{i}") for i in range(14)]
    df = spark.createDataFrame(rows, "id long, url string, tc string").withColumn("label", F.col("id"))
    got = {r["id"]: r["component"] for r in gr.shared_key_components(df, [["url"], ["tc"]]).collect()}
    parent = list(range(14))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for key in (1, 2):
        first = {}
        for r in rows:
            k = r[key]
            if k in first:
                a, b = find(first[k]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r[0]
    assert got == {i: find(i) for i in range(14)}


def test_pagerank_matches_dense_power_iteration(spark):
    skills = [("p1", "python, sql, spark"), ("p2", "python, sql"), ("p3", "rust"), ("p4", "sql, airflow, spark")]
    df = spark.createDataFrame(skills, "url string, skills string")
    edges = pair_counts(df).select(F.col("skill_a").alias("a"), F.col("skill_b").alias("b"), F.col("postings").cast("double").alias("w"))
    nodes = spark.createDataFrame([(n,) for n in ["python", "sql", "spark", "rust", "airflow"]], "node string")
    got = {r["node"]: r["rank"] for r in gr.pagerank(nodes, edges).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((5, 5))
    for r in edges.collect():
        w[idx[r["a"]], idx[r["b"]]] += r["w"]
        w[idx[r["b"]], idx[r["a"]]] += r["w"]
    rank = np.full(5, 0.2)
    for _ in range(500):
        out = w.sum(axis=1)
        flow = np.array([sum(rank[u] * w[u, v] / out[u] for u in range(5) if out[u] > 0) for v in range(5)])
        dangling = sum(rank[u] for u in range(5) if out[u] == 0)
        rank = 0.15 / 5 + 0.85 * (flow + dangling / 5)
    assert sum(got.values()) == pytest.approx(1.0)
    for n in names:
        assert got[n] == pytest.approx(rank[idx[n]], abs=1e-8)


def test_skill_premium_against_brute_force(spark):
    from hirelens.operators.skills import premium

    # made-up postings; 'sql' is held by every posting, so nothing is left without it
    rows = [
        ("u1", 100.0, "sql, python"), ("u2", 200.0, "sql, java"), ("u3", 200.0, "sql, python, rust"),
        ("u4", 50.0, "sql"), ("u5", 400.0, "sql, java, python"), ("u6", 120.0, "sql, rust"),
    ]
    df = spark.createDataFrame(rows, "url string, salary_mid double, skills string")
    got = {r["skill"]: r for r in premium(df).collect()}
    sets = {u: {t.strip() for t in s.split(",")} for u, _, s in rows}
    pay = {u: m for u, m, _ in rows}
    for skill in {"sql", "python", "java", "rust"}:
        with_ = [pay[u] for u in pay if skill in sets[u]]
        without = [pay[u] for u in pay if skill not in sets[u]]
        assert got[skill]["postings"] == len(with_)
        assert got[skill]["median_with"] == pytest.approx(float(np.median(with_)))
        if without:
            assert got[skill]["median_without"] == pytest.approx(float(np.median(without)))
        else:
            assert got[skill]["median_without"] is None and got[skill]["premium"] is None


def _shingle_set(text: str) -> frozenset:
    words = text.lower().split()
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


def test_rows_with_equal_keys_need_no_links(spark, monkeypatch):
    given = []
    monkeypatch.setattr(gr, "connected_components", lambda links, find=gr.connected_components: given.append(links.count()) or find(links))
    # 300 rows under ten employers; only the last row's url joins two of these groups
    rows = [(i, f"c{i % 10}", "u0" if i == 299 else f"u{i}") for i in range(300)] + [(300, None, None), (301, None, None)]
    df = spark.createDataFrame(rows, "label long, company string, url string")
    got = {r["label"]: (r["component"], r["component_size"]) for r in gr.shared_key_components(df, [["company"], ["url"]]).collect()}
    assert given == [1]
    assert got == {i: (0, 60) if i % 10 in (0, 9) else (i % 10, 30) for i in range(300)} | {300: (300, 1), 301: (301, 1)}


def _shuffled_joins(df) -> list[str]:
    """Shuffles in the plan of ``df`` whose input comes out of a join."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [re.search(r"[A-Za-z(*]", line).start() if re.search(r"[A-Za-z(*]", line) else 0 for line in lines]
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bExchange\b", line):
            below = takewhile(lambda k: depth[k] > depth[i], range(i + 1, len(lines)))
            found += [line for k in below if "Join" in lines[k]]
    return found


def test_a_long_chain_is_one_component(spark):
    links = spark.range(999).select((F.col("id") * 7919 % 1009).alias("src"), ((F.col("id") + 1) * 7919 % 1009).alias("dst"))
    found = gr.connected_components(links)
    assert found.count() == 1000 and [r[0] for r in found.select("component").distinct().collect()] == [0]
    assert gr.connected_components(links.limit(0)).count() == 0
