"""Fuzzy lookups, as-of joins and skill bundles against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hirelens.operators.itemsets import bundles
from hirelens.operators.joins import latest_before
from hirelens.operators.suggest import nearest_keys


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_keys_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aбc, 😀", k=rng.randint(0, 6))) for _ in range(260)]
    texts, keys = set(words[:160]), set(words[160:])
    want = set()
    for t in texts:
        near = {k: edits(t, k) for k in keys}
        want |= {(t, k, d) for k, d in near.items() if d <= 2 and d == min(near.values())}
    left = spark.createDataFrame([(t,) for t in [*texts, *texts, None, "x" * 5000]], "place string")
    right = spark.createDataFrame([(k,) for k in [*keys, None]], "raw string")
    assert {tuple(r) for r in nearest_keys(left, right, "place", "raw").collect()} == want and len(want) > 100
    assert nearest_keys(left, right.limit(0), "place", "raw").count() == 0


def test_the_latest_earlier_row_is_found_also_for_a_crowded_key(spark):
    rng = random.Random(6)
    known = [("hot" if rng.random() < 0.7 else rng.choice("abc"), rng.randint(0, 40), i) for i in range(400)] + [("a", None, 900)]
    asked = [(i, "hot" if rng.random() < 0.7 else rng.choice("abcd"), rng.randint(-1, 41)) for i in range(300)] + [(900, "hot", None), (901, None, 5)]
    want = set()
    for i, key, at in asked:
        found = max(((t, n) for k, t, n in known if k == key and t is not None and at is not None and t <= at), default=(None, None))
        want.add((i, key, at, found[1], found[0]))
    left = spark.createDataFrame(asked, "id long, key string, at long").repartition(5)
    right = spark.createDataFrame(known, "key string, fetched long, n long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = latest_before(left, right, "key", "at", "fetched", "n", ["n", "fetched"])
        assert {tuple(r) for r in got.select("id", "key", "at", "n", "fetched").collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_bundles_equal_counting_every_subset(spark):
    rng = random.Random(7)
    baskets = [tuple(s for s in "abcdef" if rng.random() < 0.5) for _ in range(120)] + [()] * 10
    n = len(baskets)
    held = Counter(c for b in baskets for size in range(1, len(b) + 1) for c in combinations(b, size))
    want = {}
    for items, rows in held.items():
        if len(items) >= 3 and rows >= 8:
            for skill in items:
                others = tuple(i for i in items if i != skill)
                confidence = rows / held[others]
                want[",".join(others), skill] = (len(items), rows, rows / n, confidence, confidence / (held[skill,] / n))
    df = spark.createDataFrame([(list(b),) for b in baskets], "items array<string>")
    got = {(r[0], r[1]): tuple(r)[2:] for r in bundles(df, min_rows=8, min_share=0.01).collect()}
    assert got.keys() == want.keys() and len(want) > 30
    assert all(abs(a - b) < 1e-9 for k in want for a, b in zip(got[k], want[k], strict=True))
    assert bundles(df, min_rows=1, min_share=0.5).count() == 0 and bundles(df.filter(F.lit(False))).count() == 0
