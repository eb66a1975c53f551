"""Pay levels, daily summaries and text search against exhaustive computation. All series are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.operators.search import build_index, search
from hirelens.operators.sketches import daily_summaries, trailing
from hirelens.operators.trends import level_periods, level_starts


@pytest.mark.parametrize("seed", range(40))
def test_periods_equal_trying_every_division(seed):
    rng = random.Random(seed)
    n = rng.randint(1, 9)
    y = [rng.choice([0.0, 1.0, 3.0]) + rng.choice([0, rng.random() / 3]) for _ in range(n)]
    penalty = rng.choice([0.0, 0.1, 0.5])

    def cost(starts):
        ends = [*starts[1:], n]
        return sum(sum((v - sum(y[a:b]) / (b - a)) ** 2 for v in y[a:b]) + penalty for a, b in zip(starts, ends, strict=True))

    every = [[0, *rest] for size in range(n) for rest in combinations(range(1, n), size)]
    least = min(map(cost, every))
    got = level_starts(np.array(y), penalty)
    assert cost(got) <= least + 1e-8 and len(got) == min(len(s) for s in every if cost(s) <= least + 1e-9)


def test_a_shift_starts_a_period_and_noise_does_not(spark):
    def month(k):
        return dt.date(2025 + k // 12, k % 12 + 1, 1)

    rows = [("QA", month(k), (100 if k < 9 else 150) * (1 + 0.01 * (k % 2))) for k in range(18) if k != 4]
    rows += [("Steady", month(k), 50.0) for k in range(6)] + [("New", month(3), 70.0)]
    got = level_periods(spark.createDataFrame(rows, "specialty string, month date, median double"), "specialty", "month", "median").collect()
    found = {(r["specialty"], r["period"]): r for r in got}
    assert found.keys() == {("QA", 1), ("QA", 2), ("Steady", 1), ("New", 1)}
    shift = found["QA", 2]
    assert (shift["from_"], shift["to_"], shift["points"]) == (month(9), month(17), 9) and abs(shift["change"] - 0.5) < 0.01
    assert found["QA", 1]["change"] is None and found["QA", 1]["points"] == 8 and math.isclose(found["Steady", 1]["level"], 50)


def test_summaries_of_any_days_stay_within_their_error(spark):
    rng = random.Random(8)
    first = dt.date(2025, 1, 1)
    rows = [(rng.choice("ab"), first + dt.timedelta(int(70 * rng.random() ** 2)), rng.choice([round(rng.lognormvariate(11, 1)), 90000]) * 1.0,
             f"Company {int(9000 * rng.random() ** 3)}") for _ in range(60_000)]
    df = spark.createDataFrame(rows, "source string, day date, salary_mid double, company string")
    summaries = daily_summaries(df).persist()
    got = trailing(summaries, 30).collect()
    assert {(r["source"], r["day"]) for r in got} == {r[:2] for r in rows}
    for r in rng.sample(got, 40):
        held = [x for x in rows if x[0] == r["source"] and dt.timedelta(0) <= r["day"] - x[1] < dt.timedelta(30)]
        pay, n = sorted(x[2] for x in held), len(held)
        assert r["postings"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert v in pay and sum(x <= v for x in pay) >= (p - 0.02) * n and sum(x >= v for x in pay) >= (1 - p - 0.02) * n
        exact = len({x[3] for x in held})
        assert abs(r["companies"] - exact) <= max(1, 0.05 * exact)
    assert trailing(summaries.limit(0), 30).count() == 0


def test_search_ranks_rare_terms_and_short_texts_higher(spark):
    texts = [("u1", "Go developer"), ("u2", "go, GO; c++ developer"), ("u3", "developer"), ("u4", None), ("u5", "Go developer"), ("u6", "")]
    index = build_index(spark.createDataFrame(texts, "url string, text string"), "url", F.coalesce("text", F.lit("")))
    got = [(r["search"], r["rank"], r["id"]) for r in search(index, ["GO developer", "c++", "perl", ""], k=3).orderBy("search", "rank").collect()]
    # By the formula u1 and u5 score 0.999; u2 names Go twice but is twice as long, which gives 0.912.
    assert got == [("GO developer", 1, "u1"), ("GO developer", 2, "u5"), ("GO developer", 3, "u2"), ("c++", 1, "u2")]
