"""The incrementally kept postings equal a full merge after every batch, however the feed rows are cut."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.classify import load_rules
from hirelens.operators import merge as mg
from hirelens.operators.conform import conform
from hirelens.plans.common import prepared_stage
from hirelens.sources import tables
from hirelens.streaming import postings as P
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return load_rules(tables.read_rules(spark, sf0001))


@pytest.fixture(scope="module")
def arriving(spark, sf0001):
    """Conformed rows of all feeds, few urls and pairs among them, and pay that moves the cap; made up from stored rows."""
    rows = conform(tables.read_feeds(spark, sf0001)).filter(F.crc32("title") % 3 == 0)
    n = F.crc32(F.concat_ws("-", "source", "seq"))
    return rows.withColumns({
        "url": F.concat(F.lit("https://a.example/posting/"), n % 97), "company": F.concat(F.lit("Company "), n % 5),
        "salary_min": F.when(n % 4 > 0, 1000.0 * (n % 211)),
    }).persist()


def merged(rows, rules):
    return spark_rows(mg.finalize(mg.trim_salary_outliers(prepared_stage(rows, rules))))


# Pay falls from batch to batch in the first case and rises in the second, so the cap moves both ways.
@pytest.mark.parametrize("falling", [True, False])
def test_postings_equal_a_full_merge_after_every_batch(spark, scratch, rules, arriving, falling):
    order = F.col("salary_min").desc() if falling else F.col("salary_min").asc()
    cut = arriving.select("*", F.ntile(3).over(Window.orderBy(order, "source", "seq")).alias("_cut")).persist()
    batches = [cut.filter(F.col("_cut") == k).drop("_cut") for k in (1, 2, 3)]
    batches[1] = batches[1].union(batches[0])  # delivered once more
    for k, batch in enumerate(batches):
        P.update_postings(spark, batch, k, scratch, rules)
        if k == 1:  # written but not committed before a stop
            P.update_postings(spark, batch, k, scratch, rules)
        so_far = reduce(DataFrame.union, batches[: k + 1]).distinct()
        want = merged(so_far, rules)
        assert spark_rows(P.current_postings(spark, scratch)) == want and len(want[1]) > 10


def test_feeds_are_followed_over_runs(spark, scratch, rules, sf0001):
    feeds = tables.read_feeds(spark, sf0001)
    landed, state = os.path.join(scratch, "feeds"), os.path.join(scratch, "state")
    for part in (0, 1):
        for source in ("json", "gov", "card"):
            rows = feeds[source].filter(F.col("seq") % 2 == part)
            rows.coalesce(1).write.mode("append").parquet(f"{landed}/{source}_feed.parquet")
        got = spark_rows(P.follow_feeds(spark, landed, state, rules))
        assert got == merged(conform(tables.read_feeds(spark, landed)), rules) and got[1]
    assert spark_rows(P.follow_feeds(spark, landed, state, rules)) == got
