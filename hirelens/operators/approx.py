"""Approximate aggregates with stated error bounds, for very large inputs.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation of 0.4%, so 2% is five standard deviations;
* quantiles: ``percentile_approx`` (Greenwald-Khanna), whose rank error is at
  most 1 / accuracy of the group size and which returns actual values;
* heavy hitters: ``approx_top_k``, a frequent-items sketch that tracks a bounded
  number of values; its counts are off by at most 3.5 / tracked of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.operators.analysis import ranked

DISTINCT_RSD = 0.004
QUANTILE_ACCURACY = 10_000
TRACKED_VALUES = 10_000


def approx_distinct(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("double").alias(out))


def approx_quartiles(df: DataFrame, key: str, col: str = "salary_mid") -> DataFrame:
    q = df.groupBy(key).agg(F.percentile_approx(col, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"))
    return q.select(key, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_top_skills(df: DataFrame, n: int = 15, tracked: int = TRACKED_VALUES) -> DataFrame:
    toks = df.select(F.explode(fld.skill_tokens(F.col("skills"))).alias("token"))
    top = toks.select(F.explode(F.call_function("approx_top_k", F.col("token"), F.lit(n), F.lit(tracked))).alias("t"))
    return ranked(top.select(F.col("t.item").alias("skill"), "t.count"), [F.col("count").desc(), F.col("skill").asc()], n)
