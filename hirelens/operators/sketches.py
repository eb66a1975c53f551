"""Small daily summaries of pay and employers that can be combined for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a quantile sketch: the rank error stays well below 1%.
QUANTILE_K = 1600
#: Binary logarithm of the registers of a distinct-count sketch: an error of about 1%.
DISTINCT_LOG_K = 14


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One summary per source and day: (source, day, postings, pay, employers), the last two as sketches.

    A new day's summary needs that day's rows only.
    """
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("postings"), F.kll_sketch_agg_double("salary_mid", F.lit(QUANTILE_K)).alias("pay"),
        F.hll_sketch_agg("company", F.lit(DISTINCT_LOG_K)).alias("employers"))


def trailing(summaries: DataFrame, days: int) -> DataFrame:
    """For each source and day with a summary, that day and the ``days`` - 1 before it, from the summaries alone.

    Each summary is handed to the days it counts for, at most ``days`` of them.
    """
    asked = summaries.select("source", "day")
    handed = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    joined = handed.join(asked, ["source", "day"], "left_semi").groupBy("source", "day").agg(
        F.sum("postings").alias("postings"), F.kll_merge_agg_double("pay", F.lit(QUANTILE_K)).alias("pay"),
        F.hll_sketch_estimate(F.hll_union_agg("employers")).cast("double").alias("companies"))
    quartiles = [F.kll_sketch_get_quantile_double("pay", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return joined.select("source", "day", "postings", *quartiles, "companies")
