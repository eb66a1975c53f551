"""Frequent sets of items and how strongly their members imply each other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bundles(baskets: DataFrame, min_rows: int = 5, min_share: float = 0.001, min_size: int = 3) -> DataFrame:
    """Every frequent set of ``min_size`` or more items, one row per set and member.

    ``baskets(items)`` has one array of distinct items per row; empty ones
    count towards the number of rows.  A set is frequent when at least
    ``min_rows`` rows and ``min_share`` of all rows hold it.  ``others`` lists the
    remaining members in binary order; ``confidence`` is the share of the rows
    with all others that also hold ``skill``, ``lift`` compares it with the share
    among all rows.
    """
    n = baskets.count()
    least = max(min_rows, -(-n * round(min_share * 1e9) // 10**9))
    # FPGrowth takes a share and rounds rows up, so half a row less gives exactly ``least``.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("postings")).filter(F.col("postings") >= least)
    size = F.size("items")
    members = sets.filter(size >= min_size).select("items", "postings", size.alias("size"), F.explode("items").alias("skill"))
    members = members.withColumn("_others", F.array_remove("items", F.col("skill")))
    rest = sets.select(F.col("items").alias("_others"), F.col("postings").alias("_with_others"))
    alone = sets.filter(size == 1).select(F.col("items")[0].alias("skill"), F.col("postings").alias("_with_skill"))
    confidence = F.col("postings") / F.col("_with_others")
    return members.join(rest, "_others").join(alone, "skill").select(
        F.array_join("_others", ",").alias("others"), "skill", "size", "postings", (F.col("postings") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_with_skill") / n)).alias("lift"),
    )
