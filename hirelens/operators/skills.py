"""Skill co-occurrence: pair counts and the skill graph's PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import fields as fld
from hirelens.operators.ranking import running_total


def distinct_tokens(df: DataFrame, key: str = "url") -> DataFrame:
    """Per posting, its distinct skill tokens in binary order: (key, tokens)."""
    return df.select(key, F.array_sort(F.array_distinct(fld.skill_tokens(F.col("skills")))).alias("tokens"))


def posting_pairs(tokens: DataFrame) -> DataFrame:
    """Each unordered pair of a posting's distinct tokens once: (skill_a, skill_b), a < b.

    The pairs are generated inside each row by array functions, so the work
    is bounded by the posting's own token count; no join or group collects
    postings together.
    """
    arr = F.col("tokens")
    n = F.size(arr)
    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(1))), lambda b: F.struct(F.get(arr, i).alias("skill_a"), b.alias("skill_b"))),
        )
    )
    return tokens.filter(n >= 2).select(F.explode(pairs).alias("_p")).select("_p.skill_a", "_p.skill_b")


def pair_counts(df: DataFrame) -> DataFrame:
    """How many postings ask for both skills of each pair; partial counts combine map-side."""
    return posting_pairs(distinct_tokens(df)).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))


def premium(rows: DataFrame, min_postings: int = 1, buckets: int = 1024) -> DataFrame:
    """Median salary of postings naming each skill against postings that do not.

    ``median_with`` is an exact grouped median.  ``median_without`` is the
    median of the complement, found without a pass per skill: the complement's
    k-th value is the least candidate over the segments between the skill's
    own distinct salaries, each candidate being the global value at rank
    k + (the skill's postings at or below the segment start).  Global ranks
    are looked up by an equi-join on rank buckets; a distinct salary row is
    repeated once per bucket its rank range touches, at most ``distinct
    salaries + buckets`` rows in all.  Work is linear in the distinct
    (skill, salary) pairs.
    """
    post = rows.select("url", "salary_mid", F.array_distinct(fld.skill_tokens(F.col("skills"))).alias("toks"))
    n = post.count()
    held = post.select("url", "salary_mid", F.explode("toks").alias("skill"))
    with_ = held.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"), F.median("salary_mid").alias("median_with"))
    with_ = with_.filter(F.col("postings") >= min_postings)

    width = max(1, -(-n // buckets))
    values = post.groupBy("salary_mid").agg(F.count(F.lit(1)).alias("cnt"))
    values = running_total(values, [F.col("salary_mid")], "cnt", "cum_le").withColumn("cum_before", F.col("cum_le") - F.col("cnt"))
    by_bucket = values.select(
        F.col("salary_mid").alias("v"), "cum_before", "cum_le",
        F.explode(F.sequence(F.floor(F.col("cum_before") / width), F.floor((F.col("cum_le") - 1) / width))).alias("b"),
    )

    per = held.groupBy("skill", "salary_mid").agg(F.count(F.lit(1)).alias("tc"))
    wt = Window.partitionBy("skill").orderBy("salary_mid")
    per = per.withColumn("c", F.sum("tc").over(wt)).withColumn("u_next", F.lead("salary_mid").over(wt))
    first = per.groupBy("skill").agg(F.min("salary_mid").alias("u_next"))
    segs = per.select("skill", F.col("salary_mid").alias("u"), "c", "u_next").unionByName(
        first.select("skill", F.lit(None).cast("double").alias("u"), F.lit(0).cast("long").alias("c"), "u_next")
    )

    p = (F.lit(n) - F.col("postings") - 1) / 2.0
    targets = with_.filter(F.col("postings") < n).select(
        "skill", p.alias("p"), F.explode(F.array(F.floor(p), F.ceil(p))).alias("k")
    ).dropDuplicates(["skill", "k"])
    probes = segs.join(targets, "skill").withColumn("r", F.col("k") + F.col("c")).filter(F.col("r") < n)
    found = probes.withColumn("b", F.floor(F.col("r") / width)).join(by_bucket, "b").filter(
        (F.col("cum_before") <= F.col("r")) & (F.col("r") < F.col("cum_le"))
    )
    cand = F.greatest(F.col("v"), F.col("u"))
    ok = F.col("u_next").isNull() | (cand < F.col("u_next"))
    kth = found.filter(ok).groupBy("skill", "p", "k").agg(F.min(cand).alias("x"))
    lo = kth.groupBy("skill", "p").agg(F.min_by("x", "k").alias("x1"), F.max_by("x", "k").alias("x2"), F.min("k").alias("k1"))
    without = lo.select("skill", (F.col("x1") + (F.col("p") - F.col("k1")) * (F.col("x2") - F.col("x1"))).alias("median_without"))
    out = with_.join(without, "skill", "left")
    return out.select(
        "skill", "postings", "median_with", "median_without",
        F.try_divide(F.col("median_with"), F.col("median_without")).alias("premium"),
    )
