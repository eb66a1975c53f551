"""Global ranks and running totals follow the order across many sorted partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from hirelens.operators.ranking import global_rank, running_total


def test_global_rank_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
        ranked = global_rank(df, [F.col("g").desc(), F.col("k").asc()])
        got = [(r["g"], r["k"], r["rank"]) for r in ranked.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = sorted(((g, k) for g, k, _ in got), key=lambda x: (-x[0], x[1]))
    by_rank = sorted(got, key=lambda x: x[2])
    assert [r[2] for r in by_rank] == list(range(1, 5001))
    assert [(g, k) for g, k, _ in by_rank] == want


def test_no_row_is_lost_when_columns_are_pruned(spark):
    rows = spark.range(400_000).select(
        F.concat(F.lit("company"), "id").alias("company"), F.pmod(F.hash("id"), F.lit(50)).alias("postings"), F.rand(1).alias("median"))
    ranked = global_rank(rows, [F.col("postings").desc(), F.col("company").asc()]).select("company", "rank")
    assert tuple(ranked.agg(F.count_distinct("company"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (
        400_000, 400_000, 1, 400_000)


def test_running_totals_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("k"), (F.col("id") % 5).alias("n"))
        got = running_total(df, [F.col("k").desc()], "n").orderBy(F.col("k").desc()).collect()
        assert running_total(df.limit(0), [F.col("k")], "n").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r["total"] for r in got] == list(accumulate(r["n"] for r in got)) and len(got) == 3000
