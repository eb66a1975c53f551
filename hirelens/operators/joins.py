"""Lookups against dimension tables, and joins to the latest earlier row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.sources.sinks import stored


def lookup_dimension(df: DataFrame, dim: DataFrame, key: Column, dim_key: str) -> DataFrame:
    """Left join ``df`` to a dimension keyed uniquely by ``dim_key``; one output row per input row.

    Without a hint, so that Spark broadcasts the dimension by its size in
    bytes and joins by shuffle beyond that.
    """
    return df.join(dim, key == F.col(dim_key), "left")


def latest_before(
    asked: DataFrame, known: DataFrame, key: str, asked_at: str, known_at: str, order: str, values: Sequence[str]
) -> DataFrame:
    """As-of join: every ``asked`` row with the ``values`` of the newest ``known`` row of its key at or before it.

    Of equally new rows the highest ``order`` counts.  The values are null where
    there is no such row or ``asked_at`` is null.

    Both sides are sorted together by key and time and cut into ranges, so a
    key with very many rows is spread over many tasks.  Each range takes over
    the newest row that the ranges before it hold for its keys.
    """
    found = known.filter(F.col(known_at).isNotNull()).select(
        key, F.col(known_at).alias("_time"), F.struct(F.col(known_at).alias("_at"), F.col(order).alias("_order"), *values).alias("_found"))
    questions = asked.select(key, F.col(asked_at).alias("_time"), F.struct(*asked.columns).alias("_asked"))
    events = found.unionByName(questions, allowMissingColumns=True)
    # At equal times the known rows come first.  The hash lets even one moment of one key be cut.
    place = [F.col(key), F.col("_time"), F.col("_asked").isNotNull(), F.xxhash64("_asked", "_found")]
    events = stored(events.repartitionByRange(*place).withColumn("_range", F.spark_partition_id()), "as-of")

    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(key, "_range").agg(F.max("_found").alias("_newest")).select(
        key, "_range", F.max("_newest").over(before).alias("_carried"))
    so_far = Window.partitionBy(key, "_range").orderBy(*place[1:3]).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("_found", F.max("_found").over(so_far)).filter("_asked is not null").join(carried, [key, "_range"], "left")
    return events.withColumn("_found", F.greatest("_found", "_carried")).select("_asked.*", *[f"_found.{v}" for v in values])
