"""Ranks and running totals over a global order without moving every row into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.sources.sinks import stored


def _offsets(sizes: DataFrame) -> DataFrame:
    """Per partition ``_pid``, the sum ``_off`` of ``_n`` over the partitions before it; one row per partition."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", rank_type: str = "long") -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order`` (which must be a total order).

    Spark range-partitions and sorts the rows; each row's place inside its
    sorted partition comes from ``monotonically_increasing_id``, and a table
    of partition sizes (one row per partition, broadcast) gives each
    partition's offset.  No task holds more than its own partition.  The
    numbered rows are stored first, so that sizes and rows come from one sort.
    """
    cols = df.columns
    place = F.monotonically_increasing_id()
    s = stored(df.orderBy(*order).withColumn("_place", place), "ranked").select(
        *cols, F.shiftright("_place", 33).alias("_pid"), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    offsets = _offsets(s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")))
    ranked = s.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_row") + 1).cast(rank_type))
    return ranked.select(*cols, name)


def running_total(df: DataFrame, order: Sequence[Column], amount: str, name: str = "total") -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows up to each one in ``order`` (which must be a total order).

    As with ranks, each sorted partition is summed on its own and starts from
    the total of those before it.
    """
    s = stored(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ordered")
    offsets = _offsets(s.groupBy("_pid").agg(F.sum(amount).alias("_n")))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.withColumn("_sum", F.sum(amount).over(inside)).join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_sum")).alias(name))
