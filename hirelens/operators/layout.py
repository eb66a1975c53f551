"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, at_least: int | None = None) -> DataFrame:
    """Deal a narrow input round-robin over ``at_least`` partitions before a CPU-heavy stage.

    Tables often arrive as a few files, and the heavy stage would then run as
    a handful of tasks.  An input with enough partitions passes through.  The
    default is one partition per core; since a narrow input is shuffled whole,
    pass 1 where its rows are large and the cluster is much wider than the table.
    """
    wanted = at_least or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df
