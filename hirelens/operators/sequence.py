"""Running aggregates over a global order, computed without one giant ordered window.

Rows are cut into buckets of consecutive order values.  Each bucket's
maximum is computed in parallel; a small exclusive prefix over the bucket
maxima gives the carry into each bucket; inside a bucket an ordinary
partitioned window finishes the job.  Because order values are unique, a
bucket never holds more than ``width`` rows, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BUCKET_WIDTH = 100_000


def prior_max(df: DataFrame, order: str, value: str, out: str = "prior_max", width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a lower ``order`` (null for none).

    ``order`` must be unique per row (deduplicate copies first).
    """
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(width)))
    per_bucket = b.groupBy("_b").agg(F.max(value).alias("_bmax"))
    before = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_carry")
    inside = b.withColumn(
        "_in", F.max(value).over(Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        inside.join(before, "_b")
        .withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
        .drop("_b", "_in", "_carry")
    )
