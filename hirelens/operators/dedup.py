"""Deterministic deduplication: keep-first, keep-last and upsert.

A DataFrame has no row order, so every rule names its order explicitly:
``(seq, pos)`` inside one feed, ``(source_rank, seq)`` across feeds.

``row_number() = 1`` over a window is planned as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key
holding a third of all rows sends at most one row per map partition across
the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_last())
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], descending: bool = False) -> DataFrame:
    """One row per key: the lowest by ``order`` (highest with ``descending``).

    Keys compare exactly; null equals null.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    return keep_first(df, keys, order, descending=True)


def dedup_two_pass(df: DataFrame, order: Sequence[str] = ("source_rank", "seq")) -> DataFrame:
    """First row per url, then first survivor per (title, company).

    The passes are sequential: a row removed by the first pass cannot remove
    a row in the second.
    """
    return keep_first(keep_first(df, ["url"], order), ["title", "company"], order)


def upsert_last(stored: DataFrame, batch: DataFrame, key: str = "link", order: str = "seq") -> DataFrame:
    """Merge a batch into a stored table; the newest row per key wins.

    Applying the same batch again gives the same table.
    """
    return keep_last(stored.unionByName(batch), [key], [order])


def trim_one_slash(c: Column) -> Column:
    """A link with one trailing slash removed, for comparing stored and new links."""
    return F.regexp_replace(c, "/$", "")


def new_links_only(candidates: DataFrame, stored: DataFrame, cand_col: str = "url", stored_col: str = "link") -> DataFrame:
    """Candidate rows whose link, one trailing slash ignored, is not stored yet."""
    keys = stored.select(trim_one_slash(F.col(stored_col)).alias("_k")).where(F.col("_k").isNotNull())
    return (
        candidates.withColumn("_k", trim_one_slash(F.col(cand_col)))
        .join(keys, on="_k", how="left_anti")
        .drop("_k")
    )
