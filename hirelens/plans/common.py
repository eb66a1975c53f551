"""Shared pieces of the jobs: loading inputs and reusing an expensive stage."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.classify import Rule, load_rules
from hirelens.operators.conform import conform
from hirelens.sources import tables

log = logging.getLogger("hirelens")


def rules_from(spark: SparkSession, tables_dir: str) -> list[Rule]:
    return load_rules(tables.read_rules(spark, tables_dir))


def conformed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(tables.read_feeds(spark, tables_dir))


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a stage read more than once.

    With a shared checkpoint folder the stage is written there, which cuts
    the lineage and survives executor loss; without one it is persisted to
    memory and disk and recomputed from lineage if blocks are lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Persist first so writing the checkpoint does not compute the stage a second time.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.checkpoint(eager=True)
        df.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def prepared_stage(conformed: DataFrame, rules: list[Rule]) -> DataFrame:
    """The classified merge rows, materialised once, IT postings only.

    The classifier runs as generated code; the IT gate reads the materialised
    rows, so it can never be pushed back into the classifier's projection.
    """
    from hirelens.operators import merge as mg

    return mg.filter_it_only(reuse(mg.classify_rows(conformed, rules, generated=True)))
