"""From raw documents to token ids: clean, drop near copies, cut repeats, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)``; its result is stored as Parquet
in the shared folder and is the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import decontaminate, pieces, quality, repeats, simhash
from hirelens.llm.jobs import table, vocabulary
from hirelens.sources.sinks import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.clean_documents(docs, length_col="n_chars")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return repeats.without_repeats(docs, length_col="n_chars")


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that repeat no benchmark item."""
    return decontaminate.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
