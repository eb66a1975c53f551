"""The text-corpus jobs, one function per query, each taking ``(spark, tables_dir)``.

They read ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet from
``tables_dir``.  Vocabulary files come from the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontaminate, html_text, pieces, quality, repeats, sharding, simhash, text_quality, token_counts, toxicity, vector_codes
from hirelens.sources.sinks import fresh_dir, stored

SHARD_BYTES = 64 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return pieces.encode_documents(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs, held_out = table(spark, tables_dir, "documents"), toxicity.held_out()
    model = toxicity.train(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_documents(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality.quality_report(table(spark, tables_dir, "documents"), with_text=False)


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, also with other numbers, units or names."""
    return decontaminate.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written in shards of at most 64 MiB of text, and which shard each is in, as read from there."""
    written = sharding.write_shards(table(spark, tables_dir, "documents"), fresh_dir(spark, "shards"), SHARD_BYTES)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return written.select("doc_id", size.alias("n_bytes"), F.col("_shard").alias("shard"), F.length("_shard").alias("shard_depth"))


def cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return repeats.repeat_report(table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_pages(table(spark, tables_dir, "pages"))


def encode_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short code and error of every usable embedding, and the summed error of each label's embeddings."""
    vectors = table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = stored(vector_codes.encode_vectors(vectors, codebooks, ["vec_id", "label"]), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out third."""
    docs, held_out = table(spark, tables_dir, "documents"), text_quality.held_out()
    model = text_quality.train(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return text_quality.score_documents(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
