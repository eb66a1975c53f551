"""Shards of bounded size by extendible hashing.

A document's place is the bit string of its hash.  The directory starts with
one bucket; a bucket over the byte limit splits on its next bit, all others
stay as they are, so a skewed table gets deep shards only where it is heavy and
a shard keeps its documents when others split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import stored

#: Bits that one pass over the oversized buckets can add to the directory.
STEP = 8
BITS = 128


def _prefix(length: int) -> Column:
    """The first bits of a row: those of its key's hash, then those that tell repeated rows apart."""
    bits = F.concat(*[F.lpad(F.bin(c), 64, "0") for c in ("_hash", "_tie")])
    return F.substring(bits, 1, length)


def _split(sizes: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each directory entry of ``depth + STEP`` bits, the shallowest bucket that fits, or null."""
    levels = F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("depth")
    every = sizes.select("entry", "bytes", "docs", levels).withColumn("shard", F.expr("substring(entry, 1, depth)"))
    fits = (F.sum("bytes") <= limit) | (F.sum("docs") == 1) | F.lit(depth + STEP >= BITS) & (F.col("depth") == depth + STEP)
    buckets = every.groupBy("depth", "shard").agg(fits.alias("fits"))
    return every.join(buckets, ["depth", "shard"]).groupBy("entry").agg(
        F.min(F.when(F.col("fits"), F.col("depth"))).alias("depth"))


def _placed(docs: DataFrame, max_bytes: int, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``_bytes``, ``_shard`` (its bits) and ``_depth``.

    The rows are stored together with the bits drawn for them, so each finds
    its bucket by itself and needs no unique id.
    """
    rows = stored(
        docs.select(
            *[F.col(f"`{c}`") for c in keep], F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("_bytes"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("_hash"),
            F.xxhash64(F.monotonically_increasing_id()).alias("_tie"),
        ), "shard-rows")
    directory, open_rows, depth = None, rows.select(F.col("_bytes").alias("n_bytes"), "_hash", "_tie"), 0
    while True:
        sizes = open_rows.groupBy(_prefix(depth + STEP).alias("entry")).agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"))
        entries = stored(_split(sizes, depth, max_bytes), "shard-directory")
        done = entries.filter("depth is not null")
        directory = done if directory is None else directory.union(done)
        full = entries.filter("depth is null").select("entry")
        depth += STEP
        if full.isEmpty():
            break
        open_rows = open_rows.join(full, _prefix(depth) == F.col("entry"), "left_semi")
    directory = directory.select(F.col("entry").alias("_entry"), F.col("depth").alias("_depth"))
    found = rows.withColumn("_entry", F.explode(F.array(*[_prefix(d) for d in range(STEP, depth + 1, STEP)]))).join(directory, "_entry")
    return found.select(*[F.col(f"`{c}`") for c in keep], "_bytes", F.expr("substring(_entry, 1, _depth)").alias("_shard"), "_depth")


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``shard`` (its bits; empty when one shard holds all) and ``shard_depth``.

    Every input row gives one row.  Shards hold at most ``max_bytes`` of UTF-8
    text; only a single document larger than that has a shard over the limit.
    Null texts have 0 bytes.  Repeated rows share a hash; their buckets split on
    further bits drawn once per row.
    """
    return _placed(docs, max_bytes, id_col, text_col, [id_col]).select(
        id_col, F.col("_bytes").alias("n_bytes"), F.col("_shard").alias("shard"), F.col("_depth").alias("shard_depth"))


def write_shards(docs: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document with all its columns as Parquet, one folder ``_shard=b<bits>`` per shard, and read them back.

    ``path`` must not exist yet.  Rows without an id and repeated rows are
    written as they are.  One task writes a shard, so its size bounds the task's.
    """
    placed = _placed(docs, max_bytes, id_col, text_col, docs.columns).drop("_bytes", "_depth")
    # A letter in front keeps the bits text, and the folder of a single shard named.
    placed.withColumn("_shard", F.concat(F.lit("b"), "_shard")).repartition("_shard").write.partitionBy("_shard").option(
        "compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_shard", F.substring("_shard", 2, BITS))
