"""Text search over a stored inverted index, ranked by BM25."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import WS
from hirelens.sources.sinks import stored

#: How soon repeats of a term stop to count, and how far long texts are held back.
K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """The lower-cased pieces between white space and ``,;|/()``."""
    return F.filter(F.split(F.lower(text), rf"(?:{WS}|[,;|/()])+"), lambda t: t != "")


@dataclass
class TextIndex:
    """``entries(term, id, f, size)``, sorted by term, with the number of texts and their mean length."""

    entries: DataFrame
    texts: int
    mean_size: float


def build_index(df: DataFrame, id_col: str, text: Column) -> TextIndex:
    """Index every row's text.  A term that very many texts hold is cut into several files."""
    rows = df.select(F.col(id_col).alias("id"), terms(text).alias("terms"))
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    entries = rows.select("id", F.size("terms").alias("size"), F.explode("terms").alias("term")).groupBy("term", "id", "size").agg(
        F.count(F.lit(1)).alias("f"))
    in_order = entries.repartitionByRange("term", "id").sortWithinPartitions("term", "id")
    return TextIndex(stored(in_order, "text-index"), n, (total or 0) / max(n, 1))


def search(index: TextIndex, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` texts with the highest scores for each search: (search, rank, id, score).

    Ties go to the lower id, and texts without any of the terms never appear.
    Only index blocks with the searched terms are read.  Each task passes on its
    ``k`` best rows of a search, so a term that most texts hold fills no task.
    """
    spark = index.entries.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(terms(F.col("search")))).alias("term"))
    wanted = [r["term"] for r in asked.select("term").distinct().collect()]
    entries = index.entries.filter(F.col("term").isin(wanted))
    held = entries.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (index.texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = K1 * (1 - B + B * F.col("size") / F.lit(index.mean_size or 1.0))
    found = entries.join(F.broadcast(held.join(asked, "term")), "term")
    scores = found.groupBy("search", "id").agg(F.round(F.sum(rarity * (K1 + 1) * F.col("f") / (F.col("f") + length)), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k).select("search", "rank", "id", "score")
