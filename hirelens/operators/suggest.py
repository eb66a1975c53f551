"""Fuzzy lookup of misspelt keys in a dictionary, through an index of what is left after deletions.

Two texts within two edits of each other become equal once at most two
characters are deleted from each.  So both sides list their texts with up to
two characters left out, an equi-join on those finds all candidates, and only
they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _one_deleted(text: Column) -> Column:
    """Every way to leave one character out; the empty text has none."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(df: DataFrame, col: str) -> DataFrame:
    """``col`` with one row for each text, as ``_variant``, that up to ``MAX_EDITS`` deletions leave of it."""
    step, every = "_left0", ["_left0"]
    df = df.select(col, F.array(col).alias(step))
    for k in range(1, MAX_EDITS + 1):
        df = df.withColumn(f"_left{k}", F.array_distinct(F.flatten(F.transform(step, _one_deleted))))
        every.append(step := f"_left{k}")
    return df.select(col, F.explode(F.array_distinct(F.concat(*every))).alias("_variant"))


def nearest_keys(texts: DataFrame, keys: DataFrame, text: str, key: str) -> DataFrame:
    """For each distinct ``text``, all nearest ``key`` values within two edits: (text, key, edits).

    An edit inserts, deletes or replaces one character.  Texts without a key
    that near have no row, and neither do nulls.  The number of variants grows
    with the square of a text's length, so texts too long for any key are left
    out before they get any.
    """
    keys = keys.select(key).dropna().distinct()
    longest = keys.agg(F.max(F.length(key))).scalar()
    texts = texts.select(text).dropna().distinct().filter(F.length(text) <= longest + MAX_EDITS)
    pairs = _variants(texts, text).join(_variants(keys, key), "_variant").select(text, key).distinct()
    near = pairs.withColumn("edits", F.levenshtein(text, key)).filter(F.col("edits") <= MAX_EDITS)
    best = near.groupBy(text).agg(F.min("edits").alias("edits"))
    return near.join(best, [text, "edits"]).select(text, key, "edits")
