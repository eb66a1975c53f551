"""SimHash near-duplicates: fingerprints, a byte-position inverted index, and linked groups.

Two 64-bit fingerprints that differ in at most two bits agree in at least six
of their eight bytes.  The inverted index therefore posts every fingerprint
under each choice of six byte positions and their values: a pair shares a
posting exactly when its count of shared positional bytes reaches that
guaranteed minimum.  The two bytes left over are then compared bit by bit.

A posting can hold at most 65,536 different leftovers, however many documents
there are, and copies are collapsed to one fingerprint before posting.  Inside
a posting links are drawn to one representative per linked set, not between
all pairs, so large groups of near copies cost rows in proportion to their size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrow import map_texts
from hirelens.operators.graph import connected_components
from hirelens.sources.sinks import stored

SEED = 42
N_BYTES = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; zero when it has no words.

    Words are runs between ASCII white space, A-Z lower-cased.  A bit is set
    when over half of the shingle hashes have it; repeats count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(p, SEED) for p in parts])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, N_BYTES), axis=1)
    n = len(bits)
    ones = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``simhash`` (long) of every document; null texts count as empty."""

    def start():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    return map_texts(docs, text_col, [id_col], [("simhash", "long")], start)


def _linked(rest: np.ndarray, max_bits: int) -> np.ndarray:
    """For different 16-bit values, the least value that each reaches over steps of ``max_bits`` bits or fewer."""
    flips = [sum(1 << b for b in bits) for k in range(1, max_bits + 1) for bits in combinations(range(16), k)]
    label = np.full(1 << 16, 1 << 16, np.int64)
    label[rest] = rest
    while True:
        low = label[rest]
        if len(rest) * len(rest) <= 256 * len(flips):
            near = np.bitwise_count((rest[:, None] ^ rest[None, :]).astype(np.uint16)) <= max_bits
            new = np.where(near, low[None, :], 1 << 16).min(axis=1)
        else:
            new = low.copy()
            for f in flips:
                np.minimum(new, label[rest ^ f], out=new)
        new = np.minimum(new, label[new])
        if (new == low).all():
            return low
        label[rest] = new


def near_links(prints: DataFrame, col: str = "simhash", max_bits: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` must hold each fingerprint once.  ``max_bits`` may be 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2: the index posts six of eight bytes")
    value = F.col(col)
    postings = []
    for k, (i, j) in enumerate(combinations(range(N_BYTES), 2)):
        byte_i = F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255))
        byte_j = F.shiftrightunsigned(value, 8 * j).bitwiseAND(F.lit(255))
        mask = (255 << 8 * i) | (255 << 8 * j)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        shared = value.bitwiseAND(F.bitwise_not(F.lit(mask).cast("long")))
        postings.append(F.struct(F.lit(k).cast("byte").alias("positions"), shared.alias("shared"),
                                 (byte_j * 256 + byte_i).cast("int").alias("rest")))
    posted = prints.select(F.explode(F.array(*postings)).alias("p")).select("p.*")
    lists = (
        posted.groupBy("positions", "shared").agg(F.collect_set("rest").alias("rests"))
        .filter(F.size("rests") > 1)
    )

    @F.pandas_udf("array<int>")
    def representative(rests: pd.Series) -> pd.Series:
        return pd.Series([_linked(np.asarray(r, np.int64), max_bits) for r in rests])

    pairs = lists.withColumn("reps", representative("rests")).select(
        "positions", "shared", F.explode(F.arrays_zip("rests", "reps")).alias("z")
    ).filter("z.rests <> z.reps")
    shift = F.array(*[F.array(F.lit(i), F.lit(j)) for i, j in combinations(range(N_BYTES), 2)])[F.col("positions").cast("int")]

    def whole(rest):
        low, high = rest.cast("long").bitwiseAND(F.lit(255)), F.shiftright(rest.cast("long"), 8)
        return F.col("shared").bitwiseOR(F.call_function("shiftleft", low, shift[0] * 8)).bitwiseOR(
            F.call_function("shiftleft", high, shift[1] * 8))

    return pairs.select(whole(F.col("z.rests")).alias("src"), whole(F.col("z.reps")).alias("dst")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the least id reachable over links, the document's own
    included.  Documents without words share the zero fingerprint and are
    linked like any others.  Repeated rows come back as often as they came in.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = stored(prints.groupBy("simhash").agg(F.min(id_col).alias("_first")), "distinct-fingerprints")
    groups = connected_components(near_links(first, max_bits=max_bits))
    placed = first.join(groups, first["simhash"] == groups["node"], "left").select(
        "simhash", "_first", F.coalesce("component", "simhash").alias("_root"))
    least = placed.groupBy("_root").agg(F.min("_first").alias("component_id"))
    labels = placed.join(least, "_root").select("simhash", "component_id")
    return prints.join(labels, "simhash").select(
        id_col, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents with the least id of their near-duplicate group, with all their columns.

    Rows without an id cannot be told apart and all stay.  Rows that repeat an
    id and its text count as one document, of which one row stays.
    """
    found = stored(near_duplicates(docs, id_col, text_col, shingle, max_bits), "near-duplicates")
    away = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_away")).distinct()
    kept = docs.join(away, docs[id_col] == F.col("_away"), "left_anti")
    again = found.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_again")).count().filter("count > 1").select("_again")
    if again.isEmpty():
        return kept
    same = docs[id_col] == F.col("_again")
    return kept.join(again, same, "left_anti").union(kept.join(again, same, "left_semi").dropDuplicates([id_col, text_col]))
