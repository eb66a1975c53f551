"""Short codes for embedding vectors by product quantisation in exact integer arithmetic.

A vector's components become integers and are cut into parts; each part is
replaced by the number of the nearest entry in that part's codebook.  Floating
point would make the nearest entry depend on the machine and on the order of
additions.  So integers are broken into limbs small enough for matrix products
in float64 to stay below 2**53, where they are exact, and the dot products are
put together again in int64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.session import ship_package
from hirelens.sources.sinks import stored

#: Integers per unit of a component.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Products of float64 are exact below this power of two.
EXACT_BITS = 53
#: Components from here on could make a squared distance overflow 64 bits.
MAX_COMPONENT = 1 << 15


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    found = []
    while values.size and max(values.max(), -1 - values.min()) >> bits:
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray, exact_bits: int = EXACT_BITS) -> np.ndarray:
    """The int64 matrix ``a @ b.T``, computed by float64 matrix products of limbs."""
    bits = (exact_bits - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` the first nearest entry of ``book`` and its squared distance."""
    gap = (book * book).sum(axis=1) - 2 * exact_products(part, book)
    at = gap.argmin(axis=1)
    return at, gap[np.arange(len(part)), at] + (part * part).sum(axis=1)


@dataclass
class Codebooks:
    """One array of entries (rows) for each part of the vectors."""

    books: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all components as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        return [x / SCALE for book, k in zip(self.books, bytes.fromhex(code), strict=True) for x in book[k].tolist()]


def integers(vectors: pa.Array, parts: int) -> list[np.ndarray]:
    """The vectors' components as integers, one array for each part."""
    lengths = set(np.diff(vectors.offsets.to_numpy()).tolist())
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, not {sorted(lengths)[:9]}")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if values.size and np.abs(values).max() >= MAX_COMPONENT:
        raise ValueError(f"vector components must be below {MAX_COMPONENT}")
    whole = np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), lengths.pop() if lengths else 0)
    return np.split(whole, parts, axis=1)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks that start as the vectors with the lowest ids and move to the mean of what is nearest, ``rounds`` times.

    Every round reads all usable vectors.  Each task sums what falls to each
    entry, so only ``parts * entries`` rows per task are shuffled and as many
    rows in all reach the driver.  Means are rounded down; an entry that
    nothing is nearest to stays.  A table without usable vectors gives no entries.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.filter(usable(vector_col))
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).toArrow()
    books = integers(first.column(0).combine_chunks(), parts)
    schema = "part int, entry int, n long, sums array<long>"

    for _ in range(rounds if len(books[0]) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
            for batch in batches:
                for part, book, total, n in zip(integers(batch.column(0), parts), books, sums, counts, strict=True):
                    at, _ = nearest(part, book)
                    np.add.at(total, at, part)
                    n += np.bincount(at, minlength=len(book))
            rows = [(p, e, int(n[e]), total[e].tolist()) for p, (total, n) in enumerate(zip(sums, counts, strict=True)) for e in np.flatnonzero(n)]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "n", "sums"), r, strict=True)) for r in rows], schema=pa.schema(
                [("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

        width = range(books[0].shape[1])
        moved = vectors.select(vector_col).mapInArrow(add_up, schema).groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in width]).cast("array<long>").alias("sums")).collect()
        books = [book.copy() for book in books]
        for row in moved:
            books[row["part"]][row["entry"]] = [total // row["n"] for total in row["sums"]]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, keys: list[str], vector_col: str = "embedding") -> DataFrame:
    """The ``keys`` columns, ``code`` and ``error`` for every usable vector.

    ``code`` holds two hexadecimal digits for each part: the number of its
    nearest entry, the lowest of equally near ones.  ``error`` is the squared
    distance between the vector's integers and those entries.  Null vectors and
    those with a null or infinite component are left out.
    """
    ship_package(vectors.sparkSession)
    books = codebooks.books
    schema = T.StructType([vectors.schema[k] for k in keys] + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, book) for part, book in zip(integers(batch.column(len(keys)), len(books)), books, strict=True)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            arrays = [*batch.columns[: len(keys)], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(e for _, e in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return vectors.filter(usable(vector_col)).select(*keys, F.col(vector_col).alias("_vector")).mapInArrow(encode, schema)
