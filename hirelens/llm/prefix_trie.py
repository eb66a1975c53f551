"""The trie of conversation prefixes, with totals for every subtree.

Conversations that begin with the same turns share a path from the root.  The
totals run from the leaves to the root by time-forward processing: nodes are
sorted by falling depth, and a finished node sends its totals to its parent
through a priority queue, where they wait for the parent's turn.  Sort and queue
both spill, so a shard may be larger than memory.

Shards are ranges of the sorted conversations, so a first turn that very many
share is spread over many shards.  Only nodes on the borders of these ranges
have descendants in several shards.  They are finished last, from the totals
that the topmost nodes of each shard leave for them.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator
from hashlib import md5, sha256
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hirelens.session import ship_package
from hirelens.sources.sinks import stored

#: Characters of the digest that stands for one turn.
DIGEST = 32
#: Messages that a queue holds in memory before it writes them out.
IN_MEMORY = 300_000
#: Rows of an Arrow batch, and of one block in a temporary file.
ROWS = 10_000
#: Neighbouring conversation ids whose text is hashed in one piece.
CHUNK = 1 << 16

PLACE = "shard int, depth long, node string, parent string, chars long"
SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` in memory and the others in sorted temporary files."""

    def __init__(self, limit: int = IN_MEMORY):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # the first item of each file, a number, and the rest
        self.spills = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file, items = tempfile.TemporaryFile(), iter(sorted(self.heap))
            blocks = 0
            while block := list(islice(items, ROWS)):
                pickle.dump(block, file)
                blocks += 1
            file.seek(0)
            run = self._read(file, blocks)
            self.heap = []
            self.spills += 1
            heapq.heappush(self.runs, (next(run), self.spills, run))

    @staticmethod
    def _read(file: IO[bytes], blocks: int) -> Iterator[tuple]:
        with file:
            for _ in range(blocks):
                yield from pickle.load(file)

    def first(self) -> tuple | None:
        """The least item, left in place; none if the queue is empty."""
        return min((*self.heap[:1], *(run[0] for run in self.runs[:1])), default=None)

    def pop(self) -> tuple:
        if self.heap and (not self.runs or self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        if (following := next(run, None)) is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return item


def _map_rows(df: DataFrame, schema: str, run: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """``run`` over the rows of each partition in order, passed as tuples, with bounded Arrow batches in and out."""
    out = to_arrow_schema(T._parse_datatype_string(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = run(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while block := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block, strict=True), out.types, strict=True)], schema=out)

    return df.mapInArrow(apply, schema)


def _new_nodes(paths: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes that each path adds to the one before it; those of the partition's first path are marked as ``edge``."""
    before, hashes, keys = None, [md5()], [md5().hexdigest()]
    for shard, path, chars, n_convs, conv_id in paths:
        depth = len(path) // DIGEST
        shared = 0
        while before and path[shared * DIGEST : (shared + 1) * DIGEST] == before[shared * DIGEST : (shared + 1) * DIGEST] != "":
            shared += 1
        del hashes[shared + 1 :], keys[shared + 1 :]
        for k in range(shared, depth):
            longer = hashes[k].copy()
            longer.update(path[k * DIGEST : (k + 1) * DIGEST].encode())
            hashes.append(longer)
            keys.append(longer.hexdigest())
        for k in range(0 if before is None else shared + 1, depth + 1):
            ends = (conv_id, n_convs) if k == depth else (None, 0)
            yield shard, k, keys[k], keys[k - 1] if k else None, chars[k - 1] if k else 0, *ends, before is None
        before = path


def _add(a: tuple, b: tuple) -> tuple:
    """Two nodes' sums together: the lower conversation id, and all counts added up."""
    ids = [x[0] for x in (a, b) if x[0] is not None]
    return (min(ids, default=None), *map(int.__add__, a[1:], b[1:]))


def finish_nodes(nodes: Iterator[tuple], limit: int = IN_MEMORY) -> Iterator[tuple]:
    """Every node with the totals of its subtree, from the nodes of each shard by falling depth.

    Totals for a node that is not in the shard come out as rows without a parent that are not ``done``.
    """
    queue, current = SpillingQueue(limit), None

    def received(key: tuple) -> tuple:
        sums = queue.pop()[2]
        while (first := queue.first()) and first[:2] == key:
            sums = _add(sums, queue.pop()[2])
        return sums

    def leftovers(until: tuple | None) -> Iterator[tuple]:
        while (first := queue.first()) and (until is None or first[:2] < until):
            yield -first[0], first[1], None, *received(first[:2]), False

    for shard, depth, node, parent, chars, *sums in nodes:
        if shard != current:
            yield from leftovers(None)
            current = shard
        yield from leftovers((-depth, node))
        if (first := queue.first()) and first[:2] == (-depth, node):
            sums = _add(tuple(sums), received(first[:2]))
        conv_id, n_convs, children, leaves, saved = sums
        leaves, saved = leaves if children else 1, saved + (n_convs - 1) * chars
        yield depth, node, parent, conv_id, n_convs, children, leaves, saved, True
        if parent:
            queue.push((1 - depth, parent, (conv_id, n_convs, 1, leaves, saved)))
    yield from leftovers(None)


def _totals(nodes: DataFrame) -> DataFrame:
    by_level = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return _map_rows(by_level, f"depth long, node string, parent string, {SUMS}, done boolean", finish_nodes)


def _hash_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One SHA-256 for each run of equal nodes, fed piece by piece."""
    current, digest = None, sha256()
    for node, ids in rows:
        if node == current:
            digest.update(b",")
        elif current is not None:
            yield current, digest.hexdigest()
            digest = sha256()
        digest.update(ids.encode())
        current = node
    if current is not None:
        yield current, digest.hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (the root) included.

    ``turns``: conv_id (a whole number), turn, role, text; ``conversations``: further
    conv_ids, which may have no turns.  Turns are ordered by ``turn``, null first,
    equal ones by a digest of role and text.  A null role or text is empty, a
    repeated row is a turn of its own, and rows without a conv_id are left out.
    Without conversations there is no row.

    ``conv_id`` is the lowest conversation that begins so, and tells the node
    together with ``depth``; ``n_convs`` counts them all.  ``n_leaves`` counts the
    subtree's nodes without children.  ``saved_tokens`` is what storing the
    subtree's turns once saves, in characters.  ``ends_sha256`` is the digest of
    the ids, joined by commas, of the conversations that end there.

    A conversation must fit in one row with about 50 bytes for each turn.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    whole = stored(whole.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.chars").alias("chars")), "conversations")

    paths = whole.groupBy("path").agg(F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    paths = paths.repartitionByRange("path").sortWithinPartitions("path").select(F.spark_partition_id(), "path", "chars", "n_convs", "conv_id")
    nodes = stored(_map_rows(paths, f"{PLACE}, conv_id long, n_convs long, edge boolean", _new_nodes), "trie-nodes")

    # Only a shard's first path can repeat nodes of the shards before it.
    edges = nodes.join(nodes.filter("edge").select("node").distinct(), "node", "left_semi")
    zero = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    border = edges.groupBy("node").agg(
        F.count(F.lit(1)).alias("_shards"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).filter("_shards > 1")
    border = stored(border.select(F.lit(0).alias("shard"), "depth", "node", "parent", "chars", "conv_id", "n_convs", *zero), "trie-borders")
    inside = nodes.join(border, "node", "left_anti").select(*border.columns[:7], *zero)
    totals = stored(_totals(inside), "trie-totals")

    left = totals.filter("not done").select("node", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    own = border.select(*left.columns).unionByName(left).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in left.columns[2:]])
    top = _totals(border.select("shard", "depth", "node", "parent", "chars").join(own, "node").select(*border.columns))
    done = stored(totals.filter("done").unionByName(top).drop("done"), "trie")

    pieces = whole.groupBy(F.md5("path").alias("node"), F.floor(F.col("conv_id") / CHUNK).alias("_piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = pieces.repartition("node").sortWithinPartitions("node", "_piece").select("node", "ids")
    ends = _map_rows(in_order, "node string, ends_sha256 string", _hash_ids)
    parents = done.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return done.join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
