"""Iterative graph jobs: connected components of postings and PageRank of skills.

Both iterate joins and aggregations until nothing changes.  Every few rounds
the current state is checkpointed into the shared folder, which cuts the
growing lineage and lets a lost executor's work be read back instead of
recomputed from the first round.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import discard, stored

CHECKPOINT_EVERY = 4


def _settle(df: DataFrame, rounds: int) -> DataFrame:
    if rounds % CHECKPOINT_EVERY == 0 and df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the least node reachable.  Each round first hangs every
    node's larger neighbours on the least node known to it, then does the same
    among its smaller neighbours, which shortens long chains by more than half
    at a time.  Rounds go on until the links no longer change.  Minima are
    combined before the shuffle and the joins have one row per node on one
    side, so a node with very many links is split by adaptive execution.
    """
    def lower(df: DataFrame) -> DataFrame:
        return df.filter(F.col("src") > F.col("dst")).distinct()

    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    cur, before = stored(lower(both), "links"), None
    while True:
        state = tuple(cur.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return cur.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                cur.select("dst", "dst").distinct())
        before = state
        both = cur.union(cur.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
        large = both.filter(F.col("dst") > F.col("src")).join(least, "src").select(
            F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()
        root = large.groupBy("src").agg(F.min("dst").alias("_m"))
        small = large.join(root, "src")
        nxt = stored(lower(small.select("src", F.col("_m").alias("dst")).union(
            small.select(F.col("dst").alias("src"), F.col("_m").alias("dst")))), "links")
        discard(cur)
        cur = nxt


def shared_key_components(nodes: DataFrame, key_sets: Sequence[Sequence[str]], label: str = "label") -> DataFrame:
    """Connected components of rows linked by equal values of any key set.

    ``nodes`` carries an orderable, unique ``label`` per row (its own id); rows
    that share all columns of one key set are linked.  Rows that share the
    first key set are taken as one node each time, and only values of the other
    key sets that occur in several such nodes become links.  So put the key set
    first that most rows share.  The result has each row's least reachable
    label in ``component`` and the component's number of rows in ``component_size``.
    """
    first, *others = map(list, key_sets)
    # Whole numbers stand for the rows: they are compared and hashed much faster than labels of any type.
    nodes = stored(nodes.withColumn("_id", F.monotonically_increasing_id()), "nodes")
    groups = nodes.groupBy(*first).agg(F.min("_id").alias("_group"))
    placed = stored(nodes.join(groups, first, "left").withColumn("_group", F.coalesce("_group", "_id")).drop("_id"), "grouped-nodes")
    links = placed.select(F.col("_group").alias("src"), F.col("_group").alias("dst")).limit(0)
    for keys in others:
        held = placed.groupBy(*keys).agg(F.min("_group").alias("dst"), F.max("_group").alias("_last")).filter("dst < _last")
        links = links.union(placed.join(held, keys).filter("_group <> dst").select("_group", "dst"))
    found = connected_components(links)
    placed = placed.join(found, placed["_group"] == found["node"], "left").withColumn(
        "_group", F.coalesce(found["component"], "_group")).drop("node", "component")
    named = placed.groupBy("_group").agg(F.min(label).alias("component"), F.count(F.lit(1)).alias("component_size"))
    return placed.join(named, "_group").drop("_group")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Stationary PageRank over a weighted undirected graph: (node, rank).

    ``nodes(node)`` lists every node; ``edges(a, b, w)`` lists each
    undirected edge once.  A node passes its rank to neighbours in proportion
    to edge weight; nodes without edges spread theirs evenly over all nodes.
    Ranks sum to 1.  Rounds stop when the L1 change falls under ``tol``.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_w = both.groupBy("src").agg(F.sum("w").alias("_out"))
    links = both.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    links = _settle(links, 1)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has"))
    base = nodes.select("node").distinct().join(has_out, "node", "left").withColumn(
        "_has", F.coalesce("_has", F.lit(False))
    )
    ranks = _settle(base.withColumn("rank", F.lit(1.0 / n)), 1)
    for r in count(1):
        dangling = ranks.agg(F.sum(F.when(~F.col("_has"), F.col("rank")).otherwise(0.0))).first()[0] or 0.0
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("_c")
        )
        new = ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "_has", "rank",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n))).alias("_new"),
        )
        new = _settle(new, r)
        delta = new.agg(F.sum(F.abs(F.col("_new") - F.col("rank")))).first()[0] or 0.0
        ranks.unpersist()
        ranks = new.select("node", "_has", F.col("_new").alias("rank"))
        if delta < tol:
            break
    return ranks.select("node", "rank")
