"""Communities of a weighted graph, by joining and moving what raises modularity.

Modularity is the share of edge weight inside communities, less the share
expected if edges kept their nodes' degrees but led anywhere.  Everything that
decides a step is a whole number or computed from single rows, so equal graphs
give equal communities however their rows are ordered or partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.graph import connected_components
from hirelens.sources.sinks import discard, stored

MOVERS = 4


def _joined(both: DataFrame, degrees: DataFrame, weight: int) -> DataFrame:
    """``(node, community)`` after joining communities until no union of two raises modularity.

    In every round each community picks the union that gains most, and those
    picked from both sides are made.  The best union of all is always among them.
    """
    end = degrees.withColumnRenamed("node", "src").withColumnRenamed("degree", "deg_a")
    other = degrees.withColumnRenamed("node", "dst").withColumnRenamed("degree", "deg_b")
    links = stored(both.filter("src < dst").join(end, "src").join(other, "dst").select(
        F.col("src").alias("a"), F.col("dst").alias("b"), "w", "deg_a", "deg_b"), "community-links")
    gain = 2.0 * weight * F.col("w") - F.col("deg_a").cast("double") * F.col("deg_b")
    unions = []
    while True:
        pair = F.struct(gain.alias("gain"), "a", "b", (F.col("deg_a") + F.col("deg_b")).alias("degree"))
        worth = links.filter(gain > 0).select(pair.alias("pair"))
        picked = worth.select("pair", F.explode(F.array("pair.a", "pair.b")).alias("node")).groupBy("node").agg(F.max("pair").alias("pair"))
        made = stored(picked.groupBy("pair").count().filter("count = 2").select("pair.a", "pair.b", "pair.degree"), "community-unions")
        if made.isEmpty():
            break
        unions.append(made)
        new = made.select(F.explode(F.array("a", "b")).alias("old"), F.col("a").alias("new"), "degree")
        left, right = (new.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}"), F.col("degree").alias(f"new_deg_{c}")) for c in "ab")
        renamed = links.join(left, "a", "left").join(right, "b", "left").select("w", *(
            F.struct(F.coalesce(f"new_{c}", c).alias("name"), F.coalesce(f"new_deg_{c}", f"deg_{c}").alias("degree")).alias(c) for c in "ab"))
        low, high = F.least("a", "b"), F.greatest("a", "b")
        following = stored(renamed.filter("a.name <> b.name").groupBy(low.alias("a"), high.alias("b")).agg(F.sum("w").alias("w")).select(
            F.col("a.name").alias("a"), F.col("b.name").alias("b"), "w", F.col("a.degree").alias("deg_a"), F.col("b.degree").alias("deg_b")), "community-links")
        discard(links)
        links = following
    if not unions:
        return degrees.select("node", F.col("node").alias("community"))
    found = connected_components(reduce(DataFrame.union, unions).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return degrees.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("community"))


def _moved(both: DataFrame, placed: DataFrame, weight: int, may_move: Column) -> DataFrame:
    """``placed`` after those nodes that may move went to the neighbouring community that gains most by it."""
    totals = placed.groupBy("community").agg(F.sum("degree").alias("total"))
    near = both.join(placed.select(F.col("node").alias("dst"), "community"), "dst").select(F.col("src").alias("node"), "community", "w")
    near = near.union(placed.select("node", "community", F.lit(0).cast("long"))).groupBy("node", "community").agg(F.sum("w").alias("w"))
    own = F.col("community") == F.col("home")
    others = F.col("total") - F.when(own, F.col("degree")).otherwise(0)
    value = 2.0 * weight * F.col("w") - F.col("degree").cast("double") * others
    best = near.join(placed.withColumnRenamed("community", "home"), "node").join(totals, "community").groupBy("node", "degree", "home").agg(
        F.max(F.struct(value.alias("value"), own.alias("own"), "community")).alias("best"))
    return best.select("node", "degree", F.when(may_move, F.col("best.community")).otherwise(F.col("home")).alias("community"))


def _quality(both: DataFrame, placed: DataFrame, weight: int) -> int:
    """Modularity times the square of twice the total weight, a whole number."""
    a, b = (placed.select(F.col("node").alias(end), F.col("community").alias(f"in_{end}")) for end in ("src", "dst"))
    inside = both.join(a, "src").join(b, "dst").filter("in_src = in_dst").agg(F.sum("w")).first()[0] or 0
    total = F.sum("degree").cast("decimal(19,0)")
    squares = placed.groupBy("community").agg(total.alias("total")).agg(F.sum(F.col("total") * F.col("total"))).first()[0]
    return 2 * weight * inside - int(squares)


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, community, modularity)`` for every node, the community named by its least node.

    ``nodes(node)`` lists every node and ``edges(a, b, w)`` each undirected edge
    once, with a whole weight above 0.  Nodes without edges stand alone.
    Communities are first joined, then single nodes move to better ones, about
    a quarter of them at a time so that neighbours seldom swap places.  A round
    of moves counts only if it raises modularity, which is that of the whole
    division, and 0 in a graph without edges.
    """
    both = stored(edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("long").alias("w")).union(
        edges.select(F.col("b"), F.col("a"), F.col("w").cast("long"))), "community-edges")
    weight = (both.agg(F.sum("w")).first()[0] or 0) // 2
    if not weight:
        return nodes.distinct().select("node", F.col("node").alias("community"), F.lit(0.0).alias("modularity"))
    degrees = both.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("degree"))
    placed = stored(_joined(both, degrees, weight).join(degrees, "node").select("node", "degree", "community"), "communities")
    quality, turn, idle = _quality(both, placed, weight), 0, 0
    while idle < MOVERS:
        chosen = F.pmod(F.xxhash64("node", F.lit(turn // MOVERS)), F.lit(MOVERS)) == turn % MOVERS
        tried = stored(_moved(both, placed, weight, chosen), "communities")
        turn += 1
        if (reached := _quality(both, tried, weight)) > quality:
            placed, quality, idle = tried, reached, 0
        else:
            idle += 1
    names = placed.groupBy("community").agg(F.min("node").alias("name"))
    named = placed.join(names, "community").select("node", F.col("name").alias("community"))
    return nodes.distinct().join(named, "node", "left").select(
        "node", F.coalesce("community", "node").alias("community"), F.lit(quality / (4 * weight * weight)).alias("modularity"))
