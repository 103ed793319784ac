"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.lineage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is its least node.

    Nodes are longs; loops, repeated edges and edges with a null end do no
    harm.  Randomised contraction: each round every node joins the neighbour
    (or itself) that comes first in a fresh random order, and the edges between
    the joined nodes form the next, smaller graph.  A constant share of the
    nodes disappears in each round, so the rounds grow with the logarithm of
    the node count, also on long chains.  The random order is ``node xor mask``,
    which the minimum over longs can undo, so every aggregation combines
    map-side and no neighbourhood is ever gathered.
    """
    picks = random.Random(17)
    e = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    e = stored(e.union(e.select("b", "a")).distinct(), "components")
    joined = []
    while not e.isEmpty():
        mask = F.lit(picks.getrandbits(63))
        first = e.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("m"))
        to = stored(first.select(F.col("a").alias("node"), F.least(
            "m", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("root")), "components")
        joined.append(to)
        e = e.join(to.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
        e = e.join(to.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        e = stored(e.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "components")
    if not joined:
        return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = joined.pop().join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    roots = stored(roots, "components")
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")
