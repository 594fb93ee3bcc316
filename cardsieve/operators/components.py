"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node of its component) for every node of the undirected edges ``src, dst``.

    Randomised contraction (Boegeholz, Brand and Todor, 2020): in each round
    every node joins the neighbour with the smallest hash, itself included,
    and the graph of the joined nodes goes to the next round with a new hash.
    This shrinks any graph, also a long chain, by a constant factor on average,
    so rounds grow with the logarithm of the largest component; they end when
    no edge is left. The neighbours of a node are only reduced to a minimum, and
    joins read stored tables, so that Spark can split a node with very many
    edges. Edges from a node to itself or to null are left out.
    """
    u, v = F.col("u"), F.col("v")
    e = edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), "src", "dst")
    e = stored(e.where("src != dst").select("u", "v").distinct(), "component-edges")
    rounds: list[DataFrame] = []
    while not e.isEmpty():
        seed = F.lit(len(rounds))
        both = e.unionByName(e.select(v.alias("u"), u.alias("v")))
        nearest = both.groupBy("u").agg(F.min(F.struct(F.xxhash64("v", seed).alias("h"), "v")).alias("best"))
        own = F.struct(F.xxhash64("u", seed).alias("h"), u.alias("v"))
        joined = stored(nearest.select(u.alias("node"), F.least("best", own)["v"].alias("into")), "component-round")
        rounds.append(joined)
        a, b = joined.toDF("u", "a"), joined.toDF("v", "b")
        e = e.join(a, "u").join(b, "v").where("a != b")
        e = stored(e.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "component-edges")
    if not rounds:
        return e.select(u.alias("node"), v.alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.toDF("into", "last")
        found = rounds.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = stored(found, "component-nodes")
    smallest = stored(found.groupBy("into").agg(F.min("node").alias("component")), "component-names")
    return found.join(smallest, "into").select("node", "component")
