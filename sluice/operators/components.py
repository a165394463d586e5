"""Connected components of any undirected graph in few rounds.

Each round turns the neighbourhood of every node into a star around its
smallest member: first the larger neighbours, then the smaller ones. The
number of edges never grows and long chains fold up, so the rounds grow with
the logarithm of the graph's size whatever its shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def _star(edges: DataFrame) -> DataFrame:
    """``(u, v, m)``: each edge with the smallest of ``u`` and its neighbours.

    The minima are materialised so that both join sides are plain shuffles:
    adaptive execution can then split a node that holds many edges.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("_v")).select(F.col("u").alias("_u"), F.least("u", "_v").alias("m")).checkpoint()
    return edges.join(smallest, edges["u"] == smallest["_u"]).select("u", "v", "m")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node it reaches, itself included.

    Nodes are bigints. Null ends, loops and repeated edges are allowed; a
    node with no edge to another one is its own component. Rounds go on until
    nothing changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    alone = pairs.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"), F.col("u").alias("component"))
    stars = pairs.where(F.col("u") != F.col("v"))
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _star(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        # A node's smallest neighbour stays its own; the others move to it.
        smaller = _star(larger).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        stars = smaller.distinct().checkpoint()
        before, now = now, _fingerprint(stars)
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
