"""Connected components of an edge table by randomised contraction.

In each round every node joins the neighbour (or itself) with the least hash of
that round, and the edges are redrawn between the nodes that are left.  A fresh
hash per round keeps long chains from shrinking by one node at a time, so the
number of rounds grows with the logarithm of the input; no group is ever
collected, and each round's tables are written, so lost executors cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``, both long); nodes share a root iff connected."""
    edges = materialize(spark, edges.where("a <> b").select("a", "b").distinct(), "component_edges")
    rounds = []
    while not edges.isEmpty():
        def order(node):
            return F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("hash"), F.col(node).alias("node"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        joined = materialize(spark, least.select(F.col("a").alias("node"), F.least("near", order("a"))["node"].alias("root")),
                             "component_roots")
        rounds.append(joined)
        edges = (edges.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
                 .where("to_a <> to_b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        edges = materialize(spark, edges, "component_edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = roots.toDF("root", "end")
        roots = earlier.join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root"))
    return roots
