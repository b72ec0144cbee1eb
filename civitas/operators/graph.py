"""Graph tables from an ordered log of edge insertions.

An insertion log ``(seq, src, dst, weight)`` becomes deduplicated directed and
undirected edge tables (the first insertion of a pair fixes its weight), a
vertex table and per-vertex adjacency lists ordered by first insertion.  All
steps are hash aggregates on the pair or vertex key; first-insertion wins is a
``min_by`` on the sequence number, which combines map-side, so a pair inserted
millions of times ships one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WEIGHT = 1.0


def vertices(edges: DataFrame, declared: DataFrame | None = None, src: str = "src", dst: str = "dst",
             name: str = "vertex") -> DataFrame:
    """Every declared vertex and every edge endpoint, once each (names compared exactly)."""
    parts = [edges.select(F.col(src).alias(name)), edges.select(F.col(dst).alias(name))]
    if declared is not None:
        parts.append(declared.select(F.col(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col(name).isNotNull()).distinct()


def _first_insertion(df: DataFrame, a: str, b: str, seq: str, weight: str) -> DataFrame:
    w = F.coalesce(F.col(weight).cast("double"), F.lit(DEFAULT_WEIGHT))
    return df.groupBy(a, b).agg(
        F.min_by(w, F.col(seq)).alias("weight"), F.min(F.col(seq)).alias("first_seq"))


def directed_edges(log: DataFrame, src: str = "src", dst: str = "dst", seq: str = "edge_seq",
                   weight: str = "weight") -> DataFrame:
    """One edge per ordered pair: src, dst, weight of its first insertion (null means 1.0), first_seq."""
    e = log.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(seq).alias("seq"),
                   F.col(weight).alias("w"))
    return _first_insertion(e, "src", "dst", "seq", "w")


def undirected_edges(log: DataFrame, src: str = "src", dst: str = "dst", seq: str = "edge_seq",
                     weight: str = "weight") -> DataFrame:
    """One edge per unordered pair, smaller name (code-point order) first as ``u``."""
    e = log.select(F.least(F.col(src), F.col(dst)).alias("u"), F.greatest(F.col(src), F.col(dst)).alias("v"),
                   F.col(seq).alias("seq"), F.col(weight).alias("w"))
    return _first_insertion(e, "u", "v", "seq", "w")


def _ordered_lists(all_vertices: DataFrame, pairs: DataFrame, name: str, out: str) -> DataFrame:
    """Per vertex, the ``other`` values of ``pairs(vertex, other, seq)`` ordered by seq; empty when none."""
    lists = pairs.groupBy("vertex").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "other"))), lambda s: s["other"]).alias(out))
    joined = all_vertices.join(lists, all_vertices[name] == lists["vertex"], "left")
    return joined.select(all_vertices[name].alias("vertex"),
                         F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out))


def parent_lists(all_vertices: DataFrame, directed: DataFrame) -> DataFrame:
    """Per vertex, the sources of its incoming directed edges in first-insertion order."""
    pairs = directed.select(F.col("dst").alias("vertex"), F.col("src").alias("other"), F.col("first_seq").alias("seq"))
    return _ordered_lists(all_vertices, pairs, "vertex", "parents")


def neighbor_lists(all_vertices: DataFrame, undirected: DataFrame) -> DataFrame:
    """Per vertex, the other endpoint of every undirected edge touching it, by first insertion.

    A self-loop lists the vertex itself once.
    """
    fwd = undirected.select(F.col("u").alias("vertex"), F.col("v").alias("other"), F.col("first_seq").alias("seq"))
    back = undirected.filter(F.col("u") != F.col("v")).select(
        F.col("v").alias("vertex"), F.col("u").alias("other"), F.col("first_seq").alias("seq"))
    return _ordered_lists(all_vertices, fwd.unionByName(back), "vertex", "neighbors")


def lookup(names: DataFrame, all_vertices: DataFrame, directed: DataFrame, name: str = "name") -> DataFrame:
    """For each distinct name: found (exact match) and the number of its parents (null when not found)."""
    distinct = names.select(F.col(name).alias("name")).distinct()
    # Directed edges are distinct, so a vertex has as many parents as incoming edges.
    incoming = directed.groupBy(F.col("dst").alias("vertex")).agg(F.count("*").alias("n"))
    known = all_vertices.select("vertex").join(incoming, "vertex", "left").select(
        "vertex", F.coalesce("n", F.lit(0)).alias("n_parents"))
    j = distinct.join(known, distinct["name"] == known["vertex"], "left")
    return j.select("name", F.col("vertex").isNotNull().alias("found"), F.col("n_parents").cast("int"))
