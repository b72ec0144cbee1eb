"""Graph build jobs over the edge-insertion log and the declared vertices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import graph as G
from civitas.operators.paths import distances
from civitas.session import fresh_dir
from civitas.sources.tables import read_table, write_table


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_edges").select("edge_seq", "src", "dst", "weight")


def _vertices(spark: SparkSession, base: str) -> DataFrame:
    return G.vertices(_edges(spark, base), read_table(spark, base, "graph_vertices").select("vertex"))


def all_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Declared vertices plus every edge endpoint, once each."""
    return _vertices(spark, base)


def directed_edges(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated directed edges; the first insertion's weight wins."""
    return G.directed_edges(_edges(spark, base))


def undirected_edges(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated undirected edges, smaller name first; the first insertion's weight wins."""
    return G.undirected_edges(_edges(spark, base))


def parent_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its parents in first-insertion order."""
    return G.parent_lists(_vertices(spark, base), G.directed_edges(_edges(spark, base)))


def neighbor_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its undirected neighbours in first-insertion order."""
    return G.neighbor_lists(_vertices(spark, base), G.undirected_edges(_edges(spark, base)))


def default_lookup_names(spark: SparkSession, base: str) -> DataFrame:
    """Names to look up when none are given: each declared name and its lower-cased spelling.

    Lower-cased spellings of upper-case names are usually not vertices, so the
    batch exercises both found and unknown names.
    """
    declared = read_table(spark, base, "graph_vertices").select(F.col("vertex").alias("name"))
    return declared.unionByName(declared.select(F.lower("name").alias("name")))


def lookup_vertices(spark: SparkSession, base: str, names: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Look up a batch of names: found, and the number of parents when found."""
    if names is None:
        batch = default_lookup_names(spark, base)
    elif isinstance(names, DataFrame):
        batch = names
    else:
        batch = spark.createDataFrame([(n,) for n in names], "name string")
    verts = _vertices(spark, base)
    return G.lookup(batch, verts, G.directed_edges(_edges(spark, base)))


def sorted_edges(spark: SparkSession, base: str) -> DataFrame:
    """Directed edges ordered by source, then destination (code-point order)."""
    return G.directed_edges(_edges(spark, base)).orderBy("src", "dst").select("src", "dst", "weight")


def graph_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex, directed, undirected, parent and neighbour tables; report their row counts.

    The edge aggregates are written first and the adjacency lists are built
    from the written tables, so the raw log is aggregated once per kind.
    """
    out_dir = out_dir or fresh_dir(spark, "graph_tables")
    edges = _edges(spark, base)
    paths = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        paths[name] = write_table(df, f"{out_dir}/{name}")
        return spark.read.parquet(paths[name])

    verts = put("all_vertices", G.vertices(edges, read_table(spark, base, "graph_vertices").select("vertex")))
    directed = put("directed_edges", G.directed_edges(edges))
    undirected = put("undirected_edges", G.undirected_edges(edges))
    put("parent_lists", G.parent_lists(verts, directed))
    put("neighbor_lists", G.neighbor_lists(verts, undirected))
    counts = [spark.read.parquet(p).groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").alias("rows"))
              for n, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def vertex_distances(spark: SparkSession, base: str, source: str = "ST-HUB-01") -> DataFrame:
    """Least total edge weight from ``source`` to every vertex along the directed edges; null where no path leads."""
    return distances(spark, _vertices(spark, base), G.directed_edges(_edges(spark, base)), source)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ALL_VERTICES_SQL = """
SELECT vertex FROM graph_vertices WHERE vertex IS NOT NULL
UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges
"""

DIRECTED_EDGES_SQL = """
SELECT src, dst, arg_min(coalesce(weight, 1.0), edge_seq) AS weight, min(edge_seq) AS first_seq
FROM graph_edges GROUP BY src, dst
"""

UNDIRECTED_EDGES_SQL = """
SELECT u, v, arg_min(coalesce(weight, 1.0), edge_seq) AS weight, min(edge_seq) AS first_seq
FROM (SELECT least(src, dst) AS u, greatest(src, dst) AS v, weight, edge_seq FROM graph_edges)
GROUP BY u, v
"""

PARENT_LISTS_SQL = f"""
WITH v AS ({ALL_VERTICES_SQL}), d AS ({DIRECTED_EDGES_SQL}),
l AS (SELECT dst, list(src ORDER BY first_seq) AS parents FROM d GROUP BY dst)
SELECT v.vertex, coalesce(l.parents, []::VARCHAR[]) AS parents FROM v LEFT JOIN l ON v.vertex = l.dst
"""

NEIGHBOR_LISTS_SQL = f"""
WITH v AS ({ALL_VERTICES_SQL}), e AS ({UNDIRECTED_EDGES_SQL}),
p AS (SELECT u AS x, v AS y, first_seq FROM e UNION ALL SELECT v, u, first_seq FROM e WHERE u <> v),
l AS (SELECT x, list(y ORDER BY first_seq) AS neighbors FROM p GROUP BY x)
SELECT v.vertex, coalesce(l.neighbors, []::VARCHAR[]) AS neighbors FROM v LEFT JOIN l ON v.vertex = l.x
"""

LOOKUP_VERTICES_SQL = f"""
WITH n AS (SELECT DISTINCT name FROM (SELECT vertex AS name FROM graph_vertices
                                      UNION ALL SELECT lower(vertex) FROM graph_vertices)),
p AS ({PARENT_LISTS_SQL})
SELECT n.name, p.vertex IS NOT NULL AS found, CAST(len(p.parents) AS INTEGER) AS n_parents
FROM n LEFT JOIN p ON n.name = p.vertex
"""

SORTED_EDGES_SQL = f"""
SELECT src, dst, weight FROM ({DIRECTED_EDGES_SQL}) ORDER BY src COLLATE "C", dst COLLATE "C"
"""

GRAPH_TABLES_SQL = f"""
SELECT 'all_vertices' AS table_name, count(*) AS rows FROM ({ALL_VERTICES_SQL})
UNION ALL SELECT 'directed_edges', count(*) FROM ({DIRECTED_EDGES_SQL})
UNION ALL SELECT 'undirected_edges', count(*) FROM ({UNDIRECTED_EDGES_SQL})
UNION ALL SELECT 'parent_lists', count(*) FROM ({ALL_VERTICES_SQL})
UNION ALL SELECT 'neighbor_lists', count(*) FROM ({ALL_VERTICES_SQL})
"""
