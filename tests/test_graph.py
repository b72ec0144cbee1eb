"""Graph jobs against reference SQL and the small insertion log."""

from __future__ import annotations

import pytest

from civitas.operators import graph as G
from civitas.plans import graphs as gp
from tests.compare import assert_same

CASES = [
    (gp.all_vertices, gp.ALL_VERTICES_SQL),
    (gp.directed_edges, gp.DIRECTED_EDGES_SQL),
    (gp.undirected_edges, gp.UNDIRECTED_EDGES_SQL),
    (gp.parent_lists, gp.PARENT_LISTS_SQL),
    (gp.neighbor_lists, gp.NEIGHBOR_LISTS_SQL),
    (gp.lookup_vertices, gp.LOOKUP_VERTICES_SQL),
    (gp.graph_tables, gp.GRAPH_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_sorted_edges_order(spark, sf001):
    assert_same(gp.sorted_edges(spark, sf001), sf001, gp.SORTED_EDGES_SQL, ordered=True)


@pytest.fixture()
def small(spark):
    log = spark.createDataFrame(
        [(1, "c", "b", 5.0), (2, "a", "b", None), (3, "c", "b", 9.0), (4, "b", "a", 7.0), (5, "c", "c", 2.0)],
        "edge_seq long, src string, dst string, weight double")
    declared = spark.createDataFrame([("z",)], "vertex string")
    return log, declared


def test_small_graph(spark, small):
    log, declared = small
    verts = G.vertices(log, declared)
    assert sorted(r.vertex for r in verts.collect()) == ["a", "b", "c", "z"]
    d = G.directed_edges(log)
    assert sorted((r.src, r.dst, r.weight) for r in d.collect()) == [
        ("a", "b", 1.0), ("b", "a", 7.0), ("c", "b", 5.0), ("c", "c", 2.0)]
    u = G.undirected_edges(log)
    assert sorted((r.u, r.v, r.weight) for r in u.collect()) == [("a", "b", 1.0), ("b", "c", 5.0), ("c", "c", 2.0)]
    parents = {r.vertex: list(r.parents) for r in G.parent_lists(verts, d).collect()}
    assert parents == {"a": ["b"], "b": ["c", "a"], "c": ["c"], "z": []}
    nbrs = {r.vertex: list(r.neighbors) for r in G.neighbor_lists(verts, u).collect()}
    assert nbrs == {"a": ["b"], "b": ["c", "a"], "c": ["b", "c"], "z": []}


def test_undirected_ignores_direction(spark, small):
    log, _ = small
    flipped = log.selectExpr("edge_seq", "dst AS src", "src AS dst", "weight")
    a = sorted(tuple(r) for r in G.undirected_edges(log).collect())
    b = sorted(tuple(r) for r in G.undirected_edges(flipped).collect())
    assert a == b


def test_lookup_unknown_names(spark, small):
    log, declared = small
    verts = G.vertices(log, declared)
    names = spark.createDataFrame([("b",), ("B",), ("b",), ("z",)], "name string")
    got = {r.name: (r.found, r.n_parents) for r in G.lookup(names, verts, G.directed_edges(log)).collect()}
    assert got == {"b": (True, 2), "B": (False, None), "z": (True, 0)}
