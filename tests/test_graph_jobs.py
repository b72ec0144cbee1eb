"""Distances against Dijkstra's algorithm; streamed lists against the batch build, whatever the order of arrival."""

from __future__ import annotations

import heapq
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from civitas.operators.paths import distances
from civitas.plans import graphs
from civitas.streaming import jobs


def dijkstra(vertices, edges, source):
    out, after = {}, defaultdict(list)
    for a, b, w in edges:
        if w is not None and w >= 0:
            after[a].append((b, w))
    queue = [(0.0, source)] if source in vertices else []
    while queue:
        d, v = heapq.heappop(queue)
        if v not in out:
            out[v] = d
            for b, w in after[v]:
                heapq.heappush(queue, (d + w, b))
    return {v: out.get(v) for v in vertices}


@pytest.mark.parametrize("name,source", [("sf0.01", "ST-HUB-01"), ("odd", "ST-HUB-01"), ("odd", "no such vertex")])
def test_distances(spark, data_root, name, source):
    folder = f"{data_root}/{name}"
    vertices = {r.vertex for r in graphs.all_vertices(spark, folder).collect()}
    edges = [(r.src, r.dst, r.weight) for r in graphs.directed_edges(spark, folder).collect()]
    want = dijkstra(vertices, edges, source)
    got = {r.vertex: r.distance for r in graphs.vertex_distances(spark, folder, source).collect()}
    assert got.keys() == want.keys()
    assert all(got[v] == (None if d is None else pytest.approx(d, rel=1e-12)) for v, d in want.items())


def test_odd_weights(spark):
    edges = [("a", "b", 5.0), ("a", "c", 1.0), ("c", "b", 0.0), ("b", "c", 0.0), ("a", "d", -1.0), ("b", "e", math.nan), ("b", "f", math.inf),
             ("a", "a", 2.0), ("g", "a", 1.0), ("a", "h", None)]
    vertices = spark.createDataFrame([(v,) for v in "abcdefgh"], "vertex string")
    got = {r.vertex: r.distance for r in distances(spark, vertices, spark.createDataFrame(edges, "src string, dst string, weight double"), "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": None, "e": None, "f": math.inf, "g": None, "h": None}


@pytest.mark.parametrize("name,seed", [("sf0.01", 1), ("odd", 2)])
def test_lists_in_any_order(spark, data_root, tmp_path, name, seed):
    """Shuffled insertions arrive in five files; the job stops after two, fails once in a later batch and goes on."""
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    folder = f"{base}/graph_edges.parquet"
    os.makedirs(folder)
    os.symlink(f"{data_root}/{name}/graph_vertices.parquet", f"{base}/graph_vertices.parquet")
    table = pq.read_table(f"{data_root}/{name}/graph_edges.parquet")
    table = table.take(np.random.default_rng(seed).permutation(table.num_rows))
    cuts = [0, 1, table.num_rows // 3, table.num_rows // 2, table.num_rows - 3, table.num_rows]

    def arrive(files):
        for i in files:
            pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{folder}/part-{i}.parquet")
    arrive([0, 1])
    jobs.stream_graph_tables(spark, base, out, max_files_per_trigger=1)
    arrive([2, 3, 4])

    def fail(batch_id):
        if batch_id == 3:
            raise RuntimeError("injected failure")
    with pytest.raises(Exception):
        jobs.stream_graph_tables(spark, base, out, max_files_per_trigger=1, on_batch=fail)
    got = jobs.stream_graph_tables(spark, base, out, max_files_per_trigger=1).collect()
    source = f"{data_root}/{name}"
    parents = {r.vertex: r.parents for r in graphs.parent_lists(spark, source).collect()}
    neighbors = {r.vertex: r.neighbors for r in graphs.neighbor_lists(spark, source).collect()}
    assert len(got) == len(parents)
    assert {r.vertex: (r.parents, r.neighbors) for r in got} == {v: (parents[v], neighbors[v]) for v in parents}
