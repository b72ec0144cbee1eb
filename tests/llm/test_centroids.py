"""Clusters of vectors against plain all-distances clustering with Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from civitas.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, count=C.CENTROIDS, rounds=C.ROUNDS):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in starts[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))[::-1]
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[0]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted(((i, *nearest(v)) for i, v in kept), key=str), centres


def made_up(n=300):
    """Vectors around a few centres, repeated ones, and rows that must be left out."""
    draw = np.random.default_rng(4)
    around = draw.normal(size=(5, 64))
    rows = [(i, (around[i % 5] * 0.2 + draw.normal(size=64) * 0.15).tolist(), "x") for i in range(n)]
    rows += [(n + i, rows[7][1], None) for i in range(40)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [0.5] * 63 + [math.inf]]
    return rows + [(900 + i, v, "odd") for i, v in enumerate(odd)] + [(None, rows[3][1], "no id"), (5, rows[4][1], "same id")]


def test_clusters(spark):
    rows = made_up()
    want, centres = plain(rows)
    got, found = C.cluster_vectors(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert found.tolist() == centres


def test_search_is_exact_and_skips_centroids():
    draw = np.random.default_rng(1)
    centres = draw.integers(-300, 300, (200, 64)) + draw.integers(-400, 400, (200, 1))
    centres[50] = centres[20]  # equal centroids: the smaller number wins
    vectors = np.concatenate([centres[draw.integers(0, 200, 500)] + draw.integers(-40, 40, (500, 64)), centres[:60]])
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    number, distance, measured = C.NearestCentroid(centres)(vectors)
    assert number.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()
    assert measured < distances.size / 4


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 63, None)], [(1, [0.5] * 64, None), (2, [1e30] * 64, None)]])
def test_few_vectors(spark, rows):
    got, found = C.cluster_vectors(spark, spark.createDataFrame(rows, SCHEMA))
    kept = [r for r in rows if len(r[1]) == 64]
    assert got.count() == len(kept) == len(found) and all(r.distance == 0 for r in got.collect())


def test_whole_table(spark, data_root):
    """The job on a folder of tables: sums of distances agree with the rows, whatever the table holds."""
    from civitas.llm.centroids import embedding_clusters
    for name in ("sf0.001", "odd"):
        rows = embedding_clusters(spark, f"{data_root}/{name}").collect()
        table = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").collect()
        want, centres = plain([(r.vec_id, r.embedding) for r in table])
        assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == want
        for r in rows:
            assert r.inertia == sum(x.distance for x in rows)
            assert r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster)
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
