"""Cluster integer vectors around centroids, with an equal-average equal-variance search for the nearest one.

Centroids are kept sorted by the sum of their components.  The search for a
vector starts where its own sum would stand and moves outward.  For the sums
``S`` and the norms ``V`` of what is left of a vector and a centroid once their means
are taken away, the squared distance is at least ``(S - S')**2 / d + (V - V')**2``:
the first term alone ends the search on a side, both together reject a centroid
without a look at its components.  Only the others are measured, in exact integers.

Each round is one pass over the vectors.  Tasks send one row of sums per centroid;
what reaches the driver is the centroids themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import materialize, read_table

DIMENSION, SCALE = 64, 1024
CENTROIDS, ROUNDS, SALT = 8, 10, "3:"
#: Components stay within this range, so that squared distances fit 64 bits.
MOST = 1 << 26
VECTORS_AT_ONCE = 4096


class NearestCentroid:
    """Exact nearest centroid of many vectors at a time; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.order], sums[self.order].astype(float)
        self.norms = self.spread(self.centroids)

    @staticmethod
    def spread(vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector after its mean is taken away."""
        return np.sqrt(((vectors - vectors.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """(centroid number, squared distance) of each vector, and how many distances were measured."""
        n, d = vectors.shape
        sums, norms = vectors.sum(axis=1).astype(float), self.spread(vectors)
        number, distance = np.full(n, len(self.order)), np.full(n, np.iinfo(np.int64).max)
        measured, up = 0, np.searchsorted(self.sums, sums)
        sides = [[up, 1, np.arange(n)], [up - 1, -1, np.arange(n)]]
        while any(len(open_) for _, _, open_ in sides):
            for side in sides:
                place, move, open_ = side
                open_ = open_[(place[open_] >= 0) & (place[open_] < len(self.order))]
                at = place[open_]
                # A little slack covers the rounding of the bounds: they only ever let more through.
                slack = distance[open_] * (1 + 1e-9) + 1
                apart = (sums[open_] - self.sums[at]) ** 2 / d
                near = apart <= slack
                open_, at, slack, apart = open_[near], at[near], slack[near], apart[near]
                likely = apart + (norms[open_] - self.norms[at]) ** 2 <= slack
                rows, chosen = open_[likely], at[likely]
                exact = ((vectors[rows] - self.centroids[chosen]) ** 2).sum(axis=1)
                measured += len(rows)
                better = (exact < distance[rows]) | ((exact == distance[rows]) & (self.order[chosen] < number[rows]))
                distance[rows[better]], number[rows[better]] = exact[better], self.order[chosen[better]]
                place[open_] += move
                side[2] = open_
        return number, distance, measured


def integer_vectors(vectors: DataFrame, dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` (little-endian int32 components, floor of ``scale`` times ``embedding``).

    Rows without exactly ``dimension`` finite components are left out.
    """
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            whole = np.clip(np.floor(scale * parts), -MOST, MOST - 1).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in whole], pa.binary())],
                                             ["vec_id", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.coalesce((F.size("embedding") == dimension) & finite, F.lit(False))))
    return kept.mapInArrow(scaled, "vec_id long, vector binary")


def _components(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimension).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, the number of its nearest centroid (``cluster``) and the squared ``distance`` to it."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        for batch in batches:
            for part in (batch.slice(at, VECTORS_AT_ONCE) for at in range(0, batch.num_rows, VECTORS_AT_ONCE)):
                number, distance, _ = search(_components(part.column("vector"), centroids.shape[1]))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(nearest, "vec_id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    d = centroids.shape[1]
    names = [f"sum_{i}" for i in range(d)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, total = NearestCentroid(centroids), np.zeros((len(centroids), d + 1), np.int64)
        for batch in batches:
            for part in (batch.slice(at, VECTORS_AT_ONCE) for at in range(0, batch.num_rows, VECTORS_AT_ONCE)):
                values = _components(part.column("vector"), d)
                number, _, _ = search(values)
                for cluster in np.unique(number):
                    own = number == cluster
                    total[cluster] += [own.sum(), *values[own].sum(axis=0)]
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, total[used].T)], ["cluster", "n", *names])

    # The sums of all tasks may pass 64 bits.
    totals = (vectors.mapInArrow(sums, ", ".join(["cluster int", "n long", *(f"{name} long" for name in names)]))
              .groupBy("cluster").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *names))))
    centroids = centroids.copy()
    for row in totals.collect():  # one row per centroid
        centroids[row.cluster] = [int(row[name]) // int(row.n) for name in names]
    return centroids


def cluster_vectors(spark: SparkSession, vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS,
                    dimension: int = DIMENSION, scale: int = SCALE, salt: str = SALT) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (``vec_id``, ``embedding``) to ``count`` centroids; returns the assignment and the centroids.

    Starting centroids are the vectors with the least SHA-256 of ``salt`` and
    their id, so reruns agree; vectors without an id start none.  Fewer vectors than
    centroids give fewer centroids, none at all an empty assignment.  Rows with equal
    ids count one by one; other columns are not kept.
    """
    vectors = materialize(spark, integer_vectors(vectors, dimension, scale), "integer_vectors")
    hashed = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    starts = vectors.where("vec_id is not null").orderBy(hashed, "vector").limit(count).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in starts], np.int64).reshape(-1, dimension)
    if len(centroids):
        for _ in range(rounds):
            after = moved(vectors, centroids)
            if np.array_equal(after, centroids):
                break  # every later round would repeat this one
            centroids = after
    else:
        vectors = vectors.limit(0)
    return assign(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, its squared distance, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(spark, read_table(spark, sf_dir, "embeddings"))
    assigned = materialize(spark, assigned, "vector_clusters")
    inertia = {r.cluster: int(r.total) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    return assigned.join(F.broadcast(about), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
