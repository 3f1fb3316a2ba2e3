"""Clusters integer vectors around centroids, with most distances ruled out by bounds.

A few vectors serve as pivots and span a simplex. The distances of any vector to the pivots, measured once
and kept beside it, fix where it would stand above that simplex: its apex coordinates, as many as there are pivots.
The distance between two apexes is a lower bound for the distance of the two vectors, and with one apex mirrored
below the simplex it is an upper bound. In every round a centroid whose lower bound lies above another's upper bound
is out; only what is left is compared exactly, in integers.

Each task adds up its vectors per cluster, so a round moves a few sums per task and the driver sees one row per
component of a centroid.

Vectors with another number of components, or with missing or non-finite ones, are left out. Repeated rows and equal
vectors count as often as they occur. Fewer vectors than centroids give fewer centroids, and an empty table gives no rows.
Components beyond 2**31 and distances that no long can hold raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm.joins import stored

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# A pivot must stand this far above the simplex of those before it, as a share of its distance to the first.
LEAST_HEIGHT = 0.1
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Simplex:
    """The simplex of pivots: turns squared distances to them into apex coordinates."""

    def __init__(self, candidates: np.ndarray):
        self.pivots, self.inverse, self.norms = candidates[:1], np.zeros((0, 0)), np.zeros(0)
        corners = np.zeros((0, 0))
        for pivot in candidates[1:]:
            away = squared(self.pivots, pivot[None])
            apex = self.apexes(away)[0]
            if apex[-1] > LEAST_HEIGHT * np.sqrt(away[0, 0]):
                corners = np.block([[corners, np.zeros((len(corners), 1))], [apex[None]]])
                self.inverse = np.linalg.inv(corners)
                self.norms = np.append(self.norms, away[0, 0])
                self.pivots = np.vstack([self.pivots, pivot])

    def apexes(self, away: np.ndarray) -> np.ndarray:
        first = away[:, :1].astype(float)
        base = ((first + self.norms - away[:, 1:]) / 2) @ self.inverse.T
        height = np.sqrt(np.maximum(0, first[:, 0] - (base**2).sum(axis=1)))
        return np.column_stack([base, height])


def squared(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every point."""
    found = np.empty((len(vectors), len(points)), dtype=np.int64)
    for k, point in enumerate(points):
        found[:, k] = exact(vectors, point)
    return found


def exact(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    # Sums that fit a long come out right even if a part of them has wrapped around.
    if len(apart) and np.abs(apart).max() >= 1 << 27 and (apart.astype(float) ** 2).sum(axis=1).max() >= 2**63:
        raise ValueError("a squared distance is too large for a long")
    return np.einsum("ij,ij->i", apart, apart)


def candidates(simplex: Simplex, away: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be the nearest of each vector, by the bounds alone."""
    mine, theirs = simplex.apexes(away), simplex.apexes(squared(simplex.pivots, centroids))
    lower = (mine**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1) - 2 * mine @ theirs.T
    upper = lower + 4 * mine[:, -1:] * theirs[:, -1]
    # Covers the rounding of the coordinates.
    slack = 1 + 1e-6 * (away[:, :1] + float((theirs**2).sum(axis=1).max()))
    return lower <= upper.min(axis=1)[:, None] + slack


def nearest(simplex: Simplex, vectors: np.ndarray, away: np.ndarray, centroids: np.ndarray, measure: bool) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one on ties, and its squared distance.

    Unless ``measure`` is set, vectors with a single candidate are not compared and get no distance.
    """
    possible = candidates(simplex, away, centroids)
    cluster, best = possible.argmax(axis=1), np.full(len(vectors), np.iinfo(np.int64).max)
    open_rows = np.ones(len(vectors), dtype=bool) if measure else possible.sum(axis=1) > 1
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k] & open_rows)
        found = exact(vectors[rows], centroid)
        closer = found < best[rows]
        cluster[rows[closer]], best[rows[closer]] = k, found[closer]
    return cluster, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole(values: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * values.astype(float))
    if scaled.size and np.abs(scaled).max() > 1 << 31:
        raise ValueError("a component is too large")
    return scaled.astype(np.int64)


def with_pivot_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole(matrix(batch.column(1), DIMENSIONS))
            away = squared(simplex.pivots, numbers)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[
                pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1], part.ravel()) for part in (numbers, away)
            ]], ["vec_id", "components", "away"])

    return vectors.mapInArrow(run, "vec_id long, components array<long>, away array<long>")


def moved_centroids(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """One round: every centroid becomes the floor of the mean of the vectors nearest to it; without any it stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            numbers, away = matrix(batch.column(0), DIMENSIONS), matrix(batch.column(1), len(simplex.pivots))
            cluster, _ = nearest(simplex, numbers, away, centroids, measure=False)
            counts += np.bincount(cluster, minlength=len(centroids))
            for k in range(len(centroids)):
                sums[k] += numbers[cluster == k].sum(axis=0)
        places = np.indices(centroids.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (places[0].ravel(), places[1].ravel(), sums.ravel(), counts.repeat(DIMENSIONS))], ["cluster", "place", "total", "members"]
        )

    parts = vectors.select("components", "away").mapInArrow(run, "cluster int, place int, total long, members long")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(total, F.sum("members").alias("members")).where("members > 0").collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["members"]
    return moved


def assigned(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, away = matrix(batch.column(1), DIMENSIONS), matrix(batch.column(2), len(simplex.pivots))
            cluster, distance = nearest(simplex, numbers, away, centroids, measure=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def clustered(embeddings: DataFrame) -> DataFrame:
    """Every usable vector with its cluster, its squared distance and the sums of these.

    The first centroids are the vectors whose ids have the smallest salted hashes.
    """
    spark = embeddings.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where((F.size("embedding") == DIMENSIONS) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "embedding").limit(CLUSTERS).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = whole(np.array([row["embedding"] for row in first]))
    simplex = Simplex(centroids)
    vectors = stored(with_pivot_distances(usable, simplex), "vectors")
    for _ in range(ROUNDS):
        centroids = moved_centroids(vectors, simplex, centroids)
    rows = stored(assigned(vectors, simplex, centroids), "clustered-vectors")
    inertia = {row["cluster"]: row["sum"] for row in rows.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k in sorted(inertia)
    ]
    # One row per centroid.
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(named), "cluster").select(*[field.split()[0] for field in RESULT.split(", ")])
