"""Centroid clustering in exact integers, with centroids ruled out by distances to a few pivots.

The distances from a vector to n pivots place it in n dimensions: as the apex of a simplex whose base
is formed by the pivots. Distances between such apexes bound the real distance from below, and from
above when one apex is mirrored. They are computed once. In each round, a vector is compared in full
only with centroids whose lower bound is within the smallest upper bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

#: Pivots that place the vectors; more of them give tighter bounds and longer apexes.
PIVOTS = 12
#: Largest integer component, so that squared distances fit in 64 bits up to 64 components.
LARGEST = 1 << 27
#: Rows compared with the centroids at a time.
BLOCK = 1024


def integer_vectors(vectors: DataFrame, column: str, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``q``, each component x as floor(scale * x).

    Vectors of another length, with a null or with a non-finite component are left out, and so are
    those beyond ``LARGEST``, whose distances don't fit in 64 bits.
    """
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.filter((F.size(column) == components) & fits)
    return kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.cast("array<int>").alias("q"))


def first_centroids(rows: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id; a null id comes last, equal ids go by components."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(hashed.asc_nulls_last(), "q").limit(count).collect()
    return np.array([r.q for r in first], np.int64)


class Simplex:
    """Places vectors by their distances to pivots."""

    def __init__(self, candidates: np.ndarray, pivots: int):
        """Takes the candidate farthest from the pivots' span as the next pivot, as long as one is off it."""
        points = candidates.astype(float)
        chosen, rest = [0], points - points[0]
        while len(chosen) < pivots:
            heights = np.einsum("ij,ij->i", rest, rest)
            far = int(heights.argmax())
            if len(chosen) == 1:
                widest = heights[far]
            if heights[far] <= 1e-4 * widest or heights[far] == 0:
                break
            chosen.append(far)
            axis = rest[far] / np.sqrt(heights[far])
            rest = rest - np.outer(rest @ axis, axis)
        self.pivots = points[chosen]
        base = self.pivots[1:] - self.pivots[0]
        self.squares = (base**2).sum(axis=1)
        self.solve = np.linalg.inv(np.linalg.cholesky(base @ base.T)) if len(base) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' span, then the height above it."""
        x = vectors.astype(float)
        distances = np.stack([((x - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1)
        along = (distances[:, :1] - distances[:, 1:] + self.squares) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(distances[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, placed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one in a tie) and squared distance, per vector."""
    along = ((apexes[:, None, :-1] - placed[None, :, :-1]) ** 2).sum(axis=2)
    lower = along + (apexes[:, None, -1] - placed[None, :, -1]) ** 2
    upper = along + (apexes[:, None, -1] + placed[None, :, -1]) ** 2
    # Far more than what rounding can add to a bound.
    slack = 1e-6 * ((apexes**2).sum(axis=1) + (placed**2).sum(axis=1).max() + 1)
    row, centroid = np.nonzero(lower <= (upper.min(axis=1) + slack)[:, None])
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(found)), found]


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with its integer vectors and apexes."""
    for start in range(0, batch.num_rows, BLOCK):
        part = batch.slice(start, BLOCK)
        values = [part.column(c).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) for c in ("q", "apex")]
        yield part, values[0].astype(np.int64), values[1]


def placing(simplex: Simplex) -> Callable:
    """Adds every vector's apex."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                apexes = simplex.apexes(part.column("q").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1))
                lists = pa.array(list(apexes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["vec_id", "q", "apex"])

    return run


def summing(centroids: np.ndarray, placed: np.ndarray) -> Callable:
    """Per task and centroid: how many vectors are nearest to it, and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, vectors, apexes in blocks(batch):
                found, _ = nearest(vectors, apexes, centroids, placed)
                counts += np.bincount(found, minlength=len(centroids))
                np.add.at(sums, found, vectors)
        held = np.flatnonzero(counts)
        columns = [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    return run


def assigning(centroids: np.ndarray, placed: np.ndarray) -> Callable:
    """Each vector's nearest centroid and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors, apexes in blocks(batch):
                found, distance = nearest(vectors, apexes, centroids, placed)
                columns = [part.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def cluster(
    vectors: DataFrame, count: int = 40, rounds: int = 5, column: str = "embedding", components: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every kept vector, and the final centroids.

    Only ``count`` centroids and their sums, never vectors, come together in one place. Repeated rows
    count each, and fewer vectors than ``count`` give fewer clusters. Without any kept vector the
    result is empty. Other columns of ``vectors`` are ignored. For kept vectors see ``integer_vectors``.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, column, components, scale)
    centroids = first_centroids(rows, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids
    simplex = Simplex(centroids, PIVOTS)
    rows = staged(rows.mapInArrow(placing(simplex), "vec_id bigint, q array<int>, apex array<double>"), "placed-vectors")
    for _ in range(rounds):
        parts = rows.mapInArrow(summing(centroids, simplex.apexes(centroids)), "cluster int, n bigint, sums array<bigint>")
        total = lambda i: F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)"))
        sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[total(i) for i in range(components)]).alias("sums"))
        for found in sums.collect():
            centroids[found.cluster] = [int(s) // found.n for s in found.sums]
    assigned = rows.mapInArrow(assigning(centroids, simplex.apexes(centroids)), "vec_id bigint, cluster int, distance bigint")
    return assigned, centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds ``cluster_inertia``, ``inertia`` and ``centroid_sha256``; sums beyond 64 bits are null."""
    assigned = staged(assigned, "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    fitting = lambda total: int(total) if total < 1 << 63 else None
    whole = fitting(sum(r.inertia for r in sums))
    digest = lambda number: hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest()
    about = [(r.cluster, fitting(r.inertia), whole, digest(r.cluster)) for r in sums]
    about = assigned.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    joined = assigned.join(F.broadcast(about), "cluster")  # one row per centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Forty clusters of all embeddings after five rounds."""
    return with_inertia(*cluster(spark.read.parquet(f"{tables}/embeddings.parquet")))
