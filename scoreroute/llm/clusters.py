"""Cluster vectors around centroids, skipping centroids that Ptolemy's inequality proves too far.

For a vector x, a centroid c and two pivots p, q: d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|. The pivots are the first
centroids and stay fixed, so each vector's distances to them are computed once and stored beside it. In every round they give lower bounds
on its distances to all centroids. The centroid with the lowest bound is measured first, and then only those whose bound, rounded
down, does not exceed that distance.

All coordinates are integers, so distances, sums and means are exact and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.storage import ensure_checkpoint_dir

#: Larger coordinates could not be told from overflow in a squared distance of 64 bits.
LARGEST = 1 << 27
#: Far above the rounding error of the bounds' few multiplications.
SLACK = 1e-12
ROWS = 4096


def whole_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``dims`` integers from a list column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def squared(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.square(x - c).sum(axis=-1)


class Bounds:
    """Lower bounds on the distances between vectors and centroids, from both sides' distances to the pivots."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        between = np.sqrt(squared(pivots[:, None], pivots[None]).astype(float))
        self.p, self.q = np.nonzero(np.triu(between))
        self.between = between[self.p, self.q]
        self.to_pivots = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))

    def __call__(self, to_pivots: np.ndarray) -> np.ndarray:
        low = np.zeros((len(to_pivots), len(self.to_pivots)))
        for p, q, between in zip(self.p, self.q, self.between):
            one, other = to_pivots[:, p, None] * self.to_pivots[None, :, q], to_pivots[:, q, None] * self.to_pivots[None, :, p]
            np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / between, out=low)
        return low * (1 - SLACK)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smallest number on ties, and its squared distance."""
    low = bounds(to_pivots)
    best = low.argmin(axis=1)
    distance = squared(x, centroids[best])
    left = low <= np.sqrt(distance.astype(float))[:, None] * (1 + SLACK)
    left[np.arange(len(x)), best] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(left[:, c])
        exact = squared(x[rows], centroids[c])
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (c < best[rows]))
        best[rows[closer]], distance[rows[closer]] = c, exact[closer]
    return best, distance


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    bounds = Bounds(centroids, pivots)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            x = whole_vectors(part.column("x"), centroids.shape[1])
            yield part, x, *nearest(x, whole_vectors(part.column("to_pivots"), len(pivots)), centroids, bounds)


def totals(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster: vectors, summed squared distance and summed coordinates. Tasks send one row a cluster."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, x, best, distance in assigned(batches, centroids, pivots):
            for c in np.unique(best):
                mine = best == c
                n[c] += mine.sum()
                inertia[c] += distance[mine].sum()
                sums[c] += x[mine].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": n, "inertia": inertia, "sums": sums.tolist()})

    parts = vectors.mapInArrow(add, "cluster long, n long, inertia long, sums array<long>").where("n > 0")
    sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(dims)))
    return {r[0]: (r[1], r[2], r[3]) for r in parts.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), sums).collect()}


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """``id_col, cluster, distance, cluster_inertia, inertia`` for each vector, and the final centroids.

    Coordinates become ``floor(scale * x)``. The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:id``; each of
    the ``rounds`` moves every centroid to its vectors' mean, rounded down, and one without vectors stays. Rows without a vector of exactly
    ``dims`` finite numbers are left out, and so are those with a number of ``2**27 / scale`` or more, whose distances 64 bits can't hold. Repeated
    rows count each time; a null id never starts a cluster while others do. An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    numbers = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale))
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST))
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), numbers.cast("array<long>").alias("x"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(order, "x").limit(k).select("x").collect()
    pivots = centroids = np.array([r.x for r in first], np.int64).reshape(-1, dims)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                to_pivots = np.sqrt(squared(whole_vectors(part.column("x"), dims)[:, None], pivots[None]).astype(float))
                lists = pa.ListArray.from_arrays(np.arange(0, to_pivots.size + 1, len(pivots), dtype=np.int32), to_pivots.ravel())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("x").cast(pa.list_(pa.int32())), lists], ["id", "x", "to_pivots"])

    id_type = kept.schema["id"].dataType.simpleString()
    if not len(pivots):
        none = "cluster int, distance long, cluster_inertia long, inertia long"
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, {none}"), centroids
    stored = kept.mapInArrow(measure, f"id {id_type}, x array<int>, to_pivots array<double>").checkpoint()
    stored = stored.select("id", F.col("x").cast("array<long>").alias("x"), "to_pivots")
    for _ in range(rounds):
        found = totals(stored, centroids, pivots)
        centroids = np.array([[s // found[c][0] for s in found[c][2]] if c in found else row.tolist() for c, row in enumerate(centroids)], np.int64)
    inertia = {c: t[1] for c, t in totals(stored, centroids, pivots).items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, best, distance in assigned(batches, centroids, pivots):
            of_cluster = pa.array([inertia[c] for c in best.tolist()], pa.int64())
            every = pa.array(np.full(len(best), sum(inertia.values()), np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(best.astype(np.int32)), pa.array(distance), of_cluster, every], ["id", "cluster", "distance", "cluster_inertia", "inertia"])

    placed = stored.mapInArrow(place, f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long")
    return placed.withColumnRenamed("id", id_col), centroids


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster of eight, distances, and a digest of the cluster's centroid."""
    placed, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    spelled = F.array(*(F.lit(",".join(map(str, c))) for c in centroids.tolist()))
    return placed.withColumn("centroid_sha256", F.sha2(F.get(spelled, F.col("cluster")).cast("string"), 256))
