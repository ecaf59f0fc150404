"""K-means on integer vectors, with a table of distances to fixed pivots.

Each vector's distances to a few pivots are computed once and stored beside it.
By the triangle inequality, the difference between a vector's and a centroid's
distance to a pivot is a lower bound of the distance between the two. In every
round only the centroids whose bound does not exceed the best distance found
get an exact distance, in whole numbers, so results depend neither on rounding
nor on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_workspace

# Scaled components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 27
_FAR = np.int64(2**63 - 1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    return np.sqrt(np.stack([_squared(vectors, p).astype(np.float64) for p in pivots], 1))


def nearest(vectors: np.ndarray, to_pivot: np.ndarray, centroids: np.ndarray, centroid_to_pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance); ties go to the smaller number."""
    bound = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(to_pivot.T, centroid_to_pivot.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    # Rounded roots must not rule out a centroid that is as near as the best.
    bound -= 1e-12 * (to_pivot.max(1, initial=0)[:, None] + centroid_to_pivot.max(initial=0)) + 1e-9
    best = _squared(vectors, centroids[bound.argmin(1)])
    rows, cols = np.nonzero(np.maximum(bound, 0) ** 2 <= best[:, None])
    exact = np.full(bound.shape, _FAR)
    for at in range(0, len(rows), 1 << 16):
        r, c = rows[at : at + (1 << 16)], cols[at : at + (1 << 16)]
        exact[r, c] = _squared(vectors[r], centroids[c])
    cluster = exact.argmin(1)
    return cluster, exact[np.arange(len(vectors)), cluster]


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of at most 4096 rows with their vectors, which stand in the second column."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            yield part, part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _measure(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    size, width = pivots.shape[1], len(pivots)
    for part, vectors in _parts(batches, size):
        table = to_pivots(vectors, pivots).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(table) + 1, width, np.int32)), pa.array(table))
        yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["vec_id", "vector", "to_pivot"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    own = to_pivots(centroids, pivots)
    for part, vectors in _parts(batches, centroids.shape[1]):
        table = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(pivots))
        yield part, vectors, *nearest(vectors, table, centroids, own)


def _totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster for each task: its vectors' number, distances and components, added up."""
    count = np.zeros(len(centroids), np.int64)
    inertia = np.zeros(len(centroids), object)
    sums = np.zeros(centroids.shape, np.int64)
    for _, vectors, cluster, distance in _assigned(batches, centroids, pivots):
        for c in np.unique(cluster).tolist():
            mine = cluster == c
            count[c] += mine.sum()
            sums[c] += vectors[mine].sum(0)
            inertia[c] += sum(distance[mine].tolist())
    seen = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(count[seen]), pa.array([str(inertia[c]) for c in seen], pa.string()),
         pa.array([sums[c].tolist() for c in seen], pa.list_(pa.int64()))], names=["cluster", "n", "inertia", "sums"])


def _label(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray, inertia: list[int], names: list[str]) -> Iterator[pa.RecordBatch]:
    own, whole = np.array([min(x, int(_FAR)) for x in inertia], np.int64), min(sum(inertia), int(_FAR))
    for part, _, cluster, distance in _assigned(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(own[cluster]),
             pa.array(np.full(len(cluster), whole)), pa.array([names[c] for c in cluster.tolist()], pa.string())],
            names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])


def _spread(seeds: np.ndarray, most: int) -> np.ndarray:
    """Pivots: the first seed, then each time the one farthest from those chosen."""
    chosen, total = [0], np.zeros(len(seeds))
    while len(chosen) < min(most, len(seeds)):
        total += to_pivots(seeds, seeds[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return seeds[chosen]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, pivots: int = 6) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row per clustered vector.

    ``vectors`` holds ``vec_id`` and ``embedding``. A component x counts as
    floor(``scale`` * x). Vectors of another length than ``size``, and those with
    a null, non-finite or (scaled) larger component than 2**27, are left out; a
    null vector is too. The centroids start as the vectors with the smallest
    SHA-256 of ``1:<vec_id>``, fewer if there are fewer vectors; rows without an
    id come last there, equal ids in the order of their vectors. Each round
    assigns all vectors, then moves every centroid to the floor of its vectors'
    mean; one without vectors stays. Repeated rows count each time. Distances
    are squared; a sum beyond 64 bits is given as the largest 64-bit number.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST / scale}D)"
    kept = vectors.filter(f"size(embedding) = {size} and {whole}").selectExpr(
        "cast(vec_id as long) vec_id", f"transform(embedding, x -> cast(floor({scale}D * cast(x as double)) as int)) vector")
    first = kept.orderBy(F.expr("sha2(concat('1:', vec_id), 256)").asc_nulls_last(), "vector").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r.vector for r in first], np.int64)
    fixed = _spread(centroids, pivots)
    folder = new_workspace(spark, "pivots")
    kept.mapInArrow(partial(_measure, pivots=fixed), "vec_id long, vector array<int>, to_pivot array<double>").write.parquet(folder)
    table = spark.read.parquet(folder)

    def totals() -> list:
        each = table.mapInArrow(partial(_totals, centroids=centroids, pivots=fixed), "cluster long, n long, inertia string, sums array<long>")
        return each.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.sum(F.col("inertia").cast("decimal(38,0)")).alias("inertia"),
            F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).collect()

    for _ in range(rounds):
        centroids = centroids.copy()
        for r in totals():
            centroids[r.cluster] = [s // r.n for s in r.sums]
    inertia = [0] * len(centroids)
    for r in totals():
        inertia[r.cluster] = int(r.inertia)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return table.mapInArrow(partial(_label, centroids=centroids, pivots=fixed, inertia=inertia, names=names), result)
