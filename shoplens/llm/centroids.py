"""Cluster vectors around centroids in exact integer arithmetic.

The plane halfway between two centroids has an integer normal and threshold, so the sign of one dot product
tells which of the two is nearer. A vector finds its nearest of k centroids in a tournament of k - 1 such
tests; on the plane itself the smaller number wins. Only the winner's distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

SCALE = 256  # steps of one unit that components are rounded down to
_SAFE = 1 << 26  # beyond it, squared distances may need more than 64 bits
_ROWS = 4096  # vectors compared at a time


def integers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have exactly ``size`` components, all finite, and those as rows of whole numbers.

    Numbers that are too large for 64-bit arithmetic make the rows Python integers, which are exact too.
    """
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False).copy()
    flat = pc.fill_null(vectors.filter(pa.array(usable)).flatten().cast(pa.float64()), float("nan"))
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    usable[usable] = finite
    values = values[finite]
    if not len(values) or np.abs(values).max() * SCALE < _SAFE:
        return usable, np.floor(values * SCALE).astype(np.int64)
    exact = [[int(v) * SCALE if abs(v) > 1 << 53 else int(np.floor(v * SCALE)) for v in row] for row in values]
    return usable, np.array(exact, dtype=object).reshape(-1, size)


def _fitting(centroids: list[list[int]]) -> np.ndarray:
    large = max((abs(v) for c in centroids for v in c), default=0) >= _SAFE
    return np.array(centroids, dtype=object if large else np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds: x is nearer to centroid j than to i where x . normal[i, j] > threshold[i, j]."""
    square = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), square[None] - square[:, None]


def nearest(x: np.ndarray, centroids: np.ndarray, planes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one in a tie, and the squared distance."""
    normal, threshold = planes
    won = np.zeros(len(x), dtype=np.int64)
    for j in range(1, len(centroids)):
        won[(x * normal[won, j]).sum(axis=1) > threshold[won, j]] = j
    gap = x - centroids[won]
    return won, (gap * gap).sum(axis=1)


def _first_centroids(vectors: DataFrame, k: int, size: int, seed: int) -> list[list[int]]:
    """The usable vectors whose "seed:vec_id" has the smallest SHA-256 digests, in that order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = integers(batch.column(1), size)
            digest = batch.column(2).filter(pa.array(usable))
            early = pc.sort_indices(digest)[:k]  # nulls last
            rows = pa.array([",".join(map(str, x[i])) for i in early.to_pylist()], pa.string())
            yield pa.record_batch([digest.take(early), rows], names=["digest", "x"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = vectors.select("*", digest).mapInArrow(run, "digest string, x string") \
        .orderBy(F.col("digest").asc_nulls_last(), "x").limit(k).collect()
    return [[int(v) for v in r.x.split(",")] for r in found]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple]:
    """(ids, integers, nearest centroid, squared distance) of the usable vectors, in small blocks."""
    large = max(abs(v) for c in centroids for v in c) >= _SAFE
    points = np.array(centroids, dtype=object if large else np.int64)
    planes = bisectors(points)
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            block = batch.slice(at, _ROWS)
            usable, x = integers(block.column(1), len(centroids[0]))
            if len(x):
                yield block.column(0).filter(pa.array(usable)), x, *nearest(x, points, planes)


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    size = len(centroids[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), dtype=object)  # the last column counts the vectors
        for _, x, won, _ in _assigned(batches, centroids):
            for j in np.unique(won):
                mine = x[won == j]
                sums[j] += np.append(mine.sum(axis=0), len(mine)).astype(object)
        used = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(np.repeat(used, size + 1)), pa.array(np.tile(np.arange(size + 1), len(used))),
                               pa.array([str(v) for v in sums[used].ravel()], pa.string())], names=["cluster", "part", "total"])

    parts = vectors.mapInArrow(run, "cluster long, part long, total string") \
        .groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.cluster, r.part): int(r.total) for r in parts}
    return [[total[j, i] // total[j, size] for i in range(size)] if (j, size) in total else c for j, c in enumerate(centroids)]


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    A row of ``vectors`` (vec_id, embedding) is used if its vector has exactly ``size`` components, none of
    them null or not finite; other rows are left out. Components are multiplied by 256 and rounded down. The
    first centroids are the ``k`` vectors whose "seed:vec_id" has the smallest SHA-256 digests, or all if
    there are fewer; those without vec_id come last. In each round every vector joins its nearest centroid,
    the smaller number in a tie, and each centroid moves to the mean of its vectors, rounded down. Repeated
    rows count as often as they occur, and other columns don't matter. Distances are squared, and inertia is
    their sum; one that needs over 64 bits is null. centroid_sha256 digests the centroid's numbers, joined
    by commas. Every round reads the vectors once: checkpoint them first if they are costly to compute.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    centroids = _first_centroids(vectors, k, size, seed)
    for _ in range(rounds if centroids else 0):
        centroids = _moved(vectors, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, won, distance in _assigned(batches, centroids) if centroids else ():
            if distance.dtype == object:
                distance = [d if d < 1 << 63 else None for d in distance]
            yield pa.record_batch([ids, pa.array(won.astype(np.int32)), pa.array(distance, pa.int64())], names=["vec_id", "cluster", "distance"])

    placed = vectors.mapInArrow(run, "vec_id long, cluster int, distance long").checkpoint()
    beyond = F.lit(str(1 << 63)).cast("decimal(38,0)")  # any distance over 64 bits makes the sum as large
    sums = placed.groupBy("cluster").agg(F.sum(F.coalesce(F.col("distance").cast("decimal(38,0)"), beyond)).alias("total")).collect()
    inertia = {r.cluster: int(r.total) for r in sums}
    whole = sum(inertia.values())
    digests = [(j, total if total < 1 << 63 else None, whole if whole < 1 << 63 else None,
                hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for j, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
