"""Nearest-centroid clustering of integer vectors by counting bits.

The components of a vector are whole numbers in two's complement. All lowest
bits of its 64 components form one 64-bit word, the next bits another one, and
so on: the vector's bit planes. The dot product of two vectors is then a
weighted sum over pairs of planes, each pair counting the ones that both have,
and the sum of many vectors is a weighted count of ones per component. Both are
exact, so every run gives the same clusters.

Vectors are packed once; each round reads them once and returns one row for
each centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of a vector, one for each bit of a plane.
SIZE = 64

#: Largest whole-number component; up to it every squared distance fits into 64 bits.
LARGEST = 1 << 27


def plane_weights(planes: int) -> np.ndarray:
    """What a one in each plane stands for; the last plane holds the signs."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(components: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of whole-number vectors, a row of 64-bit words for each."""
    bits = (components[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def unpack(plane: np.ndarray) -> np.ndarray:
    """One bit for each vector and component."""
    return np.unpackbits(np.ascontiguousarray(plane)[:, None].view(np.uint8), axis=1, bitorder="little")


def dot_products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of each vector with each of the others, from their bit planes."""
    weights = plane_weights(vectors.shape[1])
    total = np.zeros((len(vectors), len(others)), dtype=np.int64)
    for plane, weight in zip(vectors.T, weights, strict=True):
        for k, other in enumerate(others):
            total[:, k] += weight * (np.bitwise_count(plane[:, None] & other) @ weights)
    return total


def nearest(vectors: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and the squared distance."""
    packed = pack(centroids, vectors.shape[1])
    apart = norms[:, None] - 2 * dot_products(vectors, packed) + (centroids**2).sum(axis=1)
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(apart)), cluster]


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    planes = batch.column("planes").flatten().to_numpy().view(np.uint64)
    return planes.reshape(batch.num_rows, -1), batch.column("norm").to_numpy()


def _pack_rows(planes: int, factor: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, SIZE)
            whole = np.floor(values * factor).astype(np.int64)
            packed = pa.array(pack(whole, planes).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(packed) + 1, planes, dtype=np.int32), packed)
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array((whole**2).sum(axis=1))], names=["id", "planes", "norm"])

    return rows


def _sum_clusters(centroids: np.ndarray) -> Callable:
    """Number of vectors and sum of each component, for every centroid that is nearest to some."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        members, sums = np.zeros(k, dtype=np.int64), np.zeros((k, SIZE), dtype=np.int64)
        for batch in batches:
            vectors, norms = _read(batch)
            own = np.equal.outer(np.arange(k), nearest(vectors, norms, centroids)[0])
            members += own.sum(axis=1)
            for plane, weight in zip(vectors.T, plane_weights(vectors.shape[1]), strict=True):
                sums += weight * (own.astype(np.float64) @ unpack(plane)).astype(np.int64)
        columns = (np.repeat(np.arange(k), SIZE), np.tile(np.arange(SIZE), k), np.repeat(members, SIZE), sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "members", "total"])

    return rows


def _assign(centroids: np.ndarray) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, apart = nearest(*_read(batch), centroids)
            columns = [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(apart)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return rows


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; one without vectors stays."""
    rows = packed.mapInArrow(_sum_clusters(centroids), "cluster long, component long, members long, total long")
    sums = rows.groupBy("cluster", "component").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
    moved = centroids.copy()
    for row in sums.where("members > 0").collect():  # a row for each centroid and component
        moved[row.cluster, row.component] = row.total // row.members
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, factor: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """id, cluster, squared distance, inertias and centroid hash of every usable vector.

    Usable vectors have 64 finite components; others are left out. A component
    x becomes the whole number floor(factor * x), of at most 2^27 either way:
    larger ones have distances beyond 64 bits and end the job with an error.
    The first centroids are the ``k`` vectors whose ids hash lowest; with fewer
    vectors there are fewer clusters. Repeated rows count each time.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.size("vector") == SIZE).where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    most = rows.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] or 0.0
    if most * factor > LARGEST:
        raise ValueError(f"components may be {LARGEST / factor} at most, one is {most}")
    planes = int(most * factor + 1).bit_length() + 1
    kind = f"id {rows.schema['id'].dataType.simpleString()}"
    packed = rows.mapInArrow(_pack_rows(planes, factor), f"{kind}, planes array<long>, norm long").checkpoint()

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = packed.orderBy(drawn, "planes").limit(k).collect()
    words = np.array([row.planes for row in first], dtype=np.int64).reshape(len(first), planes).view(np.uint64)
    centroids = sum(w * unpack(p).astype(np.int64) for p, w in zip(words.T, plane_weights(planes), strict=True))
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(packed, centroids)
        if (before == centroids).all():  # no later round changes anything
            break

    found = packed.mapInArrow(_assign(centroids), f"{kind}, cluster int, distance long").checkpoint() if first else packed.select(
        "id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")
    )
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    table = [(n, sums.get(n, 0), sum(sums.values()), name) for n, name in enumerate(names)]
    about = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # a row for each centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
