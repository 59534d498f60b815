"""Cluster vectors of whole numbers around centroids, with products counted bit by bit.

A vector has 64 components, so one 64-bit word holds the same bit of all of them: its planes, the
highest one for the sign (two's complement). The product of a vector and a centroid is the sum, over
all pairs of their planes, of the bits set in both times the planes' weights. That is exact, and so is
the squared distance |x|^2 - 2 x.c + |c|^2.

The packed table is stored once. Each round is one pass over it: every task assigns its vectors and
adds up their components, and only the sums per cluster and component come back.

Vectors take part if they have exactly 64 components, none null or not finite. Each row counts by
itself, rows of equal id too. A table with fewer vectors than clusters has a centroid for each one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlbook.llm.shared import stored

COMPONENTS = 64
# Larger components could have squared distances beyond 64 bits.
MOST_BITS = 28
_BATCH = 8192
_POSITIONS = [f"c{p}" for p in range(COMPONENTS)]


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The ``bits`` planes of every row of 64 whole numbers, each as one 64-bit word."""
    planes = [np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(bits)]
    return np.concatenate(planes, axis=1)


def weights(bits: int) -> np.ndarray:
    """What a set bit of each plane adds; the highest plane's is negative."""
    out = np.int64(1) << np.arange(bits, dtype=np.int64)
    out[-1] = -out[-1]
    return out


def products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``planes`` with every row of ``others``."""
    worth = weights(planes.shape[1])
    out = np.zeros((len(planes), len(others)), np.int64)
    for i, own in enumerate(worth):
        for j, other in enumerate(worth):
            out += own * other * np.bitwise_count(planes[:, i, None] & others[None, :, j]).astype(np.int64)
    return out


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of all rows, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _batches(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            yield part, part.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, bits)


def _nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first among equals, and its squared distance."""
    packed = pack(centroids, planes.shape[1])
    own = np.zeros(len(planes), np.int64)
    worth = weights(planes.shape[1])
    for i, weight in enumerate(worth):
        for j in range(i + 1):
            both = np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
            own += weight * worth[j] * both * (1 if i == j else 2)
    far = own[:, None] - 2 * products(planes, packed) + (centroids * centroids).sum(axis=1)
    cluster = far.argmin(axis=1)
    return cluster, far[np.arange(len(far)), cluster]


def _packed(vectors: DataFrame, bits: int) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
            planes = pack(values, bits).view(np.int64)
            cuts = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * bits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(cuts, pa.array(planes.ravel()))],
                                             ["vec_id", "planes"])

    return vectors.mapInArrow(rows, "vec_id long, planes array<long>")


def _moved(packed: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; empty ones stay."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        counts = np.zeros(len(centroids), np.int64)
        for _, planes in _batches(batches, bits):
            cluster, _ = _nearest(planes, centroids)
            for c in np.flatnonzero(np.bincount(cluster)):
                sums[c] += component_sums(planes[cluster == c])
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), *map(pa.array, sums.T)],
                                         ["cluster", "members", *_POSITIONS])

    parts = packed.mapInArrow(rows, ", ".join(f"{name} long" for name in ("cluster", "members", *_POSITIONS)))
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(*[F.sum(name) for name in ("members", *_POSITIONS)]).collect():
        if row[1]:
            moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved


def whole_vectors(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) for every component x of the vectors that take part."""
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where((F.size(vector_column) == COMPONENTS) & finite)
    return usable.select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """Per row of ``vec_id``, ``vector``: its ``cluster``, squared ``distance``, and the clusters' figures.

    The first centroids are the vectors that come first in the order of ``first``. In every round each
    vector joins its nearest centroid (the smaller number among equals). ``cluster_inertia`` and ``inertia``
    are the distances summed over the cluster and over all; ``centroid`` holds the final one's components.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return spark.createDataFrame([], schema)
    bits = max(int(low), int(high), -int(low) - 1).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"components from {low} to {high} need {bits} bits; squared distances fit up to {MOST_BITS}")
    packed = stored(_packed(vectors, bits))
    centroids = np.array([r.vector for r in vectors.orderBy(first, "vector").limit(clusters).collect()], np.int64)
    for _ in range(rounds):
        moved = _moved(packed, centroids, bits)
        if (moved == centroids).all():
            break
        centroids = moved

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes in _batches(batches, bits):
            cluster, distance = _nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = stored(packed.mapInArrow(rows, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    # One row for each cluster.
    figures = spark.createDataFrame([(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
