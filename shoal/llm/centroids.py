"""Centroid clustering in exact integer arithmetic, sped up by zone maps.

The vectors are laid out once along a Hilbert curve and cut into blocks, each with a box of its
smallest and largest components. In every round the box alone shows which centroids can be nearest
to any vector of the block; only those are compared with the vectors. Results don't depend on the
layout, only the number of comparisons does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import staged

#: Vectors of a block.
BLOCK_ROWS = 128
#: Dimensions of the Hilbert curve, and bits for the place in each.
CURVE_AXES, CURVE_BITS = 6, 8
#: Largest integer component; up to it, double precision holds every squared distance exactly.
LARGEST = 1 << 22


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where each row of ``cells``, integers below two to the power of ``bits``, lies on the Hilbert
    curve that passes through all such cells, neighbour by neighbour."""
    axes = [a.copy() for a in cells.astype(np.int64).T]
    for bit in reversed(range(1, bits)):  # turn every sub-cube into the orientation of the first
        low = (1 << bit) - 1
        for axis in axes:
            reflect = (axis >> bit) & 1 == 1
            swapped = np.where(reflect, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(reflect, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):  # order the sub-cubes by a Gray code
        axis ^= before
    turn = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    position = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            position = position << 1 | ((axis ^ turn) >> bit) & 1
    return position


def main_axes(points: np.ndarray, count: int) -> Callable[[np.ndarray], np.ndarray]:
    """Maps vectors to cells of the Hilbert curve, along the directions in which ``points`` differ
    most."""
    centre = points.mean(axis=0)
    directions = np.linalg.svd(points - centre, full_matrices=False)[2][:count].T
    spread = np.abs((points - centre) @ directions).max(axis=0)
    scale = (1 << CURVE_BITS - 2) / np.where(spread > 0, spread, 1)
    half = 1 << CURVE_BITS - 1
    return lambda v: np.clip((v - centre) @ directions * scale + half, 0, 2 * half - 1).astype(np.int64)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest, ties included, to a vector between ``low`` and
    ``high``: all but those to which another one is nearer from every corner of the box."""
    rival = centroids[((2 * centroids - low - high) ** 2).sum(axis=1).argmin()]
    slope = 2 * (rival - centroids)
    least = np.where(slope > 0, slope * low, slope * high).sum(axis=1)
    return np.flatnonzero(least + (centroids ** 2).sum(axis=1) <= (rival ** 2).sum())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid per vector, the smaller number on ties."""
    near = possible_centroids(vectors.min(axis=0), vectors.max(axis=0), centroids)
    distance = ((vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ centroids[near].T
                + (centroids[near] ** 2).sum(axis=1))
    best = distance.argmin(axis=1)
    return near[best], distance[np.arange(len(vectors)), best].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, packed in zip(batch["ids"], batch["vectors"]):
            yield ids.values, np.frombuffer(packed.as_buffer(), "<i4").reshape(-1, dimensions).astype(float)


def cluster_vectors(vectors: DataFrame, start_order: Column, clusters: int, rounds: int,
                    dimensions: int, scale: int = 256, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Clusters after ``rounds`` rounds, for every vector with exactly ``dimensions`` components.

    Each component x counts as floor(``scale`` * x). Vectors that are null or hold a null, a
    non-finite component or an integer beyond ``LARGEST`` take no part. The first centroids are the
    ``clusters`` first vectors in ``start_order`` (fewer, if there are no more), numbered from 0. A
    round assigns every vector to its nearest centroid, the smaller number on ties, then moves each
    centroid to the rounded-down mean of its vectors; one without vectors stays. Repeated rows count
    each. Returned are the id, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and ``centroid_sha256``, the digest of the
    centroid's components joined by commas. Without vectors there are no rows.
    """
    vector = vectors[vector_column]
    within = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    kept = vectors.where((F.size(vector) == dimensions) & within).select(
        vectors[id_column].alias("id"), vector.cast("array<double>").alias("vector"),
        start_order.alias("start"))
    integers = F.transform("vector", lambda x: F.floor(x * scale))
    first = kept.select("start", integers.alias("v")).orderBy(F.col("start").asc_nulls_last(), "v")
    centroids = np.array([r["v"] for r in first.limit(clusters).collect()], float).reshape(-1, dimensions)

    id_type = kept.schema["id"].dataType.simpleString()
    cells = main_axes(centroids, CURVE_AXES) if len(centroids) else None

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.floor(scale * batch["vector"].flatten().to_numpy().reshape(-1, dimensions))
            packed = [row.tobytes() for row in v.astype("<i4")]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(curve_position(cells(v), CURVE_BITS)), pa.array(packed, pa.binary())],
                ["id", "position", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([b"".join(part["vector"].to_pylist())])], ["ids", "vectors"])

    # Equal vectors share a position; the second key lets them spread over many partitions.
    located = kept.select("id", "vector").mapInArrow(locate, f"id {id_type}, position long, vector binary")
    blocks = staged(located.repartitionByRange("position", F.xxhash64("id")).sortWithinPartitions("position")
                    .select("id", "vector").mapInArrow(pack, f"ids array<{id_type}>, vectors binary"), "zones")

    def tally(centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
        """Size, inertia and component sums of each cluster that has vectors."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size, inertia = np.zeros((2, len(centroids)), np.int64)
            sums = np.zeros((len(centroids), dimensions), np.int64)
            for _, v in _blocks(batches, dimensions):
                cluster, distance = nearest_centroids(v, centroids)
                np.add.at(size, cluster, 1)
                np.add.at(inertia, cluster, distance)
                np.add.at(sums, cluster, v.astype(np.int64))
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "size": size,
                                              "inertia": inertia, "sums": list(sums)})

        found = (blocks.mapInArrow(add, "cluster long, size long, inertia long, sums array<long>")
                 .where("size > 0").groupBy("cluster")
                 .agg(F.sum("size"), F.sum("inertia"), F.array(*[F.sum(F.col("sums")[i])
                                                                 for i in range(dimensions)])))
        return {r[0]: (r[1], r[2], np.array(r[3])) for r in found.collect()}

    for _ in range(rounds):
        for number, (size, _, sums) in tally(centroids).items():
            centroids[number] = sums // size
    inertia = np.zeros(len(centroids), np.int64)
    for number, (_, distances, _) in tally(centroids).items():
        inertia[number] = distances
    digests = np.array([sha256(",".join(map(str, c)).encode()).hexdigest()
                        for c in centroids.astype(np.int64).tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _blocks(batches, dimensions):
            cluster, distance = nearest_centroids(v, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(v), inertia.sum())), pa.array(digests[cluster])],
                ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(
        assign, f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, "
                "centroid_sha256 string").withColumnRenamed("id", id_column)
