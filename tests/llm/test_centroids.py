"""Centroid clustering against a plain computation with whole distance tables."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm.centroids import cluster_vectors, curve_position, nearest_centroids, possible_centroids


def clustered(rows: list[tuple], count: int, rounds: int) -> list[tuple]:
    """(id, cluster, distance, cluster inertia, inertia, digest) of ``rows`` (id, integer vector)."""
    v = np.array([r[1] for r in rows], np.int64)
    start = sorted(range(len(rows)), key=lambda i: (sha256(str(rows[i][0]).encode()).hexdigest(),
                                                    rows[i][1]))
    c = v[start[:count]]
    for step in range(rounds + 1):
        distances = ((v[:, None] - c) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if step < rounds:
            c = np.array([v[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1)
                          if (cluster == k).any() else c[k] for k in range(len(c))])
    least = distances.min(axis=1)
    return [(r[0], int(k), int(d), int(least[cluster == k].sum()), int(least.sum()),
             sha256(",".join(map(str, c[k].tolist())).encode()).hexdigest())
            for r, k, d in zip(rows, cluster, least)]


@pytest.fixture(scope="module")
def vectors():
    """Loose groups, a third of equal vectors, and values that tie."""
    rng = np.random.default_rng(3)
    made = rng.normal(0, 1, (8, 12))[rng.integers(0, 8, 900)] + rng.normal(0, 0.2, (900, 12))
    made[::3] = made[0]
    made[1::30] = np.round(made[1::30])
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(made)]


@pytest.mark.parametrize("clusters, rounds", [(7, 3), (40, 5), (2000, 1)])
def test_clusters_match_whole_distance_tables(spark, vectors, clusters, rounds):
    odd = [(9000, None), (9001, []), (9002, [1.0] * 11), (9003, [math.nan] * 12), (9004, [None] * 12),
           (9005, [math.inf] + [0.0] * 11), (9006, [1e30] * 12)]
    rows = vectors + [vectors[4], vectors[4]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(df, F.sha2(df["vec_id"].cast("string"), 256), clusters, rounds, 12)
    expected = clustered([(i, [math.floor(256 * x) for x in v]) for i, v in rows], clusters, rounds)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(None, [0.5, -0.001])], "vec_id long, embedding array<double>")
    (row,) = cluster_vectors(df, F.col("vec_id"), 40, 5, 2).collect()
    assert tuple(row) == (None, 0, 0, 0, 0, sha256(b"128,-1").hexdigest())
    assert cluster_vectors(df.limit(0), F.col("vec_id"), 40, 5, 2).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    position = curve_position(cells, 3)
    assert sorted(position) == list(range(512))
    path = cells[np.argsort(position)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_distant_centroids_only():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (60, 5)).astype(float)
    shares = []
    for _ in range(200):
        block = rng.integers(-500, 500, 5) + rng.integers(-40, 40, (30, 5)).astype(float)
        near, distance = nearest_centroids(block, centroids)
        whole = ((block[:, None] - centroids) ** 2).sum(axis=2)
        assert (near == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()
        shares.append(len(possible_centroids(block.min(axis=0), block.max(axis=0), centroids)) / 60)
    assert np.mean(shares) < 0.2
