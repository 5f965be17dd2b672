"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm.components import connected_components
from shoal.llm.near_vectors import near_duplicate_vectors
from shoal.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near copies, one large group of equal vectors, and unusable rows."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 24))
    made = centres[rng.integers(0, 60, 900)] + 0.25 * rng.standard_normal((900, 24))
    made[100:300] = made[100]
    rows = [(i, [float(x) for x in v.astype(np.float32)], 0.0) for i, v in enumerate(made)]
    rows += [(2000, None, 1.0), (2001, [0.0] * 24, 1.0), (2002, [math.nan] + [1.0] * 23, None),
             (2003, [None] + [1.0] * 23, 1.0), (2004, [], 1.0), (2005, [math.inf] * 24, 1.0)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(df) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted((r[0], r[1]) for r in df.collect() if r[0] < 2000)
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


@pytest.mark.parametrize("blocks", [(8192, 2048), (200, 7)])
def test_nearest_neighbours_match_a_full_search(vectors, blocks):
    ids, matrix = usable(vectors)
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20, block_rows=blocks[0],
                                query_rows=blocks[1]).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == [i for i in ids if i % 20 == 0]
    hits = 0
    for query, ranked in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:20]
        assert sorted(ranked) == list(range(1, 21))
        hits += len({v for v, _ in ranked.values()} & set(order))
        for vec_id, score in ranked.values():
            assert score == pytest.approx(scores[vec_id], rel=1e-12)
    assert hits >= 0.99 * 20 * len(found)


def test_search_of_few_or_no_vectors(spark, vectors):
    few = vectors.where("vec_id < 3 or vec_id >= 2000")
    rows = nearest_neighbours(few, F.col("vec_id") == 0, 20).collect()
    assert [r["rank"] for r in rows] == [1, 2] and {r["vec_id"] for r in rows} == {1, 2}
    assert nearest_neighbours(vectors.limit(0), F.lit(True), 5).count() == 0


def test_rows_with_one_id_are_searched_apart(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0.0), (1, [2.0, 0.0], 0.0), (2, [3.0, 0.0], 0.0),
                                (2, [3.0, 0.0], 0.0)], SCHEMA)
    found = nearest_neighbours(df, F.col("vec_id") == 1, 20).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 1, 2, 3.0), (1, 1, 2, 6.0), (1, 2, 2, 3.0), (1, 2, 2, 6.0), (1, 3, 1, 2.0), (1, 3, 1, 2.0)]


def groups(pairs, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("leaf_rows", [1024, 40])
def test_near_duplicates_match_all_pairs(vectors, leaf_rows):
    ids, matrix = usable(vectors)
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r[0]: tuple(r)[1:] for r in
             near_duplicate_vectors(vectors, 0.9, leaf_rows=leaf_rows).collect()}
    assert len(found) == vectors.count()
    total = sum(found[i][0] for i in ids)
    assert 0.97 * linked.sum() <= total <= linked.sum()
    assert all(found[i][0] <= n for i, n in zip(ids, linked.sum(axis=1)))
    expected = groups(zip(*np.nonzero(linked)), ids.tolist())
    assert sum(found[i][1] == expected[i] for i in ids) >= 0.99 * len(ids)
    assert all(found[i] == (0, i, True) for i in range(2000, 2006))
    assert all(found[i][2] == (found[i][1] == i) for i in found)


def test_links_inside_a_large_group_are_counted(spark):
    """A third of the vectors are different near copies of one."""
    rng = np.random.default_rng(4)
    made = rng.standard_normal((1800, 24))
    made[::3] = made[0] + 0.25 * rng.standard_normal((600, 24))
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(made)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = {r[0]: r[1] for r in near_duplicate_vectors(df, 0.9, leaf_rows=40).collect()}
    assert all(found[i] <= n for i, n in enumerate(linked))
    assert sum(found.values()) >= 0.999 * linked.sum()


def test_repeated_and_empty_vector_tables(spark, vectors):
    twice = spark.createDataFrame([(5, [1.0, 0.0], 0.0), (5, [1.0, 0.0], 0.0), (9, [0.0, 1.0], 0.0),
                                   (None, [0.0, 2.0], 0.0), (8, [1.0], 0.0)], SCHEMA)
    rows = sorted(map(tuple, near_duplicate_vectors(twice, 0.9).collect()), key=str)
    assert rows == [(5, 1, 5, True), (5, 1, 5, True), (8, 0, 8, True), (9, 1, 9, True),
                    (None, 1, 9, False)]
    assert near_duplicate_vectors(vectors.limit(0), 0.9).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    links = chain[::-1] + star + [(3, 3), (5, None), (300, 299)]
    found = {r["node"]: r["root"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 300))} | {
        299: 7, 300: 7}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
