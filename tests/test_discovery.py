"""Key discovery and spelling search, compared with trying every set and every pair."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.operators.keys import smallest_keys
from shoal.operators.spelling import nearest_spellings
from tests.conftest import spark_rows

COLUMNS = ["a", "b", "c", "d", "odd.name"]
SCHEMA = "a int, b string, c double, d int, `odd.name` string"


def _keys_by_trial(rows: list[tuple]) -> list[list[str]]:
    for size in range(1, len(COLUMNS) + 1):
        keys = [[COLUMNS[i] for i in chosen] for chosen in combinations(range(len(COLUMNS)), size)
                if len({tuple(row[i] for i in chosen) for row in rows}) == len(rows)]
        if keys:
            return keys
    return []


@pytest.mark.parametrize("seed,values,n", [(1, 3, 12), (2, 2, 14), (3, 9, 25), (4, 40, 1500), (5, 1, 1), (6, 1, 0)])
def test_smallest_keys(spark, seed, values, n):
    draw = np.random.default_rng(seed).integers(0, values + 1, (n, 5)).tolist()
    text = lambda v: None if v == 0 else "x" * (v % 3) + " " * (v // 3)
    rows = list(dict.fromkeys((a or None, text(b), c / 2, d or None, text(e)) for a, b, c, d, e in draw))
    df = spark.createDataFrame(rows, SCHEMA)
    assert smallest_keys(df) == _keys_by_trial(rows)
    if rows:
        assert smallest_keys(df.union(spark.createDataFrame(rows[-1:], SCHEMA))) == []


def _distance(a: str, b: str) -> int:
    """The cheapest pairing of the words of two texts, by trying every one."""

    def align(x, y, skip: int, replace) -> int:
        @lru_cache(maxsize=None)
        def cost(i: int, j: int) -> int:
            if i == len(x) or j == len(y):
                return skip * (len(x) - i + len(y) - j)
            return min(skip + cost(i + 1, j), skip + cost(i, j + 1), replace(x[i], y[j]) + cost(i + 1, j + 1))
        return cost(0, 0)

    letters = lambda v, w: align(v, w, 1, lambda p, q: int(p != q))
    return align(tuple(a.split()), tuple(b.split()), 2, letters)


def test_nearest_spellings(spark):
    rng = np.random.default_rng(7)
    text = lambda: " ".join("".join(rng.choice(list("ab"), rng.integers(1, 4))) for _ in range(rng.integers(1, 4)))
    values, known = ({text() for _ in range(60)} | extra for extra in (
        {"averylongword a b", "a b", "aaa " * 50 + "a"}, {"a b", "b averylongword a b", ""}))
    found = nearest_spellings(
        spark.createDataFrame([("x", v) for v in values], "field string, value string").withColumn("folded", F.col("value")),
        spark.createDataFrame([("x", k) for k in known] + [("y", "a")], "field string, known_spelling string")
        .withColumn("known_folded", F.col("known_spelling")), "field")
    expected = set()
    for value in values:
        distances = {k: _distance(value, k) for k in known}
        least = min(distances.values())
        expected |= {("x", value, k, d) for k, d in distances.items() if d == least <= 2}
    rows = spark_rows(found)
    assert set(rows) == expected and len(rows) == len(expected)
