"""The dataset manifest against a tree built level by level on the driver."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoal.llm.manifest import fold, row_digest, witnessed


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    siblings, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, span in enumerate(spans):
            for leaf in span:
                siblings[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        spans = [sum(spans[i:i + 2], []) for i in range(0, len(spans), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_manifest_matches_whole_trees(spark, block_levels):
    """Trees of 1 to 33 leaves, with repeated rows, missing ids and names, and an extra column."""
    rows = [(name, i, digest(str(name), str(i)), i % 3)
            for name, n in [("b", 33), (None, 1), ("é", 8), ("a", 5), ("", 2), ("Z", 6)] for i in range(n)]
    rows += [rows[0], rows[0], ("a", None, digest("x"), 1), ("a", None, digest("y"), None)]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string, root_cause long")
    found = witnessed(leaves, block_levels).collect()

    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = [sorted((r for r in rows if r[0] == n), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
             for n in names]
    climbed = [climb([r[2] for r in t]) for t in trees]
    root, above = climb([c[0] for c in climbed])
    expected = [(*row, subroot, root, "".join(own + above[n]))
                for n, (tree, (subroot, siblings)) in enumerate(zip(trees, climbed))
                for row, own in zip(tree, siblings)]
    assert sorted(((r["tree"], r["id"], r["leaf"], r["root_cause"], r["subroot"], r["root"],
                    (r["witness"] + r["tree_witness"]).hex()) for r in found), key=str) == sorted(
        expected, key=str)
    for r in found:
        for leaf in (r["leaf"], digest("changed")):
            subroot = fold(leaf, r["place"], r["size"], r["witness"])
            assert (fold(subroot, r["number"], r["trees"], r["tree_witness"]) == root) == (leaf == r["leaf"])


def test_no_leaves(spark):
    assert witnessed(spark.createDataFrame([], "tree string, id long, leaf string")).count() == 0


def test_row_digests_keep_values_apart(spark):
    rows = [("é", 12), (None, 12), ("", 12), ("-", None), ("é" * 100_000, 1)]
    df = spark.createDataFrame(rows, "text string, n long").select(row_digest(F.col("text"), F.col("n")))
    assert [r[0] for r in df.collect()] == [
        digest("2:é2:12"), digest("-2:12"), digest("0:2:12"), digest("1:--"), digest("200000:", "é" * 100_000, "1:1")]
