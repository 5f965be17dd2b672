"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors again and again at the median of a random projection; vectors close
to a split go to both sides. Vectors that share a leaf in any tree are compared exactly. The
splits are fitted on a bounded sample, and every vector is then sorted into every tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.components import connected_components
from shoal.llm.staging import staged
from shoal.llm.vectors import matrix, usable

#: Chance of a pair at the least cosine to share no leaf of any tree.
MISS_CHANCE = 1e-3
LEAF_ROWS = 1024
#: Rows of a tile that are compared with the whole tile at a time.
BLOCK_ROWS = 1024
SAMPLE_ROWS = 20_000
#: Share of a node's vectors, on either side of its split, that go to both sides.
SPILL = 0.04
#: Largest share of a node's vectors in both sides; beyond it a split hardly saves comparisons.
MOST_SPILL = 0.25


def parted_share(cosine: float) -> float:
    """Share of the pairs at ``cosine`` that a split at the median of all vectors parts. Measured on
    simulated projections of such pairs."""
    one, other = np.random.default_rng(3).standard_normal((2, 200_000))
    other = cosine * one + np.sqrt(1 - cosine ** 2) * other
    low, high = np.quantile(one, [0.5 - SPILL, 0.5 + SPILL])
    return (((one < low) & (other >= high)) | ((other < low) & (one >= high))).mean()


def tree_count(levels: int, cosine: float) -> int:
    """Trees needed to keep ``MISS_CHANCE``. Every level parts some close pairs, so deeper trees,
    as more vectors need, take more of them."""
    together = (1 - parted_share(cosine)) ** levels
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-together)) if together < 1 else 1


class Forest:
    """Random directions, one per tree and turn, with the split range of every node.

    A split whose median lies inside a large group of close vectors would part many of its links.
    Its overlap is widened until it parts no more of them than ``tree_count`` allows for. Where
    that leaves too little to part, the node goes on whole to the next direction; there are twice
    as many turns as splits for that. A group that no direction parts stays in one leaf.
    """

    def __init__(self, sample: np.ndarray, levels: int, trees: int, cosine: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.levels, self.turns = levels, 2 * levels
        self.directions = rng.standard_normal((trees, self.turns, sample.shape[1]))
        self.splits: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(trees)]
        pairs, parted = linked_pairs(sample, cosine) if levels else None, parted_share(cosine)
        for tree in range(trees):
            node, done = np.zeros((2, len(sample)), np.int64)
            for turn in range(self.turns):
                along = sample @ self.directions[tree, turn]
                self.splits[tree].append(self._split(along, node, pairs, parted))
                ranges = self._ranges(self.splits[tree][-1], node, done)
                node = 2 * node + (along >= ranges[:, 1])
                done += np.isfinite(ranges[:, 1])

    @staticmethod
    def _split(along: np.ndarray, node: np.ndarray, pairs: np.ndarray, parted: float
               ) -> tuple[np.ndarray, np.ndarray]:
        """The nodes with enough sampled vectors, ascending, and the lower end, median and upper
        end of each one's overlap; the last row is that of the whole level, for all other nodes.
        So the size of a level is bounded by the sample, not by its number of nodes."""
        order = np.argsort(node, kind="stable")
        present, starts = np.unique(node[order], return_index=True)
        parts = {n: part for n, part in zip(present, np.split(along[order], starts[1:]))
                 if len(part) >= 16}
        inside = pairs[node[pairs[:, 0]] == node[pairs[:, 1]]]
        inside = inside[np.argsort(node[inside[:, 0]], kind="stable")]
        known = np.array(list(parts), np.int64)
        first, last = (np.searchsorted(node[inside[:, 0]], known, side) for side in ("left", "right"))
        return known, np.array(
            [_overlap(part, along[inside[i:j]], parted)
             for part, i, j in zip(parts.values(), first, last)]
            + [_overlap(along, along[pairs], parted)])

    def _ranges(self, split: tuple[np.ndarray, np.ndarray], node: np.ndarray, done: np.ndarray
                ) -> np.ndarray:
        """The overlap of each row's node; infinite where it isn't split, or was often enough."""
        known, ranges = split
        at = np.searchsorted(known, node)
        found = ranges[np.where(np.append(known, -1)[at] == node, at, len(known))]
        found[done >= self.levels] = np.inf
        return found

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers, ascending per row; leaf numbers differ across trees."""
        rows, found = [], []
        for tree, splits in enumerate(self.splits):
            row, (node, done) = np.arange(len(vectors)), np.zeros((2, len(vectors)), np.int64)
            for turn, split in enumerate(splits):
                along = (vectors @ self.directions[tree, turn])[row]
                ranges = self._ranges(split, node, done)
                done = done + np.isfinite(ranges[:, 1])
                left, right = along < ranges[:, 2], along >= ranges[:, 0]
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
                done = np.concatenate([done[left], done[right]])
            rows.append(row)
            found.append(node + (tree << self.turns))
        row, leaf = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def linked_pairs(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Each row with the next one that is linked with it, if there is one."""
    unit, pairs = unit.astype(np.float32), [np.zeros((0, 2), np.int64)]
    for start in range(0, len(unit), 1024):
        later = np.triu(unit[start:start + 1024] @ unit[start:].T >= cosine, 1)
        rows = np.flatnonzero(later.any(axis=1))
        pairs.append(start + np.stack([rows, later[rows].argmax(axis=1)], axis=1))
    return np.concatenate(pairs)


def _overlap(along: np.ndarray, pairs: np.ndarray, parted: float) -> np.ndarray:
    """Lower end, median and upper end of a split that parts at most the share ``parted`` of
    ``pairs``; infinite if too many vectors would go to both sides."""
    low, median, high = np.quantile(along, [0.5 - SPILL, 0.5, 0.5 + SPILL])
    if len(pairs):
        reach = np.quantile(np.minimum(median - pairs.min(axis=1), pairs.max(axis=1) - median),
                            1 - parted)
        low, high = min(low, median - reach), max(high, median + reach)
    both = ((along >= low) & (along < high)).mean()
    return np.array([low, median, high]) if both <= MOST_SPILL else np.full(3, np.inf)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None]


def compare_tile(tile: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Per vector of a tile: the rows linked with it that no earlier leaf has counted, and the
    smallest node that it reaches inside the tile.

    A tile holds one leaf, or two parts of a large one, of which only pairs across are compared.
    Rows that all lie in one earlier leaf were compared there, so only the others are compared,
    with each other and with these.
    """
    unit, leaf = _unit(matrix(tile["vector"])), int(tile["leaf"].iloc[0])
    rows = np.repeat(np.arange(len(tile)), tile["leaves"].map(len))
    leaves = np.concatenate(tile["leaves"].to_numpy())
    earlier, column = np.unique(leaves[leaves < leaf], return_inverse=True)
    member = np.zeros((len(tile), len(earlier) + 1), np.float32)
    member[rows[leaves < leaf], column] = 1
    new = np.flatnonzero(member[:, member.sum(axis=0).argmax()] == 0)
    old = np.setdiff1d(np.arange(len(tile)), new)
    across = tile["first_part"].iloc[0] != tile["second_part"].iloc[0]
    part, copies, node = (tile[c].to_numpy() for c in ("part", "copies", "node"))
    links, blocks = np.zeros(len(tile), np.int64), []
    for start in range(0, len(new), BLOCK_ROWS):
        block = new[start:start + BLOCK_ROWS]
        linked = unit[block] @ unit.T >= least_cosine
        linked[np.arange(len(block)), block] = False
        if across:
            linked &= part[block][:, None] != part
        fresh = linked & (member[block] @ member.T == 0)
        links[block] += fresh @ copies
        links[old] += copies[block] @ fresh[:, old]
        blocks.append((block, linked))
    root, before, none = node.copy(), None, np.iinfo(np.int64).max
    while before is None or (before != root).any():
        before = root.copy()
        for block, linked in blocks:
            root[block] = np.minimum(root[block], np.where(linked, root, none).min(axis=1))
            root[old] = np.minimum(root[old], np.where(linked[:, old], root[block][:, None],
                                                       none).min(axis=0))
    return pd.DataFrame({"node": node, "links": links, "root": root})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float, id_column: str = "vec_id",
                           vector_column: str = "embedding", leaf_rows: int = LEAF_ROWS
                           ) -> DataFrame:
    """Per row: ``n_links``, the other rows with a cosine of at least ``least_cosine`` to it;
    ``component_id``, the smallest id reachable by links; ``kept``, whether that is its own id.

    Equal vectors are compared once and counted by their number. Vectors that are null, zero or
    hold null or non-finite components link with nothing and keep their own id. A row without an
    id takes part, but is never kept. Vectors of different lengths are never linked.
    """
    spark = vectors.sparkSession
    vector = F.col("vector")
    rows = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].alias("vector"))
    # Two hashes of 64 bits stand for the vector where rows are matched to their class.
    rows = rows.withColumns({"h1": F.when(usable(vector), F.xxhash64("vector")),
                             "h2": F.xxhash64(F.reverse("vector"))})
    classes = staged(
        rows.where("h1 is not null").groupBy("h1", "h2")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"),
             F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    counted = classes.groupBy(F.size("vector").alias("size")).count().collect()
    tiles = [_leaf_tiles(classes.where(F.size("vector") == size), n, leaf_rows, least_cosine)
             for size, n in counted if n > 1]
    if tiles:
        compared = staged(_union(tiles).groupBy("size", "leaf", "first_part", "second_part").applyInPandas(
            lambda tile: compare_tile(tile, least_cosine), "node long, links long, root long"),
            "vector-links")
    else:
        compared = spark.createDataFrame([], "node long, links long, root long")
    roots = connected_components(compared.select("node", "root"))
    joined = (classes.drop("vector")
              .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = joined.join(least, "root").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id")
    return (rows.select("id", "h1", "h2").join(found, ["h1", "h2"], "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"),
                                           F.lit(False))))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _leaf_tiles(classes: DataFrame, count: int, leaf_rows: int, least_cosine: float) -> DataFrame:
    """Each vector once for every leaf it lies in, and leaves cut into tiles of bounded size."""
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toPandas()
    levels = max(0, int(np.ceil(np.log2(count / leaf_rows))))
    forest = classes.sparkSession.sparkContext.broadcast(
        Forest(_unit(matrix(sample["vector"])), levels, tree_count(levels, least_cosine),
               least_cosine))

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row, leaf = forest.value.leaves(_unit(matrix(batch["vector"])))
                starts = np.searchsorted(row, np.arange(1, len(batch)))
                yield batch.assign(leaves=np.split(leaf, starts))

    kind = classes.schema["vector"].dataType.simpleString()
    size = int(sample["vector"].map(len).iloc[0])
    sorted_in = staged(classes.select("node", "copies", "vector").mapInPandas(
        sort_in, f"node long, copies long, vector {kind}, leaves array<long>"), f"leaves-{size}")
    each = sorted_in.withColumn("leaf", F.explode("leaves"))
    parts = (sorted_in.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
             .select("leaf", F.ceil(F.col("count") / (4 * leaf_rows)).cast("int").alias("parts")))
    cut = each.join(parts, "leaf").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    return cut.withColumn("other", other).select(
        F.lit(size).alias("size"), "leaf", "node", "copies", "vector", "leaves", "part",
        F.least("part", "other").alias("first_part"),
        F.greatest("part", "other").alias("second_part"))
