"""Merkle manifest: one digest for a whole dataset, and a witness that places each row under it.

The rows are leaves of one hash tree per group, and the roots of these trees are the leaves of the
top tree. A tree grows by appending: whenever an open subtree meets its completed sibling, the
witnesses of all leaves in either one are extended by the other's root. That runs over aligned
blocks of leaves at once, wherever they lie; the roots of the blocks are then appended to the
levels above in the same way, so no task sees more than a block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shoal.llm.staging import staged
from shoal.operators.joins import checked_broadcast
from shoal.operators.order import with_position

#: Levels of a tree that are built in one task; a block has two to this power leaves.
BLOCK_LEVELS = 12
#: Most block roots, each with its witness, that are sent to every task.
BROADCAST_BLOCKS = 50_000


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each as byte count, ``:`` and text, or ``-`` if null.
    The counts keep neighbouring values apart."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"),
                                 v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _parent(*children: bytes) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def append_all(leaves: list[bytes], levels: int) -> tuple[bytes, np.ndarray]:
    """The root, ``levels`` above the leaves, and for every leaf its sibling on each level.

    Digests are hex text. A sibling is empty where a node was alone and became its own parent.
    """
    witness = np.zeros((len(leaves), levels), "S64")
    subtrees: list[tuple[int, int, bytes]] = []  # still open: level, first leaf and root

    def joined(level: int, first: int, root: bytes, end: int) -> tuple[int, int, bytes]:
        _, start, left = subtrees.pop()
        witness[start:first, level] = root
        witness[first:end, level] = left
        return level + 1, start, _parent(left, root)

    for i, leaf in enumerate(leaves):
        node = (0, i, leaf)
        while subtrees and subtrees[-1][0] == node[0]:
            node = joined(*node, i + 1)
        subtrees.append(node)
    node = subtrees.pop()
    while node[0] < levels:  # no leaves follow, so the right edge is closed
        if subtrees and subtrees[-1][0] == node[0]:
            node = joined(*node, len(leaves))
        else:
            node = (node[0] + 1, node[1], _parent(node[2]))
    return node[2], witness


def fold(leaf: str, place: int, size: int, witness: bytes) -> str:
    """The root that ``leaf`` leads to at ``place`` in a tree of ``size`` leaves."""
    node, at = leaf.encode(), 0
    while size > 1:
        if place % 2 or place + 1 < size:
            sibling = witness[at:at + 32].hex().encode()
            node, at = _parent(sibling, node) if place % 2 else _parent(node, sibling), at + 32
        else:
            node = _parent(node)
        place, size = place // 2, (size + 1) // 2
    return node.decode()


@pandas_udf(StringType())
def folded_root(leaf: pd.Series, place: pd.Series, size: pd.Series,
                witness: pd.Series) -> pd.Series:
    """``fold`` for every row: equals the tree's root if the leaf is the one the tree was built of."""
    return pd.Series([fold(*row) for row in zip(leaf, place, size, witness)], dtype=object)


def _witnesses(leaves: DataFrame, largest: int, block_levels: int) -> DataFrame:
    """``leaves`` with the ``root`` of their tree and their ``witness``. They have the ``number`` of the
    tree, its ``size``, their ``place`` and digest (``leaf``); ``largest`` is the greatest ``size``."""
    block = 1 << block_levels

    def append(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = min(block_levels, (rows["size"][0].as_py() - 1).bit_length())
        root, witness = append_all([leaf.encode() for leaf in rows["leaf"].to_pylist()], levels)
        siblings = [bytes.fromhex(b"".join(w).decode()) for w in witness.tolist()]
        return (rows.append_column("root", pa.array([root.decode()] * len(rows)))
                .append_column("witness", pa.array(siblings, pa.binary())))

    above = F.shiftright("place", block_levels)
    schema = StructType(leaves.schema.fields + [StructField("root", StringType()),
                                                StructField("witness", BinaryType())])
    blocks = staged(leaves.groupBy("number", above).applyInArrow(append, schema), "blocks")
    if largest <= block:
        return blocks
    roots = blocks.where(F.col("place") % block == 0).select(
        "number", above.alias("place"), F.ceil(F.col("size") / block).alias("size"),
        F.col("root").alias("leaf"))
    upper = _witnesses(roots, -(-largest // block), block_levels).select(
        "number", F.col("place").alias("block"), F.col("root").alias("top"), F.col("witness").alias("upper"))
    return (blocks.withColumn("block", above)
            .join(checked_broadcast(upper, BROADCAST_BLOCKS), ["number", "block"])
            .withColumns({"root": F.col("top"), "witness": F.concat("witness", "upper")})
            .drop("block", "top", "upper"))


def witnessed(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``leaves``, which have a ``tree`` (any text), an ``id`` and a ``leaf`` digest.

    Leaves of a tree are ordered by id, then by digest, null ids first; trees are ordered by name,
    null first. Pairs of neighbours become the digest of both, a node left over that of itself, up
    to the tree's ``subroot``; the subroots become the ``root`` in the same way. Equal rows are
    separate leaves. Each row comes back with all its columns and

    - ``place``, ``size`` and ``witness``: its place in a tree of so many leaves, and the siblings on
      the way to the subroot, 32 bytes each,
    - ``number``, ``trees`` and ``tree_witness``: the same for the subroot under the root.

    Without leaves there are no rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("tree", "id", "leaf")]
    placed = with_position(leaves, order)
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = staged(with_position(trees, [F.col("first").asc()], "number"), "trees").withColumn(
        "number", F.col("number") - 1)
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    named = checked_broadcast(trees.withColumnRenamed("tree", "name"))
    placed = (placed.join(named, F.col("tree").eqNullSafe(F.col("name")))
              .withColumn("place", F.col("position") - F.col("first")).drop("name", "first", "position"))

    below = _witnesses(placed, largest, block_levels).withColumnRenamed("root", "subroot")
    subroots = below.where("place = 0").select(
        F.lit(0).cast("long").alias("number"), F.col("number").alias("place"),
        F.lit(count).cast("long").alias("size"), F.col("subroot").alias("leaf"))
    top = _witnesses(subroots, count, block_levels).select(
        F.col("place").alias("number"), "root", F.col("witness").alias("tree_witness"),
        F.col("size").alias("trees"))
    return below.join(checked_broadcast(top, BROADCAST_BLOCKS), "number")
