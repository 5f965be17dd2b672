"""Nearest neighbours by inner product, estimated from one-bit codes and then reranked.

Each vector is turned by a random rotation and kept as the signs of its components, one bit each,
with two scalars: its length and how well the sign vector lines up with it. These give an
unbiased estimate of the inner product with any query and a bound on its error. In each block,
only vectors whose upper bound reaches the lower bound of the query's k-th best are compared
exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.llm.vectors import matrix, usable

#: Width of the error bound in standard deviations; about one estimate in 2,000 lies outside.
CONFIDENCE = 3.5
_QUERY_ROWS = 256


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and alignments of the rotated rows."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, alignment


def estimates(codes: np.ndarray, lengths: np.ndarray, alignment: np.ndarray,
              queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products, queries by vectors, and the bounds of their errors."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = lengths / alignment
    guess = ((queries @ rotation(size)).astype(np.float32) @ signs.T) * (scale / np.sqrt(size))
    spread = CONFIDENCE * scale * np.sqrt(np.maximum(0, 1 - alignment ** 2) / max(1, size - 1))
    return guess, np.sqrt((queries ** 2).sum(axis=1))[:, None] * spread


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                       vector_column: str = "embedding", block_rows: int = 8192,
                       query_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score`` in double precision;
    ties go to the smaller id. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do rows without an id. Only vectors of one length are compared. Rows
    that share an id stay apart: each is searched for and found on its own, and only a query's own row
    is left out of its results.
    """
    picked = vectors.select(vectors[id_column].cast("long").alias("id"),
                            vectors[vector_column].alias("vector"), is_query.alias("asks"))
    rows = staged(picked.where(usable(F.col("vector")) & F.col("id").isNotNull())
                  .withColumns({"size": F.size("vector"), "row": F.monotonically_increasing_id()}),
                  "search-vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // block_rows) or 1, -(-asking // query_rows) or 1
    own = F.xxhash64("row")

    def in_blocks(side: DataFrame, block: Column, query_block: Column) -> DataFrame:
        return side.select("row", "id", "vector", "size", block.alias("block"),
                           query_block.alias("query_block"))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(own, F.lit(n)).cast("int")
    index = in_blocks(rows.withColumn("b", place(blocks)).withColumn("q", every(query_blocks)),
                      F.col("b"), F.col("q"))
    queries = in_blocks(rows.where("asks").withColumn("q", place(query_blocks))
                        .withColumn("b", every(blocks)), F.col("b"), F.col("q"))
    keys = ["size", "block", "query_block"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [] if asked.empty or held.empty else list(_search_block(asked, held, k))
        return pd.concat([pd.DataFrame(columns=["query_row", "query_id", "id", "score"], dtype="float64"),
                          *found]).astype({"query_row": "int64", "query_id": "int64", "id": "int64"})

    best = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(
        search, "query_row long, query_id long, id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def _search_block(asked: pd.DataFrame, held: pd.DataFrame, k: int):
    """Per query: ids and exact scores of its best ``k`` of the block."""
    rows, ids, vectors = held["row"].to_numpy(), held["id"].to_numpy(), matrix(held["vector"])
    code = encode(vectors)
    for at in range(0, len(asked), _QUERY_ROWS):
        part = asked.iloc[at:at + _QUERY_ROWS]
        queries = matrix(part["vector"])
        guess, error = estimates(*code, queries)
        own = part["row"].to_numpy()[:, None] == rows
        guess[own] = -np.inf
        if len(ids) > k + 1:
            least = np.partition(guess - error, -k, axis=1)[:, -k]
            likely = (guess + error >= least[:, None]) & ~own
        else:
            likely = ~own
        for query, row, query_id, chosen in zip(queries, part["row"], part["id"], likely):
            near = np.flatnonzero(chosen)
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield pd.DataFrame({"query_row": row, "query_id": query_id, "id": ids[near[best]],
                                "score": scores[best]})
