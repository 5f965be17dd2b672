"""Jaccard join of documents on word n-grams: exact links, found in size-banded tiles.

Documents with equal shingle sets are one node. Nodes that agree on a sampled key form candidate
groups; a pair at the threshold misses all keys once in a million. Each group is cut into tiles by
set size, because a linked pair differs in size by no more than the threshold allows. In a tile,
hashed bitmaps bound every overlap from above, and only pairs that could reach the threshold are
compared as sorted arrays. Pairs already connected inside a tile are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.components import connected_components
from shoal.llm.memory import frees_memory
from shoal.llm.shingles import key_count, sampled_keys, shingle_sets
from shoal.llm.staging import free_name, staged
from shoal.operators.joins import checked_broadcast

#: Most documents in a part of a candidate group, and most shingles if it has several documents.
TILE_ROWS, TILE_SHINGLES = 1024, 1 << 20
#: Rows whose shingle sets a task holds at a time.
SLICE_ROWS = 256


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit words per set with a bit for each hash; ``bits`` is a power of two."""
    out = np.zeros((len(sets), bits), bool)
    out[np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
        np.concatenate(sets) & np.uint64(bits - 1)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def tile_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``: 100 * overlap >= percent * union."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets, nodes = [sets[i] for i in order], nodes[order]
    sizes = np.array([len(s) for s in sets])
    bits = 1 << min(13, max(8, int(4 * np.median(sizes)).bit_length()))
    signature = bitmaps(sets, bits)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        if not len(near):
            continue
        # A bit that only one side has set stands for at least one shingle that the other lacks.
        own = np.bitwise_count(signature[i] & ~signature[near]).sum(axis=1, dtype=np.int64)
        other = np.bitwise_count(signature[near] & ~signature[i]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[i] - own, sizes[near] - other)
        near = near[_reaches(bound, sizes[i], sizes[near], percent)]
        if not len(near):
            continue
        flat = np.concatenate([sets[j] for j in near])
        at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
        overlap = np.add.reduceat((sets[i][at] == flat).astype(np.int64),
                                  np.r_[0, np.cumsum(sizes[near])[:-1]])
        near = near[_reaches(overlap, sizes[i], sizes[near], percent)]
        if len(near):
            links += [(int(nodes[i]), int(nodes[j])) for j in near]
            group[np.isin(group, group[near])] = group[i]
    return links


def _reaches(overlap: np.ndarray, size: int, others: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (size + others - overlap)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text",
                      tile_rows: int = TILE_ROWS,
                      tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Per row of ``docs``: ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Two documents link when their sets of ``words``-word shingles overlap in at least ``percent``
    hundredths of their union. Null texts and texts without words have no shingles and link with
    nothing. Rows without an id take part in links but give no component its id; one that is
    linked with no id has a null component.
    """
    keys, threshold = key_count(percent / 100), percent / 100

    @frees_memory
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch.pop("text"), words))
            yield batch.assign(n_shingles=[len(s) for s in sets], **_digests(sets),
                               keys=[sampled_keys(s, keys) if len(s) else None for s in sets])

    @frees_memory
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            yield pd.DataFrame(_digests(sets) | {"shingles": [s.view(np.int64) for s in sets]})

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    rows = staged(texts.mapInPandas(
        sketch, f"id {kind}, n_shingles long, h1 long, h2 long, keys array<long>"), "sketches")
    nodes = staged(
        rows.where("n_shingles > 0").groupBy("h1", "h2")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"),
             F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"),
                                      F.max("node").alias("last")).where("first < last")
    groups = connected_components(keyed.join(shared, "key").select("node", "first"))
    candidates = staged(nodes.drop("keys").join(groups, "node"), "candidates")

    wanted = checked_broadcast(candidates.select(F.col("first_id").alias("wanted")).distinct())
    arrays = (texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
              .mapInPandas(read, "h1 long, h2 long, shingles array<long>"))
    tiles = _tiles(candidates, threshold, tile_rows, tile_shingles)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("node")
        sets = [s.view(np.uint64) for s in tile["shingles"]]
        return pd.DataFrame(tile_links(tile["node"].to_numpy(), sets, percent),
                            columns=["a", "b"], dtype="int64")

    links = (arrays.join(tiles, ["h1", "h2"]).select("root", "band", "low", "high", "node",
                                                     "shingles")
             .groupBy("root", "band", "low", "high").applyInPandas(compare, "a long, b long"))
    linked = nodes.drop("keys").join(connected_components(links), "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = linked.join(least, "root").select("h1", "h2", "component_id")
    return (rows.drop("keys").join(found, ["h1", "h2"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[at:at + SLICE_ROWS].copy()


def _digests(sets: list[np.ndarray]) -> dict[str, list[int]]:
    """Two order-free 64-bit digests of each set, which together stand for it."""
    wide = [(s ^ (s >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) for s in sets]
    return {"h1": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "h2": [int((w ^ (w >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64))
                   for w in wide]}


def _tiles(candidates: DataFrame, threshold: float, tile_rows: int, tile_shingles: int) -> DataFrame:
    """The tiles that each candidate belongs to.

    A group that fits in one tile is one. Larger groups are cut into bands of set sizes, whose
    members can only link inside the band and with the next one; a band with too many members or
    shingles is dealt into parts, and every two parts meet in one tile.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / F.lit(-math.log(threshold))).cast("int")
    tiles = F.ceil(F.greatest(F.count("*") / tile_rows, F.sum("size") / tile_shingles)).cast("int")
    sized = candidates.join(candidates.groupBy("root").agg(tiles.alias("tiles")), "root")
    small = sized.where("tiles <= 1").withColumns({"band": F.lit(-1), "low": F.lit(0), "high": F.lit(0)})
    banded = sized.where("tiles > 1").withColumn("band", F.explode(F.array(band, band - 1)))
    parts = banded.groupBy("root", "band").agg(tiles.alias("parts"))
    dealt = (banded.join(parts, ["root", "band"])
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    columns = ["h1", "h2", "node", "root", "band", "low", "high"]
    return small.select(*columns).unionByName(dealt.select(*columns))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one with the smallest id.

    Rows are told apart by a key of their own, so documents that only share an id all stay. Rows
    without an id, and documents without words, are kept.
    """
    key = free_name(docs, "row_key")
    keyed = staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    groups = staged(similar_documents(keyed, words, percent, key, text_column)
                    .where("n_shingles > 0").select(F.col(key).alias("row"), "component_id"), "groups")
    large = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    ids = keyed.select(F.col(key).alias("row"), keyed[id_column].alias("id")).where("id is not null")
    members = staged(groups.join(checked_broadcast(large), "component_id").join(ids, "row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first"))
    surplus = free_name(keyed, "surplus")
    linked = (members.join(checked_broadcast(first), "component_id")
              .where(F.col("row") != F.col("first.row")).select(F.col("row").alias(surplus)))
    return keyed.join(checked_broadcast(linked), F.col(key) == F.col(surplus), "left_anti").drop(key)
