"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut at its capacity; nothing else is cut. Pieces are dealt
at random into groups of bounded size, and each group is packed on its own: with tens of
thousands of pieces a group loses less than one sequence against packing all of them together.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.automaton import CACHE_ENTRIES, EncodedRuns, word_tokenizer
from shoal.llm.memory import frees_memory
from shoal.llm.staging import staged

GROUP_PIECES = 50_000


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; lengths are from 1 to ``capacity``.

    At most two pieces above a third of the capacity fit together, so these are matched first:
    each one, from the longest on, with the longest other that still fits. The shorter pieces
    then go, longest first, where they leave the smallest gap, or into a new sequence.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        waiting[int(lengths[piece])].append(piece)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    third = capacity // 3
    large = sum(1 << n for n in waiting if n > third)  # bit n: a piece of n tokens waits
    small = sorted((n for n in waiting if n <= third), reverse=True)
    gaps: dict[int, list[int]] = defaultdict(list)
    open_gaps = used = 0

    def take(n: int) -> int:
        nonlocal large
        piece = waiting[n].pop()
        if not waiting[n]:
            large &= ~(1 << n)
        return piece

    while large:
        first = large.bit_length() - 1
        sequence[take(first)] = used
        gap = capacity - first
        partner = (large & ((1 << (gap + 1)) - 1)).bit_length() - 1
        if partner > 0:
            piece = take(partner)
            sequence[piece], offset[piece] = used, first
            gap -= partner
        if gap:
            gaps[gap].append(used)
            open_gaps |= 1 << gap
        used += 1
    for n in small:
        for piece in waiting[n]:
            fitting = open_gaps >> n
            if fitting:
                gap = n + (fitting & -fitting).bit_length() - 1
                target = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                gap, target = capacity, used
                used += 1
            sequence[piece], offset[piece] = target, capacity - gap
            if gap > n:
                gaps[gap - n].append(target)
                open_gaps |= 1 << (gap - n)
    return sequence, offset


@lru_cache(maxsize=2)
def _id_bytes(spec: str, most: int) -> EncodedRuns:
    return EncodedRuns(spec, lambda ids: struct.pack(f"<{len(ids)}I", *ids), b"", most)


def _forget_words() -> None:
    _id_bytes.cache_clear()
    word_tokenizer.cache_clear()


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text",
                 remembered_runs: int = CACHE_ENTRIES, keep_words: bool = True) -> DataFrame:
    """Pieces of each document's token ids, closed by ``end_id``: id, ``piece``, ``start``,
    ``length`` and ``ids_crc32``. A null or empty text has the end token alone. Fewer
    ``remembered_runs`` save memory and cost time; so does forgetting words after each task, for
    jobs that do other work in the same processes (``keep_words=False``)."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    end, width = np.uint32(end_id).astype("<u4").tobytes(), 4 * capacity

    @frees_memory
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _id_bytes(spec.value, remembered_runs)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = runs.encode(text) + end
                rows += [(key, at // width, at // 4, min(width, len(ids) - at) // 4,
                          zlib.crc32(ids[at:at + width])) for at in range(0, len(ids), width)]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
        if not keep_words:
            _forget_words()

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text",
                   group_pieces: int = GROUP_PIECES,
                   remembered_runs: int = CACHE_ENTRIES, keep_words: bool = True) -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` there.

    Every row of ``docs`` is packed, those with a null id and repeated rows included. An empty
    table gives an empty result.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column,
                                 remembered_runs, keep_words), "token-pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    # Equal rows, such as copies of one document, are spread by their place as well as their key.
    dealt = pieces.withColumn("group", F.pmod(
        F.xxhash64("id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # All texts are encoded by now, so the process can let go of what it remembers of them.
        _forget_words()
        sequence, offset = fill_sequences(group["length"].to_numpy(), capacity)
        return group.drop(columns="group").assign(
            sequence_id=sequence + (group["group"].to_numpy() << 32), offset=offset)

    kind = docs.schema[id_column].dataType.simpleString()
    return dealt.groupBy("group").applyInPandas(
        pack, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long").withColumnRenamed("id", id_column)
