"""Benchmark passages in documents: a prefix-filtered join of word windows.

A document holds a window of an item only if it holds every shingle of it, so one shingle is enough
to find all occurrences. The documents' own counts tell which shingle of a window is rarest; that
one is joined with the documents, and a window without a single occurrence of it is dropped. What
the join finds is bounded by its place in the document and then compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.shingles import byte_values, folded, hashed_words
from shoal.llm.staging import staged

#: Words of a shingle; shorter windows are one shingle.
SHINGLE_WORDS = 4
#: Bits of the filter that tells the items' shingles from all others. It has a fixed size, so a
#: larger benchmark only lets more shingles pass that the join then drops.
FILTER_BITS = 1 << 24

_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_VALUES = byte_values(_SEPARATORS)
_WORD = re.compile("[^" + "".join(f"\\x{b:02x}" for b in _SEPARATORS) + "]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Runs of digits, letters and all characters beyond ASCII; only A-Z are lower-cased."""
    return _WORD.findall((text or "").translate(_LOWER))


def _shingles(texts: pd.Series, widths: list[int]) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """The texts in blocks: where the words of every text begin, and per width the shingles of that
    many words with their places. Shingles that run into the next text are left out."""
    for hashes, limits in hashed_words(texts, _VALUES):
        limits, found = np.array(limits), []
        for width in widths:
            shingles = folded(hashes, width) if len(hashes) >= width else hashes[:0]
            at = np.arange(len(shingles))
            inside = at + width <= limits[np.searchsorted(limits, at, side="right")]
            found.append((width, shingles[inside].view(np.int64), at[inside]))
        yield limits, found


def item_windows(items: DataFrame, words: int) -> DataFrame:
    """``item``, ``window`` (its words, joined by spaces), ``length`` in words and ``shingles``, for
    all windows of ``words`` consecutive words; shorter items are one window."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                found = words_of(text)
                windows = [found[i:i + words] for i in range(max(len(found) - words, 0) + 1 if found else 0)]
                if windows:
                    width = min(SHINGLE_WORDS, len(windows[0]))
                    shingles = next(_shingles(pd.Series([" ".join(found)]), [width]))[1][0][1]
                    size = len(windows[0]) - width + 1
                    yield pd.DataFrame({"item": item, "window": [" ".join(w) for w in windows],
                                        "length": len(windows[0]),
                                        "shingles": [shingles[i:i + size] for i in range(len(windows))]})

    texts = items.select(F.col("item").cast("string").alias("item"), "text")
    return texts.mapInPandas(cut, "item string, window string, length int, shingles array<long>")


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """One bit for each of ``FILTER_BITS`` remainders: whether a ``shingle`` has it."""
    slot = F.pmod("shingle", F.lit(FILTER_BITS))
    words = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(shingle, 64) as int))")).alias("bits"))
    out = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.collect():
        out[word] = bits
    return out.view(np.uint8)


def _passes(shingles: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = shingles % FILTER_BITS
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def covered_words(spans: Column) -> Column:
    """Words inside any of the ``spans``, which are in ascending order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["words"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("words")),
        lambda a: a["words"])


def item_occurrences(docs: DataFrame, items: DataFrame, words: int = 10, id_column: str = "doc_id",
                     text_column: str = "text", item_column: str = "item_id",
                     item_text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_words``, ``spans`` (``start``, ``end``: the places, in words, of
    every window of an item that occurs in it) and the sorted ``items`` they belong to, as text.

    A window is ``words`` consecutive words of an item, or a shorter item as a whole. Null texts and
    texts without words have no windows and no spans. Rows that share an id are told apart; items that
    share one are listed once, and those without an id mark their spans but are not listed.
    """
    windows = staged(item_windows(items.select(items[item_column].alias("item"),
                                               items[item_text_column].alias("text")), words), "windows")
    distinct = windows.select("window", "length", "shingles").distinct()
    widest = min(SHINGLE_WORDS, words)
    widths = sorted(r[0] for r in windows.select(F.least("length", F.lit(widest))).distinct().collect())
    own = distinct.select("window", "length", F.posexplode("shingles").alias("offset", "shingle"))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    known = shingle_filter(own)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, found in _shingles(batch["text"], widths):
                for _, shingles, _ in found:
                    shingle, times = np.unique(shingles[_passes(shingles, known)], return_counts=True)
                    yield pd.DataFrame({"shingle": shingle, "times": times})

    counts = texts.select("text").mapInPandas(count, "shingle long, times long").groupBy("shingle").agg(
        F.sum("times").alias("times"))
    rarest = staged(own.join(counts, "shingle", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rarest"))
        .where("rarest.times > 0").select("window", "length", "rarest.shingle", "rarest.offset"), "rarest-shingles")

    wanted = shingle_filter(rarest)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found_in, done = [], {}, 0
            for limits, found in _shingles(batch["text"], widths):
                for width, shingles, at in found:
                    hit = np.flatnonzero(_passes(shingles, wanted))
                    text = np.searchsorted(limits, at[hit], side="right") - 1
                    for row, shingle, place in zip(text, shingles[hit], at[hit] - limits[text]):
                        found_in.setdefault(done + int(row), []).append((width, int(shingle), int(place)))
                sizes.append(np.diff(limits))
                done += len(limits) - 1
            places = [None] * len(batch)
            for row, shingles in found_in.items():
                own_words, places[row] = words_of(batch["text"].iloc[row]), []
                for width, shingle, place in shingles:
                    # Only items as short as a shingle have narrower ones, which are the whole item.
                    reach = words if width == widest else width
                    first, last = max(place + width - reach, 0), place + reach
                    places[row].append({"shingle": shingle, "place": place, "first": first,
                                        "around": " ".join(own_words[first:last])})
            yield pd.DataFrame({"id": batch["id"], "n_words": np.concatenate(sizes), "places": places})

    kind = texts.schema["id"].dataType.simpleString()
    rows = staged(texts.mapInPandas(find, f"id {kind}, n_words long, places array<struct<shingle: long, "
                                          "place: int, first: int, around: string>>")
                  .withColumn("row", F.monotonically_increasing_id()), "candidates")
    start = F.col("place") - F.col("offset")
    around = F.slice(F.split("around", " "), start - F.col("first") + 1, F.col("length"))
    hits = staged(rows.where("places is not null").select("row", "n_words", F.inline("places"))
                  .join(rarest, "shingle")
                  .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                  .where(F.array_join(around, " ") == F.col("window"))
                  .select("row", "window", start.alias("start"), (start + F.col("length")).alias("end")), "hits")
    spans = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    named = (hits.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (rows.drop("places").join(spans, "row", "left").join(named, "row", "left")
            .select(F.col("id").alias(id_column), "n_words",
                    F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))
