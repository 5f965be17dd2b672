"""Benchmark passages in documents against a search of every window in every document."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoal.llm.decontamination import covered_words, item_occurrences


def words_of(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def searched(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    words, hit, named = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(len(own) - size, 0) + 1 if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(named)


@pytest.fixture(scope="module")
def tables(spark):
    """Few distinct words, so that parts of windows occur everywhere; short, equal, null and repeated
    items; one document that is mostly a repeated passage."""
    rng = random.Random(6)
    vocabulary = ["Über", "an", "river2", "STONE", "stone", "ñ", "it", "日本", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n", "\x00", "[", "`"]) for _ in range(n))
    items = [(i, text(rng.randint(5, 30))) for i in range(40)]
    items += [(100, "it it it an"), (101, "x x"), (102, "Zebra"), (102, items[3][1]), (103, items[3][1]),
              (None, items[5][1]), (104, None), (105, " .,"), (106, "stone Über ñ"), items[0]]
    docs = []
    for i in range(120):
        parts = [text(rng.randint(0, 60))]
        if i % 3 == 0:
            own = words_of(rng.choice(items)[1])
            at = rng.randint(0, 8)
            parts += [" ".join(own[at:at + rng.randint(6, 25)]), text(5)]
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, ".."), (203, "zebra"), (205, "nothing of this " * 9), (204, items[0][1] * 300), (1, "x x"), (1, "x-X"),
             (None, items[5][1])]
    return docs, items


@pytest.mark.parametrize("size", [10, 3])
def test_occurrences_match_a_full_search(spark, tables, size):
    docs, items = tables
    rows = item_occurrences(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"), size)
    found = rows.select("doc_id", "n_words", covered_words(F.col("spans")), "items").collect()
    expected = [(doc_id, *searched(text, items, size)) for doc_id, text in docs]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(0 < e[2] < e[1] for e in expected) and any(e[1] > 20 and not e[2] for e in expected)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert item_occurrences(docs.limit(0), items).count() == 0
    rows = item_occurrences(docs, items.limit(0)).collect()
    assert len(rows) == len(tables[0]) and not any(r["spans"] or r["items"] for r in rows)
