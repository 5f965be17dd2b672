"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Texts are cut at blanks that no pre-token spans. Runs seen before are looked up; the pre-tokens
of new ones are merged together: a batch is held as one ragged array of symbols, and in every
pass each sequence replaces its own lowest-ranked pair, so the number of passes is that of the
longest merge history and not of the batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.automaton import CACHE_ENTRIES, byte_symbols

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank with white space on both sides may share a pre-token with its neighbours.
_SHARED_BLANK = regex.compile(r"(?<=\s) (?=\s|\Z)")
_BATCH_CHARS = 4_000_000
_NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Counts the symbols that are left of each byte string when no merge applies."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.single = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        self.width = max(vocab.values()) + 1
        pairs = [(vocab[u] * self.width + vocab[v], vocab[u + v]) for u, v in merges]
        keys = np.array([k for k, _ in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = np.append(keys[order], -1), np.append(order, 0)
        self.merged = np.array([m for _, m in pairs], dtype=np.int64)

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position; none at the end of a sequence."""
        ranks = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        wanted = symbols[inside] * self.width + symbols[inside + 1]
        at = np.searchsorted(self.keys[:-1], wanted)
        known = self.keys[at] == wanted
        ranks[inside[known]] = self.rank[at[known]]
        return ranks

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each of the non-empty ``words``."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        left = sizes.copy()
        symbols = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            ranks = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = lowest != _NO_RANK
            hit = (ranks == lowest) & active
            # Of overlapping pairs, as in a run of one symbol, every second one is merged.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= run % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            np.subtract.at(left, owner[hit], 1)
            active[1:] &= ~hit[:-1]
            symbols, owner = symbols[active], owner[active]
        return left


class TokenCounter:
    """Counts tokens of texts; ``spec`` is the JSON of a byte-level tokenizer."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.merger = PairMerger(model["vocab"], [m if isinstance(m, list) else m.split(" ")
                                                  for m in model["merges"]])
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._words: dict[str, int] = {}
        self._runs: dict[str, int] = {"": 1, " ": 0}

    def _learn_words(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._words]
        if new:
            if len(self._words) + len(new) > CACHE_ENTRIES:
                self._words.clear()
                new = list(words)
            counts = self.merger.count([w.encode() for w in new])
            self._words.update(zip(new, counts.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of a batch of texts; a special token's string counts as one token."""
        totals, cut, whole = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = [text]
            if any(s in text for s in self.special):
                parts = self._special.split(text)
                totals[i] = len(parts) - 1
            for part in filter(None, parts):
                if _SHARED_BLANK.search(part):
                    whole.append((i, PRE_TOKENS.findall(part)))
                else:
                    runs = part.split(" ")
                    runs[0] += " "  # marks the one run that no blank precedes
                    cut.append((i, runs))
        self._learn_words({w for _, words in whole for w in words})
        for i, words in whole:
            totals[i] += sum(map(self._words.__getitem__, words))
        known = self._runs
        if len(known) > CACHE_ENTRIES:
            known.clear()
            known.update({"": 1, " ": 0})
        new = list({r for _, runs in cut for r in runs if r not in known})
        if new:
            split = [PRE_TOKENS.findall(r[:-1] if r[-1] == " " else " " + r) for r in new]
            self._learn_words({w for words in split for w in words})
            count = self._words.__getitem__
            known.update((r, sum(map(count, words))) for r, words in zip(new, split))
        for i, runs in cut:
            totals[i] += sum(map(known.__getitem__, runs))
        return totals


@lru_cache(maxsize=2)
def token_counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def short_batches(texts: Iterable[str | None], most_chars: int = _BATCH_CHARS
                  ) -> Iterator[list[str]]:
    """Lists of texts in order, each of about ``most_chars`` at most; null becomes empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` in UTF-8, ``n_tokens``, and whether it has more than ``limit``.

    A null text counts as empty, with no bytes and no tokens. Rows are counted one by one,
    repeated ids included.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(spec.value)
        for batch in batches:
            counts = [n for part in short_batches(batch.pop("text")) for n in counter.count(part)]
            yield batch.assign(n_tokens=np.array(counts, dtype=np.int64))

    kind = docs.schema[id_column].dataType.simpleString()
    text = docs[text_column]
    return (docs.select(docs[id_column].alias("id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        text.alias("text"))
            .mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
