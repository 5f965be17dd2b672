"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens. It accepts exactly the token sequences that byte-pair encoding can
produce, so the encoding of a word is the one accepted path that spells it. Construction starts
with a single state in which every symbol loops, and adds one gadget per merge ``(u, v)``, in
rank order: the state entered by ``u`` is replaced by a copy without its ``v`` arc, and an arc
``uv`` leads where ``v`` led. Only the missing arc of each copy is stored, so the automaton has
one small record per merge; rows of its transition table are filled in when first used.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame

CACHE_ENTRIES = 600_000


class MergeAutomaton:
    """Transitions over token numbers; ``vocab`` maps token texts to ids, and ``end`` is the mark
    that the last symbol of a word carries."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]],
                 end: str = ""):
        # Tokens by their text: those that close a word without its end mark, and the others
        # together with all their prefixes (-1 where a prefix is no token itself).
        self._closing = {t[:len(t) - len(end)]: i for t, i in vocab.items() if t.endswith(end)}
        inner = {t: i for t, i in vocab.items() if not end or not t.endswith(end)}
        self._inner = {t[:k]: -1 for t in inner for k in range(1, len(t))} | inner
        size = max(vocab.values()) + 1
        self._left = [-1] * size      # first part of a merged token
        self._born = [0] * size       # merge that made the token; 0 for single symbols
        self._enters = [0] * size     # state entered by the token
        self._parent, self._removed, self._since = [0], [-1], [0]
        self._table: dict[int, int] = {}
        self._size = size
        for rank, (u, v) in enumerate(merges, 1):
            self._add_gadget(rank, vocab[u], vocab[v], vocab[u + v])

    def _add_gadget(self, rank: int, u: int, v: int, merged: int) -> None:
        before = self._enters[u]
        if not self._allows(before, v):
            return
        self._enters[merged] = self._enters[v]
        self._left[merged], self._born[merged] = u, rank
        self._parent.append(before)
        self._removed.append(v)
        self._since.append(rank)
        self._enters[u] = len(self._parent) - 1

    def _allows(self, state: int, token: int) -> bool:
        while state:
            if self._born[token] >= self._since[state]:
                token = self._left[token]  # a later token is allowed where its first part is
            elif self._removed[state] == token:
                return False
            else:
                state = self._parent[state]
        return True

    def step(self, state: int, token: int) -> int:
        """The next state, or -1 where the automaton has no such arc."""
        key = state * self._size + token
        found = self._table.get(key)
        if found is None:
            found = self._enters[token] if self._allows(state, token) else -1
            self._table[key] = found
        return found

    def _arcs(self, word: str, start: int) -> list[tuple[int, int]]:
        """(end position, token) of the tokens that spell the word on from ``start``, the
        shortest first; only a token with the end mark can close the word."""
        found = []
        for stop in range(start + 1, len(word)):
            token = self._inner.get(word[start:stop])
            if token is None:
                break
            if token >= 0:
                found.append((stop, token))
        last = self._closing.get(word[start:])
        if last is not None:
            found.append((len(word), last))
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word.

        Longer arcs are tried first. Every prefix has only one accepted path, so a position is
        entered at most once and the search is linear in the word's length.
        """
        table, size, end = self._table, self._size, len(word)
        path: list[tuple[int, list[tuple[int, int]], int]] = []  # state, untried arcs, token
        state, arcs = 0, self._arcs(word, 0)
        while True:
            while arcs:
                stop, token = arcs.pop()
                after = table.get(state * size + token)
                if after is None:
                    after = self.step(state, token)
                if after >= 0:
                    break
            else:
                if not path:
                    raise ValueError(f"no token sequence spells {word!r}")
                state, arcs, _ = path.pop()
                continue
            path.append((state, arcs, token))
            if stop == end:
                return [token for _, _, token in path]
            state, arcs = after, self._arcs(word, stop)


def byte_symbols() -> list[str]:
    """The printable symbol that stands for each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordTokenizer:
    """Encodes texts with a word-level byte-pair vocabulary given as a tokenizer's JSON.

    Texts are normalised (composed, lower case), split into letters, single digits and other
    signs, and each word is encoded by the automaton with its end mark. White space separates
    words and leaves no token; special tokens spelled out in a text keep their own id.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges,
                                        model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels = {str(i): t for t, i in (model["vocab"] | self.special).items()}
        split = next(p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self._words = regex.compile(split)
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._symbols = byte_symbols()

    def pieces(self, text: str) -> Iterator[str]:
        """The words and special tokens of a text in order, normalised."""
        if self._special and "<|" in text and self._special.search(text):
            for part in self._special.split(text):
                yield from [part] if part in self.special else self.pieces(part)
            return
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Single letters are lowered, so a sigma's place in its word plays no part.
        text = "".join(c.lower() for c in text) if "Σ" in text else text.lower()
        yield from self._words.findall(text)

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one word or special token."""
        if piece in self.special:
            return [self.special[piece]]
        if not (piece.isascii() and piece.isprintable()):
            piece = "".join(self._symbols[b] for b in piece.encode())
        return self.automaton.encode(piece)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [i for piece in self.pieces(text) for i in self.encode_piece(piece)]

    def decode(self, ids: Iterable[str]) -> str:
        """The labels of the arcs with these ids, joined by one space."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


class Remembered(dict):
    """What ``compute`` gives for a string, remembered up to a bound."""

    def __init__(self, compute: Callable[[str], object], most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: str):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class EncodedRuns:
    """Encodings of texts, put together from those of their parts.

    No token of a word-level vocabulary spans a blank or a line break, so a text's encoding joins
    those of its runs between blanks. Frequent runs are looked up, and so are the words of new
    ones. ``render`` turns token ids into text or bytes, which ``joint`` holds together;
    at most ``most`` runs are remembered.
    """

    def __init__(self, spec: str, render: Callable[[list[int]], str | bytes], joint: str | bytes,
                 most: int = CACHE_ENTRIES):
        tokenizer = word_tokenizer(spec)
        words = Remembered(lambda word: render(tokenizer.encode_piece(word)), 2 * most)
        self._runs = Remembered(
            lambda run: joint.join(map(words.__getitem__, tokenizer.pieces(run))), most)
        self._joint = joint

    def encode(self, text: str | None) -> str | bytes:
        """The rendered token ids of a text; null counts as empty."""
        runs = (text or "").replace("\n", " ").split(" ")
        return self._joint.join(filter(None, map(self._runs.__getitem__, runs)))


@lru_cache(maxsize=2)
def _id_texts(spec: str) -> EncodedRuns:
    return EncodedRuns(spec, lambda ids: " ".join(map(str, ids)), " ")


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document: its token ids as text, joined by one space, and the text they decode to.

    A null or empty text has no tokens. Rows are treated one by one, repeated ids included, and
    the order of rows doesn't matter. Columns: id, ``ids``, ``decoded``.
    """
    return _encoded(docs, tokenizer_path, id_column, text_column, "ids string, decoded string",
                    lambda ids, decoded: (ids, decoded))


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Like ``encode_documents``, with the token count and SHA-256 digests in place of texts."""
    return _encoded(docs, tokenizer_path, id_column, text_column,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, decoded: (ids.count(" ") + 1 if ids else 0,
                                          sha256(ids.encode()).hexdigest(),
                                          sha256(decoded.encode()).hexdigest()))


def _encoded(docs: DataFrame, tokenizer_path: str, id_column: str, text_column: str,
             columns: str, present: Callable[[str, str], tuple]) -> DataFrame:
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    names = [c.split(" ")[0] for c in columns.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, tokenizer = _id_texts(spec.value), word_tokenizer(spec.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = runs.encode(text)
                rows.append(present(ids, tokenizer.decode(ids.split(" ")) if ids else ""))
            yield pd.DataFrame(rows, columns=names).assign(id=batch["id"].values)[["id", *names]]

    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return (picked.mapInPandas(encode, f"id {kind}, {columns}")
            .withColumnRenamed("id", id_column))
