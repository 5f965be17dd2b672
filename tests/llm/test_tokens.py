"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoal.llm.automaton import encode_documents, encoding_digests, word_tokenizer
from shoal.llm.packing import fill_sequences, pack_documents
from shoal.llm.token_counts import count_tokens, token_counter

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", "a", "bb", " c", "'s", "'LL", "!", "?!", "1", "22", "é", "É",
              "é", "<|endoftext|>", "<|startoftext|>", "aaaa", "\xa0", "日本", "ΑΣ", "Σ",
              "\x1c", "\x85", "İ", "internationalisation", "😀"]
    made = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)]
    return made + ["a" * 3000, "ab" * 500, " ", "\n ", " \n", "x" * 40 + " " + "th" * 50]


def test_automaton_encodes_and_decodes_like_the_library():
    library, own = Tokenizer.from_file(WORDS), word_tokenizer(open(WORDS, encoding="utf-8").read())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text
        assert own.decode(map(str, ids)) == library.decode(ids, skip_special_tokens=False)


def test_merged_arrays_count_like_the_library():
    library, own = Tokenizer.from_file(BYTES), token_counter(open(BYTES, encoding="utf-8").read())
    texts = odd_texts()
    assert own.count(texts) == [len(e.ids) for e in library.encode_batch(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(1, "The cat sat. " * 30, "x"), (2, None, None), (3, "", "y"), (4, "tail " * 900, "z"),
            (4, "tail " * 900, "z"), (None, "no id here", "w"), (7, "one", "v")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_documents_are_encoded_row_by_row(spark, documents):
    library = Tokenizer.from_file(WORDS)
    expected = []
    for doc_id, text, _ in documents.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, " ".join(map(str, ids)), library.decode(ids, False)))
    key = lambda r: (r[0] is None, r[0] or 0)
    found = [tuple(r) for r in encode_documents(documents, WORDS).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)
    digest = lambda t: sha256(t.encode()).hexdigest()
    digests = [tuple(r) for r in encoding_digests(documents, WORDS).collect()]
    assert sorted(digests, key=key) == sorted(
        [(i, len(a.split()), digest(a), digest(b)) for i, a, b in expected], key=key)
    assert encoding_digests(documents.limit(0), WORDS).count() == 0


def test_token_counts_of_documents(spark, documents):
    library = Tokenizer.from_file(BYTES)
    found = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(documents, BYTES, 100).collect()}
    for doc_id, text, _ in documents.collect():
        n = len(library.encode(text or "").ids)
        assert found[doc_id] == (len((text or "").encode()), n, n > 100)
    assert count_tokens(documents.limit(0), BYTES, 100).count() == 0


@pytest.mark.parametrize("lengths", [[], [4096], [1] * 5000, [1365] * 120,
                                     [3000, 1096, 2048, 2048, 4095, 1]])
def test_sequences_are_gapless_and_few(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = fill_sequences(lengths, 4096)
    held = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths):
        held[s].append((o, n))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == list(np.cumsum([0] + [n for _, n in pieces[:-1]]))
        assert sum(n for _, n in pieces) <= 4096
    assert len(held) == -(-lengths.sum() // 4096)


@pytest.mark.parametrize("group", [50_000, 3])
def test_packed_pieces_hold_every_token(spark, documents, group):
    library = Tokenizer.from_file(WORDS)
    rows = pack_documents(documents, WORDS, capacity=256, group_pieces=group).collect()
    expected = []
    for doc_id, text, _ in documents.collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id or -1, at // 256, at, len(ids[at:at + 256]),
                      zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
                     for at in range(0, len(ids), 256)]
    assert sorted((r["doc_id"] or -1, *tuple(r)[1:5]) for r in rows) == sorted(expected)
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == list(np.cumsum([0] + [n for _, n in pieces[:-1]]))
        assert sum(n for _, n in pieces) <= 256
    assert pack_documents(documents.limit(0), WORDS).count() == 0
