"""Sets of word shingles as sorted arrays of 64-bit hashes, and sampled keys that similar sets
share."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Minima that make up one sampled key, and the chance of a linked pair to share no key.
KEY_MINIMA = 6
MISS_CHANCE = 1e-6
_BLOCK_BYTES = 1 << 18
_SPACES = [0x20, *range(0x09, 0x0E)]
_POWER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64


def byte_values(separators: Iterable[int]) -> np.ndarray:
    """A random value per byte; A-Z share those of a-z, and the separators of words have none."""
    values = np.random.default_rng(5).integers(1, 2 ** 63, 256, np.uint64) * 2 + 1
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


_VALUES = byte_values(_SPACES)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``_POWER`` and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (_POWER, pow(_POWER, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def folded(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words."""
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mixed(out + words[k:k + len(out)])
    return out


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass") + b"\n")
        size += len(held[-1])
        if size >= _BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def hashed_words(texts: Iterable[str | None],
                 values: np.ndarray = _VALUES) -> Iterator[tuple[np.ndarray, list[int]]]:
    """The texts in blocks: a hash for each word, and where the words of every text begin.

    Words are runs of bytes with a value (see ``byte_values``); a line break must have none.
    """
    for held in _blocks(texts):
        data = np.frombuffer(b"".join(held), np.uint8)
        size = 1 << (len(data) + 1).bit_length()
        power, inverse = _powers(max(size, 2 * _BLOCK_BYTES))
        found = values[data]
        blank = found == 0
        edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        edge = edge if blank[0] else np.r_[0, edge]  # every text ends with a line break
        starts, ends = edge[::2], edge[1::2]
        total = np.cumsum(np.r_[np.uint64(0), found * power[:len(data)]], dtype=np.uint64)
        yield (_mixed((total[ends] - total[starts]) * inverse[starts]),
               np.searchsorted(starts, np.cumsum([0, *map(len, held)])).tolist())


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """Per text: its distinct shingles of ``words`` words as sorted hashes.

    Words are runs without ASCII white space, and only A-Z are lower-cased. A text with fewer
    words is one shingle; a null text or one without words has none.
    """
    for hashes, limits in hashed_words(texts):
        shingles = folded(hashes, words) if len(hashes) >= words else hashes[:0]
        for first, last in zip(limits, limits[1:]):
            if last - first >= words:
                yield np.unique(shingles[first:last - words + 1])
            elif last > first:
                yield folded(hashes[first:last], last - first)
            else:
                yield hashes[:0]


def key_count(threshold: float) -> int:
    """Keys needed so that a pair at the threshold misses all of them only by ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold ** KEY_MINIMA))


@lru_cache(maxsize=4)
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2 ** 31, count, np.uint32) * np.uint32(2) + 1


def sampled_keys(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` keys; two sets share each with the chance of their similarity to the power of
    ``KEY_MINIMA``."""
    factors = _factors(count * KEY_MINIMA)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(factors), 2 ** 32 - 1, np.uint32)
    for at in range(0, len(high), 256):
        np.minimum(minima, (high[at:at + 256, None] * factors).min(axis=0), out=minima)
    keys = np.arange(count, dtype=np.uint64)
    for k in range(KEY_MINIMA):
        keys = _mixed(keys + minima[k::KEY_MINIMA].astype(np.uint64))
    return keys.view(np.int64)
