"""Hashes of words and word sequences, computed on whole arrays.

Words are runs of bytes other than ASCII white space. A word is hashed as a
polynomial in its bytes, once modulo each of two primes, which makes 62 bits.
Equal hashes are taken to mean equal words. Prime moduli matter: modulo a power of
two, regular patterns of a thousand letters have equal sums whatever the base.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Only white space counts as zero.
_VALUES = np.where(WHITE, 0, np.arange(1, 257)).astype(np.uint64)
_WHITE_BYTES = re.compile(rb"[\x20\x09-\x0D]")
_SLICE = 1 << 16  # bytes hashed at once, more where a word is longer
_BASE = 0x9E3779B97F4A7C15
# Each prime with its base. Products of two remainders fit 64 bits.
_FIELDS = ((2_147_483_647, 1_203_987_211), (2_147_483_629, 1_575_931_491))
_LONG_PART = 1 << 24  # bytes whose terms could add up to more than 64 bits


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """Powers of the base modulo the prime, each stretch from the one before."""
    found = np.ones(1, dtype=np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found[:count]


@lru_cache(maxsize=2)
def _tables(count: int) -> list[tuple[np.uint64, np.ndarray, np.ndarray]]:
    """For each prime: powers of the base and of its inverse, by place in a slice."""
    return [(np.uint64(prime), _powers(base, prime, count), _powers(pow(base, -1, prime), prime, count)) for prime, base in _FIELDS]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _slices(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > _SLICE:
        cut = _WHITE_BYTES.search(data, start + _SLICE - 1)
        if not cut:
            break
        yield data[start:cut.end()]
        start = cut.end()
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a text in UTF-8."""
    found = []
    for part in _slices(data):
        codes = np.frombuffer(part, dtype=np.uint8)
        inside = np.concatenate([[False], ~WHITE[codes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            continue
        values = _VALUES[codes]
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        starts, ends = edges[::2], edges[1::2]
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for prime, powers, inverses in _tables(2 * _SLICE if len(part) <= 2 * _SLICE else 1 << len(part).bit_length()):
            terms = values * powers[:len(values)]
            if len(part) > _LONG_PART:
                terms %= prime
            np.cumsum(terms, out=sums[1:])
            remainder = (sums[ends] - sums[starts]) % prime * inverses[starts] % prime
            hashes = (hashes << np.uint64(31)) | remainder
        found.append(mix(hashes))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total = total * np.uint64(_BASE) + words[place:place + count]
    return mix(total)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word sequences of a text, A to Z in lower case.

    A text with fewer words has its whole sequence as the only one.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(window_hashes(words, min(width, max(len(words), 1))))
