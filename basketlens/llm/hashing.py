"""Vectorised hashing of words and word windows for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW = 5
_RNG = np.random.default_rng(20_240_501)
# A random number per byte, equal for A-Z and a-z; 0 for the white space that parts words.
BYTE_KEYS = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_KEYS[65:91] = BYTE_KEYS[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACE_KEYS = _RNG.integers(1, 2**63, WINDOW + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and where each text starts (one more entry at the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text (one more entry at the end)."""
    space = IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = starts[(starts > 0) & (starts < len(data))]
    begins[inner] = ~space[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    # Powers count from the start of the batch; the inverse power of a word's start makes its hash independent of its place.
    powers = np.cumprod(np.full(len(data), BASE, dtype=np.uint64), dtype=np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    back = np.cumprod(np.full(len(data), inverse, dtype=np.uint64), dtype=np.uint64)[first]
    terms = BYTE_KEYS[data] * powers
    terms[space] = 0
    return mixed(np.add.reduceat(terms, first) * back), np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word windows.

    Letters A-Z count as a-z. A text with one to four words has one window, all of it;
    one without words has none.
    """
    hashes, at = word_hashes(*text_bytes(texts))
    n = len(hashes) - WINDOW + 1
    windows = np.zeros(max(n, 0), np.uint64)
    for k in range(WINDOW if n > 0 else 0):
        windows += hashes[k:k + n] * PLACE_KEYS[k]
    windows = mixed(windows)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WINDOW:
            out.append(np.unique(windows[a:b - WINDOW + 1]))
        elif b > a:
            few = hashes[a:b] * PLACE_KEYS[:b - a]
            out.append(mixed(few.sum(keepdims=True) + PLACE_KEYS[WINDOW:] * np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
