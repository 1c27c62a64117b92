"""Words and word runs of many texts at once, as hashes in numpy arrays.

Texts arrive as Arrow string arrays. Their bytes are hashed with prefix sums
of a polynomial, so a hash of any piece costs two look-ups and no text is
copied or handled word by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (invertible, so distinct stay distinct)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    return _powers(1 << max(10, (size - 1).bit_length()), base)[:size]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * BASE**i over all prefixes, the empty one first."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def piece_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the pieces [start, end): equal for equal pieces anywhere."""
    inverse = powers(len(sums), pow(BASE, -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes (a longer text comes alone): the
    number of the first text, the bytes, and where each text starts and the
    last ends. A null text is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def find_words(data: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text
    (with the total last). A word never runs from one text into the next."""
    inside = ~IS_SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = splits[:-1][splits[:-1] < len(data)]
    start[edges] = inside[edges]
    end = np.zeros(len(data) + 1, bool)
    end[1:] = inside
    end[1:-1] &= ~inside[1:]
    inner = edges[edges > 0]
    end[inner] = inside[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end), np.searchsorted(starts, splits)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each run of ``length`` successive word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i, p in enumerate(powers(length)):
        total += words[i:i + n] * p
    return mixed(total)


def within_text(splits: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions start a run of ``length`` items that
    ends in the same text. ``splits`` counts the items before each text."""
    ok = np.ones(n + length, bool)
    for edge in splits[1:-1]:
        ok[max(0, edge - length + 1):edge] = False
    return ok[:n]
