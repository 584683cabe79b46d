"""Hashes of word n-grams, computed with numpy over whole batches of UTF-8 text.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text of fewer words
than ``n`` has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers have inverses modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_VALUES = _byte_values()
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False


def _new_powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _slice_powers(base: np.uint64) -> np.ndarray:
    powers = _new_powers(base, SLICE_BYTES + 1)
    powers.setflags(write=False)
    return powers


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers; those for slices of ordinary size are kept, a longer text has its own."""
    return _slice_powers(base)[:n] if n <= SLICE_BYTES + 1 else _new_powers(base, n)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive rows, about ``SLICE_BYTES`` each; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the number of words before each row's start (one more entry than rows).

    ``in_word`` tells for each byte value whether it belongs to words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)) if len(data) else sums[:0], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])
    return words, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per row of the sequence of its words; rows are cut at ``first`` as ``word_hashes`` returns it."""
    sums = np.zeros(len(words) + 1, np.uint64)
    if len(words):
        np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[first[1:]] - sums[first[:-1]]) * _powers(_BASE_INVERSE, len(words) + 1)[first[:-1]])


def gapped_hashes(words: np.ndarray, first: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each row's words without those from ``begins`` to ``ends``, both shaped rows by gaps; the others keep their places."""
    sums = np.zeros(len(words) + 1, np.uint64)
    if len(words):
        np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    whole = (sums[first[1:]] - sums[first[:-1]])[:, None]
    return mix((whole - (sums[ends] - sums[begins])) * _powers(_BASE_INVERSE, len(words) + 1)[first[:-1]][:, None])


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every row the sorted distinct hashes of its shingles."""
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        grams = words[: max(0, len(words) - n + 1)].copy()
        for k in range(1, n):
            grams = grams * _STEP + words[k : k + len(grams)]
        grams = mix(grams)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = short * _STEP + words[k : k + 1]
                yield mix(short)
            else:
                yield grams[:0]
