"""Hashes of the words and word shingles of whole texts, for Arrow batches.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased. Both rules only touch
single bytes of UTF-8, so the hashes are computed on the batch's text buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 4_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit numbers that look random."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * BASE + np.uint64(seed)) | np.uint64(1)


_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_CODES = numbers(256, 1)[_LOWER]
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PLACE = numbers(SHINGLE_WORDS, 2)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a text column of about ``size`` bytes each, with their first row number."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 in a row, and where each text begins (one entry more than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts as ``text_bytes`` gives them: hashes of all words in a row, the bytes where they
    start, and where each text's words begin (one entry more than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers = np.full(len(data), BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.cumsum(BYTE_CODES[data] * inside * powers)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    inverse = np.full(len(data), BASE_INVERSE)
    inverse[0] = 1
    hashes = mix((sums[ends] - before) * np.cumprod(inverse)[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; without words the set is empty.
    """
    for _, part in slices(texts):
        words, _, starts = word_hashes(*text_bytes(part))
        if len(words) >= SHINGLE_WORDS:
            count = len(words) - SHINGLE_WORDS + 1
            joined = mix(sum(words[k:k + count] * PLACE[k] for k in range(SHINGLE_WORDS)))
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(joined[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                few = words[start:end]
                yield mix(np.sum(few * PLACE[:len(few)], keepdims=True) + np.uint64(len(few)))
            else:
                yield np.empty(0, np.uint64)
