"""Hashes of the words and word shingles of many texts at once, with numpy over Arrow buffers.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; ASCII letters count as lower case. Every function takes a whole Arrow batch, so the cost per
text is a few array operations and memory is bounded by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text that array operations take at once.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
for _upper in range(65, 91):
    _BYTE_CODES[_upper] = _BYTE_CODES[_upper + 32]
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the offsets of its rows in them; null rows are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text each, and one row at least."""
    ends = utf8_buffers(batch.column("text"))[1][1:]
    low = 0
    while low < batch.num_rows:
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + CHUNK_BYTES)))
        yield batch.slice(low, high - low)
        low = high


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of each text's words in that array."""
    data, offsets = utf8_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word's hash is a polynomial in its byte codes: position i of a word weighs BASE**i.
    codes = _BYTE_CODES[data]
    codes[~inside] = 0
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    hashes = np.add.reduceat(codes[starts[0]:] * powers[within], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words, and each text's offsets.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    joined = np.zeros(len(words), np.uint64)
    for step in range(size):
        # Shingles that would reach past their text are cut off below, or are a short text's only one.
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - step] = words[step:]
        if step:
            ends = np.repeat(at[1:], counts)
            shifted[np.arange(len(words)) + step >= ends] = 0
        joined = mix(joined * _BASE + shifted + np.uint64(step + 1))
    kept, sizes = [], np.zeros(len(counts), np.int64)
    for i, n in enumerate(counts):
        if n:
            own = np.sort(joined[at[i]:at[i] + max(1, n - size + 1)])
            own = own[np.append(True, own[1:] != own[:-1])]
            kept.append(own)
            sizes[i] = len(own)
    return np.concatenate(kept) if kept else np.zeros(0, np.uint64), np.append(0, np.cumsum(sizes))
