"""Words and word shingles of many texts at once, as hashes over their UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts arrive as Arrow string columns and
are handled in blocks of about a megabyte, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWERED = _BYTE_CODES.copy()
_LOWERED[65:91] = _BYTE_CODES[97:123]


def utf8_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of consecutive rows; a null is an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for chunk in chunks:
        filled = pc.fill_null(chunk.cast(pa.large_string()), "")
        if len(filled) == 0:
            continue
        _, offsets, data = filled.buffers()
        ends = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(filled):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
            yield base + row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
            row = stop
        base += len(filled)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (one more at the end).

    `breaks` tells for each byte value whether it separates words.
    """
    inside = ~breaks[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    begins = np.flatnonzero(starts)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased first if asked for."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    lengths = ends - begins
    powers = np.full(int(lengths.max()), _ODD, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = (_LOWERED if lower else _BYTE_CODES)[data[np.repeat(begins, lengths) + at]]
    return mix(np.add.reduceat(codes * powers[at], first))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and each text's first index into them.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    index = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(index[-1]) + np.repeat(firsts[:-1] - index[:-1], runs)
    stop = np.repeat(firsts[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _ODD + np.where(at + k < stop, padded[at + k], np.uint64(k + 1))
    return mix(total), index
