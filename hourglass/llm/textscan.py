"""Words of Arrow text columns as arrays of 64-bit hashes.

Texts are read as the UTF-8 bytes of a column, in blocks of bounded size, so a
very long text needs no more working memory than a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_RANDOM = np.random.default_rng(20240101)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets (one more than rows) of its texts; null reads as empty."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8), ends


def mix_bits(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets of each text's words among them.

    ``classes`` maps a byte to 0 if it separates words, else to the byte it counts as.
    """
    codes = np.where(classes > 0, _BYTE_CODES[classes], np.uint64(0))
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, end = int(offsets[0]), int(offsets[-1])
    powers = np.ones(1, np.uint64)
    while at < end:
        stop = _cut(data, offsets, classes, min(at + BLOCK, end), end)
        part = data[at:stop]
        inside = classes[part] > 0
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        heads = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        start[heads] = inside[heads]
        starts = np.flatnonzero(start)
        if len(starts):
            lengths = np.diff(starts, append=len(part))
            if lengths.max() > len(powers):
                powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(lengths.max()) * 2, _PLACE)]), dtype=np.uint64)
            place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
            values = codes[part[starts[0]:]] * powers[place]
            hashes.append(mix_bits(np.add.reduceat(values, starts - starts[0])))
            places.append(starts + at)
        at = stop
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, at: int, end: int) -> int:
    """The first place from ``at`` on that no word spans."""
    if at >= end:
        return end
    stop = int(offsets[np.searchsorted(offsets, at)])
    while at < stop:
        gaps = np.flatnonzero(classes[data[at:min(at + 4096, stop)]] == 0)
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return stop


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words from each word on; fewer at the end of the array."""
    total = np.zeros(len(words), np.uint64)
    for i in range(min(length, len(words))):
        total[:len(words) - i] += words[i:] * _ORDER[i % len(_ORDER)]
    return mix_bits(total)
