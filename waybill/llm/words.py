"""Splitting many texts at once into words and hashing them, over an Arrow string column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8, so its powers repeat late
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers = {_STEP: np.ones(1, np.uint64), _UNSTEP: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        run = np.full(max(size, 1 << 20), base, dtype=np.uint64)
        run[0] = 1
        _powers[base] = np.cumprod(run, dtype=np.uint64)
    return _powers[base][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts (and the last
    ends). A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(
        0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z read as a-z, and the index of the text it stands in.

    Words are runs of bytes other than space, tab and line breaks; none spans two texts.
    """
    inside = ~WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.add.reduceat(_VALUES[data] * inside * _power(_STEP, len(data)), starts)
    hashes = mix(sums * _power(_UNSTEP, len(data))[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1
