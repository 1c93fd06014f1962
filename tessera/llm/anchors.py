"""Content-defined anchors: where two texts that share a long string must agree.

Every window of ``width`` consecutive units picks one of its own short grams,
the one with the smallest hash (the leftmost on ties). The choice depends on
the window's content alone, so equal windows pick equal grams at equal offsets
wherever they stand. Windows that follow each other mostly pick the same gram,
so a text has far fewer anchors than windows.
"""

from __future__ import annotations

import numpy as np

MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
PIECE = 1 << 22  # windows handled at once; positions take the low 23 bits of a sort key
LOW = np.uint64((1 << 23) - 1)


def _stir(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(29)
    h *= MIX[3]
    h ^= h >> np.uint64(32)
    return h


def byte_grams(text: bytes) -> np.ndarray:
    """Hashes of all 24-byte grams of a text."""
    n = len(text) - 23
    if n <= 0:
        return np.empty(0, np.uint64)
    eights = np.ndarray((n + 16,), "<u8", text, strides=(1,)) * MIX[0]
    return _stir(eights[:n] + eights[8 : n + 8] * MIX[1] + (eights[16:] ^ (eights[16:] >> np.uint64(31))))


WHITE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
BYTE_VALUES = _stir(np.arange(1, 257, dtype=np.uint64) * MIX[1])
BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, size: int) -> np.ndarray:
    """BASE ** (sign * i) for i below size, modulo 2 ** 64; kept for the next text."""
    if len(_powers[sign]) < size:
        steps = np.full(1 << size.bit_length(), pow(BASE, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:size]


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code for each word of a text: equal words have equal codes."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(WHITE[data], prepend=True, append=True)
    edges = np.flatnonzero(edge)
    if not len(edges):
        return np.empty(0, np.uint64)
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(1, len(data)), out=total[1:])
    return _stir((total[end] - total[start]) * _power(-1, len(data))[start])


def word_grams(codes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k word codes."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = codes[:n].copy()
    for i in range(1, k):
        h *= MIX[0]
        h += codes[i : n + i]
    return _stir(h)


def anchors(grams: np.ndarray, grams_per_window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of each anchor, and the first and last start of the windows that picked it."""
    windows = len(grams) - grams_per_window + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 3
    at, first, last = [], [], []
    for begin in range(0, windows, PIECE):
        size = min(PIECE, windows - begin)
        key = grams[begin : begin + size + grams_per_window - 1] & ~LOW
        key |= np.arange(len(key), dtype=np.uint64)
        span = 1
        while span < grams_per_window:  # least key of ever longer runs, up to a whole window
            step = min(span, grams_per_window - span)
            key = np.minimum(key[: len(key) - step], key[step:])
            span += step
        picked = (key & LOW).astype(np.int64)
        cut = np.flatnonzero(picked[1:] != picked[:-1]) + 1
        starts = np.concatenate(([0], cut))
        at.append(picked[starts] + begin)
        first.append(starts + begin)
        last.append(np.concatenate((cut, [size])) - 1 + begin)
    return np.concatenate(at), np.concatenate(first), np.concatenate(last)
