"""Whole texts as flat byte arrays, so that numpy handles a batch of them at once.

The operators lay the texts of a batch end to end, find words and hash them (or
fixed-length windows) with a handful of array operations, and never loop over
characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are handled in runs of about this many bytes, which bounds a task's memory
# whatever the size of the Arrow batches; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.Generator(np.random.PCG64(20240229))
# A random number for each byte value: nearby bytes must not give nearby hashes.
_BYTE_CODES = _rng.integers(1, 1 << 63, size=256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def runs(sizes: list[int], limit: int = RUN_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts that hold about ``limit`` bytes each."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte unchanged."""
    return _LOWER[data]


def flat(parts: list[bytes], gap: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end with ``gap`` after each, and the start of each (one more at the end)."""
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + len(gap) for p in parts], out=starts[1:])
    return np.frombuffer(gap.join(parts) + gap, dtype=np.uint8), starts


def word_table(pattern_bytes: bytes) -> np.ndarray:
    """Lookup table that is true for the bytes which separate words."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that are no separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _power_arrays(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get(0, ())) < n:
        size = max(n, RUN_BYTES + (RUN_BYTES >> 2))
        for key, base in ((0, _BASE), (1, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[key] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    v = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        v ^= v >> np.uint64(shift)
        v *= np.uint64(factor)
    return v ^ (v >> np.uint64(31))


class PrefixHash:
    """64-bit hashes of any stretch of ``data``, equal for equal stretches of any text."""

    def __init__(self, data: np.ndarray):
        self.inverse = _power_arrays(len(data) + 1)[1]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_arrays(len(data))[0], out=self.sums[1:], dtype=np.uint64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                   + (ends - starts).astype(np.uint64))
