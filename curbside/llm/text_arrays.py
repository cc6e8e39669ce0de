"""Whole Arrow batches of text as numpy arrays: word bounds, 64-bit word codes, windows of words.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Codes are equal for equal byte strings;
unequal strings share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * _U(2) + _U(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly; different codes stay different."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * BLOCK_BYTES:
            _powers[name] = have
    return have[:n]


@dataclass
class TextBlock:
    """Consecutive texts: their bytes, and where each begins (one entry more than texts)."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of per-byte ``flags`` in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``size`` bytes, whole texts each; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield TextBlock(slice(first, last), data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def run_bounds(block: TextBlock, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes outside ``gap`` within a text: starts, ends, and each text's first run."""
    edge = np.zeros(len(gap) + 1, bool)
    edge[block.bounds] = True
    solid = ~gap
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= gap[:-1] | edge[1:-1]
    ends[:-1] &= gap[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.bounds)


def word_bounds(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run_bounds(block, _SPACES[block.data])


def span_codes(block: TextBlock, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Codes of byte spans; ``lower`` reads A-Z as a-z."""
    n = len(block.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[block.data] * _power(_BASE, "up", n), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_BASE_INVERSE, "down", n + 1)[starts])


def window_codes(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all ``size``-word windows inside one text, and the word each begins at."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = codes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += codes[k:n + k]
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mixed(out[at]), at


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each run belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeated(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True where a code occurs twice or more within its owner."""
    keys = mixed(codes + owner.astype(np.uint64) * _BASE)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
