"""Vectorized 64-bit codes of words and word shingles for Arrow text batches.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; ``A-Z`` count as ``a-z``.  Equal words get equal
codes in every process, so codes can be compared across executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BLOCK = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACE] = 0
    return values


_BYTE = _byte_values()
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PLACES = [np.uint64(pow(_BASE, 2 * i + 3, 2**64)) for i in range(SHINGLE_WORDS)]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose result bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * _BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the byte where each starts, and the first word of each row (and the end)."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    codes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        a, b = starts[i], starts[j] if j < len(starts) else len(data)
        up, down = _power_tables(b - a)
        terms = _BYTE[data[a:b]]
        terms *= up[: b - a]
        inside = starts[i:j] - a
        codes[i:j] = np.add.reduceat(terms, inside) * down[inside]
        i = j
    return mix(codes), starts, np.searchsorted(starts, offsets)


def _combine(parts: list[np.ndarray]) -> np.ndarray:
    total = parts[0] * _PLACES[0]
    for part, place in zip(parts[1:], _PLACES[1:], strict=False):
        total = total + part * place
    return mix(total + np.uint64(len(parts)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per row the sorted distinct codes of its five-word shingles.

    A row with one to four words has one code for the whole sequence; a row
    without words has none.
    """
    codes, _, rows = word_codes(data, offsets)
    n = SHINGLE_WORDS
    runs = _combine([codes[i : len(codes) - n + 1 + i] for i in range(n)]) if len(codes) >= n else codes[:0]
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(runs[a : b - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield _combine([codes[i : i + 1] for i in range(a, b)])
        else:
            yield codes[:0]
