"""Words of UTF-8 text columns as 64-bit hashes, a whole Arrow batch at a time.

A word is a run of ASCII letters and digits and of any non-ASCII characters;
A-Z count as a-z. Null texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
PIECE_BYTES = 256 << 10

# Folded byte plus one for bytes inside words, 0 for separators.
_CODES = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0xFF)]:
    _CODES[_b] = _b + 1
for _b in range(0x41, 0x5B):
    _CODES[_b] = _b + 33
# First two bytes of characters in scripts without blanks: Thai, Lao, Tibetan; Burmese; Khmer; Chinese and Japanese.
_UNSPACED = np.zeros(1 << 16, bool)
for _a, _b in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    _UNSPACED[_a:_b + 1] = True
# The same for words that end only at ASCII white space, with case.
WHITE_SPACE = np.arange(1, 257).astype(np.uint8)
WHITE_SPACE[[*range(0x09, 0x0E), 0x20]] = 0
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, U64))


class Words(NamedTuple):
    """Words of consecutive rows: row ``r`` has those in ``bounds[r]:bounds[r + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def row_of(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and the offset of each row in them."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into (first row, slice) of about ``size`` bytes; one row is never cut."""
    _, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, column.slice(first, last - first)
        first = last


def split_words(column: pa.Array, unspaced: bool = False, codes: np.ndarray = _CODES) -> Words:
    """Hash every word of a text column.

    With ``unspaced``, each character of a script without blanks is a word. ``codes`` gives each
    byte's value inside words, 0 for bytes between them.
    """
    data, at = text_bytes(column)
    codes = codes[data]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < len(data)]
    first[begins] = inside[begins]
    if unspaced and (data >= 0xE0).any():
        heads = np.flatnonzero(inside & (data & 0xC0 != 0x80))
        after = data[np.minimum(heads + 1, len(data) - 1)]
        alone = _UNSPACED[data[heads].astype(np.int64) * 256 + after]
        first[heads[alone]] = True
        first[heads[1:][alone[:-1]]] = True
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return Words(np.empty(0, U64), np.zeros(len(at), np.int64))
    packed = codes[inside]
    heads = np.flatnonzero(first[inside])
    place = np.arange(len(packed)) - np.repeat(heads, np.diff(np.append(heads, len(packed))))
    values = packed * _POWERS[place & 4095]
    return Words(mix(np.add.reduceat(values, heads)), np.searchsorted(starts, at))


def phrase_hashes(phrase: str) -> np.ndarray:
    """Word hashes of one text."""
    return split_words(pa.array([phrase], pa.string())).hashes


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words inside a row, and the row bounds of them.

    A row of fewer than ``n`` words, but at least one, has one hash: of all its words.
    """
    counts = np.diff(words.bounds)
    each = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(each)])
    if bounds[-1] == 0:
        return np.empty(0, U64), bounds
    start = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], each)
    padded = np.append(words.hashes, np.zeros(n, U64))
    total = np.zeros(len(start), U64)
    short = np.flatnonzero(counts < n)
    short = short[counts[short] > 0]
    for k in range(n):
        part = padded[start + k]
        part[bounds[short]] *= (k < counts[short]).astype(U64)
        total = total * U64(0x9E3779B97F4A7C15) + part
    return mix(total), bounds
