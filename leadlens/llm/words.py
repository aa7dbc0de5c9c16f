"""Word boundaries and hashes of whole text columns, computed with numpy.

Texts arrive as an Arrow column.  All rows are handled together on the column's
byte buffer, so the cost is a few vector operations a byte and no Python object
is made for a word.  Word separators are ASCII characters, which never occur
inside a multi-byte UTF-8 character, so bytes give the same words as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once, which take about 40 times as much memory; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # odd, and 1 less is divisible by 4 only once


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value spread over all 64 bits (the finalizer of splitmix64)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _STEP, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_BYTE = mixed(np.arange(256, dtype=np.uint64))
_POWER = _powers(1 << 12)


def white_space() -> np.ndarray:
    """True for bytes of words that are split at white space."""
    t = np.ones(256, bool)
    t[[0x20, *range(0x09, 0x0E)]] = False
    return t


def lower_bytes() -> np.ndarray:
    """Every byte, A-Z in lower case."""
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    return t


@dataclass
class Piece:
    """Some consecutive rows: their first row, and each row's first word in ``hashes``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray


def word_hashes(column: pa.Array, in_word: np.ndarray,
                mapped: np.ndarray | None = None) -> Iterator[Piece]:
    """Hashes of the words of every row, null being empty, for pieces of the column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        end = min(end, len(column))
        at = offsets[row:end + 1]
        text = data[at[0]:at[-1]]
        first, hashes = _hash_words(text if mapped is None else mapped[text], at - at[0], in_word)
        yield Piece(row, first, hashes)
        row = end


def _hash_words(text: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    n = len(text)
    if not n:
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    inside = in_word[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return first, np.zeros(0, np.uint64)
    # Position of every byte from the start of its word; separators count as nothing.
    place = np.arange(n, dtype=np.int64) - np.repeat(
        np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [n]))))
    power = _POWER if place.max() < len(_POWER) else _powers(int(place.max()) + 1)
    value = _BYTE[text] * power[place]
    value[~inside] = 0
    return first, mixed(np.add.reduceat(value, starts))


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` values from every position on (``len - k + 1`` of them)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, base, span, at, left = np.zeros(n, np.uint64), hashes, 1, 0, k
    while left:
        factor = np.uint64(pow(_STEP, span, 1 << 64))
        if left & 1:
            total = total * factor + base[at:at + n]
            at += span
        left >>= 1
        if left:
            base = base[:-span] * factor + base[span:]
            span *= 2
    return mixed(total + np.uint64(k))
