"""An FM-index over sequences of words, with a wavelet matrix for its ranks."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of ``text``, codes from 0 on; 0 separates its parts and is never searched.

    Suffixes are sorted by their first ``depth`` codes at least, so patterns up to that
    length can be counted.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, size = text, len(text)
        rank, reach = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while reach < depth:
            after = np.zeros(size, np.int64)
            after[:-reach or None] = rank[reach:] + 1 if reach < size else 0
            key = rank * (size + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
            rank[order] = new
            reach *= 2
        before = text[order - 1]
        before[order == 0] = 0
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        # One level for each bit: how many codes before a place have a 0 there.
        self.levels, place = [], before
        for bit in reversed(range(max(1, int(text.max(initial=1)).bit_length()))):
            ones = place >> bit & 1
            zeros = np.r_[0, np.cumsum(1 - ones)].astype(np.int32)
            self.levels.append((bit, zeros, int(zeros[-1])))
            place = np.concatenate([place[ones == 0], place[ones == 1]])
        codes = np.arange(len(self.first) - 1)
        self.start = np.zeros(len(codes), np.int64)
        self.start = self._follow(codes, np.zeros(len(codes), np.int64))

    def _follow(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, total in self.levels:
            low = zeros[at]
            at = np.where(code >> bit & 1, total + at - low, low)
        return at

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with ``code`` put before them (one backward step)."""
        base = self.first[code] - self.start[code]
        return base + self._follow(code, low), base + self._follow(code, high)


def repeated_intervals(index: FMIndex, starts: np.ndarray, ends: np.ndarray, least: int):
    """Part number, start and end in the text of all longest repeats of ``least`` codes or more.

    Parts ``starts[i]:ends[i]`` of the text are read from right to left, all at once.  Each
    is extended as long as what was read occurs twice.  After that, the search
    starts again at the right end of the next window that was not decided yet.
    """
    part = np.arange(len(starts))
    right = ends - 1
    left, low, high = right.copy(), np.zeros(len(part), np.int64), np.full(len(part), len(index.text))
    found = []
    while len(part):
        new_low, new_high = index.extend(index.text[left], low, high)
        twice = new_high - new_low >= 2
        low, high = np.where(twice, new_low, low), np.where(twice, new_high, high)
        left = left - twice
        over = ~twice | (left < starts[part])
        if over.any():
            long = over & (right - left >= least)
            found.append(np.stack([part[long], left[long] + 1, right[long] + 1]))
            right = np.where(over, np.where(long, left + least - 1, right - 1), right)
            # A part ends where no whole window is left.
            done = over & ((left < starts[part]) | (right - starts[part] + 1 < least))
            left, low, high = (np.where(over, x, y) for x, y in ((right, left), (0, low), (len(index.text), high)))
            part, right, left, low, high = (x[~done] for x in (part, right, left, low, high))
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
