"""Stretches of words that repeat with a period, found by block convolution.

A run is a stretch of consecutive words in which words one period apart are equal, at
least two periods and ``least`` words long, that cannot be extended to either side.

Every scale cuts a text into blocks of 2^j words and looks for each block among the
following words.  The sum of squared differences between a block and each place behind
it is a convolution, taken exactly by a number-theoretic transform; where it is zero,
the block occurs again, and the distance is a candidate for a period.  A run of period q
holds a whole block of the scale of q, followed by itself at distance q, so every run is
found.  Candidates are then extended word by word to their full length.

A block can only occur again where all its groups of words do, so blocks with a group
that has no near successor skip the transform, as do blocks deep inside a known run.
Many texts are handled together, with a separator of its own behind each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import window_hashes

LEAST_WORDS = 12
# Texts are handled in lots of so many bytes; a longer text is a lot of its own.
LOT_BYTES = 2 << 20
# Numbers in one transform, so that memory stays small for any text.
_TRANSFORM = 1 << 19

_PRIME, _ROOT = np.uint64(15 * 2 ** 27 + 1), 31
_FAR = np.int64(1) << 60


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _PRIME * _PRIME


def _once(x: np.ndarray) -> np.ndarray:
    """Values below twice the prime reduced; smaller ones wrap around and stay."""
    return np.minimum(x, x - _PRIME)


def _factors(half: int, inverse: bool) -> np.ndarray:
    p = int(_PRIME)
    step = pow(_ROOT, (p - 1) // (2 * half), p)
    step = pow(step, -1, p) if inverse else step
    out = np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate((out, _reduced(out * np.uint64(pow(step, len(out), p)))))
    return out[:, None]


def _transform(a: np.ndarray) -> np.ndarray:
    """The transform of every column, in the order that :func:`_inverse` expects."""
    half = len(a) // 2
    while half:
        x = a.reshape(-1, 2, half, a.shape[1])
        u, v = x[:, 0], x[:, 1]
        x[:, 0], x[:, 1] = _once(u + v), _reduced((u + _PRIME - v) * _factors(half, False))
        half //= 2
    return a


def _inverse(a: np.ndarray) -> np.ndarray:
    half = 1
    while half < len(a):
        x = a.reshape(-1, 2, half, a.shape[1])
        u, v = x[:, 0], _reduced(x[:, 1] * _factors(half, True))
        x[:, 0], x[:, 1] = _once(u + v), _once(u + _PRIME - v)
        half *= 2
    return _reduced(a * np.uint64(pow(len(a), -1, int(_PRIME))))


def _occurrences(words: np.ndarray, blocks: np.ndarray, size: int, near: int, far: int):
    """Blocks and distances in ``[near, far]`` at which they occur again."""
    places = far - near + 1
    length = 1 << (places + 2 * size - 3).bit_length()
    at, apart = [], []
    step = max(1, _TRANSFORM // length)
    for lot in (blocks[i:i + step] for i in range(0, len(blocks), step)):
        block = np.zeros((length, len(lot)), np.uint64)
        block[:size] = words[lot + np.arange(size - 1, -1, -1)[:, None]]
        text = np.zeros_like(block)
        text[:places + size - 1] = words[np.minimum(
            lot + near + np.arange(places + size - 1)[:, None], len(words) - 1)]
        squares = np.concatenate((np.zeros((1, len(lot)), np.uint64),
                                  np.cumsum(_reduced(text[:places + size - 1] ** 2), axis=0)))
        both = _reduced(squares[size:] - squares[:-size] + _reduced(block[:size] ** 2).sum(0))
        products = _inverse(_reduced(_transform(block) * _transform(text)))[size - 1:size - 1 + places]
        place, which = np.nonzero(both == _once(2 * products))
        at.append(lot[which])
        apart.append(place + near)
    return np.concatenate(at), np.concatenate(apart)


def _equal(words: np.ndarray, at: np.ndarray, apart: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from ``at`` on equal those ``apart`` behind them."""
    same, width = np.ones(len(at), bool), max(1, _TRANSFORM // max(1, len(at)))
    for k in range(0, size, width):
        x = at[:, None] + np.arange(k, min(size, k + width))
        same &= (words[x] == words[np.minimum(x + apart[:, None], len(words) - 1)]).all(1)
    return same


def _matching(words: np.ndarray, at: np.ndarray, apart: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in the direction ``step``, equal those ``apart`` behind."""
    count, left, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(left):
        x = (at[left] + step * count[left])[:, None] + step * np.arange(width)
        y = x + apart[left][:, None]
        inside = (x >= 0) & (y < len(words))
        same = inside & (words[np.where(inside, x, 0)] == words[np.where(inside, y, 0)])
        whole = same.all(1)
        count[left] += np.where(whole, width, same.argmin(1))
        left = left[whole]
        width = max(8, min(2 * width, _TRANSFORM // max(1, len(left))))
    return count


def _next(words: np.ndarray, group: int, ends: np.ndarray) -> np.ndarray:
    """Distance from every group of words to its next occurrence in the same text."""
    hashes = window_hashes(words, group)
    order = np.argsort(hashes, kind="stable")
    near = np.full(len(words), _FAR)
    same = hashes[order[1:]] == hashes[order[:-1]]
    a, b = order[:-1][same], order[1:][same]
    inside = b < ends[a]
    near[a[inside]] = b[inside] - a[inside]
    return near


def _scales(longest: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Block sizes with the periods that they find, up to half of the longest text.

    A run of period q is at least max(q, least - q) words longer than q, and holds a whole
    block of B words that is followed by itself at distance q if that is 2 B - 1 or more.
    """
    def block(q: int) -> int:
        return 1 << ((max(q, least - q) + 1).bit_length() - 2)

    low = 1
    while low <= longest // 2:
        size, high = block(low), low
        while high < least and block(high + 1) == size:
            high += 1
        if high >= least:
            high = 4 * size - 2
        yield size, low, high
        low = high + 1


def runs(words: np.ndarray, lengths: np.ndarray, least: int = LEAST_WORDS):
    """Start, length and period of all runs, ordered by start and period.

    ``words`` holds the numbers (from 1) of the words of many texts, each followed by a
    separator that occurs once; ``lengths`` are the texts' lengths with it.
    """
    found = np.zeros((0, 3), np.int64)
    if not len(words):
        return found
    ends = np.repeat(np.cumsum(lengths), lengths)
    near: dict[int, np.ndarray] = {}
    for size, low, high in _scales(int(lengths.max()) - 1, least):
        group = min(size, 4)
        if group not in near:
            near[group] = _next(words, group, ends)
        blocks = np.arange(len(words) // size) * size
        again = near[group][:len(blocks) * size].reshape(-1, size)[:, :size - group + 1].max(1) <= high
        blocks = blocks[again]
        # The known run that reaches furthest from each word, and its period.
        reach, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
        for start, length, q in found[np.argsort(found[:, 0] + found[:, 1], kind="stable")]:
            reach[start:start + length], period[start:start + length] = start + length, q
        blocks = blocks[(blocks + high + size > reach[blocks]) | (period[blocks] > size)]
        if not len(blocks):
            continue
        at, apart = _occurrences(words, blocks, size, low, high)
        new = (at + apart + size > reach[at]) | (apart % period[at] > 0)
        at, apart = at[new], apart[new]
        # The prime may divide a sum of large differences, so the words decide.
        same = _equal(words, at, apart, size)
        at, apart = at[same], apart[same]
        # Neighbouring blocks with one distance belong to one stretch.
        order = np.lexsort((at, apart))
        at, apart = at[order], apart[order]
        first = np.ones(len(at), bool)
        first[1:] = (apart[1:] != apart[:-1]) | (at[1:] != at[:-1] + size)
        last = np.roll(first, -1)
        start, end, q = at[first], at[last] + size, apart[first]
        start = start - _matching(words, start - 1, q, -1)
        length = end + _matching(words, end, q, 1) + q - start
        whole = length >= np.maximum(least, 2 * q)
        found = np.concatenate((found, np.stack((start, length, q), 1)[whole]))
        # A multiple of a period gives the same stretch again; the smallest counts.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found = found[keep]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _lots(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= LOT_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _search(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for a, b in _lots(texts):
                # Without an argument, split() parts bytes at ASCII white space.
                split = [(text or b"").split() for text in texts[a:b]]
                lengths = np.array([len(words) + 1 for words in split], np.int64)
                flat = [word for words in split for word in (*words, None)]
                numbers = pd.factorize(np.array(flat, object))[0].astype(np.int64) + 1
                separators = numbers == 0
                numbers[separators] = numbers.max() + 1 + np.arange(len(split))
                found = runs(numbers.astype(np.uint64), lengths, least)
                starts = np.cumsum(lengths) - lengths
                edges = np.searchsorted(found[:, 0], np.append(starts, len(numbers)))
                kept = np.ones(len(numbers) + 1, np.int64)
                if len(found):
                    dropped = np.zeros(len(numbers) + 1, np.int64)
                    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
                    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
                    kept = np.cumsum(dropped) == 0
                text = []
                for i, words in enumerate(split):
                    if edges[i] < edges[i + 1]:
                        words = [w for w, k in zip(words, kept[starts[i]:]) if k]
                    text.append(b" ".join(words))
                found[:, 0] -= np.repeat(starts, np.diff(edges))
                structs = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in found.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(lengths - 1),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), structs),
                     pa.array(text, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
    return search


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``runs`` and text without the repeats.

    ``runs`` lists start (number of the word, from 0), length and smallest period of all
    runs of at least ``least`` words (3 or more) by start, then period.  ``collapsed`` keeps
    the first period of every run; its words are joined by single spaces.  A null text has
    no words; repeated rows and null ids are handled like others, and other columns are
    not read.  Texts of any length are searched whole.
    """
    if least < 3:
        raise ValueError("a run has at least 3 words")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _search(least), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                        "runs array<struct<start:long,length:long,period:long>>, collapsed string")
