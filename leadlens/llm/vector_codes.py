"""Product codes of vectors by whole-number k-means with adaptive distance bounds.

Every vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook of its own.  Entries are improved in rounds: all parts are
assigned, then each entry becomes the floored mean of its parts.

With each part the state table keeps its entry, an upper bound of the distance to it, the
b next entries in order with a lower bound each, and one outer bound for all others.
After a round, bounds only move by how far the entries moved.  Most parts are settled by
comparing bounds; for the others only the entries whose bounds are in doubt are measured,
and all entries only where the outer bound fails.  Measured distances are whole numbers,
so ties and results are exact.  b shrinks to what the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written

PARTS = 4
ENTRIES = 256  # a code is one byte a part
ROUNDS = 4
# Entries with a bound of their own: at the start, and at least.
NEAREST, FEWEST = 16, 4
_NONE = np.int64(2 ** 63 - 1)

Bounds = tuple[np.ndarray, np.ndarray, np.ndarray]  # entries, upper bound, lower bounds


def _above(x: np.ndarray) -> np.ndarray:
    return (x * (1 + 1e-6) + 1e-3).astype(np.float32)


def _below(x: np.ndarray) -> np.ndarray:
    return (x * (1 - 1e-6) - 1e-3).astype(np.float32)


def _away(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole vectors along the last axis."""
    return ((x - entries) ** 2).sum(-1)


def _to_all(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances from all rows to all entries."""
    kind = float if 4 * max(np.abs(x).max(initial=0), np.abs(book).max()) ** 2 * x.shape[1] < 2 ** 53 else np.int64
    a, b = x.astype(kind), book.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def search_all(x: np.ndarray, book: np.ndarray, b: int) -> Bounds:
    """Bounds from the distances to all entries; ties go to the lower entry."""
    keys = (_to_all(x, book) << 8) | np.arange(len(book))
    if len(book) == b + 1:  # no others are left for the outer bound
        keys = np.pad(keys, ((0, 0), (0, 1)), constant_values=_NONE)
    keys = np.sort(np.partition(keys, b + 1, axis=1)[:, :b + 2], axis=1)
    away = np.where(keys == _NONE, np.inf, np.sqrt(keys >> 8))
    return (keys[:, :-1] & 255).astype(np.uint8), _above(away[:, 0]), _below(away[:, 1:])


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Bounds, b: int):
    """The bounds after the entries moved, and how many bounds each row had in doubt.

    ``old`` may hold more bounds than ``b``; the surplus joins the outer bound.
    """
    entries, upper, lower = (a.copy() for a in old)
    upper = _above(upper + moved[entries[:, 0]])
    lower[:, :-1] -= moved[entries[:, 1:]].astype(np.float32)
    lower[:, -1] -= np.float32(moved.max())
    lower = _below(lower)
    lower = np.concatenate((lower[:, :b], lower[:, b:].min(1, keepdims=True)), 1)
    entries = entries[:, :b + 1]
    least = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]

    def doubtful(rows: np.ndarray) -> np.ndarray:
        sure = upper[rows, None] < least[rows]
        return np.where(sure.any(1), sure.argmax(1), b + 1)

    doubt = doubtful(np.arange(len(x)))
    rows = np.flatnonzero(doubt)
    upper[rows] = _above(np.sqrt(_away(x[rows], book[entries[rows, 0]])))
    doubt[rows] = doubtful(rows)

    some = np.flatnonzero((doubt > 0) & (doubt <= b))
    if len(some):
        width = int(doubt[some].max()) + 1
        near = entries[some, :width]
        keys = (_away(x[some, None], book[near]) << 8) | near
        measured = np.arange(width) <= doubt[some, None]
        keys = np.sort(np.where(measured, keys, _NONE), axis=1)
        entries[some, :width] = np.where(measured, keys & 255, near)
        away = np.sqrt(np.where(measured, keys >> 8, 0))
        upper[some] = _above(away[:, 0])
        lower[some, :width - 1] = np.where(measured[:, 1:], _below(away[:, 1:]), lower[some, :width - 1])
    rest = np.flatnonzero(doubt > b)
    if len(rest):
        entries[rest], upper[rest], lower[rest] = search_all(x[rest], book, b)
    return (entries, upper, lower), doubt


def _stack(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    """Binary values of one size as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _binary(a: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in a], pa.binary())


def _assigner(books: np.ndarray, moved: np.ndarray | None, kept: int, b: int):
    """One round over the state table, whose bounds are for ``kept`` entries."""
    parts, _, size = books.shape
    lot = max(1, (1 << 22) // (size * (b + 1)))  # rows measured at once, to bound memory

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, lot) for whole in batches for i in range(0, len(whole), lot)):
            x = _stack(batch["v"], "<i4", parts, size).astype(np.int64)
            if moved is not None:
                near = _stack(batch["near"], "u1", parts, kept + 1)
                bounds = _stack(batch["bounds"], "<f4", parts, kept + 2)
            new, doubt = [], np.zeros(len(x), np.int64)
            for p in range(parts):
                if moved is None:
                    new.append(search_all(x[:, p], books[p], b))
                else:
                    old = near[:, p], bounds[:, p, 0], bounds[:, p, 1:]
                    result, d = reassign(x[:, p], books[p], moved[p], old, b)
                    new.append(result)
                    doubt = np.maximum(doubt, np.where(d <= b, d, 0))
            near = np.stack([entries for entries, _, _ in new], 1)
            bounds = np.stack([np.c_[upper, lower] for _, upper, lower in new], 1)
            away = sum(_away(x[:, p], books[p][near[:, p, 0]]) for p in range(parts))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["v"], _binary(near), _binary(bounds),
                 pa.array(doubt), _binary(near[:, :, 0]), pa.array(away)],
                ["vec_id", "label", "v", "near", "bounds", "doubt", "code", "error"])
    return assign


def _sums(parts: int, entries: int, size: int):
    """Number and sum of the parts of every entry, one row an entry for each task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            x = _stack(batch["v"], "<i4", parts * size).reshape(-1, size)
            at = (_stack(batch["code"], "u1", parts) + np.arange(parts) * entries).ravel()
            count += np.bincount(at, minlength=len(count))
            np.add.at(total, at, x)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["entry", "count", "total"])
    return add


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        v = batch["v"]
        x = v.flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(len(v), -1) if len(v) else []
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], _binary(x)], ["vec_id", "label", "v"])


def encode_vectors(table: DataFrame, scale: int = 1024, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` of every vector.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.  Each
    component x becomes floor(scale * x).  A codebook starts with the parts of the vectors
    with the smallest ids (equal ids by vector, null last); with fewer vectors than
    ``entries`` it is smaller.  ``code`` has one byte a part, ``error`` is the squared
    distance to what the code stands for.  Vectors that are null or hold null or non-finite
    components are left out; repeated rows count each time.  Vectors of different lengths,
    a length that ``parts`` does not divide, and components too large for exact sums raise
    an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte has 1 to 256 entries")
    spark = table.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = table.where(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    about = whole.agg(F.min(F.size("v")).alias("size"), F.max(F.size("v")).alias("longest"),
                      F.max(F.array_max(F.transform("v", lambda x: F.abs(x)))).alias("largest")).first()
    columns = (f"vec_id {table.schema['vec_id'].dataType.simpleString()}, "
               f"label {table.schema['label'].dataType.simpleString()}, ")
    if about["size"] is None:
        return spark.createDataFrame([], columns + "code binary, error long, codebooks_sha256 string")
    if about["size"] != about["longest"] or not about["size"] or about["size"] % parts:
        raise ValueError(f"vectors have {about['size']} to {about['longest']} components")
    size = about["size"] // parts
    # A squared distance and the number of an entry share 63 bits.
    if 4 * int(about["largest"]) ** 2 * about["size"] >= 1 << 55:
        raise ValueError(f"a component of {about['largest']} is too large for exact distances")

    first = whole.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").collect()
    books = np.array([row["v"] for row in first], np.int64).reshape(-1, parts, size).swapaxes(0, 1).copy()
    state = whole.mapInArrow(_packed, columns + "v binary")
    kept = b = min(NEAREST, books.shape[1] - 1)
    moved = None
    schema = columns + "v binary, near binary, bounds binary, doubt long, code binary, error long"
    for n in range(rounds + 1):
        state = written(state.mapInArrow(_assigner(books, moved, kept, b), schema), f"round-{n}")
        if n == rounds:
            break
        sums = (state.select("v", "code").mapInArrow(_sums(parts, books.shape[1], size),
                                                     "entry long, count long, total array<long>")
                .groupBy("entry").agg(F.sum("count").alias("count"),
                                      F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")))
        new = books.copy().reshape(-1, size)
        for row in sums.collect():  # at most one row an entry
            new[row["entry"]] = np.array(row["total"], np.int64) // row["count"]
        new = new.reshape(books.shape)
        moved, books = _above(np.sqrt(_away(books, new))).astype(float), new
        kept = b
        if n:
            b = min(b, max(FEWEST, state.agg(F.max("doubt")).first()[0]))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return state.select("vec_id", "label", "code", "error", F.lit(digest).alias("codebooks_sha256"))
