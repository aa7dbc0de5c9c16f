"""Vector codes against plain k-means that measures every distance."""

import hashlib
import math

import numpy as np
import pytest

from leadlens.llm.vector_codes import encode_vectors, reassign, search_all

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, entries, rounds=4, parts=4):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    v = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows], np.int64)
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    cut = np.split(v, parts, axis=1)
    books = [x[first].copy() for x in cut]

    def assigned():
        return [((x[:, None] - b) ** 2).sum(-1).argmin(1) for x, b in zip(cut, books)]

    for _ in range(rounds):
        for x, b, a in zip(cut, books, assigned()):
            for j in set(a.tolist()):
                b[j] = x[a == j].sum(0) // (a == j).sum()
    codes = assigned()
    error = sum(((x - b[a]) ** 2).sum(1) for x, b, a in zip(cut, books, codes))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return sorted((r[0], r[2], bytes(int(a[i]) for a in codes), int(error[i]), digest) for i, r in enumerate(rows))


def ordered(df):
    return sorted((r["vec_id"], r["label"], bytes(r["code"]), r["error"], r["codebooks_sha256"]) for r in df.collect())


@pytest.mark.parametrize("entries", [3, 40, 256])
def test_codes_equal_plain_k_means(spark, entries):
    rng = np.random.default_rng(entries)
    # Few different components give many ties; every tenth vector repeats.
    v = np.where(rng.random((600, 1)) < 0.5, rng.integers(-2, 3, (600, 8)) / 4, rng.normal(size=(600, 8)))
    v[::10] = v[0]
    rows = [(int(i), [float(x) for x in v[i]], int(i) % 7, "x") for i in rng.permutation(600)]
    rows += [(1000, None, 1, "x"), (1001, [0.5] * 7 + [None], 1, "x"), (1002, [math.nan] * 8, 1, "x"),
             (1003, [math.inf] + [0.0] * 7, 1, "x")]
    assert ordered(encode_vectors(spark.createDataFrame(rows, SCHEMA), entries=entries)) == plain_codes(rows, entries)


def test_bounds_settle_most_vectors_and_never_change_a_result():
    rng = np.random.default_rng(5)
    book = rng.integers(-1000, 1000, (64, 4))
    x = book[rng.integers(0, 64, 2000)] + rng.integers(-300, 300, (2000, 4))
    bounds, b = search_all(x, book, 8), 8
    for step in (200, 20, 2, 0):
        new = book + rng.integers(-step, step + 1, book.shape)
        moved = np.sqrt(((book - new) ** 2).sum(1)) * (1 + 1e-9)
        bounds, doubt = reassign(x, new, moved, bounds, b)
        book = new
        assert (bounds[0][:, 0] == ((x[:, None] - book) ** 2).sum(-1).argmin(1)).all()
        b = min(b, 4)
    assert (doubt == 0).mean() > 0.9


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_vectors(empty).collect() == []
    row = encode_vectors(spark.createDataFrame([(None, [0.1] * 4, None, None)], SCHEMA)).first()
    assert bytes(row["code"]) == b"\0\0\0\0" and row["error"] == 0 and row["label"] is None
    for bad in ([[0.1] * 4, [0.1] * 8], [[0.1] * 6], [[1e30] * 4], [[]]):
        with pytest.raises(ValueError):
            encode_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(bad)], SCHEMA))
