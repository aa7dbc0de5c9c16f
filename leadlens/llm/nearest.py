"""Exact search for the vectors with the largest inner products.

A Voronoi join: pivots split the space into cells, and queries are grouped by
their cell.  A summary of each cell (its members next to the pivot) gives every
query a score that its k-th best result reaches for certain, and so every group a
bound.  A vector is sent to a group only if its score can reach the bound for some
query there; each group is then searched in blocks, and the best of all blocks are
merged.  Pivots only decide how much is sent, never what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.common import written

MAX_PIVOTS = 1024
GROUP_QUERIES = 1000
BLOCK_VECTORS = 10_000
# Products of doubles are exact below this size; larger vectors use whole numbers.
EXACT = 2.0 ** 53


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v`` = floor(scale * x) of every component x.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), size), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _cells(pivots: np.ndarray):
    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = pivots.astype(float)
        for part in parts:
            x = _matrix(part["v"], p.shape[1]).astype(float)
            away = (x * x).sum(1)[:, None] - 2 * x @ p.T + (p * p).sum(1)
            part["cell"] = away.argmin(1).astype(np.int32)
            part["away"] = np.sqrt(np.maximum(away.min(1), 0))
            yield part
    return assign


def _floors(members: np.ndarray, ids: np.ndarray, k: int):
    """For each query, a score that at least ``k`` other vectors reach."""
    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            scores = products(_matrix(part["v"], members.shape[1]), members).astype(float)
            scores[part["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            part["floor"] = (np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k
                             else np.full(len(part), -np.inf))
            yield part[["vec_id", "v", "cell", "away", "floor"]]
    return find


def _send(groups: pd.DataFrame, pivots: np.ndarray, blocks: int):
    """Every vector once for each group that may need it."""
    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = pivots[groups["cell"].to_numpy()].astype(float)
        radius, floor = groups["radius"].to_numpy(), groups["floor"].to_numpy()
        for part in parts:
            x = _matrix(part["v"], pivots.shape[1]).astype(float)
            # Inside a group, q.x is at most pivot.x + |q - pivot| |x|.
            most = x @ p.T + radius * np.linalg.norm(x, axis=1)[:, None]
            row, group = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1 >= floor)
            for at in range(0, len(row), 20_000):
                r, g = row[at:at + 20_000], group[at:at + 20_000]
                out = part.iloc[r][["vec_id", "v"]].reset_index(drop=True)
                out["grp"] = g.astype(np.int32)
                out["block"] = (out["vec_id"] % blocks).astype(np.int32)
                yield out
    return send


def _search(size: int, k: int):
    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(data):
            data = data.sort_values("vec_id", ignore_index=True)
            ids, x = data["vec_id"].to_numpy(), _matrix(data["v"], size)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                scores = products(_matrix(part["v"], size), x)
                for query, row in zip(part["vec_id"], scores):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        least = np.partition(row[other], -k)[-k]
                        above = other[row[other] > least]
                        other = np.r_[above, other[row[other] == least][:k - len(above)]]
                    out.append((np.full(len(other), query), ids[other], row[other]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best vectors for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``v``, whole numbers; the SQL condition ``is_query``
    names the queries.  Ties go to the smaller id; a query is no result of its own.
    Repeated rows count once.  With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    vectors = written(vectors.dropDuplicates(["vec_id"]), "vectors")
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"),
                        F.count(F.when(F.expr(is_query), 1)).alias("queries")).first()
    empty = "query_id long, rank int, vec_id long, score long"
    if not about["queries"]:
        return spark.createDataFrame([], empty)
    size = max(1, about["size"])
    count = min(MAX_PIVOTS, math.ceil(about["queries"] / GROUP_QUERIES))
    chosen = vectors.orderBy(F.xxhash64("v"), "vec_id").limit(count).toPandas()
    pivots = np.unique(_matrix(chosen["v"], size), axis=0)
    blocks = math.ceil(about["n"] / BLOCK_VECTORS)

    celled = written(vectors.mapInPandas(_cells(pivots), "vec_id long, v array<long>, cell int, away double"),
                     "cells")
    central = Window.partitionBy("cell").orderBy("away", "vec_id")
    members = (celled.withColumn("place", F.row_number().over(central))
               .where(F.col("place") <= k + 1).select("vec_id", "v").toPandas())
    queries = written(celled.where(is_query).mapInPandas(
        _floors(_matrix(members["v"], size), members["vec_id"].to_numpy(), k),
        "vec_id long, v array<long>, cell int, away double, floor double"), "queries")

    # A cell with many queries makes several groups.
    parts = queries.groupBy("cell").agg(F.ceil(F.count("*") / (2 * GROUP_QUERIES)).alias("parts"))
    grouped = queries.join(F.broadcast(parts), "cell").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    groups = (grouped.groupBy("cell", "part").agg(F.max("away").alias("radius"), F.min("floor").alias("floor"))
              .orderBy("cell", "part").toPandas())
    number = spark.createDataFrame([(int(c), int(p), i) for i, (c, p) in enumerate(
        zip(groups["cell"], groups["part"]))], "cell int, part long, grp int")
    asked = (grouped.join(F.broadcast(number), ["cell", "part"])
             .select("vec_id", "v", "grp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    sent = celled.select("vec_id", "v").mapInPandas(
        _send(groups, pivots, blocks), "vec_id long, v array<long>, grp int, block int")
    found = asked.groupBy("grp", "block").cogroup(sent.groupBy("grp", "block")).applyInPandas(
        _search(size, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
