"""Removing passages that occur more than once in a corpus, word by word.

A window of consecutive words is repeated if its words also stand anywhere else.
Windows are dealt to shards by content: each belongs to the smallest hash of the word
groups in it, so equal windows always meet.  Consecutive windows of one shard travel as
one segment.  Groups of words that occur only once are left out before, and with
them most of the text.  Each shard builds an FM-index of its segments, streams the
segments through it and reports intervals that occur twice.

Null texts have no words.  Repeated rows are repeats of each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written
from leadlens.llm.fm_index import FMIndex, repeated_intervals
from leadlens.llm.words import white_space, window_hashes, word_hashes

GROUP = 5  # words in a group whose hash decides the shard
SEGMENT = 64  # windows of one segment at most
SHARD_WORDS = 1_000_000


def _sliding(values: np.ndarray, k: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``k`` values from every position on."""
    width = 1
    while 2 * width <= k:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (k - width)], values[k - width:]) if k > width else values


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the words of one text: the hash of every group, and the smallest in each window."""
    groups = window_hashes(words, GROUP)
    return groups, _sliding(groups, window - GROUP + 1, np.minimum)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for piece in word_hashes(column, white_space()):
        for i, (a, b) in enumerate(zip(piece.first[:-1].tolist(), piece.first[1:].tolist())):
            yield piece.row + i, piece.hashes[a:b]


def _anchors(window: int):
    """Every anchor of a text, and how often it stands in it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, counts = [], [], []
            for row, words in _texts(batch["text"]):
                if len(words) >= window:
                    groups, smallest = window_anchors(words, window)
                    # A group is an anchor if it is the smallest of some window around it.
                    span = window - GROUP + 1
                    pad = np.zeros(span - 1, np.uint64)
                    most = _sliding(np.concatenate([pad, smallest, pad]), span, np.maximum)
                    own, n = np.unique(groups[most == groups], return_counts=True)
                    rows.append(np.full(len(own), row))
                    anchors.append(own)
                    counts.append(n)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].take(at), pa.array(np.concatenate(anchors).view(np.int64)),
                     pa.array(np.concatenate(counts))], ["row_key", "anchor", "n"])
    return find


def _segments(window: int, shards: int):
    """The segments of every text whose anchors occur more than once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, words in _texts(batch["text"]):
                if len(words) < window:
                    continue
                _, anchor = window_anchors(words, window)
                wanted = np.isin(anchor, batch["anchors"][row].values.to_numpy().view(np.uint64))
                shard = (anchor % np.uint64(shards)).astype(np.int64)
                shard[~wanted] = -1
                edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
                key = batch["row_key"][row].as_py()
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    if shard[a] >= 0:
                        out += [(int(shard[a]), key, at, words[at:min(b, at + SEGMENT) + window - 1].tobytes())
                                for at in range(a, b, SEGMENT)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            for at in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at:at + 20_000]), kinds)],
                                                 ["shard", "row_key", "start", "words"])
    return cut


def _search(window: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
        part, a, b = repeated_intervals(FMIndex(text, window), starts, ends, window)
        first = table["start"].to_numpy()[part] - starts[part]
        return pa.table({"row_key": table["row_key"].to_numpy()[part], "start": first + a, "end": first + b})
    return search


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans, copied in zip(batch["text"], batch["spans"], batch["copied"].to_pylist()):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if copied and len(words) >= window:
                    words = []
                elif spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, spans.values.field(0).to_numpy(), 1)
                    np.add.at(change, spans.values.field(1).to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])
    return remove


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by blanks.

    A word goes if a repeated window of the input covers it, in every place.
    """
    if window < GROUP:
        raise ValueError(f"window must be at least {GROUP} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("text").alias("row_key"))
    # Equal texts repeat each other whole, so one of them stands for all in the index.
    texts = docs.groupBy("row_key").agg(F.min("doc_id").alias("of"), F.count("*").alias("copies"))
    anchors = written(docs.select("row_key", "text").mapInArrow(
        _anchors(window), "row_key long, anchor long, n long"), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    marks = written(anchors.join(repeated, "anchor").groupBy("row_key").agg(
        F.collect_set("anchor").alias("anchors")), "repeated-anchors")
    words = (marks.agg(F.sum(F.size("anchors"))).first()[0] or 0) * 2 * window
    shards = max(8, math.ceil(words / SHARD_WORDS))
    marked = marks.join(texts, "row_key").withColumnRenamed("row_key", "key")
    spans = (docs.join(marked, (F.col("row_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("of")))
             .select("row_key", "text", "anchors")
             .mapInArrow(_segments(window, shards), "shard int, row_key long, start long, words binary")
             .groupBy("shard").applyInArrow(_search(window), "row_key long, start long, end long")
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    found = texts.join(written(spans, "spans"), "row_key", "left").where("copies > 1 or spans is not null")
    return (docs.withColumn("text", F.col("text").cast("binary")).join(found, "row_key", "left")
            .select("doc_id", "text", "spans", (F.coalesce("copies", F.lit(1)) > 1).alias("copied"))
            .mapInArrow(_remove(window), "doc_id long, n_words long, n_removed long, kept string"))
