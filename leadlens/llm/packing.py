"""Best-fit packing of documents into training sequences of one length.

A document is its token ids and a final separator.  A longer document than a
sequence is cut so that only its first piece may be short; all other documents
stay whole.  Pieces are dealt by a hash into groups of bounded size, and every
group packs its own: a best-fit start, then a local search that moves one piece,
exchanges one for one or two for one between underfull sequences wherever this
raises the sum of squared fills, which empties the emptiest sequence bit by bit.
The emptiest sequences of all groups then meet in fewer groups and are packed
again, so what is lost does not grow with the number of groups.

Null texts count as empty, repeated rows and ids are packed as they come, and an
empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written
from leadlens.llm.tokens import encode, tokenizer_dir

SEPARATOR = 0
GROUP_PIECES = 20_000
# Sequences that a group hands on to the next round: its emptiest ones.
HANDED_ON = 16
# The search is given up when so many of the emptiest sequences cannot be improved.
PATIENCE = 24

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, sequence_id long, offset long, open boolean"


def pieces(docs: DataFrame, size: int, tokenizers: str | None = None,
           with_ids: bool = False) -> DataFrame:
    """The pieces of every document: place in it, length, checksum and, if asked, token ids."""
    folder = tokenizer_dir(tokenizers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or "", folder), np.uint32(SEPARATOR)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[a:b]
                    out.append((doc_id, n, a, b - a, zlib.crc32(part.tobytes()))
                               + ((part.astype(np.int32),) if with_ids else ()))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*out)) or [()] * (5 + with_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")
                       .alias("text")).mapInArrow(cut, _PIECE + ", ids array<int>" * with_ids)


class Bins:
    """Sequences of one group and what lies in them; ``lengths`` are the pieces' lengths."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bin = np.full(len(lengths), -1, np.int64)
        self._best_fit()

    def _best_fit(self) -> None:
        """Longest first, each into the fullest sequence that has room for it."""
        gaps: list[list[int]] = [[] for _ in range(self.size + 1)]
        some, made, fill = 0, 0, []
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            n = int(self.lengths[i])
            room = some >> n
            if room:
                gap = n + (room & -room).bit_length() - 1
                b = gaps[gap].pop()
                if not gaps[gap]:
                    some ^= 1 << gap
            else:
                gap, b = self.size, made
                made += 1
                fill.append(0)
            fill[b] += n
            self.bin[i] = b
            if gap > n:
                gaps[gap - n].append(b)
                some |= 1 << (gap - n)
        self.fill = np.array(fill, np.int64)

    def search(self) -> None:
        """Exchange pieces while there are more sequences than the total length needs.

        The emptiest sequence that can still give something to a fuller one goes first.
        Every exchange raises the sum of squared fills, so the search ends.
        """
        least = math.ceil(int(self.lengths.sum()) / self.size)
        stuck: set[int] = set()
        while len(stuck) < PATIENCE and int((self.fill > 0).sum()) > least:
            fill = np.where(self.fill > 0, self.fill, self.size)
            fill[list(stuck)] = self.size
            worst = int(fill.argmin())
            if fill[worst] >= self.size:
                return
            if self._improve(worst):
                stuck.clear()  # what was given away leaves room for others
            else:
                stuck.add(worst)

    def _improve(self, a: int) -> bool:
        """Make ``a`` emptier and a fuller sequence fuller by one exchange, if there is one."""
        own = np.flatnonzero(self.bin == a)
        others = np.flatnonzero((self.fill[self.bin] < self.size) & (self.bin != a)
                                & (self.fill[self.bin] >= self.fill[a]))
        if not len(others):
            return False
        gap = self.size - self.fill
        pairs = [(i, j) for k, i in enumerate(own[:40]) for j in own[k + 1:40]]
        for given in [(i,) for i in own] + pairs:
            n = int(self.lengths[list(given)].sum())
            room = gap[self.bin[others]]
            if len(given) == 1 and (fits := others[room >= n]).size:
                back, into = None, int(self.bin[fits[gap[self.bin[fits]].argmin()]])
            else:
                gain = n - self.lengths[others]
                gain = np.where((gain > 0) & (gain <= room), gain, 0)
                best = int(gain.argmax())
                if not gain[best]:
                    continue
                back, into = int(others[best]), int(self.bin[others[best]])
            self.bin[list(given)] = into
            moved = n
            if back is not None:
                self.bin[back] = a
                moved -= int(self.lengths[back])
            self.fill[a] -= moved
            self.fill[into] += moved
            return True
        return False


def _packer(size: int, round_no: int, hand_on: bool):
    return lambda group: _pack(group, size, round_no, hand_on)


def _pack(group: pd.DataFrame, size: int, round_no: int, hand_on: bool) -> pd.DataFrame:
    group = group.sort_values(["length", "ids_crc32", "doc_id", "piece"], ignore_index=True)
    lengths = group["length"].to_numpy(np.int64)
    bins = Bins(lengths, size)
    bins.search()
    order = np.argsort(bins.bin, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(bins.bin[order]) > 0]
    offset = np.empty_like(lengths)
    offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    used = np.flatnonzero(bins.fill > 0)
    emptiest = used[np.argsort(bins.fill[used], kind="stable")][:HANDED_ON] if hand_on else []
    group["sequence_id"] = (round_no << 58) + (int(group["_group"].iloc[0]) << 24) + bins.bin
    group["offset"] = offset
    group["open"] = np.isin(bins.bin, emptiest) & (bins.fill[bins.bin] < size)
    return group.drop(columns="_group")


def place(found: DataFrame, size: int) -> DataFrame:
    """``found`` pieces with the sequence and offset that each one gets.

    ``found`` must be a written table: it is read once for every round.
    """
    left, done, round_no = found, None, 0
    count = found.count()
    groups = max(1, math.ceil(count / GROUP_PIECES))
    while True:
        last = groups == 1
        # The hash is of the piece, so no document and no length meets in one group.
        dealt = left.withColumn("_group", F.pmod(
            F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_no)), F.lit(groups)))
        packed = dealt.groupBy("_group").applyInPandas(_packer(size, round_no, not last), _PLACED)
        if last:
            packed = packed.drop("open")
            return packed if done is None else done.unionByName(packed)
        packed = written(packed, "packed")
        closed = packed.where(~F.col("open")).drop("open")
        done = closed if done is None else done.unionByName(closed)
        left = packed.where("open").drop("sequence_id", "offset", "open")
        groups = math.ceil(groups / 64)
        round_no += 1


def pack_documents(docs: DataFrame, size: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """One row a piece: its place in the document, checksum, sequence and offset there."""
    return place(written(pieces(docs, size, tokenizers), "pieces"), size)


def sequences(docs: DataFrame, placed: DataFrame, size: int = 2048,
              tokenizers: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ids in order."""
    parts = pieces(docs, size, tokenizers, with_ids=True).dropDuplicates(
        ["doc_id", "piece", "ids_crc32"])
    key = [F.col("p.doc_id").eqNullSafe(F.col("s.doc_id")), F.col("p.piece") == F.col("s.piece"),
           F.col("p.ids_crc32") == F.col("s.ids_crc32")]
    return (placed.alias("s").join(parts.alias("p"), key)
            .groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("s.offset", "p.ids"))).alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids")))
