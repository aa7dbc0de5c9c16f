"""A quality filter: how well a language model of trusted text predicts a document.

The model is an interpolated, modified Kneser-Ney model of byte n-grams, trained on
trusted documents.  Bytes know no word boundaries or alphabets, so junk made of
symbols, shouting, tables or broken markup stands out in any language.  An n-gram
reaches from one word into the next, so repeated words stand out, too.

Counts are joined in shards, whose number grows with the model: the n-gram counts of
neighbouring documents are packed together, split by n-gram, and joined with the log
probabilities of that shard.  The sums of all shards give each document's perplexity.
A fixed number of the most frequent n-grams, which make up most of any text, would only
crowd the shards; every task has their log probabilities and adds these up itself.
A document is accepted up to a limit for its language, which is set by a quantile of
the trusted documents in that language.

A model predicts the texts it learned from better than others.  So there are two, one
from each half of the trusted texts, and every text is rated by the one that learned
from the other half.  Limits then hold for new texts, and all trusted texts count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.common import written

# Bytes of an n-gram; with DOC_BITS for the number of a document, they have to fit into 63 bits.
ORDER = 5
SHARD_NGRAMS = 500_000
PIECE_BYTES = 1 << 19
DOC_BITS = 14
PIECE_DOCS = 1 << DOC_BITS
# Rows taken from a batch at once, so that their reordered copy stays small.
LOT_DOCS = 2048
# Text whose n-grams one task joins with a shard; smaller tables are still split.
TASK_BYTES = 32 << 20
LEAST_TASKS = 16
# Different n-grams that a task counts before it hands them on.
COUNTED_NGRAMS = 1_000_000
# The most frequent n-grams, rated where the text is read; they take 16 bytes each.
FREQUENT_NGRAMS = 1 << 19
# Numbers of 64 bits in the bitmap of trusted ids.
FILTER_WORDS = 1 << 18
# A language's limit counts as much as that of all texts when it has so many different ones.
LIMIT_TEXTS = 10


def _pieces(texts: pa.Array, order: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, end, and n-gram and row number at every byte."""
    sizes = np.array([len(t.as_py() or b"") for t in texts], np.int64)
    row, before = 0, order - 1
    while row < len(sizes):
        fits = int(np.searchsorted(np.cumsum(sizes[row:row + PIECE_DOCS]), PIECE_BYTES, "right"))
        end = row + max(1, fits)
        # Every text starts after line breaks.
        text = np.frombuffer(b"".join(b"\n" * before + (t.as_py() or b"") for t in texts[row:end]), np.uint8)
        number = np.repeat(np.arange(end - row), sizes[row:end] + before)
        grams = np.zeros(len(text) - before, np.int64)
        for i in range(order):
            grams = grams << 8 | text[i:len(grams) + i]
        inside = number[:len(grams)] == number[before:]
        yield row, end, grams[inside], number[before:][inside]
        row = end


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and the sums of their counts."""
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def _count(order: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []

        def found() -> pa.RecordBatch:
            key, n = _added(keys, counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(key >> 2), pa.array(np.where(key & 2, n, 0)), pa.array(np.where(key & 3 == 3, n, 0))],
                ["gram", "n", "n_odd"])

        for batch in batches:
            good = np.array(batch["trusted"].to_pylist(), bool) * 2 + (batch["text_key"].to_numpy() & 1)
            for row, end, grams, number in _pieces(batch["text"], order):
                key, n = np.unique(grams << 2 | good[row:end][number], return_counts=True)
                keys.append(key)
                counts.append(n)
                # The first entry holds what was added up before.
                if sum(map(len, keys[1:])) > COUNTED_NGRAMS // 4:
                    key, n = _added(keys, counts)
                    keys, counts = [key], [n]
                    if len(key) > COUNTED_NGRAMS // 2:
                        yield found()
                        keys, counts = [], []
        if keys:
            yield found()
    return count


def _tasks(docs: DataFrame) -> int:
    """How many tasks read the texts: few where they are small, as every task sends its n-grams."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return math.ceil(max(LEAST_TASKS, size / TASK_BYTES))


def ngram_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Every n-gram of ``docs`` (``text``, ``trusted``) and its count in trusted ones, maybe 0.

    ``n_odd`` is the part of the count from texts with an odd hash.
    """
    return (docs.select(F.col("text").cast("binary").alias("text"), "trusted", F.xxhash64("text").alias("text_key"))
            .mapInArrow(_count(order), "gram long, n long, n_odd long")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n_odd").alias("n_odd")))


def trusted_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``known`` (once each); few others are shuffled.

    A bitmap of hashes, whose size is fixed, is broadcast and stops most other texts.
    """
    key = F.xxhash64("doc_id")
    word, bit = F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS)), F.pmod(key, F.lit(64)).cast("int")
    bits = (known.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("one"))
            .groupBy("word").agg(F.bit_or("one").alias("bits")))
    likely = texts.join(F.broadcast(bits), word == F.col("word")).where(F.getbit("bits", bit) == 1)
    # Spark would move a semi join before the filter; an inner one stays behind it.
    return likely.select(*texts.columns).join(known, "doc_id")


def kneser_ney(counts: DataFrame, order: int = ORDER, columns: dict[str, str] | None = None) -> DataFrame:
    """``gram`` and ``p``, the probability of its last byte after those before it.

    ``counts`` has one row for each n-gram to be rated, with its count ``n`` (0 if it
    was never seen in training).  Lower orders count the different bytes before an n-gram.
    Several models over the same n-grams are made together: ``columns`` names the count of
    each and what its probability is called.
    """
    columns = columns or {"n": "p"}
    if order == 0:
        return counts.select("gram", *[F.lit(1 / 256).alias(p) for p in columns.values()])
    lower = kneser_ney(counts.groupBy((F.col("gram") % 256 ** (order - 1)).alias("gram"))
                       .agg(*[F.count_if(F.col(n) > 0).alias(n) for n in columns]), order - 1, columns)
    few = counts.agg(*[F.count_if(F.col(n) == i).alias(f"{n}_{i}") for n in columns for i in (1, 2, 3, 4)]).first()
    same = Window.partitionBy(F.floor(F.col("gram") / 256))
    rated, result = counts.withColumn("suffix", F.col("gram") % 256 ** (order - 1)), []
    for name, p in columns.items():
        n1, n2, n3, n4 = (max(1, few[f"{name}_{i}"]) for i in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        # Discounts for n-grams seen once, twice and more often; never more than the count.
        discounts = [min(i, max(0.0, i - (i + 1) * share * after / before))
                     for i, before, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        n = F.col(name)
        discount = (F.when(n == 0, 0.0).when(n == 1, discounts[0]).when(n == 2, discounts[1])
                    .otherwise(discounts[2]))
        total, rest, below = F.col(f"{name}_total"), F.col(f"{name}_rest"), F.col(f"{p}_lower")
        rated = rated.withColumn(f"{name}_total", F.sum(n).over(same)).withColumn(
            f"{name}_rest", F.sum(discount).over(same))
        result.append(F.when(total == 0, below).otherwise((n - discount + rest * below) / total).alias(p))
    lower = lower.select(F.col("gram").alias("suffix"), *[F.col(p).alias(f"{p}_lower") for p in columns.values()])
    return rated.join(lower, "suffix").select("gram", *result)


def halves(counts: DataFrame) -> DataFrame:
    """``gram``, ``p`` for texts with an even hash and ``p_odd`` for the others, each from the other half."""
    return kneser_ney(counts.select("gram", "n_odd", (F.col("n") - F.col("n_odd")).alias("n_even")),
                      columns={"n_odd": "p", "n_even": "p_odd"})


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first bytes of all numbers, then the second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences of neighbours; a running sum of the same type gives the values back."""
    return np.diff(values, prepend=values.dtype.type(0))


def _pack(order: int, shards: int, salts: int, frequent: tuple[np.ndarray, np.ndarray]):
    """N-gram counts of runs of documents, packed by shard; the runs spread over the salts.

    ``frequent`` has n-grams in order and their two log probabilities.  The ids of a run are
    sent once, in a row of their own with the sums over frequent n-grams.
    """
    known, rated = frequent
    columns = ["shard", "salt", "piece", "n_even", "doc_ids", "text_keys", "log_p", "n", "grams", "runs", "docs", "counts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId(), 0
        for batch in (whole.slice(i, LOT_DOCS) for whole in batches for i in range(0, len(whole), LOT_DOCS)):
            keys = batch["text_key"].to_numpy()
            # Texts with an even hash first, so one number tells which model rates which text.
            by_half = np.argsort(keys & 1, kind="stable")
            ids, keys, texts = batch["doc_id"].take(pa.array(by_half)), keys[by_half], batch["text"].take(pa.array(by_half))
            for row, end, grams, number in _pieces(texts, order):
                key, count = np.unique(grams << DOC_BITS | number, return_counts=True)
                even = int((keys[row:end] & 1 == 0).sum())
                place = np.minimum(np.searchsorted(known, key >> DOC_BITS), len(known) - 1)
                here = known[place] == key >> DOC_BITS
                docs = key[here] & (PIECE_DOCS - 1)
                log_p = rated[(docs >= even).astype(int), place[here]] * count[here]
                sums = [pa.array([np.bincount(docs, w, end - row)], pa.list_(pa.float64())) for w in (log_p, count[here])]
                key, count = key[~here], count[~here]
                # Counts are kept in a byte; larger ones take several entries.
                times = -(-count // 255)
                last = np.cumsum(times) - 1
                key, small = np.repeat(key, times), np.full(times.sum(), 255, np.uint8)
                small[last] = count - 255 * (times - 1)
                shard = (key >> DOC_BITS) % shards
                by_shard = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[by_shard], np.arange(shards + 1))
                piece, done = task << 32 | done, done + 1
                about = [pa.array([(task + done) % salts], pa.int32()), pa.array([piece], pa.int64()),
                         pa.array([even], pa.int32())]
                none = pa.nulls(1, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([done % shards], pa.int32()), *about, pa.array([ids[row:end].to_pylist()], pa.list_(pa.int64())),
                     pa.array([keys[row:end]], pa.list_(pa.int64())), *sums, none, none, none, none], columns)
                unsent = [pa.nulls(1, pa.list_(kind)) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                for s in np.flatnonzero(np.diff(edges)):
                    own = by_shard[edges[s]:edges[s + 1]]
                    different, runs = np.unique(key[own] >> DOC_BITS, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s], pa.int32()), *about, *unsent,
                         *(pa.array([_squeezed(x)], pa.binary()) for x in (
                             _steps(different), runs.astype(np.uint32),
                             _steps((key[own] & (PIECE_DOCS - 1)).astype(np.uint16)), small[own]))], columns)
    return pack


def _pack_model(shards: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, even, odd = (batch[k].to_numpy() for k in ("gram", "even", "odd"))
            order = np.lexsort((gram, gram % shards))
            gram, rated = gram[order], np.array([even, odd], np.float32)[:, order]
            edges = np.searchsorted(gram % shards, np.arange(shards + 1))
            for s in np.flatnonzero(np.diff(edges)):
                own = slice(edges[s], edges[s + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s], pa.int32()), pa.array([_squeezed(_steps(gram[own]))]),
                     *(pa.array([_squeezed(np.ascontiguousarray(x[own]))]) for x in rated)],
                    ["shard", "model", "even", "odd"])
    return pack


def _add_up(packed: pa.Table, model: pa.Table) -> pa.Table:
    """Sums of log probabilities and numbers of n-grams of each document in one shard."""
    known = np.concatenate([np.cumsum(_restored(x.as_py(), np.int64)) for x in model["model"]] or [np.zeros(0, np.int64)])
    rated = np.array([np.concatenate([_restored(x.as_py(), np.float32) for x in model[k]] or [np.zeros(0, np.float32)])
                      for k in ("even", "odd")], np.float64)
    order = np.argsort(known)
    known, rated = known[order], rated[:, order]
    parts = []
    for i in range(packed.num_rows):
        piece = packed["piece"][i].as_py()
        if packed["grams"][i].as_py() is None:
            ids, keys = packed["doc_ids"][i].values, packed["text_keys"][i].values
            number, sums = np.arange(len(ids)), [packed[k][i].values for k in ("log_p", "n")]
        else:
            grams, runs, docs, counts = (_restored(packed[k][i].as_py(), t) for k, t in (
                ("grams", np.int64), ("runs", np.uint32), ("docs", np.uint16), ("counts", np.uint8)))
            docs = np.cumsum(docs, dtype=np.uint16)
            half = (docs >= packed["n_even"][i].as_py()).astype(int)
            log_p = rated[half, np.repeat(np.searchsorted(known, np.cumsum(grams)), runs)]
            sums = [np.bincount(docs, w) for w in (log_p * counts, counts)]
            number = np.flatnonzero(sums[1])
            sums = [pa.array(x[number]) for x in sums]
            ids = keys = pa.nulls(len(number), pa.int64())
        parts.append(pa.table([pa.array(np.full(len(number), piece)), pa.array(number), ids, keys, *sums], _SUMS))
    return pa.concat_tables(parts) if parts else _SUMS.empty_table()


_SUMS = pa.schema({"piece": pa.int64(), "number": pa.int64(), "doc_id": pa.int64(), "text_key": pa.int64(),
                   "log_p": pa.float64(), "n": pa.float64()})


def perplexities(docs: DataFrame, model: DataFrame, order: int = ORDER,
                 frequent: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``text_key`` and ``perplexity`` a byte of every text that is not empty.

    ``p`` of the model counts for texts with an even ``text_key``, ``p_odd`` for the others.
    ``frequent`` lists at most FREQUENT_NGRAMS of its n-grams (``gram``) for all tasks.
    """
    known, rated = np.full(1, -1), np.zeros((2, 1), np.float32)
    if frequent is not None:
        rows = (model.join(frequent.select("gram").limit(FREQUENT_NGRAMS), "gram")
                .select("gram", F.log("p").cast("float").alias("even"), F.log("p_odd").cast("float").alias("odd"))).toArrow()
        if len(rows):
            by_gram = np.argsort(rows["gram"].to_numpy())
            known = rows["gram"].to_numpy()[by_gram]
            rated = np.array([rows["even"].to_numpy(), rows["odd"].to_numpy()])[:, by_gram]
    shards = max(1, math.ceil(model.count() / SHARD_NGRAMS))
    tasks = _tasks(docs)
    salts = math.ceil(tasks / shards)
    packed = docs.coalesce(tasks).select("doc_id", "text_key", F.col("text").cast("binary").alias("text")).mapInArrow(
        _pack(order, shards, salts, (known, rated)), "shard int, salt int, piece long, n_even int, doc_ids array<long>, "
                                     "text_keys array<long>, log_p array<double>, n array<double>, grams binary, runs binary, docs binary, counts binary")
    parts = (model.select("gram", F.log("p").alias("even"), F.log("p_odd").alias("odd"))
             .mapInArrow(_pack_model(shards), "shard int, model binary, even binary, odd binary")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    return (packed.groupBy("shard", "salt").cogroup(parts.groupBy("shard", "salt"))
            .applyInArrow(_add_up, "piece long, number long, doc_id long, text_key long, log_p double, n double")
            .groupBy("piece", "number").agg(F.max("doc_id").alias("doc_id"), F.max("text_key").alias("text_key"),
                                            F.exp(-F.sum("log_p") / F.nullif(F.sum("n"), F.lit(0.0))).alias("perplexity"))
            .where("perplexity is not null").select("doc_id", "text_key", "perplexity").distinct())


def rate_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """``doc_id``, ``text_key``, ``lang``, ``perplexity``, ``limit`` and ``accepted`` of each document.

    ``trusted`` holds the ids of trusted documents; the models and the limits use all of
    them.  A language's limit is that quantile of its trusted documents' perplexities, drawn
    towards the quantile of all trusted documents the fewer different texts it has; without
    any, it is the latter.  So one strange text can't open the filter for its language, but a
    rare language loses texts that look like junk to the others.  ``text_key`` is the hash of the text.  Null and empty texts have no perplexity and are not accepted.  If no trusted
    document has text, nothing can be rated and every text is accepted.
    """
    known = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    # Texts are rated straight from the scan; only trusted ones are shuffled.
    seen = texts.coalesce(_tasks(texts)).withColumn("trusted", F.lit(False)).unionByName(
        trusted_texts(texts, known).withColumn("trusted", F.lit(True)))
    counts = written(ngram_counts(seen), "ngrams")
    model = written(halves(counts), "model")
    frequent = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT_NGRAMS)
    rated = written(perplexities(texts, model, frequent=frequent), "perplexities")
    keys = texts.drop("text")
    all_docs = keys.join(
        rated, keys["doc_id"].eqNullSafe(rated["doc_id"]) & (keys["text_key"] == rated["text_key"]),
        "left").select(keys["doc_id"], keys["text_key"], "lang", "perplexity")
    good = written(all_docs.join(known, "doc_id", "left_semi").where("perplexity is not null"), "trusted")
    bound = F.log(F.percentile_approx("perplexity", quantile, 10_000))
    overall = good.agg(bound).first()[0]
    overall = float("inf") if overall is None else overall
    different = F.approx_count_distinct("text_key")
    share = different / (different + LIMIT_TEXTS)
    limits = good.groupBy("lang").agg(F.exp(share * bound + (1 - share) * overall).alias("limit"))
    limit: Column = F.coalesce("limit", F.exp(F.lit(overall)))
    return (all_docs.join(limits.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text_key", "lang", "perplexity", limit.alias("limit"),
                    F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("accepted")))
