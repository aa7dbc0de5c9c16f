"""Groups of near duplicates: an exact Jaccard join of word n-grams.

A document's set holds its distinct shingles of five words.  Two documents are linked
if their sets share at least three quarters of their union; groups are the connected
components.  The join finds every link:

1. Documents with equal sets form one class, and only classes are compared.
2. Two similar sets share several of the smallest hashes of each (a prefix filter with
   extended prefixes).  Hashes are exchanged packed, by hash range; sets whose
   prefixes hold too few shingles of other sets can have no partner and leave; then
   those that share too little of the whole set with all others together.
3. For the others, shingles are ordered from rare to frequent, and extended prefixes
   in that order are indexed: rare shingles one by one, frequent ones as pairs, which
   far fewer sets have in common.
4. Candidates are verified on whole sets.  Sets that share an index entry are first
   compared with one of them only; later rounds compare just the members
   of different groups.  So a group of thousands of copies costs no more than its size.
   Members that only have a common passage in common are told apart by bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import SIMILARITY_PERCENT, written
from leadlens.llm.components import components
from leadlens.llm.words import lower_bytes, mixed, white_space, window_hashes, word_hashes

WORDS = 5
# A shingle in the prefixes of more sets than this is indexed in pairs.
FREQUENT = 100
ROUNDS = 1
# Bitmap words of 64 bits a set.
BITMAP_WORDS = 8
# Smallest entries that a set names, so that a pair is made at one of its common entries only.
FIRST_ENTRIES = 8
# Shingles of one hash range that a task handles.
RANGE_SHINGLES = 1_000_000
# Lots in which the shingles of a range are compared.
SHARE_STEPS = 16
# Stands for the number of a set where several sets of a batch hold a shingle.
SEVERAL = 65535
# What batches of sets ask the hash ranges, and what these answer.
ANSWERS = "batch long, keys binary, known binary, numbers binary"
QUESTIONS = f"part int, {ANSWERS}, shingles binary, owners binary"


def least_overlap(n):
    """Shingles that a set of ``n`` shares with any similar set, at least."""
    return -(-SIMILARITY_PERCENT * n // 100)


def extension(n):
    """Extra shingles of a prefix; as many are shared with similar sets of this size or more."""
    return 1 + n // 8


def shingle_sets(column: pa.Array, k: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text.

    A text with fewer than ``k`` words has one shingle, its whole sequence; one
    without words has none.
    """
    for piece in word_hashes(column, white_space(), lower_bytes()):
        windows = window_hashes(piece.hashes, k)
        for i, (a, b) in enumerate(zip(piece.first[:-1].tolist(), piece.first[1:].tolist())):
            if b - a >= k:
                found = np.unique(windows[a:b - k + 1])
            else:
                found = window_hashes(piece.hashes[a:b], b - a) if b > a else windows[:0]
            yield piece.row + i, found


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether each slot of a small table is taken by an odd number of the shingles.

    A shingle that only one of two sets holds changes one bit, so two sets differ in at
    least as many shingles as their bitmaps do in bits.
    """
    slots = 64 * BITMAP_WORDS
    taken = np.bincount((mixed(shingles) % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits(taken & 1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_key(s) if len(s) else None) for _, s in shingle_sets(batch["text"])]
        sizes, keys = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
            ["doc_id", "n_shingles", "set_key"])


def _small(batch: pa.RecordBatch, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _prefixes(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    """The smallest hashes of every different set of texts."""
    return {set_key(s): s[:len(s) - least_overlap(len(s)) + extension(len(s))].copy()
            for _, s in shingle_sets(batch["text"]) if len(s)}


def _whole(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    return {k: s.values.to_numpy().view(np.uint64)
            for k, s in zip(batch["set_key"].to_pylist(), batch["shingles"])}


def _deal(ranges: int, read: Callable[[pa.RecordBatch], dict[int, np.ndarray]]):
    """The shingles that ``read`` gives for each set, packed by hash range.

    A shingle that several sets of a batch hold is known to be shared: it is counted
    here and sent on once, without a set.  Inside a range, half of a hash is enough: two
    shingles that are taken for one only keep a set in the join, which verifies it.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in _small(b)):
            sets = read(batch)
            if not sets:
                continue
            # A batch has millions of shingles: what is done with is dropped at once, and owners are small numbers.
            keys = np.array(list(sets), np.int64)
            owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(s) for s in sets.values()])
            shingles = np.concatenate(list(sets.values()))
            del sets
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            del order
            first = np.r_[True, shingles[1:] != shingles[:-1]]
            # A shingle occurs once if the next one is another.
            common = ~(first & np.r_[first[1:], True])
            known = np.bincount(owner[common], minlength=len(keys))
            shingles, owner = shingles[first], np.where(common[first], np.uint16(SEVERAL), owner[first])
            # Range p begins with the first hash whose upper half is at least p / ranges of all.
            bounds = np.array([-(-(p << 32) // ranges) << 32 for p in range(ranges)], np.uint64)
            edges = np.r_[np.searchsorted(shingles, bounds), len(shingles)]
            # Equal batches have equal names.
            name = set_key(mixed(keys.view(np.uint64)) + np.arange(len(keys), dtype=np.uint64))

            def row(p: int, *columns: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array([p], pa.int32()), pa.array([name], pa.int64()), *(pa.array([c.tobytes()]) for c in columns)],
                    ["part", "batch", "keys", "known", "numbers", "shingles", "owners"])

            none = np.zeros(0, np.int64)
            for p in range(ranges):
                a, b = edges[p], edges[p + 1]
                # Only the sets that occur in this range are named there.
                used, at = np.unique(owner[a:b], return_inverse=True)
                named = np.where(used == SEVERAL, 0, keys[np.minimum(used, len(keys) - 1)])
                yield row(p, named, none, used.astype(np.uint16), shingles[a:b].astype(np.uint32), at.astype(np.uint16))
            yield row(name % ranges, keys, known.astype(np.int64), none, none, none)
    return deal


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) if v.as_buffer().size else np.zeros(0, kind) for v in column]


def _share(table: pa.Table) -> pa.Table:
    """Answers each batch which of its shingles in this range another set holds as well.

    An answer names the set of each such shingle by its number in the batch, so all
    answers together grow with the shingles, however many ranges there are.  The
    shingles are compared in SHARE_STEPS lots, so that beside the packed range only
    a small part of it is held unpacked.
    """
    known = pa.compute.greater(pa.compute.binary_length(table["known"]), 0)
    passed, table = table.filter(known), table.filter(pa.compute.invert(known))
    names, numbers, shingles, owners = (_unpacked(table[c], kind) for c, kind in (
        ("keys", np.int64), ("numbers", np.uint16), ("shingles", np.uint32), ("owners", np.uint16)))
    keys = np.unique(np.concatenate(names)) if names else np.zeros(0, np.int64)
    places = [np.searchsorted(keys, k).astype(np.int32) for k in names]
    answers = [[] for _ in names]
    for lot in range(SHARE_STEPS):
        chosen = [np.flatnonzero(s % SHARE_STEPS == lot) for s in shingles]
        s = np.concatenate([x[c] for x, c in zip(shingles, chosen)]) if chosen else np.zeros(0, np.uint32)
        if not len(s):
            continue
        o = np.concatenate([at[x[c]] for at, x, c in zip(places, owners, chosen)])
        order = np.argsort(s, kind="stable")
        s, o = s[order], o[order]
        starts = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
        # A shingle is shared if it came from a batch with several of its sets (key 0) or from two sets.
        several = np.minimum.reduceat(o, starts) != np.maximum.reduceat(o, starts)
        shared = np.zeros(len(s), bool)
        shared[order] = np.repeat(several, np.diff(np.r_[starts, len(s)]))
        at = 0
        for answer, number, x, c in zip(answers, numbers, owners, chosen):
            found = number[x[c[shared[at:at + len(c)]]]]
            answer.append(found[found != SEVERAL])
            at += len(c)
    packed = [np.concatenate(a).tobytes() if a else b"" for a in answers]
    nothing = pa.array([b""] * len(packed), pa.binary())
    return pa.concat_tables([
        pa.table({"batch": table["batch"], "keys": nothing, "known": nothing, "numbers": pa.array(packed, pa.binary())}),
        passed.select(["batch", "keys", "known", "numbers"])])


def _add_up(ranges: int):
    """For every set of a batch, how many of its shingles another set holds as well."""
    def add_up(table: pa.Table) -> pa.Table:
        keys, known = (_unpacked(table[c], np.int64) for c in ("keys", "known"))
        own = [(k, n) for k, n in zip(keys, known) if len(k)]
        if len(table) != (ranges + 1) * len(own):
            raise ValueError("The texts came in another order when a lost task was repeated; write them to a table first.")
        # Equal batches get equal answers.
        total = own[0][1] + np.bincount(np.concatenate(_unpacked(table["numbers"], np.uint16)), minlength=len(own[0][0])) // len(own)
        return pa.table({"set_key": own[0][0][total > 0], "shared": total[total > 0]})
    return add_up


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key`` (null without words) of every document."""
    return docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_key long")


def possible_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``set_key``, ``n`` and the smallest ``doc_id`` of the sets that may have a partner."""
    classes = (described.where("set_key is not null").groupBy("set_key")
               .agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id")))
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_counts(docs.select("text"), _prefixes, 0.4 * total)
    n = F.col("n")
    smallest = F.ceil(n * SIMILARITY_PERCENT / 100)
    return classes.join(shared, "set_key").where(
        F.col("shared") >= 1 + F.floor(smallest / 8)).select("set_key", "n", "doc_id")


def shared_counts(table: DataFrame, read: Callable, total: float) -> DataFrame:
    """``set_key`` and ``shared``: how many of its shingles, as ``read`` gives them, others hold too."""
    ranges = max(8, math.ceil(total / RANGE_SHINGLES))
    return (table.mapInArrow(_deal(ranges, read), QUESTIONS)
            .groupBy("part").applyInArrow(_share, ANSWERS)
            .groupBy("batch").applyInArrow(_add_up(ranges), "set_key long, shared long")
            .groupBy("set_key").agg(F.max("shared").alias("shared")))


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch["set_key"].to_pylist()
        found = [(k, s.view(np.int64)) for k, (_, s) in zip(wanted, shingle_sets(batch["text"])) if set_key(s) == k]
        for at in range(0, len(found), 500):
            keys, sets = zip(*found[at:at + 500])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sets, pa.list_(pa.int64())),
                 pa.array([bitmap(s.view(np.uint64)) for s in sets], pa.list_(pa.int64()))],
                ["set_key", "n", "shingles", "bits"])


def whole_sets(docs: DataFrame, possible: DataFrame) -> DataFrame:
    """``set_key``, ``n``, ``shingles`` and ``bits`` of the possible sets, read from one document each."""
    spark = docs.sparkSession
    # Lets Spark drop the texts of all other documents before they are shuffled.
    size = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        chosen = possible.where("n > 0").select(F.col("doc_id").alias("of"), "set_key")
        texts = docs.join(chosen, F.col("doc_id") == F.col("of"))
        missing = docs.where("doc_id is null").join(chosen.where("of is null"), F.lit(True)) if (
            possible.where("doc_id is null").limit(1).count()) else None
        texts = texts if missing is None else texts.unionByName(missing)
        return written(texts.select("set_key", "text").mapInArrow(
            _read_sets, "set_key long, n long, shingles array<long>, bits array<long>").dropDuplicates(["set_key"]), "sets")
    finally:
        spark.conf.set(size, before)


def size_class(n: int) -> int:
    """Sets whose sizes differ by less than a seventh share a class."""
    return int(math.log(n) / math.log(1.15) + 1e-9)


def smallest_of(size: int) -> int:
    """The smallest set of a size class."""
    n = max(1, math.floor(1.15 ** size) - 1)
    while size_class(n) < size:
        n += 1
    return n


def index_entries(n: int, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The entries under which a set of ``n`` shingles is indexed.

    ``shingles`` are those that other sets hold too, with their ``counts``, from rare to
    frequent; the others come before them and match nothing.  For each size class of
    partners, the set is indexed by a prefix of its own: the closer the sizes, the more
    shingles a similar pair shares and the shorter the prefix.
    """
    alone, own_class, out = n - len(shingles), size_class(n), []
    shingles = shingles.view(np.uint64)
    for other in range(size_class(int(least_overlap(n))), size_class(100 * n // SIMILARITY_PERCENT) + 1):
        smallest = max(smallest_of(other), int(least_overlap(n)))
        overlap = -(-SIMILARITY_PERCENT * (n + smallest) // (100 + SIMILARITY_PERCENT))
        low, high = sorted((own_class, other))
        # Frequent shingles are split into blocks.  The prefix is extended so that a
        # pair shares more of its shingles than there are blocks: two meet in one block.
        blocks = max(1, smallest_of(low) // 32)
        first = n - overlap + 1 + blocks - alone
        if first <= 0 or overlap <= blocks:
            first = max(0, n - alone) if overlap <= blocks else 0
        if not first:
            continue
        key = np.uint64(low << 32 | high)
        own, rare = shingles[:first], counts[:first] <= FREQUENT
        if overlap <= blocks:
            rare = np.ones(len(own), bool)
        out.append(mixed(own[rare] + mixed(np.array([key]))))
        often = own[~rare]
        block = (mixed(often + np.uint64(1)) % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((often, block))
        often, block = often[order], block[order]
        for step in range(1, len(often)):
            same = block[step:] == block[:-step]
            if not same.any():
                break
            out.append(mixed(often[:-step][same] * np.uint64(3) + mixed(often[step:][same] + key)))
    return np.unique(np.concatenate(out)).view(np.int64) if out else np.zeros(0, np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            n, shared = batch["n"][i].as_py(), batch["shared"][i].values
            entries = index_entries(n, shared.field(1).to_numpy(), shared.field(0).to_numpy())
            same = [pa.array(np.full(len(entries), v)) for v in (batch["set_key"][i].as_py(), n, n - len(shared))]
            yield pa.RecordBatch.from_arrays([pa.array(entries), *same], ["entry", "set_key", "n", "alone"])


def index(sets: DataFrame) -> DataFrame:
    """``entry``, ``set_key``, ``n`` and ``alone`` (shingles no other set has).

    Any two similar sets have an entry in common.
    """
    each = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").count().where("count > 1")
    return (each.join(counts, "shingle").groupBy("set_key", "n")
            .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
            .mapInArrow(_index, "entry long, set_key long, n long, alone long"))


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, compared as whole sets."""
    a, b = (sets.select(F.col("set_key").alias(k), F.col("n").alias(f"n_{k}"), F.col("shingles").alias(f"s_{k}")) for k in "ab")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(b, "b").join(a, "a")
            .where(100 * common >= SIMILARITY_PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _possible(n, alone, m, alone_m):
    """Whether sets of ``n`` and ``m`` shingles can be similar, if no other set has ``alone``
    and ``alone_m`` of them."""
    return (100 + SIMILARITY_PERCENT) * F.least(n - alone, m - alone_m) >= SIMILARITY_PERCENT * (n + m)


def _close(n, bits, m, bits_m):
    """Whether the bitmaps of sets of ``n`` and ``m`` shingles allow them to be similar."""
    differ = sum((F.bit_count(bits[i].bitwiseXOR(bits_m[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    return (100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * (n + m)


def shared_sets(sets: DataFrame) -> DataFrame:
    """The sets that could be put together from shingles of others up to the least overlap."""
    total = sets.agg(F.sum("n")).first()[0] or 0
    shared = shared_counts(sets.select("set_key", "shingles"), _whole, total)
    return sets.join(shared, "set_key").where(100 * F.col("shared") >= SIMILARITY_PERCENT * F.col("n")).drop("shared")


def similar_groups(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``grp``, the smallest key of its group, for sets with a partner."""
    entries = written(index(sets), "index")
    links, groups = None, None
    for number in range(ROUNDS + 1):
        open_entries = entries
        if groups is not None:
            named = entries.join(groups, "set_key", "left").withColumn("grp", F.coalesce("grp", "set_key"))
            mixed_entries = named.groupBy("entry").agg(F.min("grp").alias("g"), F.max("grp").alias("h")).where("g <> h")
            open_entries = written(named.join(mixed_entries.select("entry"), "entry"), "open")
            if open_entries.isEmpty():
                break
        if number < ROUNDS:
            # Everyone meets one member of the entry, another one in each round: first the
            # one with the fewest shingles of its own, which is closest to most others.
            order = F.xxhash64("set_key") if number else F.col("alone")
            centre = open_entries.groupBy("entry").agg(
                F.min(F.struct(order.alias("rank"), "set_key", "n", "alone")).alias("c"), F.count("*").alias("k")).where("k > 1")
            met = open_entries.join(centre, "entry").where((F.col("c.set_key") != F.col("set_key"))
                & _possible(F.col("c.n"), F.col("c.alone"), F.col("n"), F.col("alone")))
            pairs = met.select(F.least("c.set_key", "set_key").alias("a"), F.greatest("c.set_key", "set_key").alias("b"))
        else:
            # What is left: members outside an entry's largest group meet all of other groups.
            firsts = open_entries.groupBy("set_key").agg(
                F.slice(F.sort_array(F.collect_list("entry")), 1, FIRST_ENTRIES).alias("firsts"))
            open_entries = open_entries.join(sets.select("set_key", "bits").join(firsts, "set_key"), "set_key")
            sizes = open_entries.groupBy("entry", "grp").count()
            main = sizes.groupBy("entry").agg(F.max(F.struct("count", "grp"))["grp"].alias("main"))
            outside = open_entries.join(main, "entry").where("grp <> main").select(
                "entry", F.col("set_key").alias("a"), F.col("n").alias("m"), F.col("alone").alias("alone_m"),
                F.col("bits").alias("bits_m"), F.col("firsts").alias("firsts_m"), F.col("grp").alias("of"), "main")
            met = outside.join(open_entries, "entry").where(
                (F.col("grp") != F.col("of")) & ((F.col("grp") == F.col("main")) | (F.col("grp") > F.col("of")))
                & _possible(F.col("n"), F.col("alone"), F.col("m"), F.col("alone_m"))
                & _close(F.col("n"), F.col("bits"), F.col("m"), F.col("bits_m"))
                # The smallest common entry has no smaller one, so no pair is lost.
                & (F.coalesce(F.array_min(F.array_intersect("firsts", "firsts_m")), "entry") >= F.col("entry")))
            pairs = met.select("a", F.col("set_key").alias("b"))
        found = written(similar(pairs.distinct(), sets), "links")
        links = found if links is None else links.unionByName(found)
        groups = written(components(links), "groups")
    return groups


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Null texts and texts without words are linked with nothing.  Repeated rows and
    documents with equal sets belong together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(describe(docs), "described")
    possible = written(possible_sets(docs, described), "possible")
    sets = written(shared_sets(whole_sets(docs, possible)), "shared-sets")
    groups = similar_groups(sets).withColumnRenamed("set_key", "key")
    classes = (described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
               .join(groups, F.col("set_key") == F.col("key"), "left").withColumn("grp", F.coalesce("grp", "set_key")))
    named = classes.join(classes.groupBy("grp").agg(F.min("first").alias("component_id")), "grp")
    return (described.join(named.select(F.col("set_key").alias("key"), "component_id"), F.col("set_key") == F.col("key"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
