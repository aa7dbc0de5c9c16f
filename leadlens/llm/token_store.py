"""Token ids of a corpus in compressed binary files, readable one document at a time.

A store is a folder with three parts:

- ``dictionary``: the Zstandard dictionary that all documents share, trained on
  serialized ids;
- ``ids``: data files; each starts with a header (``MAGIC``, bytes an id, SHA-256 of the
  dictionary) and holds one compressed frame for each document;
- ``index``: a Parquet table with a row for each document: its file, place and size there,
  number of ids, and number of ids of all documents before it.

Short documents compress badly alone, which the dictionary makes good, so each has a
frame of its own and can be read without its neighbours.  Documents lie in ascending order
of their ids.  A task writes its own files; those of tasks that were lost or repeated are
in no index row.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import new_folder, written
from leadlens.llm.tokens import encode, encoder, tokenizer_dir

MAGIC = b"TOKENID1"
END_ID = 0
LEVEL = 6
DICTIONARY_BYTES = 112_640
# The dictionary is trained on a sample: about so many documents, cut into pieces of at
# most SAMPLE_IDS ids, of which SAMPLE_PIECES are used.
SAMPLE_DOCUMENTS, SAMPLE_IDS, SAMPLE_PIECES = 4000, 1024, 4000
FILE_BYTES = 32 << 20

_INDEX = "doc_id {id}, file string, position long, size long, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _serialized(text: str | None, folder: str, width: int) -> bytes:
    """A document's ids and the end id, little-endian with ``width`` bytes each."""
    return np.append(encode(text or "", folder), np.uint32(END_ID)).astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, folder: str, width: int) -> bytes:
    """A dictionary from a bounded sample; of a small table, the sample itself."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = SAMPLE_IDS * width
        for batch in batches:
            for text in batch["text"]:
                ids = _serialized(text.as_py(), folder, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i:i + size] for i in range(0, len(ids), size)], pa.binary())], ["ids"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    pieces = docs.select("text").sample(share, seed=1).mapInArrow(sample, "ids binary")
    samples = [bytes(row["ids"]) for row in
               pieces.orderBy(F.xxhash64("ids"), "ids").limit(SAMPLE_PIECES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _compress(folder: str, width: int, dictionary: bytes):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            frames, counts = [], []
            for text in batch["text"]:
                ids = _serialized(text.as_py(), folder, width)
                frames.append(packer.compress(ids))
                counts.append(len(ids) // width)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                ["doc_id", "n_tokens", "frame"])
    return compress


def _write(store: str, header: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"ids/{shard:06d}-{uuid.uuid4().hex}"
        files, root = _open(store)
        position, before = len(header), 0
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(header)
            for batch in batches:
                frames = batch["frame"].to_pylist()
                sizes = np.array([len(frame) for frame in frames], np.int64)
                counts = batch["n_tokens"].to_numpy()
                out.write(b"".join(frames))
                n = len(frames)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([name] * n), pa.array(position + np.cumsum(sizes) - sizes),
                     pa.array(sizes), batch["n_tokens"], pa.array(np.full(n, shard, np.int64)),
                     pa.array(before + np.cumsum(counts) - counts)],
                    ["doc_id", "file", "position", "size", "n_tokens", "shard", "before"])
                position, before = position + int(sizes.sum()), before + int(counts.sum())
    return write


def write_ids(docs: DataFrame, store: str | None = None, tokenizers: str | None = None) -> str:
    """Write the token ids of ``docs`` as a store; returns its folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A null text is empty
    and has the end id alone.  Rows with equal ids stay apart, in order of their sizes, and
    null ids come first.  Texts of any length are encoded whole.  ``store`` must be an
    unused folder that all executors reach, by default one in the shared folder.
    """
    spark = docs.sparkSession
    folder, store = tokenizer_dir(tokenizers), (store or new_folder(spark, "token-ids")).rstrip("/")
    width = 2 if len(encoder(folder)[1]) <= 1 << 16 else 4
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, folder, width)
    files, root = _open(store)
    files.create_dir(f"{root}/ids")
    with files.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    frames = written(docs.mapInArrow(_compress(folder, width, dictionary),
                                     f"doc_id {kind}, n_tokens long, frame binary")
                     .withColumn("row", F.monotonically_increasing_id()), "frames")
    size = frames.agg(F.sum(F.length("frame"))).first()[0] or 0
    # The row number parts rows with equal ids, so none of them make a file too large.
    order = ["doc_id", "n_tokens", F.length("frame"), "row"]
    header = MAGIC + bytes([width]) + hashlib.sha256(dictionary).digest()
    places = written(
        frames.repartitionByRange(size // FILE_BYTES + 1, *order).sortWithinPartitions(*order)
        .select("doc_id", "n_tokens", "frame")
        .mapInArrow(_write(store, header), _INDEX.format(id=kind) + ", shard long, before long"), "places")
    # One row a file, so this window stays small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = places.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    (places.join(starts, "shard").withColumn("start", F.col("first") + F.col("before"))
     .drop("shard", "first", "before").write.parquet(f"{store}/index"))
    return store


def _read(store: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(store)
        with files.open_input_stream(f"{root}/dictionary") as f:
            dictionary = f.read()
        digest = hashlib.sha256(dictionary).digest()
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        name, data, width = None, None, 0
        for batch in batches:
            out = []
            for file, position, size in zip(*(batch[c].to_pylist() for c in ("file", "position", "size"))):
                if file != name:
                    if data is not None:
                        data.close()
                    name, data = file, files.open_input_file(f"{root}/{file}")
                    header = data.read(len(MAGIC) + 1 + len(digest))
                    width = header[len(MAGIC)]
                    if header != MAGIC + bytes([width]) + digest:
                        raise ValueError(f"{file} was not written with the dictionary of {store}")
                data.seek(position)
                ids = np.frombuffer(unpacker.decompress(data.read(size)), f"<u{width}")
                out.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(out, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])
        if data is not None:
            data.close()
    return read


def read_ids(spark: SparkSession, store: str, where: str = "true") -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian, four bytes each).

    The SQL condition ``where`` over the index columns picks documents; only their frames
    are read.
    """
    index = spark.read.parquet(f"{store.rstrip('/')}/index").where(where)
    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(_read(store.rstrip("/")),
                            f"doc_id {kind}, start long, n_tokens long, ids binary")
