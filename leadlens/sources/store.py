"""Versioned output tables and report documents.

A report is never overwritten in place: each publication writes a new version
folder ``v<seq>-<fingerprint>`` beside the old ones, and readers take the
newest complete version.  This replaces the previous output atomically for
readers, survives a job killed half-way (an incomplete version has no
``_COMPLETE`` marker and is ignored) and lets a job publish only when the
content changed: the fingerprint is an order-independent hash of all rows.

A document is a folder with a one-row ``header`` (dates, counts) and
``rows`` written as JSON lines by the executors; nothing is gathered on the
Spark driver, so a document can be as large as the table it holds.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "spark.leadlens.outputDir"
_VERSION = re.compile(r"^v(\d{6})-([0-9a-f]{16}|none)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="leadlens-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def source_tag(folder) -> str:
    """A short, stable name for a source folder: its last part and a hash."""
    clean = str(folder).rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    return f"{last}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def output_root(spark: SparkSession, explicit: str | None = None,
                source: str | None = None) -> str:
    """Where reports are published.

    An explicit folder wins, then the ``spark.leadlens.outputDir`` setting,
    then a ``leadlens`` folder under the shared checkpoint folder.  Without an
    explicit folder, outputs of different source folders are kept apart by
    a sub-folder named after the source.
    """
    if explicit:
        return explicit.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    root = conf.rstrip("/") if conf else shared_dir(spark) + "/leadlens"
    return f"{root}/{source_tag(source)}" if source else root


def source_state(spark: SparkSession, path: str) -> str:
    """Changes whenever files of ``path`` are added, removed or replaced."""
    fs, p = _hadoop_fs(spark, path)
    s = fs.getContentSummary(p)
    return f"{s.getFileCount()}-{s.getLength()}-{fs.getFileStatus(p).getModificationTime()}"


def source_identity(spark: SparkSession, path: str) -> str:
    """Names a table that grows: a folder stays the same one, a replaced file does not."""
    fs, p = _hadoop_fs(spark, path)
    return source_state(spark, path) if fs.getFileStatus(p).isFile() else "folder"




def fingerprint(df: DataFrame) -> str:
    """Order-independent content hash of a DataFrame (one distributed aggregate).

    The hash passes over NULLs, so it also covers which columns are NULL.  Lists, maps
    and structs enter as their JSON text, which has their order and their NULLs.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    cols = [F.to_json(F.col(f.name), {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested)
            else F.col(f.name) for f in df.schema.fields]
    h = F.xxhash64(*cols, *[F.col(f.name).isNull() for f in df.schema.fields]).cast("decimal(38,0)")
    r = df.select(h.alias("h")).agg(F.sum("h").alias("s"), F.count(F.lit(1)).alias("n")).first()
    s = int(r["s"] or 0)
    n = int(r["n"])
    return f"{(s * 1000003 + n) % (1 << 64):016x}"


@dataclass(frozen=True)
class Published:
    path: str
    version: str
    changed: bool


def versions(spark: SparkSession, base: str) -> list[tuple[int, str, str]]:
    """Complete versions under ``base`` as (seq, fingerprint, name), oldest first."""
    out = []
    for name in _list_dirs(spark, base):
        m = _VERSION.match(name)
        if m and _exists(spark, f"{base}/{name}/_COMPLETE"):
            out.append((int(m.group(1)), m.group(2), name))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    v = versions(spark, base)
    return f"{base}/{v[-1][2]}" if v else None


def _next_name(spark: SparkSession, base: str, fp: str) -> str:
    seqs = [int(m.group(1)) for n in _list_dirs(spark, base) if (m := _VERSION.match(n))]
    return f"v{(max(seqs) + 1 if seqs else 1):06d}-{fp}"


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file (a marker or a header line); fails if it exists."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, False)
    try:
        data = text.encode("utf-8")
        out.write(bytearray(data))
    finally:
        out.close()


def _mark_complete(spark: SparkSession, path: str) -> None:
    _write_small_file(spark, f"{path}/_COMPLETE", "complete\n")


def note(spark: SparkSession, base: str, text: str) -> None:
    """Leave an empty file named ``text`` beside the versions of a table."""
    if not noted(spark, base, text):
        _write_small_file(spark, f"{base}/_notes/{text}", "")


def noted(spark: SparkSession, base: str, text: str) -> bool:
    return _exists(spark, f"{base}/_notes/{text}")


def publish_table(df: DataFrame, base: str, *, only_if_changed: bool = False,
                  partition_by: tuple[str, ...] = ()) -> Published:
    """Write ``df`` as the newest Parquet version of the table at ``base``."""
    spark = df.sparkSession
    fp = "none"
    if only_if_changed:
        # Hashing and writing read the same rows: keep them for the second pass.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        fp = fingerprint(df)
        v = versions(spark, base)
        if v and v[-1][1] == fp:
            df.unpersist()
            return Published(f"{base}/{v[-1][2]}", v[-1][2], False)
    name = _next_name(spark, base, fp)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{base}/{name}/data")
    if only_if_changed:
        df.unpersist()
    _mark_complete(spark, f"{base}/{name}")
    return Published(f"{base}/{name}", name, True)


def read_table_version(spark: SparkSession, base: str) -> DataFrame:
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published version under {base}")
    return spark.read.parquet(f"{path}/data")


def publish_document(rows: DataFrame, base: str, header: dict, *,
                     sections: dict[str, DataFrame] | None = None,
                     only_if_changed: bool = True) -> Published:
    """Publish a report document: a header and its rows as UTF-8 JSON lines.

    ``sections`` are further named row sets of the document (for example the
    account list of the ad dataset).  NULL fields are written explicitly.
    With ``only_if_changed`` an identical document (same header, rows and
    sections) is not published again.
    """
    spark = rows.sparkSession
    head_line = json.dumps(header, ensure_ascii=False, sort_keys=True)
    sections = dict(sections or {})
    fp = "none"
    kept = []
    if only_if_changed:
        # Hashing and writing read the same rows: keep them for the second pass.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        sections = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in sections.items()}
        kept = [rows, *sections.values()]
        head_hash = hashlib.sha1(head_line.encode("utf-8")).hexdigest()[:16]
        h = int(fingerprint(rows), 16) ^ int(head_hash, 16)
        for i, (k, df) in enumerate(sorted(sections.items())):
            h ^= (int(fingerprint(df), 16) * (i + 3)) % (1 << 64)
        fp = f"{h:016x}"
        v = versions(spark, base)
        if v and v[-1][1] == fp:
            for k in kept:
                k.unpersist()
            return Published(f"{base}/{v[-1][2]}", v[-1][2], False)
    name = _next_name(spark, base, fp)
    path = f"{base}/{name}"
    opts = {"ignoreNullFields": "false", "encoding": "UTF-8"}
    _write_small_file(spark, f"{path}/header/part-00000.json", head_line + "\n")
    rows.write.mode("errorifexists").options(**opts).json(f"{path}/rows")
    for k, df in sections.items():
        df.write.mode("errorifexists").options(**opts).json(f"{path}/{k}")
    for k in kept:
        k.unpersist()
    _mark_complete(spark, path)
    return Published(path, name, True)


def read_document(spark: SparkSession, base_or_version: str, schema: T.StructType,
                  header_schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Load a published document with a declared row schema.

    ``base_or_version`` is either a document folder (its newest version is
    read) or one version folder.  Returns (header, rows) DataFrames.
    """
    path = base_or_version
    if not _exists(spark, f"{path}/_COMPLETE"):
        path = latest_version(spark, base_or_version)
        if path is None:
            raise FileNotFoundError(f"no published document under {base_or_version}")
    rows = spark.read.schema(schema).json(f"{path}/rows")
    hr = spark.read
    if header_schema is not None:
        hr = hr.schema(header_schema)
    return hr.json(f"{path}/header"), rows
