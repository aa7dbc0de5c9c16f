"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and
read again as the next stage's documents.  ``folder`` holds the tables that a stage
needs besides: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import written
from leadlens.llm.decontamination import benchmark_passages
from leadlens.llm.line_dedup import remove_spread_lines
from leadlens.llm.near_duplicates import near_duplicate_groups
from leadlens.llm.packing import pack_documents
from leadlens.llm.quality import rate_quality
from leadlens.llm.queries import table


def _row(text_key: str | Column) -> Column:
    """A hash of a row's id and text, as ids may be null or repeat."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_key)


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the hash of each row as its id."""
    return docs.withColumn("doc_id", _row(F.xxhash64("text")))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose hash is in ``kept`` (``row``)."""
    return docs.join(kept.select("row").distinct(), _row(F.xxhash64("text")) == F.col("row"), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of trusted text accepts."""
    trusted = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return _only(docs, rate_quality(docs, trusted).where("accepted").select(_row("text_key").alias("row")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that ten or more sites carry; those left without text go."""
    found = remove_spread_lines(docs, min_sites=10)
    return found.where((F.col("n_removed") == 0) | (F.trim(F.replace("text", F.lit("\n"), F.lit(" "))) != "")).drop("n_removed")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = docs.select("doc_id", _row(F.xxhash64("text")).alias("row")).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    groups = near_duplicate_groups(_by_row(docs)).select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "copies")).alias("first")
    kept = written(rows.join(groups, "row").groupBy("component_id").agg(first).select("first.row", "first.copies"), "kept")
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return _only(docs, kept)
    once = _only(docs, repeated).withColumn("row", _row(F.xxhash64("text"))).dropDuplicates(["row"]).drop("row")
    return _only(docs, kept.where("copies = 1")).unionByName(once)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    found = benchmark_passages(_by_row(docs), table(spark, folder, "benchmark"))
    return _only(docs, found.where("n_hit = 0").select(F.col("doc_id").alias("row")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 2048 tokens."""
    return pack_documents(docs, size=2048)


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
