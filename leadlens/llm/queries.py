"""The corpus operators over the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents``,
``benchmark`` and the other corpus tables, works on whole tables, and returns one
row for each document, piece or section with checksums of what was produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import (
    decontamination,
    line_dedup,
    nearest,
    packing,
    periodic_runs,
    quality,
    repeats,
    token_counts,
    token_store,
    toxicity,
)
from leadlens.llm.near_duplicates import near_duplicate_groups
from leadlens.llm.vector_codes import encode_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: one row a piece."""
    return packing.pack_documents(table(spark, folder, "documents"), size=2048)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded."""
    return token_counts.section_token_counts(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words inside benchmark passages of ten words."""
    found = decontamination.benchmark_passages(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten sites carry."""
    return line_dedup.remove_spread_lines(table(spark, folder, "documents"), min_sites=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches for every fiftieth vector."""
    vectors = nearest.whole_vectors(table(spark, folder, "embeddings"))
    return nearest.nearest(vectors, "vec_id % 50 = 0", k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is accepted."""
    trusted = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.rate_quality(table(spark, folder, "documents"), trusted).drop("text_key")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words that stand in another place, too."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, with digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs, least=12).withColumn("longest", F.expr(
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of four bytes, its error, and the error of all vectors with its label."""
    coded = encode_vectors(table(spark, folder, "embeddings"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, read back from a compressed store of token ids."""
    store = token_store.write_ids(table(spark, folder, "documents"))
    return token_store.read_ids(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
