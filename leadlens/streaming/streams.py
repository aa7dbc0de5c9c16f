"""Streaming versions of the coverage, ad-media and deal-merge tables.

Each stream reads new files of a raw table as they land, keeps its state in a
checkpoint under the shared folder and writes the running result per batch
(see :mod:`leadlens.streaming.epochs`).  ``trigger(availableNow=True)``
processes what has arrived and stops, so the same code serves scheduled
catch-up runs and always-on queries.  State lives in the RocksDB state store
(set in the session), not on the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import classify as C
from leadlens.functions.numeric import rate, whole_units
from leadlens.plans import deals as DL
from leadlens.sources import store
from leadlens.sources.tables import SCHEMAS, Lake, table_path
from leadlens.streaming.epochs import compact, read_current, write_epoch


def _stream_root(spark: SparkSession, name: str, source: str, out: str | None) -> str:
    return f"{store.output_root(spark, out)}/streams/{name}-{store.source_tag(source)}"


def read_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A file stream of raw table ``name``: its Parquet file or folder under ``source``.

    ``source`` is a folder holding ``<name>.parquet`` (a file, or a folder of part
    files that keeps receiving new files).
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 64)
    fs, p = store._hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.parquet(path)


def _run(df: DataFrame, root: str, output_mode: str = "update") -> None:
    q = (df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(write_epoch(f"{root}/result"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def coverage_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Daily tracking coverage over every creation day, kept current as leads land.

    A deal id counts once however often and however late it arrives.
    """
    root = _stream_root(spark, "coverage", source, out)
    deals = read_stream(spark, source, "deals").select(
        "deal_id", "tenant", F.to_date("created_at").alias("day"),
        C.is_tracked("facebook_source_id", "facebook_wacl_id").alias("is_tracked"))
    counts = deals.dropDuplicates(["deal_id"]).groupBy("tenant", "day").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("is_tracked").alias("tracked"))
    _run(counts, root)
    schema = "tenant string, day date, leads long, tracked long"
    compact(spark, f"{root}/result", ["tenant", "day"], schema)
    cur = read_current(spark, f"{root}/result", ["tenant", "day"], schema)
    return cur.withColumn("pct", rate("tracked", "leads", half_even=True))


def ad_media_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Daily spend and conversations per ad over every date, from the sync stream.

    Exact repeats count once even across batches; late syncs update old dates.
    """
    root = _stream_root(spark, "ad_media", source, out)
    rows = read_stream(spark, source, "ad_spend").dropDuplicates()
    sums = rows.groupBy("tenant", "source_id", F.col("date").alias("day")).agg(
        F.sum(F.coalesce(F.col("total_spent"), F.lit(0))).cast("decimal(28,2)").alias("spent"),
        F.sum(F.coalesce(F.col("started_messages"), F.lit(0))).cast("long")
        .alias("conversations"))
    _run(sums, root)
    schema = ("tenant string, source_id string, day date, spent decimal(28,2), "
              "conversations long")
    compact(spark, f"{root}/result", ["tenant", "source_id", "day"], schema)
    cur = read_current(spark, f"{root}/result", ["tenant", "source_id", "day"], schema)
    return cur.select("tenant", "source_id", "day", whole_units("spent").alias("spend"),
                      "conversations")


def deal_merge_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """The deals table kept current by merging the change feed as it arrives.

    The stream keeps, per deal, the winning change seen so far (a ``max`` over
    the version order, which repeats, arrival order and batch splits cannot
    change); the result merges those winners with the starting snapshot.
    """
    root = _stream_root(spark, "deal_merge", source, out)
    feed = read_stream(spark, source, "deal_updates").select(
        "deal_id", "op", "change_id", F.col("changed_at").alias("time"),
        F.lit(DL.FEED).alias("rank"), *DL.DEAL_COLUMNS)
    order = F.struct(F.col("time"), F.col("rank"), F.col("change_id"))
    payload = F.struct("change_id", "op", "time", *DL.DEAL_COLUMNS)
    winners = feed.groupBy("deal_id").agg(F.max_by(payload, order).alias("w")).select(
        "deal_id", "w.*")
    _run(winners, root)
    schema = winners.schema
    compact(spark, f"{root}/result", ["deal_id"], schema)
    cur = read_current(spark, f"{root}/result", ["deal_id"], schema)
    snapshot = Lake(spark, source).deals
    fv = cur.select("deal_id", "op", "change_id", "time", F.lit(DL.FEED).alias("rank"),
                    *DL.DEAL_COLUMNS)
    w = DL.pick_winners(DL.snapshot_versions(snapshot).unionByName(fv))
    return w.filter(F.col("op") != "D").select(
        "deal_id", *DL.DEAL_COLUMNS, F.col("time").alias("updated_at"))
