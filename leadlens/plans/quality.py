"""Raw-table quality: column profiles, validation, de-duplication and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.text import is_blank
from leadlens.sources.store import publish_table, read_table_version
from leadlens.sources.tables import MONEY, RAW_TABLES, REQUIRED, Lake

VALID_OPS = ("I", "U", "D")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank strings and exact distinct values of every column.

    Every table's rows are unpivoted into (table, column, value) entries and
    all tables go through the same two aggregations: one counts each distinct
    value with map-side combining, one folds the value counts into a line per
    column.  Whole-row repeats come from one grouping on all columns per table.
    """
    entries, repeats = None, None
    for name, df in tables.items():
        strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias("value"),
                                   F.lit(c in strings).alias("text"))
                          for c in df.columns])
        e = df.select(F.lit(name).alias("table_name"), F.inline(pairs))
        entries = e if entries is None else entries.unionByName(e)
        numbered = df.toDF(*[f"column{i}" for i in range(len(df.columns))])
        r = numbered.groupBy(*numbered.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            (F.sum("n") - F.count(F.lit(1))).alias("repeated")).select(
            F.lit(name).alias("table_name"), "repeated")
        repeats = r if repeats is None else repeats.unionByName(r)
    per_value = entries.groupBy("table_name", "column_name", "value", "text").agg(
        F.count(F.lit(1)).alias("n"))
    # The blank test runs once per distinct value, not once per row.
    per_value = per_value.withColumn("blank", F.col("text") & is_blank("value"))
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.coalesce(F.col("blank"), F.lit(False)), F.col("n")).otherwise(0))
        .alias("blank_count"),
        F.count("value").alias("distinct_count"))
    # Every column has a line, also those of empty tables.
    columns = repeats.sparkSession.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return columns.join(per_col, ["table_name", "column_name"], "left").join(repeats, "table_name", "left").select(
        "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "null_count", "blank_count", "distinct_count")],
        F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated_rows"))


def raw_quality_profile(lake: Lake) -> DataFrame:
    return column_profile({name: lake.table(name) for name in RAW_TABLES})


def bad_row_reason(name: str) -> F.Column:
    """Why a raw row is quarantined, or NULL for a good row."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED[name]]
    reasons += [F.when(F.col(c) < 0, F.lit(f"negative {c}")) for c in MONEY.get(name, ())]
    if name == "deal_updates":
        reasons.append(F.when(F.col("op").isNotNull() & ~F.col("op").isin(*VALID_OPS),
                              F.lit("invalid op")))
    return F.concat_ws("; ", F.array_compact(F.array(*reasons)))


def split_raw(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(good rows once each, bad rows with a ``reason``)."""
    tagged = df.withColumn("reason", F.nullif(bad_row_reason(name), F.lit("")))
    good = tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def raw_ingest(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Read, validate, de-duplicate and write the six raw tables.

    Each source is read with its declared schema; a mismatch in any of them fails
    the job before anything is written.
    Clean tables and quarantined rows (with their reason) are written as new
    versions under ``out_root``; the returned counts are read back from what
    was written.
    """
    lake = Lake(spark, folder, check=True)
    parts = []
    sources = {name: lake.table(name) for name in RAW_TABLES}
    for name, src in sources.items():
        good, bad = split_raw(src, name)
        clean_base = f"{out_root}/clean/{name}"
        bad_base = f"{out_root}/quarantine/{name}"
        publish_table(good, clean_base)
        publish_table(bad, bad_base)
        read = src.agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_table_version(spark, clean_base).agg(F.count(F.lit(1)).alias("rows_written"))
        quarantined = read_table_version(spark, bad_base).agg(
            F.count(F.lit(1)).alias("quarantined"))
        t = F.lit(name).alias("table_name")
        row = read.select(t, "*").join(written.select(t, "*"), "table_name").join(
            quarantined.select(t, "*"), "table_name")
        parts.append(row.select(
            "table_name", "rows_read",
            (F.col("rows_read") - F.col("quarantined") - F.col("rows_written"))
            .alias("duplicates_removed"),
            "quarantined", "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
