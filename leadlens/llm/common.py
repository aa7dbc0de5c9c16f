"""Shared steps of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.sources.store import shared_dir

# The smallest share of common shingles of two near duplicates, in percent.
SIMILARITY_PERCENT = 75


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder; all of one application lie together there."""
    application = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/leadlens-corpus/{application}/{uuid.uuid4().hex}-{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared folder and read back.

    This cuts the lineage, so a lost executor costs at most the steps after it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
