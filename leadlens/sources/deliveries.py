"""A log of rows handed to others, each of them exactly once.

A delivery is a folder of rows.  It counts from the moment its entry ``<number>.json``
appears in the log, which names the folder.  An entry is created only if its number is
free, so of two runs at a time one comes second, looks again at what has been delivered,
and delivers the rest.  A run that dies before its entry has delivered nothing.  Whoever
takes the deliveries reads them in the order of the log.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from leadlens.sources import store


def _entries(spark: SparkSession, base: str) -> list[str]:
    """Folders of all deliveries, oldest first."""
    if not store._exists(spark, f"{base}/log"):
        return []
    rows = spark.read.schema("number long, folder string").json(f"{base}/log")
    return [r["folder"] for r in rows.orderBy("number").collect()]


def delivered(spark: SparkSession, base: str, schema) -> DataFrame:
    """All rows delivered so far."""
    folders = [f"{base}/{name}" for name in _entries(spark, base)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def deliver(rows: DataFrame, base: str, keys: list[str]) -> str | None:
    """Deliver the rows whose ``keys`` no delivery has had; returns their folder, if any.

    ``keys`` identify a row and are never NULL.
    """
    spark = rows.sparkSession
    while True:
        number = len(_entries(spark, base))
        new = rows.join(delivered(spark, base, rows.schema).select(*keys), keys, "left_anti")
        name = f"delivery-{uuid.uuid4().hex}"
        new.write.parquet(f"{base}/{name}")
        if spark.read.schema(rows.schema).parquet(f"{base}/{name}").isEmpty():
            return None
        try:
            store._write_small_file(spark, f"{base}/log/{number:09d}.json",
                                    json.dumps({"number": number, "folder": name}) + "\n")
            return f"{base}/{name}"
        except Py4JJavaError:
            if len(_entries(spark, base)) == number:  # nobody else took the number
                raise
