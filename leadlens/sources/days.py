"""Published tables of which single days can be replaced.

Each publication is a version folder (see :mod:`leadlens.sources.store`) that holds only the
days it writes, and a list that names the version of every day of the table.  Readers take
the newest complete list, so a replacement appears at once and whole, and days that nothing
touches keep their files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.dates import as_date
from leadlens.sources import store

_DAYS = "day string, version string"


def day_versions(spark: SparkSession, version: str) -> dict[str, str]:
    """The version that holds each day of the table, as listed by ``version``."""
    return {r["day"]: r["version"] for r in spark.read.schema(_DAYS).json(f"{version}/days").collect()}


def publish_days(df: DataFrame, base: str, days: Iterable | None = None) -> store.Published:
    """Publish ``df`` with a column ``day``: as the whole table, or in place of ``days``.

    A replaced day without rows in ``df`` is gone from the table.
    """
    spark = df.sparkSession
    latest = store.latest_version(spark, base)
    held = {} if days is None or latest is None else day_versions(spark, latest)
    replaced = {as_date(d).isoformat() for d in days or ()}
    name = store._next_name(spark, base, "none")
    # One file a day: the tables kept this way are reports.
    df.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(f"{base}/{name}/data")
    written = [d[4:] for d in store._list_dirs(spark, f"{base}/{name}/data") if d.startswith("day=")]
    held = {d: v for d, v in held.items() if d not in replaced} | {d: name for d in written}
    lines = "".join(json.dumps({"day": d, "version": v}) + "\n" for d, v in sorted(held.items()))
    store._write_small_file(spark, f"{base}/{name}/days/part-00000.json", lines)
    store._mark_complete(spark, f"{base}/{name}")
    return store.Published(f"{base}/{name}", name, True)


def read_days(spark: SparkSession, base: str, schema: T.StructType,
              version: str | None = None) -> DataFrame:
    """The table as of its newest (or the given) version."""
    by_version: dict[str, list] = {}
    for day, holder in day_versions(spark, version or store.latest_version(spark, base)).items():
        by_version.setdefault(holder, []).append(as_date(day))
    parts = [spark.read.schema(schema).parquet(f"{base}/{v}/data").where(F.col("day").isin(days))
             .select(*schema.fieldNames()) for v, days in sorted(by_version.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
