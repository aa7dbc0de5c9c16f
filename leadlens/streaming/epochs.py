"""Exactly-once results of streaming aggregations, without a table format.

A stateful streaming aggregation in ``update`` mode emits, per micro-batch,
the new value of every key that changed.  :func:`write_epoch` stores those
rows in a folder named after the batch id; a batch replayed after a restart
finds its folder already complete and writes nothing.  :func:`read_current`
takes, per key, the row of the newest batch: the running result.

So that readers do not union an ever-growing number of batch folders,
:func:`compact` writes the current result once as a base snapshot named after
its last batch; readers then start from the newest base and add only later
batches.  Old folders are left in place for the operator's retention rules.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.store import _exists, _list_dirs

_EPOCH = re.compile(r"^epoch=(\d{12})$")
_BASE = re.compile(r"^base=(\d{12})$")


def _epoch_dir(out: str, epoch_id: int) -> str:
    return f"{out}/epoch={epoch_id:012d}"


def _complete_attempt(spark: SparkSession, path: str) -> str | None:
    for name in sorted(_list_dirs(spark, path)):
        if _exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def write_epoch(out: str):
    """A ``foreachBatch`` function writing each batch once under ``out``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        path = _epoch_dir(out, epoch_id)
        if _complete_attempt(spark, path) is not None:
            return
        (batch.withColumn("_epoch", F.lit(epoch_id).cast("long"))
         .write.mode("errorifexists").parquet(f"{path}/attempt={uuid.uuid4().hex}"))

    return write


def _layout(spark: SparkSession, out: str) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
    """The newest complete base and the complete batches after it."""
    base, epochs = None, []
    for name in sorted(_list_dirs(spark, out)):
        m = _BASE.match(name)
        if m:
            p = _complete_attempt(spark, f"{out}/{name}")
            if p is not None and (base is None or int(m.group(1)) > base[0]):
                base = (int(m.group(1)), p)
            continue
        m = _EPOCH.match(name)
        if m:
            p = _complete_attempt(spark, f"{out}/{name}")
            if p is not None:
                epochs.append((int(m.group(1)), p))
    after = [e for e in epochs if base is None or e[0] > base[0]]
    return base, after


def read_current(spark: SparkSession, out: str, keys: list[str], schema) -> DataFrame:
    """The newest row per key: the newest base plus the batches written after it."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    base, after = _layout(spark, out)
    paths = ([base[1]] if base else []) + [p for _, p in after]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    values = [c for c in schema.fieldNames() if c not in keys]
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_epoch").alias("v"))
    return g.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str], schema,
            min_batches: int = 50) -> bool:
    """Write the current result as a new base once ``min_batches`` batches follow the last one."""
    base, after = _layout(spark, out)
    if len(after) < min_batches:
        return False
    last = max(e for e, _ in after)
    current = read_current(spark, out, keys, schema).withColumn(
        "_epoch", F.lit(last).cast("long"))
    current.write.mode("errorifexists").parquet(
        f"{out}/base={last:012d}/attempt={uuid.uuid4().hex}")
    return True
