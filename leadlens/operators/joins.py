"""Joins whose keys may be NULL on the preserved side.

A left join keeps rows whose key is NULL, but they can never match; a
shuffle join still hashes all of them to the same partition, which turns a
common "no appointment" or "no order" case into one huge task.  Here the join
also keys on a salt that is spread out for those rows and zero for all
others, plus a flag no right-side row carries, so they pass through the join
evenly and unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 4096


def left_join_nullable(left: DataFrame, right: DataFrame, keys: list[str],
                       spread_by: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``keys``, with NULL-key rows spread out.

    ``spread_by`` are left columns (for example the row id) hashed to spread
    the rows that have a NULL key.
    """
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    salt = F.xxhash64(*[F.col(c) for c in spread_by]) % SALT_BUCKETS
    l2 = left.withColumn("_nokey", any_null).withColumn(
        "_salt", F.when(F.col("_nokey"), salt).otherwise(F.lit(0).cast("long")))
    r2 = right.withColumn("_nokey", F.lit(False)).withColumn("_salt", F.lit(0).cast("long"))
    return l2.join(r2, [*keys, "_nokey", "_salt"], "left").drop("_nokey", "_salt")


# Rows up to which a dimension table is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check counts the rows of a dimension table (a small scan); beyond the
    limit the table joins by shuffle like any other.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
