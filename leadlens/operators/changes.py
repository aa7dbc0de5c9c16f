"""Row-level differences between two versions of a keyed report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, keys, compared) -> DataFrame:
    """Rows added, removed or changed between ``old`` and ``new``.

    A full outer join on ``keys``; values compare NULL-safely.  Unchanged pairs
    give no row.  Output: keys, ``change`` and ``old_<c>``/``new_<c>`` for every
    compared column.
    """
    keys, compared = list(keys), list(compared)
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compared],
                   F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in compared],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full")
    differs = None
    for c in compared:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(differs, "changed"))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).drop(
        "_in_old", "_in_new")
