"""Removing delivered copies.

Deals and change-feed rows that share their id are exact copies, and the
ad-platform sync repeats whole rows.  Callers filter and project first (a
copy passes every filter its twin passes), so the shuffle that removes copies
carries only the columns a report needs.  Removing copies is a grouping on
every projected column: a hash aggregate with map-side combining, which needs
no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, where rows sharing the key are exact copies.

    ``keys`` must be among the projected columns; because copies agree on every
    column, grouping on all of them equals keeping one row per key.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not projected")
    return df.distinct()


def once_per_row(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows identical in every column."""
    return df.distinct()
