"""Reusable DataFrame steps on small tables built by the tests."""

from __future__ import annotations

import pytest

from leadlens.operators.changes import changed_rows
from leadlens.operators.dedupe import once_per_key
from leadlens.operators.joins import broadcast_if_small, left_join_nullable


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_left_join_nullable_equals_plain_left_join(spark):
    left = spark.createDataFrame(
        [(1, "t", 10), (2, "t", None), (3, None, 10), (4, "t", 11), (5, "t", None)],
        "id long, tenant string, k long")
    right = spark.createDataFrame([("t", 10, "a"), ("t", 11, "b"), ("t", None, "never")],
                                  "tenant string, k long, v string")
    got = sorted(tuple(r) for r in left_join_nullable(left, right, ["tenant", "k"], ["id"])
                 .select("id", "v").collect())
    want = sorted(tuple(r) for r in left.join(right, ["tenant", "k"], "left")
                  .select("id", "v").collect())
    assert got == want == [(1, "a"), (2, None), (3, None), (4, "b"), (5, None)]


def test_broadcast_only_below_the_limit(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastExchange" in plan(big.join(broadcast_if_small(small, 100), "k"))
        assert "BroadcastExchange" not in plan(big.join(broadcast_if_small(big, 100), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_once_per_key_needs_the_key_projected(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, v string")
    assert once_per_key(df, "id").count() == 2
    with pytest.raises(ValueError):
        once_per_key(df.select("v"), "id")


def test_changed_rows_null_safe(spark):
    old = spark.createDataFrame([("x", None), ("y", 1), ("z", 2)], "k string, v long")
    new = spark.createDataFrame([("x", None), ("y", 3), ("w", 2)], "k string, v long")
    got = {r["k"]: r["change"] for r in changed_rows(old, new, ["k"], ["v"]).collect()}
    assert got == {"y": "changed", "z": "removed", "w": "added"}
