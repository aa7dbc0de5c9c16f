"""Changes that must not pass unnoticed: renamed columns, moved NULLs, small tenants."""

import datetime as dt

import pytest
from leadlens.plans.coverage import coverage_breaks
from leadlens.sources.store import fingerprint
from leadlens.sources.tables import SCHEMAS, Lake, SchemaMismatch


def test_a_column_renamed_during_a_session_raises(spark, scratch_dir):
    orders = spark.createDataFrame([], SCHEMAS["crm_orders"])
    orders.write.parquet(f"{scratch_dir}/crm_orders.parquet")
    assert Lake(spark, scratch_dir).table("crm_orders").count() == 0
    orders.withColumnRenamed("seller_name", "seller").write.mode("overwrite").parquet(
        f"{scratch_dir}/crm_orders.parquet")
    with pytest.raises(SchemaMismatch):
        Lake(spark, scratch_dir).table("crm_orders")


def test_a_value_moved_between_nullable_columns_changes_the_fingerprint(spark):
    a, b = (spark.createDataFrame([row], "x double, y double") for row in ((None, 5.0), (5.0, None)))
    assert fingerprint(a) != fingerprint(b)


def test_a_small_tenant_with_a_broken_integration_is_reported(spark):
    as_of = dt.date(2026, 7, 21)
    rows = []
    for k in range(40):
        day = as_of - dt.timedelta(days=k)
        lead = dict.fromkeys(SCHEMAS["deals"].names)
        lead |= {"deal_id": k, "tenant": "small", "created_at": dt.datetime.combine(day, dt.time(9)),
                 "updated_at": dt.datetime.combine(day, dt.time(9)), "facebook_source_id": "ad" if k >= 10 else None}
        rows.append(tuple(lead.values()))
    found = coverage_breaks(spark.createDataFrame(rows, SCHEMAS["deals"]), as_of).collect()
    assert [(r["tenant"], r["leads_after"]) for r in found] == [("small", 7)]
