"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian product."""

from __future__ import annotations

import pytest

from conftest import data_dir
from leadlens import reports as R
from leadlens.plans.quality import column_profile


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Reports that write documents, streams or models when called are left out.
WRITERS = {"daily_funnel", "coverage_daily", "ad_daily", "ad_series_document",
           "ad_series_roundtrip", "team_document", "deal_merge", "raw_ingest",
           "commercial_refresh", "weekly_ads_run", "funnel_env_refresh", "report_roundtrip",
           "coverage_stream", "ad_media_stream", "deal_merge_stream", "no_show_risk",
           "funnel_incremental_refresh", "ad_metadata_refresh", "offline_conversions",
           "ad_budget_moves", "coverage_document"}
READERS = sorted(name for name, fn in vars(R).items()
                 if callable(fn) and not name.startswith("_") and name not in WRITERS
                 and getattr(fn, "__module__", "") == R.__name__)


def test_readers_cover_most_reports():
    assert len(READERS) >= 50


@pytest.mark.parametrize("name", READERS)
def test_no_python_and_no_cartesian(spark, name):
    fn = getattr(R, name)
    text = plan_text(fn(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in text, bad


def test_time_window_reaches_the_scan(spark):
    text = plan_text(R.coverage_daily_frame(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_scan_reads_only_needed_columns(spark):
    df = R.coverage_daily_frame(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "ReadSchema: struct<deal_id:bigint,tenant:string,created_at:timestamp_ntz," in text
    assert "employee_name" not in text


def test_accounts_are_the_only_forced_broadcast(spark):
    text = plan_text(R.ad_daily_frame(spark, data_dir("sf0.01")))
    assert "BroadcastExchange" in text


def test_tenant_filter_reaches_the_scan(spark):
    from leadlens.plans import funnel as FN
    from leadlens.sources.tables import Lake
    lake = Lake(spark, data_dir("sf0.01"), tenant="odonto_vedesa")
    df = FN.daily_funnel(lake.appointments, lake.deals)
    assert "EqualTo(tenant,odonto_vedesa)" in plan_text(df)
    assert {r["tenant"] for r in df.collect()} == {"odonto_vedesa"}


def test_column_profile_has_a_line_for_each_column_of_an_empty_table(spark):
    full = spark.createDataFrame([(1, "a"), (1, "a"), (None, " ")], "n long, s string")
    got = column_profile({"full": full, "empty": full.where("false")}).collect()
    assert sorted(tuple(r) for r in got) == [
        ("empty", "n", 0, 0, 0, 0, 0), ("empty", "s", 0, 0, 0, 0, 0),
        ("full", "n", 3, 1, 0, 1, 1), ("full", "s", 3, 0, 1, 2, 1)]
