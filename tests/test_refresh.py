"""Tables brought up to date from what is new equal tables that are built again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from leadlens import config, reports as R
from leadlens.plans import ads as A
from leadlens.plans import refresh as RF
from leadlens.sources import store
from leadlens.sources.days import publish_days, read_days
from leadlens.sources.tables import Lake
from test_rules import appt, deal, table, ts

D = config.DEFAULT_AS_OF
DAY = dt.date(2026, 7, 10)


def rows(df, *columns):
    return rows_of_spark(df, columns or df.columns)


def live_funnel_versions(spark, out):
    root = f"{out}/tables/live_funnel/as_of={D}"
    [snapshot] = store._list_dirs(spark, root)
    return [name for _, _, name in store.versions(spark, f"{root}/{snapshot}")]


def change(i, deal_id, day, op="U", when=None, **kw):
    base = {"change_id": i, "deal_id": deal_id, "op": op, "changed_at": when or ts(D), "tenant": "t1",
            "customer_id": 100 + deal_id, "created_at": ts(day), "converted_at": ts(day),
            "customer_appointment_date": ts(day), "total_price": Decimal(100)}
    base.update(kw)
    return base


@pytest.fixture()
def small_lake(spark):
    """Made-up deals, one closed on each of five days, and an evaluation for each."""
    days = [DAY + dt.timedelta(days=i) for i in range(5)]
    deals = [deal(i, d, converted_at=ts(d), customer_appointment_date=ts(d), total_price=Decimal(100))
             for i, d in enumerate(days)]
    lake = Lake(spark, "made-up").replacing(
        deals=table(spark, "deals", deals + deals[:1]),
        appointments=table(spark, "appointments", [appt(i, d) for i, d in enumerate(days)]))

    def with_feed(*changes):
        return lake.replacing(deal_updates=table(spark, "deal_updates", list(changes)))
    return with_feed


def test_only_touched_days_are_written(spark, small_lake, scratch_dir):
    out = f"{scratch_dir}/out"
    moved = change(1, 0, DAY, converted_at=ts(DAY + dt.timedelta(days=1)))
    gone = change(2, 4, DAY + dt.timedelta(days=4), op="D")
    no_effect = change(3, 2, DAY + dt.timedelta(days=2), employee_name="other")
    lake = small_lake(moved, gone, no_effect, moved)
    got = RF.funnel_incremental_refresh(spark, lake, out=out)
    merged = R.daily_funnel_frame(spark, lake.replacing(deals=R.deal_merge_frame(spark, lake)))
    assert rows(got.drop("changed")) == rows(merged)
    assert {r["day"] for r in got.where("changed").collect()} == {
        DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=4)}
    base = f"{out}/tables/live_funnel/as_of={D}/snapshot=given"
    first, second = live_funnel_versions(spark, out)
    assert {d for d in store._list_dirs(spark, f"{base}/{second}/data")} == {
        "day=2026-07-10", "day=2026-07-11", "day=2026-07-14"}
    # The same feed again writes nothing and still compares with the start.
    assert rows(RF.funnel_incremental_refresh(spark, lake, out=out)) == rows(got)
    assert live_funnel_versions(spark, out) == [first, second]


def test_a_change_taken_back_restores_the_day(spark, small_lake, scratch_dir):
    out = f"{scratch_dir}/out"
    dearer = change(1, 0, DAY, total_price=Decimal(500))
    back = change(2, 0, DAY, when=ts(D, 20))
    assert RF.funnel_incremental_refresh(spark, small_lake(dearer), out=out).where("changed").count() == 1
    assert RF.funnel_incremental_refresh(spark, small_lake(back, dearer), out=out).where("changed").count() == 0


def test_refreshed_funnel_equals_a_full_rebuild(spark, scratch_dir):
    folder = data_dir("odd")
    got = R.funnel_incremental_refresh(spark, folder, out=scratch_dir)
    lake = Lake(spark, folder)
    again = R.daily_funnel_frame(spark, lake.replacing(deals=R.deal_merge_frame(spark, folder)))
    assert rows(got.drop("changed")) == rows(again)


def test_replaced_days_without_rows_are_gone(spark, scratch_dir):
    base = f"{scratch_dir}/days"
    df = spark.createDataFrame([(DAY, None), (D, 2)], "day date, n long")
    publish_days(df, base)
    publish_days(df.where("n = 2").withColumn("n", F.lit(3).cast("long")), base, [D])
    assert rows(read_days(spark, base, df.schema)) == [(DAY, None), (D, 3)]
    publish_days(df.limit(0), base, [D, DAY])
    assert read_days(spark, base, df.schema).count() == 0


def test_merged_ad_metadata_equals_a_rebuild_however_it_is_split(spark):
    spend = Lake(spark, data_dir("odd")).ad_spend
    part = F.pmod(F.xxhash64("source_id", "date", "synced_at"), F.lit(3))
    pieces = [A.ad_metadata(spend.where(part == i)) for i in range(3)]
    merged = RF.merge_ad_metadata(pieces[2], RF.merge_ad_metadata(pieces[0], pieces[1]))
    again = RF.merge_ad_metadata(merged, pieces[1])
    assert rows(merged) == rows(again) == rows(A.ad_metadata(spend))


def test_ad_reports_use_the_kept_table_while_it_is_current(spark, scratch_dir):
    source = f"{scratch_dir}/lake"
    folder = data_dir("sf0.01")
    for name in ("ad_spend", "ad_accounts", "deals"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    before = rows(R.scorecard(spark, source))
    assert RF.kept_ad_metadata(spark, source) is None
    changes = R.ad_metadata_refresh(spark, source)
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"new", "changed", "same"}
    kept = R.scorecard(spark, source)
    assert rows(kept) == before
    assert any("tables/ad_metadata" in f for f in kept.inputFiles())
    more = spark.read.parquet(f"{source}/ad_spend.parquet").limit(1).withColumn("ad_name", F.lit("zzz"))
    more.write.mode("append").parquet(f"{source}/ad_spend.parquet")
    assert RF.kept_ad_metadata(spark, source) is None


def test_scorecards_scan_only_the_days_they_judge(spark):
    folder = data_dir("sf0.01")
    text = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2026-06-30)" in text(R.weekly_scorecard(spark, folder))
    assert "GreaterThanOrEqual(date,2026-06-30)" in text(R.scorecard(spark, folder))
    assert "GreaterThanOrEqual(date,2026-07-14)" in text(R.scorecard(spark, folder, start="2026-07-18", end="2026-07-20"))
