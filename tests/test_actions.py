"""What leaves the library leaves it once, and reports of the past show what was known then.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import data_dir, rows_of_spark
from leadlens import config, reports as R
from leadlens.plans import actions as AC
from leadlens.plans import deals as DL
from leadlens.plans import documents as DOC
from leadlens.sources import deliveries, store
from leadlens.sources.tables import Lake
from test_rules import appt, deal, table, ts

D = config.DEFAULT_AS_OF


def test_overlapping_runs_deliver_each_conversion_once(spark, scratch_dir):
    folder = data_dir("sf0.01")
    first = R.offline_conversions(spark, folder, start="2026-07-01", end="2026-07-12", out=scratch_dir)
    second = R.offline_conversions(spark, folder, start="2026-07-08", end="2026-07-21", out=scratch_dir)
    R.offline_conversions(spark, folder, start="2026-07-08", end="2026-07-21", out=scratch_dir)
    sent = deliveries.delivered(spark, f"{scratch_dir}/deliveries/conversions", first.schema)
    assert first.join(second, ["deal_id", "event"]).count() > 0
    assert rows_of_spark(sent, sent.columns) == rows_of_spark(first.union(second).distinct(), sent.columns)


def test_two_runs_at_a_time_and_a_dead_run(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string")
    write = store._write_small_file

    def overtaken(session, path, text):
        """Another run takes the number first."""
        monkeypatch.setattr(store, "_write_small_file", write)
        assert deliveries.deliver(rows.where("id = 1"), scratch_dir, ["id"])
        write(session, path, text)

    monkeypatch.setattr(store, "_write_small_file", overtaken)
    rows.write.parquet(f"{scratch_dir}/delivery-of-a-run-that-died")
    assert deliveries.deliver(rows, scratch_dir, ["id"])
    assert rows_of_spark(deliveries.delivered(spark, scratch_dir, rows.schema), rows.columns) == [(1, "a"), (2, "b")]
    assert deliveries.deliver(rows, scratch_dir, ["id"]) is None


def test_conversions_of_odd_leads(spark):
    one = {"converted_at": ts(D), "customer_appointment_date": ts(D, 9), "customer_appointment_status_id": 5}
    rows = [deal(1, D, facebook_source_id="  ", facebook_wacl_id="c", total_price=Decimal(0), **one),
            deal(2, D, facebook_source_id="", facebook_wacl_id=None, **one),
            deal(3, D, facebook_source_id="s", converted_at=ts(D), total_price=Decimal(7))]
    got = AC.offline_conversions(table(spark, "deals", rows + rows), D, D).orderBy("deal_id", "event").collect()
    assert [(r["deal_id"], r["event"], r["value"], r["source_id"], r["click_id"]) for r in got] == [
        (1, "attended", None, None, "c"), (1, "sale", None, None, "c"), (3, "sale", Decimal(7), "s", None)]


def test_a_later_outcome_does_not_show(spark):
    visit, moment = dt.date(2026, 6, 1), dt.datetime(2026, 6, 10)
    appointments = table(spark, "appointments", [appt(i, visit, status_id=5) for i in range(1, 6)])
    changes = table(spark, "appointment_changes", [
        {"change_id": c, "appointment_id": a, "tenant": "t1", "status_id": s, "status_changed_at": ts(d)}
        for c, a, s, d in [(1, 1, 1, dt.date(2026, 5, 20)), (2, 1, 5, dt.date(2026, 6, 20)),  # entered late
                           (3, 2, 6, visit), (4, 2, 5, dt.date(2026, 6, 15)),  # corrected late
                           (6, 3, None, visit), (5, 3, 5, visit),  # cleared at the same time
                           (7, 4, 5, dt.date(2026, 6, 11))]])  # 5 has no history
    known = DL.appointments_as_known(appointments, changes.union(changes), moment)
    assert {r["appointment_id"]: r["status_id"] for r in known.collect()} == {1: 1, 2: 6, 3: None, 4: None, 5: 5}
    assert known.schema == appointments.schema


def test_a_deal_deleted_later_was_known_before(spark):
    early = dt.date(2026, 6, 1)
    deals = table(spark, "deals", [])
    gone = {"change_id": 1, "deal_id": 9, "op": "D", "changed_at": ts(D), "tenant": "t1", "created_at": ts(early)}
    updates = table(spark, "deal_updates", [gone])
    assert DL.deals_as_known(deals, updates, dt.datetime(2026, 6, 10)).count() == 1
    assert DL.deals_as_known(deals, updates, dt.datetime(2026, 7, 30)).count() == 0


def test_coverage_document_keeps_its_order_and_is_published_on_change(spark, scratch_dir):
    folder = data_dir("odd")
    doc = {r["tenant"]: r for r in R.coverage_document(spark, folder, out=scratch_dir).collect()}
    for name, report, key in (("days", R.coverage_daily_frame(spark, folder), lambda r: r["day"]),
                              ("months", R.coverage_monthly(spark, folder), lambda r: r["month"]),
                              ("causes", R.loss_causes(spark, folder), lambda r: (-r["leads"], r["cause"]))):
        want: dict = {tenant: [] for tenant in doc}
        for r in sorted(report.collect(), key=key):
            values = [r[c] for c in report.columns if c != "tenant"]
            want[r["tenant"]].append((values[0].strftime("%Y-%m") if name == "months" else values[0], *values[1:]))
        assert {tenant: [tuple(x) for x in r[name]] for tenant, r in doc.items()} == want
    R.coverage_document(spark, folder, out=scratch_dir)
    assert len(store.versions(spark, DOC.document_base(scratch_dir, "coverage_by_tenant"))) == 1


def test_a_null_that_moves_inside_a_list_changes_the_hash(spark):
    a, b = (spark.createDataFrame([([(x, y)],)], "v array<struct<p:double,q:double>>") for x, y in ((None, 5.0), (5.0, None)))
    turned = spark.createDataFrame([([2, 1],)], "v array<int>"), spark.createDataFrame([([1, 2],)], "v array<int>")
    assert store.fingerprint(a) != store.fingerprint(b)
    assert store.fingerprint(turned[0]) != store.fingerprint(turned[1])


def test_reports_run_through_another_reader(spark):
    folder = data_dir("sf0.001")
    read = []

    def reader(name):
        read.append(name)
        return spark.read.parquet(f"{folder}/{name}.parquet")

    other = R.seller_monthly(spark, Lake(spark, "warehouse", reader=reader))
    assert rows_of_spark(other, other.columns) == rows_of_spark(R.seller_monthly(spark, folder), other.columns)
    assert read == ["crm_orders"]
