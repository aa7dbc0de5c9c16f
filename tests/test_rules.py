"""Report rules on small tables built by the tests, with odd rows included.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from leadlens.plans import coverage as CV
from leadlens.plans import funnel as FN
from leadlens.plans import scorecard as SC
from leadlens.plans import team as TM
from leadlens.sources.tables import SCHEMAS

D = dt.date(2026, 7, 21)


def ts(day: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def table(spark, name, rows):
    """A raw table with its declared schema; missing columns are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def deal(i, day, **kw):
    base = {"deal_id": i, "tenant": "t1", "customer_id": 100 + i, "created_at": ts(day),
            "updated_at": ts(day, 12)}
    base.update(kw)
    return base


def appt(i, day, **kw):
    base = {"appointment_id": i, "tenant": "t1", "customer_id": 100 + i, "start_date": ts(day),
            "booked_at": ts(day - dt.timedelta(days=3)), "service_budget": True,
            "service_name": "Avaliação Lentes", "status_id": 5}
    base.update(kw)
    return base


def test_deal_matching_two_appointments_counts_once_revenue_twice(spark):
    day = dt.date(2026, 7, 10)
    deals = table(spark, "deals", [
        deal(1, day, converted_at=ts(day, 15), customer_appointment_date=ts(day, 9),
             total_price=Decimal("100.00")),
        deal(1, day, converted_at=ts(day, 15), customer_appointment_date=ts(day, 9),
             total_price=Decimal("100.00")),  # a delivered copy
    ])
    appts = table(spark, "appointments", [
        appt(10, day, customer_id=101), appt(11, day, customer_id=101, status_id=6)])
    f = FN.daily_funnel(appts, deals, D).collect()
    assert len(f) == 1
    r = f[0]
    assert (r["product"], r["evaluations"], r["attended"], r["no_shows"]) == ("Lentes", 2, 1, 1)
    assert (r["closings"], r["revenue"]) == (1, 200.0)
    assert (r["attendance_pct"], r["conversion_pct"]) == (50.0, 100.0)


def test_unmatched_deal_goes_to_outros_with_null_rates(spark):
    day = dt.date(2026, 7, 10)
    deals = table(spark, "deals", [deal(2, day, converted_at=ts(day), total_price=None),
                                   deal(3, day, converted_at=ts(day), customer_id=None,
                                        customer_appointment_date=ts(day),
                                        total_price=Decimal("50.00"))])
    appts = table(spark, "appointments", [appt(20, day, customer_id=999)])
    rows = {r["product"]: r for r in FN.daily_funnel(appts, deals, D).collect()}
    o = rows["Outros"]
    assert (o["closings"], o["revenue"], o["attendance_pct"], o["conversion_pct"]) == (
        2, 50.0, None, None)
    assert rows["Lentes"]["attended"] == 1 and rows["Lentes"]["conversion_pct"] is None


def test_null_product_evaluations_form_their_own_group(spark):
    day = dt.date(2026, 7, 10)
    appts = table(spark, "appointments", [
        appt(30, day, service_name="Avaliação Harmonize Facial"),
        appt(31, day, service_name="Avaliação Harmonização", status_id=None),
        appt(32, day, service_name="Retorno"),
        appt(33, day, service_budget=None)])
    deals = table(spark, "deals", [deal(9, day)])
    rows = {r["product"]: r for r in FN.daily_funnel(appts, deals, D).collect()}
    assert set(rows) == {None, "HOF"}  # a NULL budget flag is not an evaluation
    assert rows[None]["evaluations"] == 1 and rows["HOF"]["attended"] == 0


def test_funnel_window_bounds(spark):
    days = [D - dt.timedelta(days=91), D - dt.timedelta(days=90), D, D + dt.timedelta(days=1)]
    appts = table(spark, "appointments", [appt(40 + i, d) for i, d in enumerate(days)])
    deals = table(spark, "deals", [deal(9, D)])
    got = sorted(r["day"] for r in FN.daily_funnel(appts, deals, D).collect())
    assert got == [D - dt.timedelta(days=90), D]


def order(i, seller, price, day=dt.date(2026, 3, 5), status="PAID"):
    return {"order_id": i, "tenant": "t1", "customer_id": 500 + i, "seller_name": seller,
            "created_at": ts(day), "status": status, "total_price": Decimal(price),
            "updated_at": ts(day)}


def test_seller_floor_and_house_accounts(spark):
    orders = table(spark, "crm_orders", [
        order(1, "Ana", "49999.99"), order(2, " Bia", "30000.00"), order(3, "Bia ", "20000.00"),
        order(4, "Clínica Centro", "90000.00"), order(5, "administrador", "90000.00"),
        order(6, "Cris", "60000.00", status="CANCELED"),
        order(7, "Cris", "60000.00", status="paid"),
        order(8, None, "90000.00"), order(9, "Duda", "0.00")])
    rows = {r["seller"]: r for r in TM.seller_monthly(orders, D).collect()}
    assert set(rows) == {"Bia", "Cris"}
    assert (rows["Bia"]["orders"], rows["Bia"]["revenue"]) == (2, Decimal("50000.00"))


def test_evaluator_floor_counts_attendances(spark):
    day = dt.date(2026, 3, 10)
    appts = [appt(60 + i, day, employee_name="Eva", status_id=5 if i < 4 else 6)
             for i in range(10)]
    appts += [appt(80 + i, day, employee_name=" Gil ", status_id=5, order_id=900 + i)
              for i in range(5)]
    orders = [order(900, "x", "10.00"), order(901, "x", "0.00"),
              order(902, "x", "20.00", status="ABANDONMENT")]
    rows = TM.evaluator_monthly(table(spark, "appointments", appts),
                                table(spark, "crm_orders", orders), D).collect()
    assert [r["name"] for r in rows] == ["Gil"]
    assert (rows[0]["attended"], rows[0]["converted"], rows[0]["revenue"]) == (
        5, 1, Decimal("10.00"))


def test_coverage_alert_boundary(spark):
    def deals_for(prev_tracked, prev_n, recent_tracked, recent_n):
        rows, i = [], 0
        for n, t, day in ((prev_n, prev_tracked, D - dt.timedelta(days=10)),
                          (recent_n, recent_tracked, D - dt.timedelta(days=2))):
            for k in range(n):
                i += 1
                rows.append(deal(i, day, facebook_source_id="ad1" if k < t else None))
        return table(spark, "deals", rows)

    no_alert = CV.coverage_regression(deals_for(8, 10, 7, 10), D).first()
    assert (no_alert["previous_pct"], no_alert["recent_pct"], no_alert["alert"]) == (
        80.0, 70.0, False)
    alert = CV.coverage_regression(deals_for(8, 10, 699, 1000), D).first()
    assert (alert["recent_pct"], alert["alert"]) == (69.9, True)


@pytest.mark.parametrize("offset,window,recent", [(22, 0, 0), (21, 1, 0), (8, 1, 0), (7, 0, 1)])
def test_matured_window_and_recent_days(spark, offset, window, recent):
    day = D - dt.timedelta(days=offset)
    daily = spark.createDataFrame(
        [("t1", "ad1", "acc", "n", "[MSG]", dt.date(2026, 1, 1), day, 400, 0, 0, 0, 0, 0)],
        "tenant string, source_id string, account_id string, ad_name string, campaign string, "
        "first_spend_day date, day date, spend long, conversations long, leads long, "
        "booked long, attended long, sales long")
    sums = SC.as_of_sums(daily, [D]).collect()
    assert len(sums) == 1
    assert (sums[0]["spend"] > 0, sums[0]["recent_spend"] > 0) == (bool(window), bool(recent))


def test_loss_causes_and_shares(spark):
    rows = [deal(1, D, deal_origin_name="Indicação"), deal(2, D, deal_origin_name=None),
            deal(3, D, deal_origin_name="Facebook Tráfego Pago"),
            deal(4, D, deal_origin_name="facebook tráfego pago"),
            deal(5, D, deal_origin_name="Indicação", facebook_wacl_id="")]
    got = {r["cause"]: (r["leads"], r["share_pct"])
           for r in CV.loss_causes(table(spark, "deals", rows), D).collect()}
    assert got == {"organic": (1, 25.0), "no_crm_origin": (1, 25.0),
                   "form_parameter_lost": (1, 25.0), "no_integration": (1, 25.0)}


def test_revenue_once_per_deal_option(spark):
    day = dt.date(2026, 7, 10)
    deals = table(spark, "deals", [
        deal(1, day, converted_at=ts(day, 15), customer_appointment_date=ts(day, 9),
             total_price=Decimal("100.00"))])
    appts = table(spark, "appointments", [
        appt(10, day, customer_id=101), appt(11, day, customer_id=101)])
    default = FN.funnel_counts(appts, deals, None, D).first()
    once = FN.funnel_counts(appts, deals, None, D, revenue_once_per_deal=True).first()
    assert (default["closings"], default["revenue"]) == (1, Decimal("200.00"))
    assert (once["closings"], once["revenue"]) == (1, Decimal("100.00"))
