"""Evaluation-to-sale funnel per tenant, day and product, and its views.

The daily funnel joins two pre-aggregated sides: evaluations by appointment
day and closings by conversion day.  Both sides are aggregated before they
meet, so the only wide shuffle is the deal-to-appointment match on
``(tenant, customer_id, day)``; the views below read the small daily table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions import labels as L
from leadlens.functions.dates import (as_date, calendar_periods, date_between, days_before,
                                      ts_on_days, week_of_month)
from leadlens.functions.numeric import plain_ratio, rate
from leadlens.operators.dedupe import once_per_key
from leadlens.operators.joins import left_join_nullable

MEASURES = ("evaluations", "attended", "no_shows", "closings")


def evaluation_appointments(appointments: DataFrame) -> DataFrame:
    """Every appointment classified: quoted evaluation or not, and its product."""
    a = appointments
    return a.select(
        "appointment_id", "tenant", "customer_id",
        F.to_date("start_date").alias("day"),
        C.is_evaluation("service_name", "service_budget").alias("is_evaluation"),
        C.product_of("service_name").alias("product"),
        C.attended("status_id").alias("attended"),
        C.no_show("status_id").alias("no_show"),
    )


def converted_deals(deals: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Converted deals once each, optionally those converted on days in a window."""
    d = deals.filter(F.col("converted_at").isNotNull())
    if start is not None or end is not None:
        d = d.filter(ts_on_days("converted_at", start, end))
    d = d.select(
        "deal_id", "tenant", "customer_id",
        F.to_date("customer_appointment_date").alias("appointment_day"),
        F.to_date("converted_at").alias("conversion_day"),
        F.coalesce(F.col("total_price"), F.lit(0).cast("decimal(18,2)")).alias("price"),
    )
    return once_per_key(d, "deal_id")


def closing_appointments(appointments: DataFrame) -> DataFrame:
    """Appointments that can close a deal: evaluations and quoted implant services."""
    a = appointments.filter(
        C.is_evaluation("service_name", "service_budget")
        | C.is_budget_implant("service_name", "service_budget"))
    return a.select(
        "appointment_id", "tenant", "customer_id",
        F.to_date("start_date").alias("appointment_day"),
        C.product_of("service_name").alias("product"),
    )


def deal_products(deals: DataFrame, appointments: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Each converted deal with the products of its customer's evaluations that day.

    A deal matching two appointments yields two rows; an unmatched deal one row
    with product 'Outros'.  The appointment side has no date limit.
    """
    d = converted_deals(deals, start, end)
    a = closing_appointments(appointments)
    # Deals without a booked day or customer cannot match: keep them spread out.
    j = left_join_nullable(d, a, ["tenant", "customer_id", "appointment_day"], ["deal_id"])
    return j.select(
        "deal_id", "appointment_id", "tenant", "conversion_day",
        F.coalesce(F.col("product"), F.lit(C.OTHER_PRODUCT)).alias("product"),
        F.col("price").cast("decimal(18,2)").alias("price"),
    )


def funnel_counts(appointments: DataFrame, deals: DataFrame, start: dt.date | None,
                  end: dt.date, revenue_once_per_deal: bool = False) -> DataFrame:
    """Daily funnel measures with revenue kept as an exact decimal.

    Columns: tenant, day, product, evaluations, attended, no_shows, closings,
    revenue (decimal).  ``start`` None means no lower bound.  By default a deal
    matching two evaluations of one product adds its price twice, as the
    report has always counted it; ``revenue_once_per_deal`` counts it once.
    """
    ev = appointments.filter(ts_on_days("start_date", start, end))
    ev = evaluation_appointments(ev).filter("is_evaluation")
    ev = ev.groupBy("tenant", "day", "product").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if("attended").alias("attended"),
        F.count_if("no_show").alias("no_shows"),
        F.lit(0).cast("long").alias("closings"),
        F.lit(0).cast("decimal(28,2)").alias("revenue"),
    )
    cl = deal_products(deals, appointments, start, end)
    if revenue_once_per_deal:
        cl = cl.select("deal_id", "tenant", "conversion_day", "product", "price").distinct()
    cl = cl.groupBy("tenant", F.col("conversion_day").alias("day"), "product").agg(
        F.lit(0).cast("long").alias("evaluations"),
        F.lit(0).cast("long").alias("attended"),
        F.lit(0).cast("long").alias("no_shows"),
        F.count_distinct("deal_id").alias("closings"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
    )
    both = ev.unionByName(cl)
    return both.groupBy("tenant", "day", "product").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def with_funnel_rates(df: DataFrame) -> DataFrame:
    """Rates of daily rows; a day without closings has no conversion rate."""
    return df.withColumn("attendance_pct", rate("attended", "evaluations")).withColumn(
        "conversion_pct", F.when(F.col("closings") > 0, rate("closings", "attended")))


def daily_funnel_exact(appointments: DataFrame, deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                       lookback_days: int = config.FUNNEL_LOOKBACK_DAYS) -> DataFrame:
    """The daily funnel over ``[D - lookback, D]`` with decimal revenue."""
    d = as_date(as_of)
    return funnel_counts(appointments, deals, days_before(d, lookback_days), d)


def daily_funnel(appointments: DataFrame, deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                 lookback_days: int = config.FUNNEL_LOOKBACK_DAYS) -> DataFrame:
    """Per tenant, day and product: evaluations, attendance, closings and revenue."""
    f = with_funnel_rates(daily_funnel_exact(appointments, deals, as_of, lookback_days))
    return f.select(
        "tenant", "day", "product", "evaluations", "attended", "no_shows",
        "attendance_pct", "closings", "conversion_pct",
        F.col("revenue").cast("double").alias("revenue"),
    )


def funnel_labels(funnel: DataFrame) -> DataFrame:
    """Display labels of the daily funnel's rows in the clinics' local format."""
    sold = F.when(F.col("revenue") > 0, F.col("revenue"))
    ticket = F.when(F.col("closings") > 0, sold.cast("decimal(28,2)") / F.col("closings"))
    return funnel.select(
        "tenant", "day", "product", L.day_label("day").alias("day_label"),
        L.rate_label("attendance_pct").alias("attendance_label"),
        L.rate_label("conversion_pct").alias("conversion_label"),
        L.short_money_label(ticket).alias("ticket_label"), L.money_label(sold).alias("revenue_label"))


def _in_range(funnel: DataFrame, start, end) -> DataFrame:
    return funnel.filter(date_between("day", as_date(start), as_date(end)))


def _default_range(as_of, start, end):
    d = as_date(as_of)
    return (as_date(start) if start is not None else days_before(d, config.FUNNEL_LOOKBACK_DAYS),
            as_date(end) if end is not None else d)


def funnel_kpis(funnel: DataFrame, start, end, product: str = "all") -> DataFrame:
    """Headline funnel figures per tenant for a range and optional product."""
    f = _in_range(funnel, start, end)
    if product != "all":
        f = f.filter(F.col("product") == product)
    t = f.groupBy("tenant").agg(
        F.sum("evaluations").alias("evaluations"), F.sum("attended").alias("attended"),
        F.sum("closings").alias("closings"), F.sum("revenue").alias("revenue"))
    t = t.select(
        "tenant", "evaluations", "attended", "closings",
        F.col("revenue").cast("double").alias("revenue"),
        rate("attended", "evaluations").alias("attendance_pct"),
        rate("closings", "attended").alias("conversion_pct"),
        plain_ratio(F.col("revenue"), "closings").alias("ticket"),
    )
    return t.withColumn(
        "attendance_ok", F.coalesce(F.col("attendance_pct") >= 50, F.lit(False))).withColumn(
        "conversion_ok", F.coalesce(F.col("conversion_pct") >= 50, F.lit(False)))


def product_summary(funnel: DataFrame, start, end) -> DataFrame:
    """Four rows per active tenant, one per named product, zero-filled.

    One aggregation computes all four products' sums side by side; an explode
    then turns them into rows, so no join or cross product is needed.
    """
    f = _in_range(funnel, start, end)
    aggs = []
    for i, p in enumerate(C.NAMED_PRODUCTS):
        is_p = F.col("product") == p
        for m in ("evaluations", "attended", "closings"):
            aggs.append(F.sum(F.when(is_p, F.col(m)).otherwise(0)).cast("long").alias(f"{m}_{i}"))
        aggs.append(F.sum(F.when(is_p, F.col("revenue")).otherwise(0))
                    .cast("decimal(28,2)").alias(f"revenue_{i}"))
    t = f.groupBy("tenant").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(f"evaluations_{i}").alias("evaluations"),
                 F.col(f"attended_{i}").alias("attended"),
                 F.col(f"closings_{i}").alias("closings"),
                 F.col(f"revenue_{i}").alias("revenue"))
        for i, p in enumerate(C.NAMED_PRODUCTS)])
    e = t.select("tenant", F.inline(rows))
    return e.select(
        "tenant", "product", "evaluations", "attended", "closings",
        F.col("revenue").cast("double").alias("revenue"),
        rate("attended", "evaluations", scale=0).cast("double").alias("attendance_pct"),
        rate("closings", "attended", scale=0).cast("double").alias("conversion_pct"),
        plain_ratio(F.col("revenue"), "closings").alias("ticket"),
    )


LEVELS = {0: "detail", 1: "day", 3: "week", 15: "total"}


def funnel_rollup(funnel: DataFrame, start, end, product: str = "all") -> DataFrame:
    """Detail rows with day, week-of-month and whole-range subtotals per tenant.

    Weeks are keyed on month and week so sparse data never merges two months.
    The product filter applies to every level.
    """
    f = _in_range(funnel, start, end)
    if product != "all":
        f = f.filter(F.col("product") == product)
    f = f.withColumn("month", F.trunc("day", "month")).withColumn("week", week_of_month("day"))
    g = f.rollup("tenant", "month", "week", "day", "product").agg(
        F.sum("evaluations").alias("evaluations"), F.sum("attended").alias("attended"),
        F.sum("closings").alias("closings"), F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    g = g.filter(F.col("gid").isin(*LEVELS))
    names = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])
    level = F.element_at(names, F.col("gid"))
    return g.select(
        "tenant", level.alias("level"), "month", "week", "day", "product",
        "evaluations", "attended", "closings",
        F.col("revenue").cast("double").alias("revenue"),
        rate("attended", "evaluations").alias("attendance_pct"),
        rate("closings", "attended").alias("conversion_pct"),
    )


REVENUE_COLUMNS = (("Lentes", "lentes"), ("Protocolo", "protocolo"), ("HOF", "hof"),
                   ("Implante", "implante"), ("Outros", "outros"))


def revenue_by_product(funnel: DataFrame, start, end) -> DataFrame:
    """Daily revenue per tenant with one whole-unit column per product."""
    f = _in_range(funnel, start, end)
    aggs = [F.round(F.sum(F.when(F.col("product") == p, F.col("revenue")).otherwise(0)), 0)
            .cast("long").alias(c) for p, c in REVENUE_COLUMNS]
    return f.groupBy("tenant", "day").agg(*aggs)


def funnel_stages(funnel: DataFrame, start, end) -> DataFrame:
    """Evaluations, attended and closings per tenant, each as a share of evaluations."""
    f = _in_range(funnel, start, end).filter(
        F.col("product").isNull() | (F.col("product") != C.OTHER_PRODUCT))
    t = f.groupBy("tenant").agg(
        F.sum("evaluations").alias("evaluations"), F.sum("attended").alias("attended"),
        F.sum("closings").alias("closings"))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("stage_total"))
                       for s in ("evaluations", "attended", "closings")])
    base = F.when(F.col("evaluations") == 0, F.lit(1)).otherwise(F.col("evaluations"))
    e = t.select("tenant", base.alias("base"), F.inline(stages))
    return e.select("tenant", "stage", "stage_total",
                    rate("stage_total", "base").alias("pct_of_evaluations"))


def funnel_period_totals(appointments: DataFrame, deals: DataFrame,
                         as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Funnel sums per tenant for every named calendar period, in one pass.

    Daily rows are computed once over the union of the periods; each row then
    expands into the (at most eleven) periods, masked to zero outside them.
    """
    d = as_date(as_of)
    periods = calendar_periods(d)
    first = min(p[1] for p in periods)
    daily = funnel_counts(appointments, deals, first, d)
    day = F.col("day")
    entries = []
    for name, s, e in periods:
        inside = date_between(day, s, e)
        entries.append(F.struct(
            F.lit(name).alias("period"), F.lit(s).alias("period_start"),
            F.lit(e).alias("period_end"),
            *[F.when(inside, F.col(m)).otherwise(0).alias(m) for m in MEASURES],
            F.when(inside, F.col("revenue")).otherwise(0).cast("decimal(28,2)").alias("revenue"),
            inside.alias("inside")))
    x = daily.select("tenant", F.inline(F.array(*entries)))
    g = x.groupBy("tenant", "period", "period_start", "period_end").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.sum("revenue").alias("revenue"),
        F.max(F.col("inside") & F.col("period").isin("this_year", "last_month")).alias("active"))
    g = g.withColumn("tenant_active", F.max("active").over(Window.partitionBy("tenant")))
    return g.filter("tenant_active").select(
        "tenant", "period", "period_start", "period_end", "evaluations", "attended",
        "no_shows", "closings", F.col("revenue").cast("double").alias("revenue"))


def funnel_date_bounds(funnel: DataFrame, start, end) -> DataFrame:
    """First and last funnel day per tenant and the requested range clamped to them."""
    s, e = as_date(start), as_date(end)
    t = funnel.groupBy("tenant").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_with_data"))
    return t.select(
        "tenant", "first_day", "last_day", "days_with_data",
        F.greatest(F.lit(s), F.col("first_day")).alias("clamped_start"),
        F.least(F.lit(e), F.col("last_day")).alias("clamped_end"))


def service_name_audit(appointments: DataFrame) -> DataFrame:
    """Every service name per tenant with how the evaluation and product rules read it."""
    g = appointments.groupBy("tenant", "service_name").agg(
        F.count(F.lit(1)).alias("appointment_count"),
        F.count_if(F.coalesce(F.col("service_budget"), F.lit(False))).alias("budget_count"))
    return g.select("tenant", "service_name", "appointment_count", "budget_count",
                    C.is_evaluation_name("service_name").alias("evaluation_name"),
                    C.product_of("service_name").alias("product"))
