"""Cross-table overviews and lead-timing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, date_between, days_before, month_start, ts_on_days
from leadlens.functions.numeric import plain_ratio, rate
from leadlens.operators.dedupe import once_per_key, once_per_row
from leadlens.plans.funnel import evaluation_appointments
from leadlens.plans.team import valid_orders

OVERVIEW_MEASURES = ("leads", "tracked", "booked", "attended", "converted", "evaluations",
                     "evaluations_attended")


def tenant_monthly_overview(deals: DataFrame, appointments: DataFrame, crm_orders: DataFrame,
                            ad_spend: DataFrame, as_of=config.DEFAULT_AS_OF,
                            start=config.TEAM_START) -> DataFrame:
    """One monthly line per tenant: leads, tracking, evaluations, revenue and spend.

    Each source is aggregated to (tenant, month) on its own; the four small
    results are stacked and summed, so no join between raw tables is needed.
    """
    d = as_date(as_of)
    s = month_start(as_date(start))
    zero = F.lit(0).cast("long")
    nodec = F.lit(0).cast("decimal(28,2)")

    lx = once_per_key(deals.filter(ts_on_days("created_at", s, d)).select(
        "deal_id", "tenant", F.trunc(F.to_date("created_at"), "month").alias("month"),
        C.is_tracked("facebook_source_id", "facebook_wacl_id").alias("t"),
        F.col("customer_appointment_date").isNotNull().alias("b"),
        C.attended("customer_appointment_status_id").alias("a"),
        F.col("converted_at").isNotNull().alias("c")), "deal_id")
    leads = lx.groupBy("tenant", "month").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("t").alias("tracked"),
        F.count_if("b").alias("booked"), F.count_if("a").alias("attended"),
        F.count_if("c").alias("converted"))
    ev = evaluation_appointments(appointments.filter(ts_on_days("start_date", s, d))).filter(
        "is_evaluation")
    evals = ev.groupBy("tenant", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if("attended").alias("evaluations_attended"))
    orders = valid_orders(crm_orders.filter(ts_on_days("created_at", s, d))).groupBy(
        "tenant", "month").agg(F.sum("total_price").cast("decimal(28,2)").alias("revenue"))
    spend = once_per_row(ad_spend.filter(date_between("date", s, d))).groupBy(
        "tenant", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("total_spent"), F.lit(0))).cast("decimal(28,2)").alias("spend"))

    parts = []
    for df in (leads, evals, orders, spend):
        present = set(df.columns)
        cols = [F.col(m).cast("long").alias(m) if m in present else zero.alias(m)
                for m in OVERVIEW_MEASURES]
        cols += [F.col(m).cast("decimal(28,2)").alias(m) if m in present else nodec.alias(m)
                 for m in ("revenue", "spend")]
        parts.append(df.select("tenant", "month", *cols))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("tenant", "month").agg(
        *[F.sum(m).cast("long").alias(m) for m in OVERVIEW_MEASURES],
        F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"))
    nonzero = None
    for m in (*OVERVIEW_MEASURES, "revenue", "spend"):
        x = F.col(m) != 0
        nonzero = x if nonzero is None else nonzero | x
    g = g.filter(nonzero)
    return g.select("tenant", "month", *OVERVIEW_MEASURES,
                    F.col("revenue").cast("double").alias("revenue"),
                    F.col("spend").cast("double").alias("spend"),
                    plain_ratio(F.col("spend"), "attended").alias("cost_per_attended"))


MATURATION_AGES = 30


def lead_maturation(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                    max_age: int = MATURATION_AGES) -> DataFrame:
    """How bookings and sales of a lead cohort accrue with lead age (0..30 days).

    All ages come out of one aggregation with a conditional count per age.
    """
    d = as_date(as_of)
    x = once_per_key(deals.filter(ts_on_days("created_at", days_before(d, 120), days_before(d, 31)))
                     .select("deal_id", "tenant", F.to_date("created_at").alias("c"),
                             F.to_date("customer_appointment_date").alias("a"),
                             F.to_date("converted_at").alias("v")), "deal_id")
    x = x.select("tenant", F.datediff("a", "c").alias("alag"), F.datediff("v", "c").alias("vlag"))
    aggs = [F.count(F.lit(1)).alias("leads")]
    for age in range(max_age + 1):
        aggs.append(F.count_if(F.col("alag") <= age).alias(f"a{age}"))
        aggs.append(F.count_if(F.col("vlag") <= age).alias(f"v{age}"))
    g = x.groupBy("tenant").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(age).alias("age_days"),
                              F.col(f"a{age}").alias("appointments_by_age"),
                              F.col(f"v{age}").alias("conversions_by_age"))
                     for age in range(max_age + 1)])
    e = g.select("tenant", "leads", F.inline(rows))
    return e.select("tenant", F.col("age_days").cast("int"), "leads", "appointments_by_age",
                    "conversions_by_age",
                    plain_ratio("appointments_by_age", "leads").alias("appointment_share"),
                    plain_ratio("conversions_by_age", "leads").alias("conversion_share"))


def lead_time_quantiles(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from lead to booked appointment."""
    x = deals.filter(F.col("customer_appointment_date").isNotNull()
                     & (F.col("customer_appointment_date") >= F.col("created_at")))
    x = once_per_key(x.select("deal_id", "tenant", "created_at", "customer_appointment_date"),
                     "deal_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"),
                              F.col("customer_appointment_date"))
    x = x.select("tenant", F.trunc(F.to_date("created_at"), "month").alias("month"),
                 (micros / 86400e6).alias("wait"))
    return x.groupBy("tenant", "month").agg(
        F.count(F.lit(1)).alias("booked"),
        F.percentile_approx("wait", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("wait", 0.9, accuracy).alias("p90_days"))


def channel_funnel_monthly(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                           start=config.TEAM_START) -> DataFrame:
    """Lead outcomes and revenue per acquisition channel, tenant and creation month.

    Compares organic, referral and paid channels on the same funnel: how many
    leads each brings, how many keep their tracking, book, attend and buy.
    """
    d = as_date(as_of)
    x = once_per_key(deals.filter(ts_on_days("created_at", as_date(start), d)).select(
        "deal_id", "tenant", F.trunc(F.to_date("created_at"), "month").alias("month"),
        C.lead_channel("deal_origin_name").alias("channel"),
        C.is_tracked("facebook_source_id", "facebook_wacl_id").alias("t"),
        F.col("customer_appointment_date").isNotNull().alias("b"),
        C.attended("customer_appointment_status_id").alias("a"),
        F.col("converted_at").isNotNull().alias("c"),
        F.when(F.col("converted_at").isNotNull(), F.coalesce("total_price", F.lit(0)))
        .alias("price")), "deal_id")
    g = x.groupBy("tenant", "month", "channel").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("t").alias("tracked"),
        F.count_if("b").alias("booked"), F.count_if("a").alias("attended"),
        F.count_if("c").alias("converted"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return g.select("tenant", "month", "channel", "leads", "tracked", "booked", "attended",
                    "converted", F.col("revenue").cast("double").alias("revenue"),
                    rate("booked", "leads").alias("booked_pct"),
                    rate("attended", "booked").alias("attended_pct"),
                    rate("converted", "leads").alias("conversion_pct"))
