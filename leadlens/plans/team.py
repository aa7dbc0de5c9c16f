"""Team reports: sellers, lead qualifiers (SDRs) and evaluators per month.

Monthly figures are aggregated first; the floors ("keep a person whose
total reaches N") and the leaderboard ranks are windows over those monthly
rows, which are bounded by the number of months per person, never over raw
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, month_start, ts_on_days
from leadlens.functions.numeric import plain_ratio
from leadlens.functions.text import strip_unicode
from leadlens.operators.dedupe import once_per_key
from leadlens.operators.joins import left_join_nullable

VOID_ORDER_STATUSES = ("CANCELED", "ABANDONMENT")
# House accounts that are not people: clinics, renegotiations, the admin user.
HOUSE_SELLER_PATTERN = r"(?s)cl.*nica|renegocia|administrador"
HOUSE_SDR_PATTERN = "administrador"


def valid_orders(crm_orders: DataFrame) -> DataFrame:
    """Orders that count as sales: not void, positive price, cleaned seller name."""
    o = crm_orders.filter(F.col("status").isNotNull()
                          & ~F.col("status").isin(*VOID_ORDER_STATUSES)
                          & (F.col("total_price") > 0))
    day = F.to_date("created_at")
    return o.select("order_id", "tenant", "customer_id",
                    strip_unicode("seller_name").alias("seller"), day.alias("day"),
                    F.trunc(day, "month").alias("month"), "total_price")


def keep_by_total(df: DataFrame, person: list[str], metric: str, minimum) -> DataFrame:
    """Keep every row of a person whose ``metric`` summed over all rows reaches ``minimum``."""
    total = F.sum(metric).over(Window.partitionBy(*person))
    return df.withColumn("_total", total).filter(F.col("_total") >= minimum).drop("_total")


def seller_monthly(crm_orders: DataFrame, as_of=config.DEFAULT_AS_OF,
                   start=config.TEAM_START, floor=config.SELLER_REVENUE_FLOOR) -> DataFrame:
    """Monthly orders, revenue and customers per seller whose revenue reaches the floor."""
    d = as_date(as_of)
    o = valid_orders(crm_orders.filter(ts_on_days("created_at", as_date(start), d)))
    o = o.filter(F.col("seller").isNotNull()
                 & ~F.coalesce(F.lower("seller").rlike(HOUSE_SELLER_PATTERN), F.lit(False)))
    g = o.groupBy("tenant", "seller", "month").agg(
        F.count("order_id").alias("orders"),  # order ids are unique
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    return keep_by_total(g, ["tenant", "seller"], "revenue", floor).select(
        "tenant", "seller", "month", "orders", "revenue", "customers")


def sdr_monthly(deals: DataFrame, as_of=config.DEFAULT_AS_OF, start=config.TEAM_START,
                floor=config.SDR_LEADS_FLOOR) -> DataFrame:
    """Monthly leads and their outcomes per lead qualifier, by month of creation."""
    d = as_date(as_of)
    x = deals.filter(ts_on_days("created_at", as_date(start), d)
                     & F.col("employee_name").isNotNull()
                     & ~F.lower("employee_name").contains(HOUSE_SDR_PATTERN))
    x = once_per_key(x.select(
        "deal_id", "tenant", strip_unicode("employee_name").alias("name"),
        F.trunc(F.to_date("created_at"), "month").alias("month"),
        F.col("customer_appointment_date").isNotNull().alias("b"),
        C.attended("customer_appointment_status_id").alias("a"),
        F.col("converted_at").isNotNull().alias("c")), "deal_id")
    g = x.groupBy("tenant", "name", "month").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("b").alias("booked"),
        F.count_if("a").alias("attended"), F.count_if("c").alias("converted"))
    return keep_by_total(g, ["tenant", "name"], "leads", floor)


def evaluator_monthly(appointments: DataFrame, crm_orders: DataFrame,
                      as_of=config.DEFAULT_AS_OF, start=config.TEAM_START,
                      floor=config.EVALUATOR_ATTENDED_FLOOR) -> DataFrame:
    """Monthly evaluations, attendances, conversions and revenue per evaluator.

    Appointments without an order id pass through the join spread out and
    unmatched (a NULL key would send them all to one partition).
    """
    d = as_date(as_of)
    a = appointments.filter(F.coalesce(F.col("service_budget"), F.lit(False)))
    a = a.filter(ts_on_days("start_date", as_date(start), d) & F.col("employee_name").isNotNull())
    a = a.select("appointment_id", "tenant", "order_id",
                 strip_unicode("employee_name").alias("name"),
                 F.trunc(F.to_date("start_date"), "month").alias("month"),
                 C.attended("status_id").alias("is_attended"))
    o = crm_orders.filter(F.col("status").isNotNull()
                          & ~F.col("status").isin(*VOID_ORDER_STATUSES)).select(
        "order_id", "tenant", F.col("total_price").alias("order_price"),
        F.lit(True).alias("matched"))
    x = left_join_nullable(a, o, ["order_id", "tenant"], ["appointment_id"])
    good = F.col("is_attended") & F.coalesce(F.col("matched"), F.lit(False))
    g = x.groupBy("tenant", "name", "month").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if("is_attended").alias("attended"),
        F.count_if(good & (F.col("order_price") > 0)).alias("converted"),
        F.coalesce(F.sum(F.when(good, F.coalesce(F.col("order_price"), F.lit(0)))),
                   F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return keep_by_total(g, ["tenant", "name"], "attended", floor)


def _months(df: DataFrame, start, end) -> DataFrame:
    return df.filter((F.col("month") >= F.lit(month_start(as_date(start))))
                     & (F.col("month") <= F.lit(month_start(as_date(end)))))


def _ranked(people: DataFrame, name: str, metric: str) -> DataFrame:
    w = Window.partitionBy("tenant").orderBy(F.col(metric).desc(), F.col(name).asc())
    top = F.max(metric).over(Window.partitionBy("tenant"))
    return people.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "share_of_leader", F.when(top != 0, F.col(metric).cast("double") / top))


def seller_leaderboard(monthly: DataFrame, start, end) -> DataFrame:
    """Ranked sellers per tenant for a range of months, with a total row."""
    m = _months(monthly, start, end)
    p = m.groupBy("tenant", "seller").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("customers").alias("customer_months"))
    p = _ranked(p, "seller", "revenue")
    t = p.groupBy("tenant").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("customer_months").alias("customer_months")).select(
        "tenant", F.lit(None).cast("string").alias("seller"),
        F.lit(None).cast("int").alias("position"), "orders", "revenue", "customer_months",
        F.lit(None).cast("double").alias("share_of_leader"))
    rows = p.select("tenant", "seller", "position", "orders", "revenue", "customer_months",
                    "share_of_leader").unionByName(t)
    return rows.select(
        "tenant", "seller", "position", F.col("orders").cast("long").alias("orders"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("customer_months").cast("long").alias("customer_months"),
        plain_ratio("revenue", "orders", on_zero=0.0).alias("ticket"), "share_of_leader")


def sdr_leaderboard(monthly: DataFrame, start, end) -> DataFrame:
    """Ranked lead qualifiers per tenant for a range of months, with a total row."""
    m = _months(monthly, start, end)
    sums = [F.sum(c).cast("long").alias(c) for c in ("leads", "booked", "attended", "converted")]
    p = _ranked(m.groupBy("tenant", "name").agg(*sums), "name", "booked")
    t = p.groupBy("tenant").agg(*[F.sum(c).cast("long").alias(c)
                                  for c in ("leads", "booked", "attended", "converted")])
    t = t.select("tenant", F.lit(None).cast("string").alias("name"),
                 F.lit(None).cast("int").alias("position"), "leads", "booked", "attended",
                 "converted", F.lit(None).cast("double").alias("share_of_leader"),
                 plain_ratio("booked", "leads", factor=100.0, on_zero=0.0).alias("booked_pct"))
    p = p.select("tenant", "name", "position", "leads", "booked", "attended", "converted",
                 "share_of_leader", F.lit(None).cast("double").alias("booked_pct"))
    rows = p.unionByName(t)
    conv = plain_ratio("converted", "attended", factor=100.0, on_zero=0.0)
    return rows.select(
        "tenant", "name", "position", "leads", "booked", "attended", "converted",
        plain_ratio("attended", "booked", factor=100.0, on_zero=0.0).alias("attended_pct"),
        conv.alias("conversion_pct"), C.band(conv, 30, 50).alias("conversion_band"),
        "share_of_leader", "booked_pct")


def evaluator_leaderboard(monthly: DataFrame, start, end) -> DataFrame:
    """Ranked evaluators per tenant for a range of months, with a total row."""
    m = _months(monthly, start, end)
    sums = [F.sum(c).cast("long").alias(c) for c in ("evaluations", "attended", "converted")]
    p = m.groupBy("tenant", "name").agg(*sums, F.sum("revenue").alias("revenue"))
    p = _ranked(p, "name", "converted")
    t = p.groupBy("tenant").agg(*[F.sum(c).cast("long").alias(c)
                                  for c in ("evaluations", "attended", "converted")],
                                F.sum("revenue").alias("revenue"))
    t = t.select("tenant", F.lit(None).cast("string").alias("name"),
                 F.lit(None).cast("int").alias("position"), "evaluations", "attended",
                 "converted", "revenue", F.lit(None).cast("double").alias("share_of_leader"),
                 plain_ratio("attended", "evaluations", factor=100.0, on_zero=0.0)
                 .alias("attended_pct"))
    p = p.select("tenant", "name", "position", "evaluations", "attended", "converted",
                 "revenue", "share_of_leader", F.lit(None).cast("double").alias("attended_pct"))
    rows = p.unionByName(t)
    conv = plain_ratio("converted", "attended", factor=100.0, on_zero=0.0)
    return rows.select(
        "tenant", "name", "position", "evaluations", "attended", "converted",
        F.col("revenue").cast("double").alias("revenue"), conv.alias("conversion_pct"),
        C.band(conv, 35, 55).alias("conversion_band"), "share_of_leader", "attended_pct")


ROLE_MEASURES = {
    "seller": ("orders", "revenue", "customers"),
    "sdr": ("leads", "booked", "attended", "converted"),
    "evaluator": ("evaluations", "attended", "converted", "revenue"),
}
ROLE_RANK_BY = {"seller": "revenue", "sdr": "leads", "evaluator": "converted"}


def _role_people(monthly: DataFrame, role: str, name_col: str) -> DataFrame:
    measures = ROLE_MEASURES[role]
    mm = F.create_map(*[x for m in measures for x in (F.lit(m), F.col(m).cast("double"))])
    entry = F.struct(F.date_format("month", "yyyy-MM").alias("month"), mm.alias("measures"))
    g = monthly.groupBy("tenant", F.col(name_col).alias("name")).agg(
        F.array_sort(F.collect_list(entry), lambda x, y: F.when(x["month"] < y["month"], -1)
                     .when(x["month"] > y["month"], 1).otherwise(0)).alias("months"),
        F.sum(ROLE_RANK_BY[role]).alias("_rank_by"))
    w = Window.partitionBy("tenant").orderBy(F.col("_rank_by").desc(), F.col("name").asc())
    return g.select("tenant", F.lit(role).alias("role"), "name",
                    F.row_number().over(w).cast("int").alias("rank"), "months")


def team_document(sellers: DataFrame, sdrs: DataFrame, evaluators: DataFrame) -> DataFrame:
    """Per tenant and role, each kept person with an ordered list of monthly figures.

    A person's list holds at most one entry per month since the start date.
    """
    return _role_people(sellers, "seller", "seller").unionByName(
        _role_people(sdrs, "sdr", "name")).unionByName(
        _role_people(evaluators, "evaluator", "name"))


def staff_name_variants(deals: DataFrame, appointments: DataFrame,
                        crm_orders: DataFrame) -> DataFrame:
    """Staff whose raw names differ only in surrounding white space."""
    sdr = once_per_key(deals.filter(F.col("employee_name").isNotNull())
                       .select("deal_id", "tenant", "employee_name"), "deal_id").select(
        "tenant", F.lit("sdr").alias("role"), F.col("employee_name").alias("raw"))
    ev = appointments.filter(F.col("employee_name").isNotNull()).select(
        "tenant", F.lit("evaluator").alias("role"), F.col("employee_name").alias("raw"))
    se = crm_orders.filter(F.col("seller_name").isNotNull()).select(
        "tenant", F.lit("seller").alias("role"), F.col("seller_name").alias("raw"))
    x = sdr.unionByName(ev).unionByName(se).withColumn("name", strip_unicode("raw"))
    g = x.groupBy("tenant", "role", "name").agg(
        F.count_distinct("raw").alias("variants"), F.count(F.lit(1)).alias("row_count"))
    return g.filter(F.col("variants") >= 2)


def approx_customers_monthly(crm_orders: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct customers per seller and month over all valid orders."""
    o = valid_orders(crm_orders).filter(F.col("seller").isNotNull())
    return o.groupBy("tenant", "seller", "month").agg(
        F.count("order_id").alias("orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers"))
