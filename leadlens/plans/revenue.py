"""Revenue across the two ledgers: deals, which the funnel counts, and orders, which the team does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions.dates import as_date, date_between, month_start, ts_literal, ts_on_days, ONE_DAY
from leadlens.functions.numeric import plain_ratio
from leadlens.operators.dedupe import once_per_key
from leadlens.operators.joins import left_join_nullable
from leadlens.plans.team import valid_orders

_MONEY = "decimal(28,2)"
COHORT = ("tenant", "cohort_month", "origin")


def deal_orders(deals: DataFrame, appointments: DataFrame) -> DataFrame:
    """Converted deals once each, with the orders of their customer's appointments that day.

    A deal without any has one row with a NULL ``order_id``; an order counts once a deal.
    """
    d = once_per_key(deals.where(F.col("converted_at").isNotNull()).select(
        "deal_id", "tenant", "customer_id", F.to_date("customer_appointment_date").alias("visit"),
        F.to_date("converted_at").alias("day"), F.coalesce("total_price", F.lit(0)).alias("deal_price")), "deal_id")
    a = appointments.where(F.col("order_id").isNotNull()).select(
        "tenant", "customer_id", F.to_date("start_date").alias("visit"), "order_id").distinct()
    return left_join_nullable(d, a, ["tenant", "customer_id", "visit"], ["deal_id"])


def revenue_reconciliation(deals: DataFrame, appointments: DataFrame, crm_orders: DataFrame,
                           start=config.TEAM_START, end=config.DEFAULT_AS_OF) -> DataFrame:
    """Every sale of ``[start, end]`` in either ledger, and how it stands in the other.

    Deals converted in the range are compared with the sum of their valid orders; valid
    orders of the range that no converted deal leads to follow with status 'no_deal'.
    """
    s, e = as_date(start), as_date(end)
    links = deal_orders(deals, appointments)
    valid = valid_orders(crm_orders).select("order_id", "tenant", F.col("total_price").alias("price"),
                                            F.col("day").alias("order_day"))
    orders = crm_orders.select("order_id", "tenant", F.lit(True).alias("exists"))
    inside = links.where(date_between("day", s, e))
    # Deals without an order spread over all tasks instead of meeting at the NULL id.
    x = left_join_nullable(inside, orders.join(valid, ["order_id", "tenant"], "left"),
                           ["order_id", "tenant"], ["deal_id"])
    g = x.groupBy("deal_id", "tenant", "day", "deal_price").agg(
        F.count("exists").alias("matched"), F.count("price").alias("valid"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(_MONEY).alias("order_total"))
    status = (F.when(F.col("matched") == 0, "no_order").when(F.col("valid") == 0, "void_order")
              .when(F.col("order_total") == F.col("deal_price"), "equal").otherwise("different"))
    sold = g.select("tenant", "deal_id", F.lit(None).cast("long").alias("order_id"), "day",
                    F.col("deal_price").cast("decimal(18,2)").alias("deal_price"), "order_total",
                    status.alias("status"))
    linked = links.where(F.col("order_id").isNotNull()).select("order_id", "tenant").distinct()
    alone = valid.where(date_between("order_day", s, e)).join(linked, ["order_id", "tenant"], "left_anti")
    return sold.unionByName(alone.select(
        "tenant", F.lit(None).cast("long").alias("deal_id"), "order_id", F.col("order_day").alias("day"),
        F.lit(0).cast("decimal(18,2)").alias("deal_price"), F.col("price").cast(_MONEY).alias("order_total"),
        F.lit("no_deal").alias("status")))


def acquisition_value(deals: DataFrame, crm_orders: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Order revenue of new customers by months since their first lead.

    Buyers are counted in the month of their first order and then summed up, so the running
    number of distinct customers needs no list of them.
    """
    d = as_date(as_of)
    first = deals.where(F.col("customer_id").isNotNull()).groupBy("tenant", "customer_id").agg(
        F.min_by(F.struct("created_at", F.col("deal_origin_name").alias("origin")),
                 F.struct("created_at", "deal_id")).alias("lead"))
    first = first.where(F.col("lead.created_at") < ts_literal(d + ONE_DAY)).select(
        "tenant", "customer_id", F.to_date("lead.created_at").alias("since"),
        F.trunc(F.to_date("lead.created_at"), "month").alias("cohort_month"), F.col("lead.origin").alias("origin"))
    orders = valid_orders(crm_orders.where(ts_on_days("created_at", None, d))).select(
        "tenant", "customer_id", "day", "month", "total_price")
    bought = first.join(orders, ["tenant", "customer_id"]).where(F.col("day") >= F.col("since"))
    age = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    per = bought.groupBy("tenant", "customer_id", "cohort_month", "origin", age).agg(
        F.sum("total_price").alias("revenue"))
    # A customer has at most one row a month here.
    earliest = F.min("months_since").over(Window.partitionBy("tenant", "customer_id"))
    per = per.withColumn("buyers", (F.col("months_since") == earliest).cast("long"))
    # Every month of a cohort, to which the orders add; then all months so far are summed up.
    none = F.lit(0).cast("long")
    months = F.months_between(F.lit(month_start(d)), "cohort_month").cast("int")
    size = first.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("customers")).select(
        *COHORT, F.explode(F.sequence(F.lit(0), months)).alias("months_since"), "customers",
        none.alias("buyers"), F.lit(0).cast(_MONEY).alias("revenue"))
    sums = size.unionByName(per.select(*COHORT, "months_since", none.alias("customers"), "buyers", "revenue"))
    sums = sums.groupBy(*COHORT, "months_since").agg(
        *[F.sum(c).alias(c) for c in ("customers", "buyers", "revenue")])
    so_far = Window.partitionBy(*COHORT).orderBy("months_since")
    total = sums.select(*COHORT, "months_since", "customers", F.sum("buyers").over(so_far).alias("buyers"),
                        F.sum("revenue").over(so_far).cast("double").alias("revenue"))
    return total.withColumn("revenue_per_customer", plain_ratio("revenue", "customers"))
