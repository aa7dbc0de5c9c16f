"""What the reports lead to: conversions sent back to the ad platform, budget moves, calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, date_between, days_before, ts_literal, ts_on_days
from leadlens.functions.text import is_blank, strip_unicode
from leadlens.operators.dedupe import once_per_key
from leadlens.plans.team import valid_orders

CONVERSION_DAYS = 6
RECOVERY_DAYS = 30


def offline_conversions(deals: DataFrame, start, end) -> DataFrame:
    """Attendances and sales of tracked leads with a time in ``[start, end]``.

    One row per deal and event, with the ids by which the ad platform knows the lead.
    A lead without a usable id is left out.
    """
    s, e = as_date(start), as_date(end)

    def usable(c):
        return F.when(~is_blank(c), F.col(c))

    d = deals.where(ts_on_days("customer_appointment_date", s, e) | ts_on_days("converted_at", s, e)).select(
        "deal_id", "tenant", C.attended("customer_appointment_status_id").alias("attended"),
        "customer_appointment_date", "converted_at", "total_price",
        usable("facebook_source_id").alias("source_id"), usable("facebook_wacl_id").alias("click_id"))
    d = once_per_key(d.where("source_id IS NOT NULL OR click_id IS NOT NULL"), "deal_id")
    price = F.when(F.col("total_price") != 0, F.col("total_price"))
    events = F.array(
        F.struct(F.lit("attended").alias("event"),
                 F.when(F.col("attended"), F.col("customer_appointment_date")).alias("event_time"),
                 F.lit(None).cast("decimal(18,2)").alias("value")),
        F.struct(F.lit("sale").alias("event"), F.col("converted_at").alias("event_time"), price.alias("value")))
    x = d.select("deal_id", "tenant", "source_id", "click_id", F.inline(events))
    return x.where(ts_on_days("event_time", s, e)).select(
        "deal_id", "event", "tenant", "event_time", "value", "source_id", "click_id")


def ad_budget_moves(weekly: DataFrame, streaks: DataFrame) -> DataFrame:
    """A budget change for every ad of the weekly verdict list.

    Winners get a fifth more, losers half, and ads to pause or red for weeks nothing.
    ``account_change`` is the same on all ads of an account; negative money is freed.
    """
    pausing = streaks.where("pause").select("tenant", "source_id", F.lit(True).alias("repeats"))
    w = weekly.join(pausing, ["tenant", "source_id"], "left")
    action = F.col("action")
    change = (F.when(action == "pause", -100)
              .when((action == "cut_half") & F.col("repeats"), -100)
              .when(action == "cut_half", -50).when(action == "scale_up", 20).otherwise(0))
    w = w.withColumn("change_pct", change.cast("int"))
    # Whole hundredths, so the sum of an account is exact in any order.
    moved = F.col("recent_spend") * F.col("change_pct")
    accounts = w.groupBy("tenant", "account_id").agg(F.sum(moved).alias("moved"))
    return w.join(accounts, ["tenant", "account_id"]).select(
        "tenant", "account_id", "source_id", "colour", "action", "recent_spend", "change_pct",
        (F.col("recent_spend") * (100 + F.col("change_pct")) / 100).cast("double").alias("proposed_spend"),
        (F.col("moved") / 100).cast("double").alias("account_change"))


def no_show_recovery(appointments: DataFrame, crm_orders: DataFrame, as_of=config.DEFAULT_AS_OF,
                     days: int = RECOVERY_DAYS) -> DataFrame:
    """Customers who missed an evaluation lately and have neither returned, rebooked nor bought.

    One pass over each customer's appointments finds the last missed evaluation and whether
    anything follows it; the few customers left are then checked against the orders.
    """
    d = as_date(as_of)
    first, last = days_before(d, days), days_before(d, 1)
    a = appointments.select(
        "tenant", "customer_id", "appointment_id", "start_date", "employee_name",
        F.to_date("start_date").alias("day"), C.product_of("service_name").alias("product"),
        C.is_evaluation("service_name", "service_budget").alias("is_evaluation"),
        C.no_show("status_id").alias("no_show"))
    missed = F.col("is_evaluation") & F.col("no_show")
    row = F.struct("start_date", "appointment_id", "day", "product", "employee_name")
    g = a.groupBy("tenant", "customer_id").agg(
        F.max(F.when(missed & date_between("day", first, last), row)).alias("m"),
        F.max("start_date").alias("latest"),
        F.count_if(missed & (F.col("day") <= F.lit(last))).alias("missed"))
    g = g.where(F.col("m").isNotNull() & (F.col("latest") <= F.col("m.start_date")))
    bought = valid_orders(crm_orders.where(F.col("created_at") >= ts_literal(first))).groupBy(
        "tenant", "customer_id").agg(F.max("day").alias("bought"))
    g = g.join(bought, ["tenant", "customer_id"], "left").where(
        F.col("bought").isNull() | (F.col("bought") < F.col("m.day")))
    return g.select(
        "tenant", "customer_id", "m.appointment_id", F.col("m.day").alias("missed_day"), "m.product",
        strip_unicode("m.employee_name").alias("evaluator"), "missed",
        F.datediff(F.lit(d), F.col("m.day")).cast("int").alias("days_since"))
