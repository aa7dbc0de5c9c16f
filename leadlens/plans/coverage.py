"""Tracking coverage: the share of leads that still carry an ad or click id.

All coverage reports count each deal once and compare raw ``created_at``
bounds, so the scan skips row groups outside the window.  Period comparisons
use conditional aggregates in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, days_before, ts_on_days
from leadlens.functions.numeric import rate
from leadlens.operators.dedupe import once_per_key


def leads(deals: DataFrame, start, end) -> DataFrame:
    """Deals created on days in ``[start, end]``, once each, with their tracking flag."""
    d = deals.filter(ts_on_days("created_at", start, end)).select(
        "deal_id", "tenant", "created_at", "deal_origin_name",
        C.is_tracked("facebook_source_id", "facebook_wacl_id").alias("tracked"))
    return once_per_key(d, "deal_id")


def _coverage(df: DataFrame, key) -> DataFrame:
    g = df.groupBy("tenant", key).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("tracked").alias("tracked"))
    return g.withColumn("pct", rate("tracked", "leads", half_even=True))


def daily_from_leads(x: DataFrame, as_of, lookback_days: int) -> DataFrame:
    d = as_date(as_of)
    x = x.filter(ts_on_days("created_at", days_before(d, lookback_days), d))
    return _coverage(x, F.to_date("created_at").alias("day")).select(
        "tenant", "day", "leads", "tracked", "pct")


def monthly_from_leads(x: DataFrame, as_of, start) -> DataFrame:
    x = x.filter(ts_on_days("created_at", as_date(start), as_date(as_of)))
    return _coverage(x, F.trunc(F.to_date("created_at"), "month").alias("month")).select(
        "tenant", "month", "leads", "tracked", "pct")


def coverage_daily(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                   lookback_days: int = config.COVERAGE_LOOKBACK_DAYS) -> DataFrame:
    """Leads, tracked leads and coverage per tenant and creation day."""
    d = as_date(as_of)
    return daily_from_leads(leads(deals, days_before(d, lookback_days), d), d, lookback_days)


def coverage_monthly(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                     start=config.COVERAGE_YEAR_START) -> DataFrame:
    """Coverage per tenant and month of creation from ``start`` to ``D``."""
    d = as_date(as_of)
    return monthly_from_leads(leads(deals, as_date(start), d), d, start)


def causes_from_leads(x: DataFrame, as_of, lookback_days: int) -> DataFrame:
    d = as_date(as_of)
    x = x.filter(ts_on_days("created_at", days_before(d, lookback_days), d)
                 & ~F.col("tracked"))
    g = x.groupBy("tenant", C.loss_cause("deal_origin_name").alias("cause")).agg(
        F.count(F.lit(1)).alias("leads"))
    # The window spans one tenant's handful of cause rows: already aggregated.
    total = F.sum("leads").over(Window.partitionBy("tenant"))
    return g.select("tenant", "cause", "leads", rate(F.col("leads"), total).alias("share_pct"))


def loss_causes(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                lookback_days: int = config.COVERAGE_LOOKBACK_DAYS) -> DataFrame:
    """Untracked leads of the window by likely cause, with each cause's share."""
    d = as_date(as_of)
    return causes_from_leads(leads(deals, days_before(d, lookback_days), d), d, lookback_days)


def coverage_document(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                      start=config.COVERAGE_YEAR_START,
                      lookback_days: int = config.COVERAGE_LOOKBACK_DAYS) -> DataFrame:
    """One row per tenant with its daily and monthly coverage and its loss causes as lists.

    Days and months ascend, causes go from the most leads to the fewest.  The lists hold
    aggregated rows, at most one a day, month or cause.
    """
    d = as_date(as_of)
    x = leads(deals, min(as_date(start), days_before(d, lookback_days)), d)

    def section(rows: DataFrame, name: str, order, *columns) -> DataFrame:
        row = F.struct(order.alias("_order"), F.struct(*columns).alias("row"))
        listed = F.transform(F.sort_array(F.collect_list(row)), lambda r: r["row"])
        return rows.groupBy("tenant").agg(listed.alias(name))

    month = F.date_format("month", "yyyy-MM").alias("month")
    days = section(daily_from_leads(x, d, lookback_days), "days", F.col("day"), "day", "leads", "tracked", "pct")
    months = section(monthly_from_leads(x, d, start), "months", F.col("month"), month, "leads", "tracked", "pct")
    causes = section(causes_from_leads(x, d, lookback_days), "causes", F.struct(-F.col("leads"), "cause"),
                     "cause", "leads", "share_pct")
    j = days.join(months, "tenant", "full").join(causes, "tenant", "full")
    return j.select("tenant", F.lit(d).alias("updated_at"),
                    *[F.coalesce(F.col(c), F.array().cast(j.schema[c].dataType)).alias(c)
                      for c in ("days", "months", "causes")])


def coverage_kpis(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Coverage headline per tenant from the daily and monthly coverage rows.

    ``recent`` sums the seven daily rows before the latest one, which is left
    out as incomplete.  Both inputs are small aggregates (tenant x day/month).
    """
    w = Window.partitionBy("tenant").orderBy(F.col("day").desc())
    dd = daily.withColumn("rn", F.row_number().over(w))
    recent = (F.col("rn") >= 2) & (F.col("rn") <= 8)
    dsum = dd.groupBy("tenant").agg(
        F.sum(F.when(recent, F.col("leads")).otherwise(0)).alias("recent_leads"),
        F.sum(F.when(recent, F.col("tracked")).otherwise(0)).alias("recent_tracked"),
        F.sum("leads").alias("window_leads"), F.sum("tracked").alias("window_tracked"))
    msum = monthly.groupBy("tenant").agg(
        F.max_by("month", "month").alias("latest_month"),
        F.max_by("pct", "month").alias("month_pct"),
        F.sum("leads").alias("year_leads"), F.sum("tracked").alias("year_tracked"))
    j = dsum.join(msum, "tenant", "full")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    j = j.select("tenant", *[z(c).alias(c) for c in (
        "recent_leads", "recent_tracked", "window_leads", "window_tracked",
        "year_leads", "year_tracked")], "latest_month",
        F.coalesce("month_pct", F.lit(0.0)).alias("month_pct"))
    recent_rate = F.col("recent_tracked") * 100.0 / F.col("recent_leads")
    return j.select(
        "tenant", "recent_leads", "recent_tracked",
        rate("recent_tracked", "recent_leads", on_zero=0.0).alias("recent_pct"),
        C.coverage_band(F.when(F.col("recent_leads") > 0, recent_rate).otherwise(0.0))
        .alias("recent_band"),
        "window_leads", "window_tracked",
        rate("window_tracked", "window_leads", on_zero=0.0).alias("window_pct"),
        "latest_month", "month_pct", "year_leads",
        rate("year_tracked", "year_leads", on_zero=0.0).alias("year_pct"),
    )


def coverage_regression(deals: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Coverage of ``[D-7, D]`` against ``[D-14, D-7)``, with a drop alert."""
    d = as_date(as_of)
    x = leads(deals, days_before(d, 14), d)
    day = F.to_date("created_at")
    is_recent = day >= F.lit(days_before(d, 7))
    g = x.groupBy("tenant").agg(
        F.count_if(is_recent).alias("recent_leads"),
        F.count_if(is_recent & F.col("tracked")).alias("recent_tracked"),
        F.count_if(~is_recent).alias("previous_leads"),
        F.count_if(~is_recent & F.col("tracked")).alias("previous_tracked"))
    g = g.withColumn("recent_pct", rate("recent_tracked", "recent_leads", half_even=True)) \
         .withColumn("previous_pct", rate("previous_tracked", "previous_leads", half_even=True))
    drop = F.col("previous_pct") - F.col("recent_pct")
    # Rounded percentages differ by a multiple of 0.1; compare in tenths exactly.
    alert = F.coalesce(F.round(drop * 10) > config.COVERAGE_ALERT_DROP_POINTS * 10, F.lit(False))
    return g.select("tenant", "recent_leads", "recent_tracked", "recent_pct",
                    "previous_leads", "previous_tracked", "previous_pct", alert.alias("alert"))


def coverage_breaks(deals: DataFrame, as_of=config.DEFAULT_AS_OF, lookback_days: int = 60,
                    before_days: int = 28, after_days: int = 7, drop_points: float = 20.0) -> DataFrame:
    """The first day a tenant's tracking coverage fell sharply and stayed down.

    A day ``d`` of the last ``lookback_days`` (with a full after-window before
    ``D``) is a break when coverage over ``[d, d + after_days)`` and over
    ``[d, D]`` are both more than ``drop_points`` below coverage over the
    ``before_days`` before ``d``.  Tenants of any size are reported; the leads on
    each side tell how much a break rests on.  Range windows run per tenant over its daily counts (a few hundred
    rows at most).
    """
    d = as_date(as_of)
    first = days_before(d, lookback_days + before_days)
    x = leads(deals, first, d)
    daily = x.groupBy("tenant", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("tracked").alias("t"))
    daily = daily.withColumn("k", F.datediff("day", F.lit(first)))
    w = Window.partitionBy("tenant").orderBy("k")
    before = w.rangeBetween(-before_days, -1)
    after = w.rangeBetween(0, after_days - 1)
    since = w.rangeBetween(0, Window.unboundedFollowing)
    s = daily.select(
        "tenant", "day",
        F.sum("n").over(before).alias("leads_before"), F.sum("t").over(before).alias("tb"),
        F.sum("n").over(after).alias("leads_after"), F.sum("t").over(after).alias("ta"),
        F.sum("n").over(since).alias("leads_since"), F.sum("t").over(since).alias("ts"))
    s = s.filter((F.col("day") >= F.lit(days_before(d, lookback_days)))
                 & (F.col("day") <= F.lit(days_before(d, after_days - 1))))
    s = s.withColumn("pct_before", rate("tb", "leads_before")).withColumn(
        "pct_after", rate("ta", "leads_after"))
    s = s.withColumn("drop_points", F.round(F.col("pct_before") - F.col("pct_after"), 1))
    # Rounded percentages differ by a multiple of 0.1; compare in tenths exactly.
    lasting = F.round((F.col("pct_before") - rate("ts", "leads_since")) * 10) > drop_points * 10
    hit = s.filter((F.col("drop_points") > drop_points) & lasting)
    row = F.struct("day", "leads_before", "pct_before", "leads_after", "pct_after", "drop_points")
    g = hit.groupBy("tenant").agg(F.min_by(row, "day").alias("b"))
    return g.select("tenant", F.col("b.day").alias("break_day"),
                    F.col("b.leads_before").cast("long").alias("leads_before"), "b.pct_before",
                    F.col("b.leads_after").cast("long").alias("leads_after"), "b.pct_after",
                    "b.drop_points")
