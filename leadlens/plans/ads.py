"""The ad dataset: daily spend, conversations and lead outcomes per ad.

Spend comes from the ad-platform sync (``ad_spend``), outcomes from the leads
an ad brought (``deals``), credited to the day the lead was created.  Both
sides are aggregated to one row per ad and day before they meet, so the hot
ad of a large tenant is pre-combined map-side and never lands whole in one
task.  Per ad there are at most ``retention + 1`` daily rows, which bounds
every per-ad window and collect below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, date_between, days_before, ts_on_days
from leadlens.functions.numeric import plain_ratio, whole_units
from leadlens.functions.text import creative_key, strip_unicode
from leadlens.operators.dedupe import once_per_key, once_per_row
from leadlens.operators.joins import broadcast_if_small

COUNTERS = ("spend", "conversations", "leads", "booked", "attended", "sales")


def ad_metadata(ad_spend: DataFrame) -> DataFrame:
    """One descriptive row per ad over its whole history.

    The first aggregation groups by ad, account, name and campaign and keeps
    only fixed-width buffers (dates), so it runs as a hash aggregate with
    map-side combining over the full history; the string minimum and maximums
    then run over the few name variants per ad.
    """
    spent = F.col("total_spent") > 0
    variants = ad_spend.groupBy("tenant", "source_id", "account_id", "ad_name",
                                "ad_campaign_name").agg(
        F.min(F.when(spent, F.col("date"))).alias("first_spend_day"),
        F.max(F.when(spent, F.col("date"))).alias("last_spend_day"))
    return variants.groupBy("tenant", "source_id").agg(
        F.min("account_id").alias("account_id"),
        F.max("ad_name").alias("ad_name"),
        F.max("ad_campaign_name").alias("campaign"),
        F.min("first_spend_day").alias("first_spend_day"),
        F.max("last_spend_day").alias("last_spend_day"),
    )


def ad_media_daily(ad_spend: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Spend (whole units, rounded after summing partial syncs) and conversations per ad-day."""
    s = ad_spend
    if start is not None or end is not None:
        s = s.filter(date_between("date", start, end))
    s = once_per_row(s)
    return s.groupBy("tenant", "source_id", F.col("date").alias("day")).agg(
        whole_units(F.sum(F.coalesce(F.col("total_spent"), F.lit(0)))).alias("spend"),
        F.sum(F.coalesce(F.col("started_messages"), F.lit(0))).cast("long").alias("conversations"),
    )


def ad_lead_cohorts(deals: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Leads per ad and creation day with their later bookings, attendances and sales."""
    d = deals.filter(F.col("facebook_source_id").isNotNull())
    if start is not None or end is not None:
        d = d.filter(ts_on_days("created_at", start, end))
    d = once_per_key(d.select(
        "deal_id", "tenant", F.col("facebook_source_id").alias("source_id"),
        F.to_date("created_at").alias("day"),
        F.col("customer_appointment_date").isNotNull().alias("is_booked"),
        C.attended("customer_appointment_status_id").alias("is_attended"),
        F.col("converted_at").isNotNull().alias("is_sale")), "deal_id")
    return d.groupBy("tenant", "source_id", "day").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("is_booked").alias("booked"),
        F.count_if("is_attended").alias("attended"), F.count_if("is_sale").alias("sales"))


def creative_keys(ad_spend: DataFrame) -> DataFrame:
    """Every distinct ad name with the base creative it shows."""
    names = ad_spend.select("ad_name").distinct()
    return names.select("ad_name", creative_key("ad_name").alias("creative_key"))


def ad_funnel_types(ad_spend: DataFrame) -> DataFrame:
    """Funnel of each ad (form, message, other) from its campaign name."""
    m = ad_metadata(ad_spend)
    return m.select("tenant", "source_id", "campaign", C.funnel_type("campaign").alias("funnel"))


def account_flags(ad_accounts: DataFrame, ad_spend: DataFrame, as_of=config.DEFAULT_AS_OF,
                  retention_days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """Per ad account: calibration flag, number of ads and spend over the retained days."""
    d = as_date(as_of)
    s = once_per_row(ad_spend)
    inside = date_between("date", days_before(d, retention_days), d)
    per = s.groupBy("account_id").agg(
        F.count_distinct("source_id").alias("ads"),
        F.sum(F.when(inside, F.coalesce(F.col("total_spent"), F.lit(0)))).alias("spend"))
    a = ad_accounts.select(
        "tenant", "account_id", strip_unicode("account_name").alias("account_name"),
        F.coalesce(F.col("is_calibrated"), F.lit(False)).alias("calibrated"))
    j = a.join(per, "account_id", "left")
    return j.select(
        "tenant", "account_id", "account_name", "calibrated",
        (~F.col("calibrated")).alias("limits_warning"),
        F.coalesce(F.col("ads"), F.lit(0)).cast("long").alias("ads"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("double").alias("spend"))


def known_accounts(ad_accounts: DataFrame, calibrated_only: bool = False) -> DataFrame:
    """Account ids of the ad accounts table (a fixed, small table)."""
    a = ad_accounts
    if calibrated_only:
        a = a.filter(F.coalesce(F.col("is_calibrated"), F.lit(False)))
    return a.select("account_id").distinct()


def ad_series(ad_spend: DataFrame, ad_accounts: DataFrame, deals: DataFrame,
              start: dt.date, end: dt.date, calibrated_only: bool = False,
              metadata: DataFrame | None = None) -> DataFrame:
    """Daily counters of the ads of known accounts over ``[start, end]``, with metadata.

    ``metadata`` is the kept table of all ads, if there is one; otherwise it is built
    from the whole history of ``ad_spend``.

    Media and lead rows are merged on (tenant, ad, day), zero-filled; lead rows
    of ads without metadata in a known account are dropped.
    """
    meta = ad_metadata(ad_spend) if metadata is None else metadata
    # The accounts table is a small dimension (a few hundred rows), broadcast
    # after a size check.
    meta = meta.join(broadcast_if_small(known_accounts(ad_accounts, calibrated_only)),
                     "account_id", "left_semi")
    zero = F.lit(0).cast("long")
    media = ad_media_daily(ad_spend, start, end).select(
        "tenant", "source_id", "day", "spend", "conversations",
        *[zero.alias(c) for c in ("leads", "booked", "attended", "sales")])
    cohorts = ad_lead_cohorts(deals, start, end).select(
        "tenant", "source_id", "day", zero.alias("spend"), zero.alias("conversations"),
        *[F.col(c).cast("long").alias(c) for c in ("leads", "booked", "attended", "sales")])
    days = media.unionByName(cohorts).groupBy("tenant", "source_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS])
    return days.join(meta, ["tenant", "source_id"], "inner")


def ad_daily(ad_spend: DataFrame, ad_accounts: DataFrame, deals: DataFrame,
             as_of=config.DEFAULT_AS_OF, retention_days: int = config.AD_RETENTION_DAYS,
             calibrated_only: bool = False, metadata: DataFrame | None = None) -> DataFrame:
    """The ad dataset for ``D``: six daily measures per active ad over the retained days."""
    d = as_date(as_of)
    base = days_before(d, retention_days)
    s = ad_series(ad_spend, ad_accounts, deals, base, d, calibrated_only, metadata)
    # At most retention + 1 rows per ad: a bounded window.
    active = F.max((F.col("spend") > 0) | (F.col("leads") > 0)).over(
        Window.partitionBy("tenant", "source_id"))
    s = s.withColumn("_active", active).filter("_active")
    return s.select(
        "tenant", "source_id", "account_id", "ad_name", "campaign",
        creative_key("ad_name").alias("creative_key"), "first_spend_day", "last_spend_day",
        "day", F.datediff("day", F.lit(base)).cast("int").alias("day_offset"), *COUNTERS)


DOCUMENT_META = ("tenant", "source_id", "account_id", "ad_name", "campaign", "creative_key",
                 "first_spend_day", "last_spend_day")


def ad_series_document(daily: DataFrame) -> DataFrame:
    """One record per ad: metadata and a sparse map from day offset to the six counters."""
    entry = F.struct(F.col("day_offset").alias("o"),
                     F.col("day_offset").cast("string").alias("k"),
                     F.array(*[F.col(c) for c in COUNTERS]).alias("v"))
    g = daily.groupBy(*DOCUMENT_META).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    # Entries sorted by offset make the map, and so the document, deterministic.
    pairs = F.transform("entries", lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v")))
    return g.select(*DOCUMENT_META, F.map_from_entries(pairs).alias("days"))


def unpack_series(document: DataFrame, base_day: dt.date) -> DataFrame:
    """Expand a packed ad record back into daily rows."""
    e = document.select(*DOCUMENT_META, F.explode("days").alias("k", "v"))
    return e.select(
        *DOCUMENT_META,
        F.date_add(F.lit(base_day), F.col("k").cast("int")).alias("day"),
        F.col("k").cast("int").alias("day_offset"),
        *[F.col("v")[i].alias(c) for i, c in enumerate(COUNTERS)])


def ad_revenue(daily: DataFrame, deals: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Revenue of the leads each ad brought in the matured window, against its spend."""
    d = as_date(as_of)
    ws = days_before(d, config.MATURED_WINDOW_START_LAG)
    we = days_before(d, config.MATURED_WINDOW_END_LAG)
    w = daily.filter(date_between("day", ws, we)).groupBy("tenant", "source_id").agg(
        F.sum("spend").alias("spend"), F.sum("sales").alias("sales"))
    w = w.filter((F.col("spend") > 0) | (F.col("sales") > 0))
    x = deals.filter(F.col("facebook_source_id").isNotNull() & F.col("converted_at").isNotNull()
                     & ts_on_days("created_at", ws, we))
    x = once_per_key(x.select("deal_id", "tenant", F.col("facebook_source_id").alias("source_id"),
                              F.coalesce("total_price", F.lit(0)).alias("price")), "deal_id")
    rev = x.groupBy("tenant", "source_id").agg(F.sum("price").alias("revenue"))
    j = w.join(rev, ["tenant", "source_id"], "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return j.select("tenant", "source_id", F.col("spend").cast("long").alias("spend"),
                    F.col("sales").cast("long").alias("sales"), revenue.alias("revenue"),
                    plain_ratio(revenue, "spend").alias("revenue_per_spend"))


def unknown_ad_leads(deals: DataFrame, ad_spend: DataFrame, as_of=config.DEFAULT_AS_OF,
                     retention_days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """Leads whose ad id no ad-spend row of their tenant knows.

    Leads are aggregated per (tenant, ad id) before the anti join, so a hot ad
    id is a single row on the join.
    """
    d = as_date(as_of)
    x = deals.filter(F.col("facebook_source_id").isNotNull()
                     & ts_on_days("created_at", days_before(d, retention_days), d))
    x = once_per_key(x.select("deal_id", "tenant", F.col("facebook_source_id").alias("source_id"),
                              "created_at"), "deal_id")
    per = x.groupBy("tenant", "source_id").agg(
        F.count(F.lit(1)).alias("leads"), F.to_date(F.min("created_at")).alias("first_day"),
        F.to_date(F.max("created_at")).alias("last_day"))
    known = ad_spend.select("tenant", "source_id").distinct()
    return per.join(known, ["tenant", "source_id"], "left_anti")


def approx_ad_reach(deals: DataFrame, as_of=config.DEFAULT_AS_OF,
                    retention_days: int = config.AD_RETENTION_DAYS,
                    relative_error: float = 0.02) -> DataFrame:
    """Leads (exact) and approximate distinct customers per ad over the retained days."""
    d = as_date(as_of)
    x = deals.filter(F.col("facebook_source_id").isNotNull()
                     & ts_on_days("created_at", days_before(d, retention_days), d))
    x = once_per_key(x.select("deal_id", "tenant", F.col("facebook_source_id").alias("source_id"),
                              "customer_id"), "deal_id")
    return x.groupBy("tenant", "source_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers"))


def funnel_type_monthly(daily: DataFrame) -> DataFrame:
    """Monthly spend, leads and costs per tenant and ad funnel type."""
    x = daily.select("tenant", "source_id", C.funnel_type("campaign").alias("funnel"),
                     F.trunc("day", "month").alias("month"), *COUNTERS)
    g = x.groupBy("tenant", "funnel", "month").agg(
        F.count_distinct(F.when(F.col("spend") > 0, F.col("source_id"))).alias("ads"),
        *[F.sum(c).cast("long").alias(c) for c in ("spend", "conversations", "leads",
                                                    "attended", "sales")])
    return g.select("tenant", "funnel", "month", "ads", "spend", "conversations", "leads",
                    "attended", "sales", plain_ratio("spend", "leads").alias("cpl"),
                    plain_ratio("spend", "attended").alias("cost_per_attended"))


def ad_account_daily(daily: DataFrame) -> DataFrame:
    """Daily spend, conversations and lead outcomes per ad account, for pacing charts."""
    g = daily.groupBy("tenant", "account_id", "day").agg(
        F.count_distinct(F.when(F.col("spend") > 0, F.col("source_id"))).alias("ads"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS])
    return g.select("tenant", "account_id", "day", "ads", *COUNTERS,
                    plain_ratio("spend", "leads").alias("cpl"),
                    plain_ratio("spend", "attended").alias("cost_per_attended"))
