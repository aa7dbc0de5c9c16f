"""Ad scorecards: window totals, rates, cost per attendance and a verdict per ad.

All scorecards are built from daily ad rows in one pass: each daily row is
expanded into the ranges (or as-of dates) it belongs to, with its measures
masked to zero where it only counts for recent spend, and one aggregation
then yields the per-ad sums for every range at once.  The rules applied to
the sums are column expressions (:func:`judge`), shared by the interactive
and the weekly profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.config import INTERACTIVE, WEEKLY, ScorecardProfile, VerdictRules
from leadlens.functions import classify as C
from leadlens.functions.dates import ad_presets, as_date, date_between, days_before
from leadlens.functions.labels import money_label, percent_label, plain_money_label
from leadlens.functions.numeric import plain_ratio, rate
from leadlens.operators.changes import changed_rows
from leadlens.operators.joins import broadcast_if_small

SUMMED = ("spend", "conversations", "leads", "booked", "attended", "sales")
AD_KEYS = ("tenant", "source_id", "account_id", "ad_name", "campaign", "first_spend_day")


def _recent(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return days_before(as_of, config.RECENT_SPEND_DAYS), as_of


def range_sums(daily: DataFrame, ranges: list[tuple[str, dt.date, dt.date]],
               as_of) -> DataFrame:
    """Per range and ad: the six measures over the range and spend over ``[D-7, D]``.

    ``ranges`` are (name, start, end) with inclusive bounds; the result has
    columns range, range_start, range_end, the ad keys and the sums.  Ads with
    no day in a range or in the recent days get no row for it.
    """
    d = as_date(as_of)
    rs, re_ = _recent(d)
    recent = date_between("day", rs, re_)
    entries = []
    for name, s, e in ranges:
        inside = date_between("day", s, e)
        entries.append(F.when(inside | recent, F.struct(
            F.lit(name).alias("range"), F.lit(s).alias("range_start"),
            F.lit(e).alias("range_end"),
            *[F.when(inside, F.col(c)).otherwise(0).alias(c) for c in SUMMED],
            F.when(recent, F.col("spend")).otherwise(0).alias("recent_spend"))))
    x = daily.select(*AD_KEYS, F.explode(F.filter(F.array(*entries), lambda v: v.isNotNull()))
                     .alias("r")).select(*AD_KEYS, "r.*")
    return x.groupBy("range", "range_start", "range_end", *AD_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in (*SUMMED, "recent_spend")])


def as_of_sums(series: DataFrame, as_ofs: list[dt.date],
               days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """Per as-of date and ad: matured-window sums and recent spend.

    ``series`` holds daily ad rows.  An ad has a row for an as-of date if it has one in the
    ``days`` up to it; the sums need no more than those of the matured window.
    """
    entries = []
    for a in as_ofs:
        needed = date_between("day", days_before(a, days), a)
        window = date_between("day", days_before(a, config.MATURED_WINDOW_START_LAG),
                              days_before(a, config.MATURED_WINDOW_END_LAG))
        recent = date_between("day", *_recent(a))
        entries.append(F.when(needed, F.struct(
            F.lit(a).alias("as_of"),
            *[F.when(window, F.col(c)).otherwise(0).alias(c) for c in SUMMED],
            F.when(recent, F.col("spend")).otherwise(0).alias("recent_spend"))))
    x = series.select(*AD_KEYS, F.explode(F.filter(F.array(*entries), lambda v: v.isNotNull()))
                      .alias("r")).select(*AD_KEYS, "r.*")
    return x.groupBy("as_of", *AD_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in (*SUMMED, "recent_spend")])


def judge(sums: DataFrame, profile: ScorecardProfile, as_of: Column,
          funnel: Column | None = None, rules: VerdictRules = VerdictRules()) -> DataFrame:
    """Rates, cost per attendance and the verdict for per-ad (or per-creative) sums."""
    he = profile.half_even
    funnel = C.funnel_type("campaign") if funnel is None else funnel
    s = sums.withColumn("funnel", funnel)
    cov_ok = F.col("conversations") > 0
    if profile.coverage_message_only:
        cov_ok = cov_ok & (F.col("funnel") == "message")
    s = s.select(
        "*",
        F.coalesce(F.datediff(as_of, F.col("first_spend_day")), F.lit(0)).cast("int")
        .alias("age_days"),
        rate("booked", "leads", half_even=he).alias("booked_pct"),
        rate("attended", "booked", half_even=he).alias("attended_pct"),
        F.when(cov_ok, rate("leads", "conversations", half_even=he)).alias("coverage"),
        F.when((F.col("spend") > 0) & (F.col("leads") > 0),
               rate("spend", "leads", factor=1, scale=1, half_even=he)).alias("cpl"),
        F.when((F.col("spend") > 0) & (F.col("attended") > 0),
               rate("spend", "attended", factor=1, scale=0, half_even=he)).alias("cost"),
    )
    v = C.verdict("spend", "attended", "leads", "age_days", "coverage", "conversations", "cost",
                  rules)
    return s.withColumn("_v", v).select("*", "_v.colour", "_v.action").drop("_v")


SCORECARD_COLUMNS = (
    "tenant", "source_id", "account_id", "ad_name", "campaign", "funnel", "spend",
    "recent_spend", "conversations", "leads", "booked", "attended", "sales", "booked_pct",
    "attended_pct", "coverage", "cpl", "cost", "age_days", "colour", "action")


def _filter_ads(sums: DataFrame, account: str | None, funnel: str | None) -> DataFrame:
    if account is not None:
        sums = sums.filter(F.col("account_id") == account)
    if funnel is not None:
        sums = sums.filter(C.funnel_type("campaign") == funnel)
    return sums


def _interactive_rows(sums: DataFrame, min_spend: int) -> DataFrame:
    s = sums.filter(F.col("spend") > 0)
    return s.filter((F.col("spend") >= min_spend) | (F.col("leads") > 0))


def scorecards(daily: DataFrame, ranges, as_of, account: str | None = None,
               funnel: str | None = None, min_spend: int = 100) -> DataFrame:
    """Interactive scorecard rows for several ranges at once (column ``range``)."""
    d = as_date(as_of)
    sums = _filter_ads(range_sums(daily, ranges, d), account, funnel)
    j = judge(_interactive_rows(sums, min_spend), INTERACTIVE, F.lit(d))
    return j.select("range", "range_start", "range_end", *SCORECARD_COLUMNS)


def scorecard(daily: DataFrame, as_of=config.DEFAULT_AS_OF, start=None, end=None,
              account: str | None = None, funnel: str | None = None,
              min_spend: int = 100) -> DataFrame:
    """Judge each ad over any date range (default the matured window)."""
    d = as_date(as_of)
    s = as_date(start) if start is not None else days_before(d, config.MATURED_WINDOW_START_LAG)
    e = as_date(end) if end is not None else days_before(d, config.MATURED_WINDOW_END_LAG)
    return scorecards(daily, [("range", s, e)], d, account, funnel, min_spend).select(
        *SCORECARD_COLUMNS)


CREATIVE_COLUMNS = (
    "tenant", "creative_key", "instances", "account_id", "ad_name", "campaign", "funnel",
    "spend", "recent_spend", "conversations", "leads", "booked", "attended", "sales",
    "coverage", "cpl", "cost", "age_days", "colour", "action")


def creative_scorecard(daily: DataFrame, as_of=config.DEFAULT_AS_OF, start=None, end=None,
                       account: str | None = None, funnel: str | None = None,
                       min_spend: int = 100) -> DataFrame:
    """Scorecard judged per creative: copies across ads and accounts are summed first."""
    d = as_date(as_of)
    s = as_date(start) if start is not None else days_before(d, config.MATURED_WINDOW_START_LAG)
    e = as_date(end) if end is not None else days_before(d, config.MATURED_WINDOW_END_LAG)
    per_ad = _creative_ad_sums(daily, s, e, d)
    per_ad = _filter_ads(per_ad, account, funnel).filter(F.col("spend") > 0)
    per_ad = per_ad.withColumn("ad_funnel", C.funnel_type("campaign"))
    label = F.struct("account_id", "ad_name", "campaign")
    g = per_ad.groupBy("tenant", "creative_key").agg(
        F.count(F.lit(1)).alias("instances"),
        F.min_by(label, "source_id").alias("label"),
        F.min("first_spend_day").alias("first_spend_day"),
        F.min("ad_funnel").alias("_fmin"), F.max("ad_funnel").alias("_fmax"),
        *[F.sum(c).cast("long").alias(c) for c in (*SUMMED, "recent_spend")])
    g = g.select("*", "label.*").drop("label")
    mixed = F.when(F.col("_fmin") == F.col("_fmax"), F.col("_fmin")).otherwise(F.lit("mixed"))
    g = g.filter((F.col("spend") >= min_spend) | (F.col("leads") > 0))
    return judge(g, INTERACTIVE, F.lit(d), funnel=mixed).select(*CREATIVE_COLUMNS)


def _creative_ad_sums(daily: DataFrame, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    keys = (*AD_KEYS, "creative_key")
    rs, re_ = _recent(as_of)
    inside = date_between("day", start, end)
    recent = date_between("day", rs, re_)
    x = daily.filter(inside | recent)
    return x.groupBy(*keys).agg(
        *[F.sum(F.when(inside, F.col(c)).otherwise(0)).cast("long").alias(c) for c in SUMMED],
        F.sum(F.when(recent, F.col("spend")).otherwise(0)).cast("long").alias("recent_spend"))


WEEKLY_COLUMNS = (
    "tenant", "account_id", "source_id", "ad_name", "campaign", "spend", "recent_spend",
    "leads", "booked_pct", "attended_pct", "attended", "sales", "cost", "cpl", "coverage",
    "age_days", "colour", "action")


def weekly_scorecards(series: DataFrame, as_ofs: list[dt.date]) -> DataFrame:
    """Weekly verdict lists for several as-of dates (column ``as_of``).

    ``series`` must hold the daily rows of calibrated accounts' ads from the start of
    the earliest matured window on.
    """
    # Ads without spend in the sums are not judged, so older days are left out.
    sums = as_of_sums(series, as_ofs, config.MATURED_WINDOW_START_LAG)
    sums = sums.filter((F.col("recent_spend") > config.WEEKLY_RECENT_SPEND_ABOVE)
                       | (F.col("spend") > config.WEEKLY_WINDOW_SPEND_ABOVE))
    return judge(sums, WEEKLY, F.col("as_of")).select("as_of", *WEEKLY_COLUMNS)


def weekly_from_daily(daily: DataFrame, ad_accounts: DataFrame, as_of) -> DataFrame:
    """The weekly verdict list for ``D`` from the ad dataset of ``D``.

    The ad dataset already holds the active ads; only calibrated accounts'
    ads are judged (the accounts table is a small dimension, broadcast after a
    size check).
    """
    d = as_date(as_of)
    cal = ad_accounts.filter(F.coalesce(F.col("is_calibrated"), F.lit(False))).select(
        "account_id").distinct()
    ads = daily.join(broadcast_if_small(cal), "account_id", "left_semi")
    return weekly_scorecards(ads, [d]).drop("as_of")


def scorecard_summary(card: DataFrame, colour: str | None = None) -> DataFrame:
    """Verdict counts per tenant and totals over the rows of an optional colour."""
    pick = F.lit(True) if colour is None else (F.col("colour") == colour)
    counts = [F.count_if(F.col("colour") == c).alias(c)
              for c in ("green", "yellow", "red", "tracking", "learning")]
    sums = [F.coalesce(F.sum(F.when(pick, F.col(c))), F.lit(0)).cast("long").alias(c)
            for c in ("spend", "attended", "sales", "leads")]
    g = card.groupBy("tenant").agg(*counts, F.count_if(pick).alias("ads"), *sums)
    return g.select("tenant", "green", "yellow", "red", "tracking", "learning", "ads", "spend",
                    "attended", "sales", "leads",
                    plain_ratio("spend", "attended").alias("mean_cost"))


SORT_KEYS = ("spend", "cost", "leads", "attended", "coverage", "cpl", "recent_spend", "sales")


def scorecard_order(card: DataFrame, sort_key: str = "spend",
                    direction: str = "desc") -> DataFrame:
    """Position of each row under a sort key and direction, with the verdict tie order.

    The window runs over one tenant's judged ads, an aggregated set.
    """
    if sort_key not in SORT_KEYS:
        raise ValueError(f"sort_key must be one of {SORT_KEYS}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    v = F.col(sort_key).cast("double")
    if sort_key == "cost":
        v = F.coalesce(v, F.lit(float("inf")))
    elif sort_key in ("coverage", "cpl"):
        v = F.coalesce(v, F.lit(-1.0))
    key = v.desc() if direction == "desc" else v.asc()
    w = Window.partitionBy("tenant").orderBy(key, C.colour_rank("colour").asc(),
                                             F.col("source_id").asc())
    return card.select("tenant", "source_id", F.row_number().over(w).cast("int").alias("position"))


def scorecard_labels(card: DataFrame) -> DataFrame:
    """Display labels of scorecard rows in the clinics' local format."""
    names = F.create_map(*[x for k, v in C.VERDICT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return card.select(
        "tenant", "source_id",
        money_label("spend").alias("spend_label"),
        F.when(F.col("recent_spend") == 0, F.lit("—")).otherwise(money_label("recent_spend"))
        .alias("recent_label"),
        money_label("cost").alias("cost_label"),
        plain_money_label("cpl").alias("cpl_label"),
        percent_label("coverage").alias("coverage_label"),
        percent_label("attended_pct").alias("attended_pct_label"),
        F.element_at(names, F.col("colour")).alias("verdict_label"))


def scorecard_presets(daily: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Scorecard totals and verdict counts per tenant for every preset range."""
    d = as_date(as_of)
    rows = scorecards(daily, ad_presets(d), d)
    g = rows.groupBy("tenant", F.col("range").alias("preset"), F.col("range_start"),
                     F.col("range_end")).agg(
        F.count(F.lit(1)).alias("ads"),
        *[F.sum(c).cast("long").alias(c) for c in ("spend", "leads", "attended", "sales")],
        *[F.count_if(F.col("colour") == c).alias(c)
          for c in ("green", "yellow", "red", "tracking", "learning")])
    return g


def red_week_streaks(backfill: DataFrame, as_of=config.DEFAULT_AS_OF, weeks: int = 13) -> DataFrame:
    """Ads red for consecutive weekly as-of dates ending at ``D``; two or more pause."""
    d = as_date(as_of)
    k = (F.datediff(F.lit(d), F.col("as_of")) / 7).cast("int")
    g = backfill.groupBy("tenant", "source_id").agg(
        F.max(F.col("as_of") == F.lit(d)).alias("current"),
        F.collect_set(F.when(F.col("colour") == "red", k)).alias("reds"))
    streak = F.array_position(
        F.transform(F.sequence(F.lit(0), F.lit(weeks)), lambda i: F.array_contains("reds", i)),
        F.lit(False)) - 1
    g = g.filter("current").select("tenant", "source_id", streak.cast("int").alias("red_weeks"))
    return g.withColumn("pause", F.col("red_weeks") >= 2)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ads added, removed or changed between two weekly scorecards."""
    compared = ("colour", "action", "spend", "leads", "attended", "sales", "cost", "cpl",
                "coverage")
    c = changed_rows(old, new, ("tenant", "source_id"), compared)
    return c.select("tenant", "source_id", "change", F.col("old_colour"), F.col("new_colour"))


def weekly_summary(accounts: DataFrame, weekly: DataFrame, regression: DataFrame,
                   as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Weekly headline per calibrated account with its tenant's coverage alert."""
    d = as_date(as_of)
    acc = accounts.filter(F.coalesce(F.col("is_calibrated"), F.lit(False))).select(
        "tenant", "account_id")
    per = weekly.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ads"),
        *[F.sum(c).alias(c) for c in ("spend", "attended", "sales")])
    reg = regression.select("tenant", F.col("recent_pct").alias("recent_coverage"),
                            F.col("previous_pct").alias("previous_coverage"), "alert")
    j = acc.join(per, "account_id", "left").join(reg, "tenant", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select(
        "tenant", "account_id",
        F.lit(days_before(d, config.MATURED_WINDOW_START_LAG)).alias("window_start"),
        F.lit(days_before(d, config.MATURED_WINDOW_END_LAG)).alias("window_end"),
        z("ads"), z("spend"), z("attended"), z("sales"), "recent_coverage",
        "previous_coverage", F.coalesce(F.col("alert"), F.lit(False)).alias("alert"))
