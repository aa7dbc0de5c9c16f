"""Every report as a function of a Spark session and a folder of raw tables.

Each function reads the tables it needs from ``folder`` (one Parquet file or
folder per table, named after the table), runs the plan from
``leadlens.plans`` and returns a lazy DataFrame.  Reports whose job is also to
write a table publish a new version of it under the output folder (see
:mod:`leadlens.sources.store`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions.dates import as_date, days_before
from leadlens.plans import actions as AC
from leadlens.plans import ads as A
from leadlens.plans import coverage as CV
from leadlens.plans import deals as DL
from leadlens.plans import funnel as FN
from leadlens.plans import overview as OV
from leadlens.plans import quality as QA
from leadlens.plans import refresh as RF
from leadlens.plans import revenue as RV
from leadlens.plans import scorecard as SC
from leadlens.plans import team as TM
from leadlens.sources import store
from leadlens.sources.deliveries import deliver
from leadlens.sources.tables import Lake

D0 = config.DEFAULT_AS_OF


def _publish(spark: SparkSession, df: DataFrame, name: str, as_of, out: str | None,
             folder: str) -> DataFrame:
    root = store.output_root(spark, out, folder)
    base = f"{root}/tables/{name}/as_of={as_date(as_of).isoformat()}"
    store.publish_table(df, base)
    return store.read_table_version(spark, base)


# Funnel -------------------------------------------------------------------

def evaluation_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Every appointment classified: quoted evaluation or not, its product, attended or missed."""
    return FN.evaluation_appointments(Lake.of(spark, folder).appointments)


def deal_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each converted deal with the products of its customer's evaluations that day."""
    lake = Lake.of(spark, folder)
    return FN.deal_products(lake.deals, lake.appointments)


def daily_funnel_frame(spark: SparkSession, folder: str, as_of=D0,
                       lookback_days: int = config.FUNNEL_LOOKBACK_DAYS) -> DataFrame:
    """Daily evaluation-to-sale funnel per tenant and product over [D - lookback, D]."""
    lake = Lake.of(spark, folder)
    return FN.daily_funnel(lake.appointments, lake.deals, as_of, lookback_days)


def daily_funnel(spark: SparkSession, folder: str, as_of=D0,
                 lookback_days: int = config.FUNNEL_LOOKBACK_DAYS,
                 out: str | None = None) -> DataFrame:
    """Daily funnel for ``D``, published as the funnel table of ``D``."""
    df = daily_funnel_frame(spark, folder, as_of, lookback_days)
    return _publish(spark, df, "daily_funnel", as_of, out, folder)


def funnel_incremental_refresh(spark: SparkSession, folder: str, as_of=D0,
                               out: str | None = None) -> DataFrame:
    """The published daily funnel after the deal change feed, redoing only the days it touches."""
    return RF.funnel_incremental_refresh(spark, folder, as_of, out)


def funnel_labels(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Display labels of the daily funnel: weekday and date, rates, ticket and revenue."""
    return FN.funnel_labels(daily_funnel_frame(spark, folder, as_of))


def _funnel_exact(spark, folder, as_of):
    lake = Lake.of(spark, folder)
    return FN.daily_funnel_exact(lake.appointments, lake.deals, as_of)


def funnel_kpis(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                product: str = "all") -> DataFrame:
    """Headline funnel totals and rates per tenant for a range (default D-90..D) and product."""
    s, e = FN._default_range(as_of, start, end)
    return FN.funnel_kpis(_funnel_exact(spark, folder, as_of), s, e, product)


def product_summary(spark: SparkSession, folder: str, as_of=D0, start=None,
                    end=None) -> DataFrame:
    """Funnel totals of the four named products per tenant, zero-filled."""
    s, e = FN._default_range(as_of, start, end)
    return FN.product_summary(_funnel_exact(spark, folder, as_of), s, e)


def funnel_rollup(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                  product: str = "all") -> DataFrame:
    """Funnel detail with day, week-of-month and whole-range subtotals per tenant."""
    s, e = FN._default_range(as_of, start, end)
    return FN.funnel_rollup(_funnel_exact(spark, folder, as_of), s, e, product)


def revenue_by_product(spark: SparkSession, folder: str, as_of=D0, start=None,
                       end=None) -> DataFrame:
    """Daily revenue per tenant with one whole-unit column per product, for a chart."""
    s, e = FN._default_range(as_of, start, end)
    return FN.revenue_by_product(_funnel_exact(spark, folder, as_of), s, e)


def funnel_stages(spark: SparkSession, folder: str, as_of=D0, start=None,
                  end=None) -> DataFrame:
    """Evaluations, attendances and closings per tenant as shares of evaluations (no 'Outros')."""
    s, e = FN._default_range(as_of, start, end)
    return FN.funnel_stages(_funnel_exact(spark, folder, as_of), s, e)


def funnel_period_totals(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Funnel totals per tenant for every named calendar period around D, in one pass."""
    lake = Lake.of(spark, folder)
    return FN.funnel_period_totals(lake.appointments, lake.deals, as_of)


def funnel_date_bounds(spark: SparkSession, folder: str, as_of=D0, start=None,
                       end=None) -> DataFrame:
    """First and last funnel day per tenant and a requested range clamped to them."""
    s, e = FN._default_range(as_of, start, end)
    return FN.funnel_date_bounds(_funnel_exact(spark, folder, as_of), s, e)


def service_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every service name per tenant with how the evaluation and product rules read it."""
    return FN.service_name_audit(Lake.of(spark, folder).appointments)


def funnel_as_of(spark: SparkSession, folder: str,
                 moment: dt.datetime = dt.datetime(2026, 6, 30, 23, 59, 59)) -> DataFrame:
    """The daily funnel as known at ``moment`` (default: the end of June 2026)."""
    lake = Lake.of(spark, folder)
    return DL.funnel_as_of(lake.appointments, lake.deals, lake.deal_updates, moment,
                           appointment_changes=lake.appointment_changes)


# Coverage -----------------------------------------------------------------

def coverage_daily_frame(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Leads, tracked leads and coverage per tenant and creation day over [D-30, D]."""
    return CV.coverage_daily(Lake.of(spark, folder).deals, as_of)


def coverage_daily(spark: SparkSession, folder: str, as_of=D0,
                   out: str | None = None) -> DataFrame:
    """Daily coverage for ``D``, published as the coverage table of ``D``."""
    return _publish(spark, coverage_daily_frame(spark, folder, as_of), "coverage_daily",
                    as_of, out, folder)


def coverage_monthly(spark: SparkSession, folder: str, as_of=D0,
                     start=config.COVERAGE_YEAR_START) -> DataFrame:
    """Monthly tracking coverage per tenant from the start of the year to D."""
    return CV.coverage_monthly(Lake.of(spark, folder).deals, as_of, start)


def loss_causes(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Untracked leads of the last 30 days by likely cause, with each cause's share."""
    return CV.loss_causes(Lake.of(spark, folder).deals, as_of)


def coverage_kpis(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Coverage headline per tenant: recent complete week, whole window, latest month, year."""
    deals = Lake.of(spark, folder).deals
    return CV.coverage_kpis(CV.coverage_daily(deals, as_of), CV.coverage_monthly(deals, as_of))


def coverage_document(spark: SparkSession, folder: str, as_of=D0, out: str | None = None) -> DataFrame:
    """Per tenant the daily and monthly coverage and the loss causes, published as a document."""
    from leadlens.plans import documents as DOC
    rows = CV.coverage_document(Lake.of(spark, folder).deals, as_of)
    pub = DOC.publish_report(rows, "coverage_by_tenant", as_of, config.COVERAGE_YEAR_START, as_of,
                             store.output_root(spark, out, folder))
    return DOC.read_report(spark, pub.path, rows.schema)


def coverage_regression(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Coverage of the last eight days against the week before, with a drop alert."""
    return CV.coverage_regression(Lake.of(spark, folder).deals, as_of)


def coverage_breaks(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """First day of a sharp, lasting coverage drop per tenant (a broken integration)."""
    return CV.coverage_breaks(Lake.of(spark, folder).deals, as_of)


# Ads ----------------------------------------------------------------------

def ad_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One descriptive row per ad over its whole history: account, names, spend days."""
    return A.ad_metadata(Lake.of(spark, folder).ad_spend)


def ad_media_daily(spark: SparkSession, folder: str, as_of=D0,
                   retention_days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """Spend (whole units) and started conversations per ad and day over the retained days."""
    d = as_date(as_of)
    return A.ad_media_daily(Lake.of(spark, folder).ad_spend, days_before(d, retention_days), d)


def ad_lead_cohorts(spark: SparkSession, folder: str, as_of=D0,
                    retention_days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """Leads per ad and creation day with their later bookings, attendances and sales."""
    d = as_date(as_of)
    return A.ad_lead_cohorts(Lake.of(spark, folder).deals, days_before(d, retention_days), d)


def creative_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ad name mapped to the base creative it shows."""
    return A.creative_keys(Lake.of(spark, folder).ad_spend)


def ad_funnel_types(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel type (form, message, other) of each ad from its campaign name."""
    return A.ad_funnel_types(Lake.of(spark, folder).ad_spend)


def account_flags(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Per ad account: calibration of the cost limits, number of ads and recent spend."""
    lake = Lake.of(spark, folder)
    return A.account_flags(lake.ad_accounts, lake.ad_spend, as_of)


def ad_daily_frame(spark: SparkSession, folder: str, as_of=D0,
                   retention_days: int = config.AD_RETENTION_DAYS) -> DataFrame:
    """The ad dataset for D: six daily measures per active ad with metadata and creative."""
    lake = Lake.of(spark, folder)
    return A.ad_daily(lake.ad_spend, lake.ad_accounts, lake.deals, as_of, retention_days,
                      metadata=RF.kept_ad_metadata(spark, lake))


def ad_metadata_refresh(spark: SparkSession, folder: str, since: dt.datetime = config.AD_SYNC_SINCE,
                        out: str | None = None) -> DataFrame:
    """The kept table of all ads brought up to date from the newest sync, with each ad's change."""
    return RF.ad_metadata_refresh(spark, folder, since, out)


def ad_daily(spark: SparkSession, folder: str, as_of=D0, out: str | None = None) -> DataFrame:
    """The ad dataset for ``D``, published as the ad dataset table of ``D``."""
    return _publish(spark, ad_daily_frame(spark, folder, as_of), "ad_daily", as_of, out,
                    folder)


def ad_series_document(spark: SparkSession, folder: str, as_of=D0,
                       out: str | None = None) -> DataFrame:
    """The packed ad dataset, published as a document with its header."""
    from leadlens.plans import documents as DOC
    lake = Lake.of(spark, folder)
    doc = A.ad_series_document(ad_daily_frame(spark, folder, as_of))
    DOC.publish_ad_dataset(doc, lake.ad_accounts, as_of, store.output_root(spark, out, folder))
    return doc


def ad_series_roundtrip(spark: SparkSession, folder: str, as_of=D0,
                        out: str | None = None) -> DataFrame:
    """The packed ad dataset written as a document and read back into daily rows."""
    from leadlens.plans import documents as DOC
    lake = Lake.of(spark, folder)
    doc = A.ad_series_document(ad_daily_frame(spark, folder, as_of))
    root = store.output_root(spark, out, folder)
    pub = DOC.publish_ad_dataset(doc, lake.ad_accounts, as_of, root)
    back = DOC.read_ad_dataset(spark, pub.path)
    rows = A.unpack_series(back, days_before(as_date(as_of), config.AD_RETENTION_DAYS))
    return rows.select("tenant", "source_id", "ad_name", "day", *A.COUNTERS)


def ad_revenue(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Revenue of the leads each ad brought in the matured window, against its spend."""
    return A.ad_revenue(ad_daily_frame(spark, folder, as_of), Lake.of(spark, folder).deals, as_of)


def unknown_ad_leads(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Leads whose ad id no ad-spend row of their tenant knows (dropped by the scorecard)."""
    lake = Lake.of(spark, folder)
    return A.unknown_ad_leads(lake.deals, lake.ad_spend, as_of)


def approx_ad_reach(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Leads (exact) and approximate distinct customers per ad over the retained days."""
    return A.approx_ad_reach(Lake.of(spark, folder).deals, as_of)


def ad_account_daily(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Daily spend, conversations and lead outcomes per ad account over the retained days."""
    return A.ad_account_daily(ad_daily_frame(spark, folder, as_of))


def funnel_type_monthly(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Monthly spend, leads and costs per tenant and ad funnel type."""
    return A.funnel_type_monthly(ad_daily_frame(spark, folder, as_of))


# Scorecards ---------------------------------------------------------------

def _judged_days(spark: SparkSession, folder: str, as_of, start) -> DataFrame:
    """The ad dataset from the start of the judged range or the recent days on.

    A judged ad spent in its range, so the earlier days can't change which ads count.
    """
    d = as_date(as_of)
    first = as_date(start) if start is not None else days_before(d, config.MATURED_WINDOW_START_LAG)
    needed = max((d - first).days, config.RECENT_SPEND_DAYS)
    return ad_daily_frame(spark, folder, d, min(needed, config.AD_RETENTION_DAYS))


def scorecard(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
              account: str | None = None, funnel: str | None = None,
              min_spend: int = 100) -> DataFrame:
    """Per-ad totals, rates, cost per attendance and verdict over any range (default matured)."""
    return SC.scorecard(_judged_days(spark, folder, as_of, start), as_of, start, end, account,
                        funnel, min_spend)


def creative_scorecard(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                       account: str | None = None, funnel: str | None = None,
                       min_spend: int = 100) -> DataFrame:
    """The scorecard judged per creative, copies across ads and accounts summed first."""
    return SC.creative_scorecard(_judged_days(spark, folder, as_of, start), as_of, start, end,
                                 account, funnel, min_spend)


def scorecard_summary(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                      account: str | None = None, funnel: str | None = None,
                      min_spend: int = 100, colour: str | None = None) -> DataFrame:
    """Verdict counts per tenant and totals over the ads of an optional colour."""
    card = scorecard(spark, folder, as_of, start, end, account, funnel, min_spend)
    return SC.scorecard_summary(card, colour)


def scorecard_order(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                    account: str | None = None, funnel: str | None = None,
                    min_spend: int = 100, sort_key: str = "spend",
                    direction: str = "desc") -> DataFrame:
    """Position of each scorecard row under a sort key and direction."""
    card = scorecard(spark, folder, as_of, start, end, account, funnel, min_spend)
    return SC.scorecard_order(card, sort_key, direction)


def scorecard_labels(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                     account: str | None = None, funnel: str | None = None,
                     min_spend: int = 100) -> DataFrame:
    """Display labels of scorecard rows in the clinics' local format."""
    card = scorecard(spark, folder, as_of, start, end, account, funnel, min_spend)
    return SC.scorecard_labels(card)


def scorecard_presets(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Scorecard totals and verdict counts per tenant for every preset range, in one pass."""
    return SC.scorecard_presets(ad_daily_frame(spark, folder, as_of), as_of)


def _weekly(spark: SparkSession, folder: str, as_ofs: list[dt.date]) -> DataFrame:
    lake = Lake.of(spark, folder)
    first = days_before(min(as_ofs), config.MATURED_WINDOW_START_LAG)
    series = A.ad_series(lake.ad_spend, lake.ad_accounts, lake.deals, first, max(as_ofs),
                         calibrated_only=True, metadata=RF.kept_ad_metadata(spark, lake))
    return SC.weekly_scorecards(series, as_ofs)


def weekly_scorecard(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """The weekly verdict list of calibrated accounts' ads over the matured window."""
    return _weekly(spark, folder, [as_date(as_of)]).drop("as_of")


def scorecard_backfill(spark: SparkSession, folder: str, as_of=D0, weeks: int = 13) -> DataFrame:
    """The weekly verdict list recomputed for the last 13 weekly as-of dates, in one pass."""
    d = as_date(as_of)
    w = _weekly(spark, folder, [days_before(d, 7 * k) for k in range(weeks)])
    return w.select("as_of", "tenant", "account_id", "source_id", "spend", "attended", "cost",
                    "colour", "action")


def ad_budget_moves(spark: SparkSession, folder: str, as_of=D0, out: str | None = None) -> DataFrame:
    """The weekly verdicts as budget changes per ad, each added once to the action log."""
    moves = AC.ad_budget_moves(weekly_scorecard(spark, folder, as_of), red_week_streaks(spark, folder, as_of))
    log = f"{store.output_root(spark, out, folder)}/deliveries/budget_moves"
    deliver(moves.withColumn("as_of", F.lit(as_date(as_of))), log, ["as_of", "tenant", "source_id"])
    return moves


def red_week_streaks(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Ads red for consecutive weeks up to D; two or more weeks means pause."""
    return SC.red_week_streaks(scorecard_backfill(spark, folder, as_of), as_of)


def report_changes(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Ads added, removed or changed in the weekly scorecard since the week before."""
    d = as_date(as_of)
    both = _weekly(spark, folder, [days_before(d, 7), d])
    old = both.filter(F.col("as_of") == F.lit(days_before(d, 7)))
    new = both.filter(F.col("as_of") == F.lit(d))
    return SC.report_changes(old, new)


def weekly_summary(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Weekly headline per calibrated account with its tenant's coverage alert."""
    lake = Lake.of(spark, folder)
    return SC.weekly_summary(lake.ad_accounts, weekly_scorecard(spark, folder, as_of),
                             CV.coverage_regression(lake.deals, as_of), as_of)


# Customers and revenue -----------------------------------------------------

def offline_conversions(spark: SparkSession, folder: str, as_of=D0, start=None, end=None,
                        out: str | None = None) -> DataFrame:
    """Attendances and sales of tracked leads; those not delivered before go to the ad platform."""
    d = as_date(as_of)
    rows = AC.offline_conversions(Lake.of(spark, folder).deals,
                                  days_before(d, AC.CONVERSION_DAYS) if start is None else start,
                                  d if end is None else end)
    deliver(rows, f"{store.output_root(spark, out, folder)}/deliveries/conversions", ["deal_id", "event"])
    return rows


def no_show_recovery(spark: SparkSession, folder: str, as_of=D0, days: int = AC.RECOVERY_DAYS) -> DataFrame:
    """Customers to call: they missed an evaluation and have neither returned, rebooked nor bought."""
    lake = Lake.of(spark, folder)
    return AC.no_show_recovery(lake.appointments, lake.crm_orders, as_of, days)


def revenue_reconciliation(spark: SparkSession, folder: str, as_of=D0, start=config.TEAM_START) -> DataFrame:
    """Every deal and every order of the range, and how it stands in the other ledger."""
    lake = Lake.of(spark, folder)
    return RV.revenue_reconciliation(lake.deals, lake.appointments, lake.crm_orders, start, as_of)


def acquisition_value(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Order revenue of new customers by months since their first lead and by its origin."""
    lake = Lake.of(spark, folder)
    return RV.acquisition_value(lake.deals, lake.crm_orders, as_of)


# Team ---------------------------------------------------------------------

def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that count as sales, with the seller name cleaned."""
    return TM.valid_orders(Lake.of(spark, folder).crm_orders)


def seller_monthly(spark: SparkSession, folder: str, as_of=D0,
                   start=config.TEAM_START) -> DataFrame:
    """Monthly orders, revenue and customers per seller reaching the revenue floor."""
    return TM.seller_monthly(Lake.of(spark, folder).crm_orders, as_of, start)


def sdr_monthly(spark: SparkSession, folder: str, as_of=D0, start=config.TEAM_START) -> DataFrame:
    """Monthly leads and outcomes per lead qualifier, by month of lead creation."""
    return TM.sdr_monthly(Lake.of(spark, folder).deals, as_of, start)


def evaluator_monthly(spark: SparkSession, folder: str, as_of=D0,
                      start=config.TEAM_START) -> DataFrame:
    """Monthly evaluations, attendances, conversions and revenue per evaluator."""
    lake = Lake.of(spark, folder)
    return TM.evaluator_monthly(lake.appointments, lake.crm_orders, as_of, start)


def _month_range(as_of, start, end):
    """Default leaderboard range: the 90 days up to ``D``, from the team start at the earliest."""
    d = as_date(as_of)
    default_start = max(days_before(d, config.LEADERBOARD_DAYS - 1), config.TEAM_START)
    return (as_date(start) if start is not None else default_start,
            as_date(end) if end is not None else d)


def seller_leaderboard(spark: SparkSession, folder: str, as_of=D0, start=None,
                       end=None) -> DataFrame:
    """Ranked sellers per tenant for a range of months, with a total row."""
    s, e = _month_range(as_of, start, end)
    return TM.seller_leaderboard(seller_monthly(spark, folder, as_of), s, e)


def sdr_leaderboard(spark: SparkSession, folder: str, as_of=D0, start=None,
                    end=None) -> DataFrame:
    """Ranked lead qualifiers per tenant for a range of months, with a total row."""
    s, e = _month_range(as_of, start, end)
    return TM.sdr_leaderboard(sdr_monthly(spark, folder, as_of), s, e)


def evaluator_leaderboard(spark: SparkSession, folder: str, as_of=D0, start=None,
                          end=None) -> DataFrame:
    """Ranked evaluators per tenant for a range of months, with a total row."""
    s, e = _month_range(as_of, start, end)
    return TM.evaluator_leaderboard(evaluator_monthly(spark, folder, as_of), s, e)


def team_document_frame(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """Team report rows: per tenant and role, each kept person's monthly figures."""
    lake = Lake.of(spark, folder)
    return TM.team_document(TM.seller_monthly(lake.crm_orders, as_of),
                            TM.sdr_monthly(lake.deals, as_of),
                            TM.evaluator_monthly(lake.appointments, lake.crm_orders, as_of))


def team_document(spark: SparkSession, folder: str, as_of=D0,
                  out: str | None = None) -> DataFrame:
    """Team report rows, published as the team document of ``D``."""
    from leadlens.plans import documents as DOC
    rows = team_document_frame(spark, folder, as_of)
    DOC.publish_report(rows, "team", as_of, config.TEAM_START, as_of,
                       store.output_root(spark, out, folder))
    return rows


def staff_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose raw names differ only in surrounding white space."""
    lake = Lake.of(spark, folder)
    return TM.staff_name_variants(lake.deals, lake.appointments, lake.crm_orders)


def approx_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per seller and month over all valid orders."""
    return TM.approx_customers_monthly(Lake.of(spark, folder).crm_orders)


# Change feed --------------------------------------------------------------

def deal_merge_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Deals after applying the change feed: latest version wins, deletes remove."""
    lake = Lake.of(spark, folder)
    return DL.deal_merge(lake.deals, lake.deal_updates)


def deal_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merged deals, published as the new version of the deals table if they changed.

    Reports read the merged table through ``lake.replacing(deals=...)``.
    """
    base = f"{store.output_root(spark, out, folder)}/tables/deals"
    store.publish_table(deal_merge_frame(spark, folder), base, only_if_changed=True)
    return store.read_table_version(spark, base)


def deal_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every deal with validity intervals."""
    lake = Lake.of(spark, folder)
    return DL.deal_versions(lake.deals, lake.deal_updates)


def cohort_restatement(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """How the matured window's ad cohorts change once the change feed is applied."""
    lake = Lake.of(spark, folder)
    return DL.cohort_restatement(lake.deals, lake.deal_updates, as_of)


# Overviews and quality ----------------------------------------------------

def tenant_monthly_overview(spark: SparkSession, folder: str, as_of=D0,
                            start=config.TEAM_START) -> DataFrame:
    """One monthly line per tenant over leads, tracking, evaluations, revenue and spend."""
    lake = Lake.of(spark, folder)
    return OV.tenant_monthly_overview(lake.deals, lake.appointments, lake.crm_orders,
                                      lake.ad_spend, as_of, start)


def channel_funnel_monthly(spark: SparkSession, folder: str, as_of=D0,
                           start=config.TEAM_START) -> DataFrame:
    """Lead outcomes and revenue per acquisition channel, tenant and creation month."""
    return OV.channel_funnel_monthly(Lake.of(spark, folder).deals, as_of, start)


def lead_maturation(spark: SparkSession, folder: str, as_of=D0) -> DataFrame:
    """How bookings and sales of a lead cohort accrue with lead age (0 to 30 days)."""
    return OV.lead_maturation(Lake.of(spark, folder).deals, as_of)


def lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days from lead to booked appointment."""
    return OV.lead_time_quantiles(Lake.of(spark, folder).deals)


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the six raw tables: rows, NULLs, blanks, distinct values, repeats."""
    return QA.raw_quality_profile(Lake.of(spark, folder))


def raw_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate, de-duplicate and write the six raw tables, quarantining bad rows."""
    return QA.raw_ingest(spark, folder, store.output_root(spark, out, folder) + "/ingest")


# Jobs ---------------------------------------------------------------------

def commercial_refresh(spark: SparkSession, folder: str, as_of=D0,
                       out: str | None = None) -> DataFrame:
    """Daily job: funnel, team and coverage documents for all tenants; counts per document."""
    from leadlens.plans import jobs
    return jobs.commercial_refresh(spark, folder, as_of, out)


def weekly_ads_run(spark: SparkSession, folder: str, as_of=D0,
                   out: str | None = None) -> DataFrame:
    """Weekly job: ad dataset and scorecard documents and the coverage alert; weekly summary."""
    from leadlens.plans import jobs
    return jobs.weekly_ads_run(spark, folder, as_of, out)


def funnel_env_refresh(spark: SparkSession, folder: str, environ=None) -> DataFrame:
    """One tenant's daily funnel with its settings taken from the environment."""
    from leadlens.plans import jobs
    return jobs.funnel_env_refresh(spark, folder, environ)


def report_roundtrip(spark: SparkSession, folder: str, as_of=D0,
                     out: str | None = None) -> DataFrame:
    """Write the daily funnel as a document and read it back with its declared schema."""
    from leadlens.plans import documents as DOC
    d = as_date(as_of)
    rows = daily_funnel_frame(spark, folder, d)
    pub = DOC.publish_report(rows, "funnel_roundtrip", d,
                             days_before(d, config.FUNNEL_LOOKBACK_DAYS), d,
                             store.output_root(spark, out, folder))
    return DOC.read_report(spark, pub.path, DOC.FUNNEL_SCHEMA)


# Streams ------------------------------------------------------------------

def coverage_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily coverage over every creation day, kept current by a stream of new leads."""
    from leadlens.streaming import streams
    return streams.coverage_stream(spark, folder, out)


def ad_media_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily spend and conversations per ad, kept current by the ad-platform sync stream."""
    from leadlens.streaming import streams
    return streams.ad_media_stream(spark, folder, out)


def deal_merge_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The deals table kept current by merging the change feed as it arrives."""
    from leadlens.streaming import streams
    return streams.deal_merge_stream(spark, folder, out)


# Risk ---------------------------------------------------------------------

def no_show_risk(spark: SparkSession, folder: str, as_of=D0, out: str | None = None) -> DataFrame:
    """Scores of the last 30 days' evaluations; the model is kept with its cutoff and AUC."""
    import logging
    from leadlens.plans import risk
    lake = Lake.of(spark, folder)
    result = risk.train_and_score(lake.appointments, lake.deals, as_of)
    root = store.output_root(spark, out, folder)
    path = risk.save_model(spark, result, f"{root}/models/no_show")
    logging.getLogger("leadlens.risk").info(
        "no-show model %s: cutoff %s, AUC on scored rows %s", path, result.cutoff, result.auc)
    return result.scores
