"""Scheduled refresh jobs: they build several reports and publish documents.

Jobs take the as-of date explicitly and never read the clock, so a rerun with
the same date and inputs produces identical documents, which the store then
declines to publish again.  Counts returned by a job are read back from the
documents it wrote, which cuts the lineage instead of recomputing reports.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens import config
from leadlens.functions.dates import as_date, days_before
from leadlens.plans import ads as A
from leadlens.plans import coverage as CV
from leadlens.plans import documents as DOC
from leadlens.plans import funnel as FN
from leadlens.plans import scorecard as SC
from leadlens.plans import team as TM
from leadlens.plans.refresh import kept_ad_metadata
from leadlens.sources import store
from leadlens.sources.tables import Lake

log = logging.getLogger("leadlens.jobs")

TENANT_ONLY = T.StructType([T.StructField("tenant", T.StringType())])


def _tenant_counts(spark: SparkSession, path: str, section: str, report: str) -> DataFrame:
    rows = spark.read.schema(TENANT_ONLY).json(f"{path}/{section}")
    return rows.groupBy("tenant").agg(F.count(F.lit(1)).alias("row_count")).select(
        "tenant", F.lit(report).alias("report"), "row_count")


def _concurrently(*tasks):
    """Run independent publications as concurrent Spark jobs; results in order.

    Each publication is a chain of small jobs (hash, compare, write), so
    submitting them side by side keeps the cluster busy between stages.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def commercial_refresh(spark: SparkSession, folder: str, as_of=config.DEFAULT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Daily refresh: funnel, team and coverage documents for all tenants.

    Returns one row per tenant and document with the number of rows written.
    """
    d = as_date(as_of)
    root = store.output_root(spark, out, folder)
    lake = Lake(spark, folder, check=True)
    appointments, deals, orders = lake.appointments, lake.deals, lake.crm_orders

    funnel = FN.daily_funnel(appointments, deals, d)
    fstart = days_before(d, config.FUNNEL_LOOKBACK_DAYS)
    team = TM.team_document(TM.seller_monthly(orders, d), TM.sdr_monthly(deals, d),
                            TM.evaluator_monthly(appointments, orders, d))
    # One scan and one de-duplication of the leads serve all three coverage outputs.
    leads = CV.leads(deals, min(config.COVERAGE_YEAR_START,
                                days_before(d, config.COVERAGE_LOOKBACK_DAYS)), d).persist(
        StorageLevel.MEMORY_AND_DISK)
    daily = CV.daily_from_leads(leads, d, config.COVERAGE_LOOKBACK_DAYS)
    monthly = CV.monthly_from_leads(leads, d, config.COVERAGE_YEAR_START)
    causes = CV.causes_from_leads(leads, d, config.COVERAGE_LOOKBACK_DAYS)
    f, t, c = _concurrently(
        lambda: DOC.publish_report(funnel, "funnel", d, fstart, d, root,
                                   order_by=("tenant", "day", "product")),
        lambda: DOC.publish_report(team, "team", d, config.TEAM_START, d, root,
                                   order_by=("tenant", "role", "rank")),
        lambda: DOC.publish_report(daily, "coverage", d,
                                   days_before(d, config.COVERAGE_LOOKBACK_DAYS), d, root,
                                   sections={"monthly": monthly.orderBy("tenant", "month"),
                                             "causes": causes.orderBy("tenant", F.desc("leads"), "cause")},
                                   order_by=("tenant", "day")))

    leads.unpersist()
    counts = _tenant_counts(spark, f.path, "rows", "funnel").unionByName(
        _tenant_counts(spark, t.path, "rows", "team"))
    cov = _tenant_counts(spark, c.path, "rows", "coverage").unionByName(
        _tenant_counts(spark, c.path, "monthly", "coverage")).unionByName(
        _tenant_counts(spark, c.path, "causes", "coverage"))
    cov = cov.groupBy("tenant", "report").agg(F.sum("row_count").alias("row_count"))
    out_df = counts.unionByName(cov)
    return out_df.filter(F.col("row_count") > 0).select(
        "tenant", "report", F.col("row_count").cast("long"))


class SettingsError(ValueError):
    """A required job setting is missing or malformed."""


@dataclass(frozen=True)
class FunnelSettings:
    tenant: str
    as_of: dt.date
    lookback_days: int
    output: str

    ENV_TENANT = "LEADLENS_TENANT"
    ENV_AS_OF = "LEADLENS_AS_OF"
    ENV_LOOKBACK = "LEADLENS_LOOKBACK_DAYS"
    ENV_OUTPUT = "LEADLENS_OUTPUT"

    @classmethod
    def from_env(cls, environ: Mapping[str, str] | None = None) -> FunnelSettings:
        env = os.environ if environ is None else environ
        tenant = (env.get(cls.ENV_TENANT) or "").strip()
        if not tenant:
            raise SettingsError(f"{cls.ENV_TENANT} is required")
        raw = (env.get(cls.ENV_AS_OF) or "").strip()
        if not raw:
            raise SettingsError(f"{cls.ENV_AS_OF} is required (YYYY-MM-DD)")
        try:
            d = dt.date.fromisoformat(raw)
        except ValueError as e:
            raise SettingsError(f"{cls.ENV_AS_OF} is not a date: {raw!r}") from e
        lb_raw = (env.get(cls.ENV_LOOKBACK) or "").strip()
        try:
            lb = int(lb_raw) if lb_raw else config.FUNNEL_LOOKBACK_DAYS
        except ValueError as e:
            raise SettingsError(f"{cls.ENV_LOOKBACK} is not a whole number: {lb_raw!r}") from e
        if lb < 0:
            raise SettingsError(f"{cls.ENV_LOOKBACK} must not be negative")
        output = (env.get(cls.ENV_OUTPUT) or "").strip()
        if not output:
            raise SettingsError(f"{cls.ENV_OUTPUT} is required")
        return cls(tenant, d, lb, output)


def funnel_env_refresh(spark: SparkSession, folder: str,
                       environ: Mapping[str, str] | None = None) -> DataFrame:
    """Refresh one tenant's daily funnel with settings from the environment.

    Settings are validated before any data is read; a bad one raises
    :class:`SettingsError` and nothing is written.
    """
    s = FunnelSettings.from_env(environ)
    lake = Lake(spark, folder, check=True, tenant=s.tenant)
    rows = FN.daily_funnel(lake.appointments, lake.deals, s.as_of, s.lookback_days)
    pub = DOC.publish_report(rows, f"funnel_{s.tenant}", s.as_of,
                             days_before(s.as_of, s.lookback_days), s.as_of, s.output)
    return DOC.read_report(spark, pub.path, DOC.FUNNEL_SCHEMA)


def weekly_ads_run(spark: SparkSession, folder: str, as_of=config.DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """Weekly ads job: ad dataset and scorecard documents, and the coverage alert.

    Returns the weekly summary per calibrated account.
    """
    d = as_date(as_of)
    root = store.output_root(spark, out, folder)
    lake = Lake(spark, folder, check=True)
    # The ad dataset feeds both documents; keep it for the second use.
    daily = A.ad_daily(lake.ad_spend, lake.ad_accounts, lake.deals, d,
                       metadata=kept_ad_metadata(spark, lake)).persist(
        StorageLevel.MEMORY_AND_DISK)
    weekly = SC.weekly_from_daily(daily, lake.ad_accounts, d)
    regression = CV.coverage_regression(lake.deals, d)
    summary = SC.weekly_summary(lake.ad_accounts, weekly, regression, d)
    ws = days_before(d, config.MATURED_WINDOW_START_LAG)
    we = days_before(d, config.MATURED_WINDOW_END_LAG)
    _, pub = _concurrently(
        lambda: DOC.publish_ad_dataset(A.ad_series_document(daily), lake.ad_accounts, d, root),
        lambda: DOC.publish_report(weekly, "scorecard", d, ws, we, root,
                                   sections={"summary": summary, "coverage": regression}))
    daily.unpersist()
    # One row per tenant at most: a bounded read of the raised alerts.
    alerts = [r["tenant"] for r in regression.filter("alert").select("tenant").collect()]
    if alerts:
        log.warning("coverage dropped more than %.0f points for %d tenants: %s",
                    config.COVERAGE_ALERT_DROP_POINTS, len(alerts), ", ".join(sorted(alerts)))
    schema = summary.schema
    return spark.read.schema(schema).json(f"{pub.path}/summary")
