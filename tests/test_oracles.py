"""Reports against independently written DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, data_dir, duck
from leadlens import config, reports as R
from leadlens.functions.dates import days_before
from leadlens.plans.statements import statement

D = config.DEFAULT_AS_OF
YEAR = dt.date(2026, 1, 1)

CASES = {
    "daily_funnel": (R.daily_funnel_frame, {}),
    "coverage_daily": (R.coverage_daily_frame, {}),
    "coverage_monthly": (R.coverage_monthly, {}),
    "loss_causes": (R.loss_causes, {}),
    "coverage_regression": (R.coverage_regression, {}),
    "ad_metadata": (R.ad_metadata, {}),
    "ad_media_daily": (R.ad_media_daily, {}),
    "ad_lead_cohorts": (R.ad_lead_cohorts, {}),
    "ad_funnel_types": (R.ad_funnel_types, {}),
    "account_flags": (R.account_flags, {}),
    "unknown_ad_leads": (R.unknown_ad_leads, {}),
    "valid_orders": (R.valid_orders, {}),
    "seller_monthly": (R.seller_monthly, {}),
    "sdr_monthly": (R.sdr_monthly, {}),
    "evaluator_monthly": (R.evaluator_monthly, {}),
    "deal_merge": (R.deal_merge_frame, {}),
    "evaluation_appointments": (R.evaluation_appointments, {}),
    "deal_products": (R.deal_products, {}),
    "service_name_audit": (R.service_name_audit, {}),
    "staff_name_variants": (R.staff_name_variants, {}),
    "ad_daily": (R.ad_daily_frame, {}),
    "weekly_scorecard": (R.weekly_scorecard, {}),
    "creative_keys": (R.creative_keys, {}),
    "funnel_kpis": (R.funnel_kpis, {}),
    "product_summary": (R.product_summary, {}),
    "funnel_stages": (R.funnel_stages, {}),
    "revenue_by_product": (R.revenue_by_product, {}),
    "funnel_date_bounds": (R.funnel_date_bounds, {}),
    "coverage_kpis": (R.coverage_kpis, {}),
    "tenant_monthly_overview": (R.tenant_monthly_overview, {}),
    "lead_maturation": (R.lead_maturation, {}),
    "deal_versions": (R.deal_versions, {}),
    "ad_revenue": (R.ad_revenue, {}),
    "seller_leaderboard": (R.seller_leaderboard, {"start": days_before(D, 89)}),
    "sdr_leaderboard": (R.sdr_leaderboard, {"start": days_before(D, 89)}),
    "evaluator_leaderboard": (R.evaluator_leaderboard, {"start": days_before(D, 89)}),
    "funnel_rollup": (R.funnel_rollup, {}),
    "cohort_restatement": (R.cohort_restatement, {}),
    "funnel_type_monthly": (R.funnel_type_monthly, {}),
    "scorecard_summary": (R.scorecard_summary, {"start": days_before(D, 21),
                                                "end": days_before(D, 8)}),
    "weekly_summary": (R.weekly_summary, {}),
    "coverage_stream": (R.coverage_stream, {}),
    "ad_media_stream": (R.ad_media_stream, {}),
    "deal_merge_stream": (R.deal_merge_stream, {}),
    "channel_funnel_monthly": (R.channel_funnel_monthly, {}),
    "ad_account_daily": (R.ad_account_daily, {}),
    "creative_scorecard": (R.creative_scorecard, {"start": days_before(D, 21),
                                                  "end": days_before(D, 8)}),
    "scorecard_order": (R.scorecard_order, {"start": days_before(D, 21),
                                            "end": days_before(D, 8)}),
    "scorecard_labels": (R.scorecard_labels, {"start": days_before(D, 21),
                                              "end": days_before(D, 8)}),
    "scorecard_backfill": (R.scorecard_backfill, {"weeks": 13}),
    "red_week_streaks": (R.red_week_streaks, {"weeks": 13}),
    "report_changes": (R.report_changes, {"weeks": 2}),
    "scorecard_presets": (R.scorecard_presets, {}),
    "funnel_incremental_refresh": (R.funnel_incremental_refresh, {}),
    "funnel_labels": (R.funnel_labels, {}),
    "ad_metadata_refresh": (R.ad_metadata_refresh, {"since": config.AD_SYNC_SINCE}),
    "ad_budget_moves": (R.ad_budget_moves, {"weeks": 13}),
    "offline_conversions": (R.offline_conversions, {"start": days_before(D, 6)}),
    "no_show_recovery": (R.no_show_recovery, {}),
    "revenue_reconciliation": (R.revenue_reconciliation, {"start": YEAR}),
    "acquisition_value": (R.acquisition_value, {}),
    "funnel_period_totals": (R.funnel_period_totals, {"funnel_start": dt.date(2025, 12, 1)}),
}

# Parameters every statement may use; each takes the ones it names.
DEFAULTS = {"funnel_start": days_before(D, 90), "start": days_before(D, 90), "end": D,
            "team_start": YEAR}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deals_profile_matches_oracle(spark, scale):
    folder = data_dir(scale)
    df = R.raw_quality_profile(spark, folder).filter("table_name = 'deals'")
    assert_same(df, duck(folder), statement("raw_quality_profile"))
