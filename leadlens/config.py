"""Defaults shared by the reports.

Every report takes its as-of date ``D`` explicitly; the values here are only
the defaults used when a caller does not pass one.  Rule thresholds live in
small frozen dataclasses so a team can tune them without touching the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2026, 7, 21)
AD_SYNC_SINCE = dt.datetime(2026, 7, 14)
TEAM_START = dt.date(2026, 1, 1)
COVERAGE_YEAR_START = dt.date(2026, 1, 1)

FUNNEL_LOOKBACK_DAYS = 90
LEADERBOARD_DAYS = 90
COVERAGE_LOOKBACK_DAYS = 30
AD_RETENTION_DAYS = 130

# Matured ad window: outcomes of leads younger than a week are still open.
MATURED_WINDOW_START_LAG = 21
MATURED_WINDOW_END_LAG = 8
RECENT_SPEND_DAYS = 7


@dataclass(frozen=True)
class VerdictRules:
    """Thresholds of the ad verdict (first matching rule wins)."""

    learning_age_days: int = 21
    learning_leads: int = 150
    tracking_coverage_pct: float = 40.0
    tracking_conversations: int = 50
    green_cost_below: int = 700
    yellow_cost_up_to: int = 1500
    pause_spend_above: int = 1500


@dataclass(frozen=True)
class ScorecardProfile:
    """How a scorecard selects and rounds its rows.

    ``interactive`` is the any-range scorecard; ``weekly`` is the scheduled
    verdict list of calibrated accounts.
    """

    name: str
    half_even: bool
    min_spend: int | None
    weekly_eligibility: bool
    coverage_message_only: bool
    zero_spend_waits: bool


INTERACTIVE = ScorecardProfile(
    name="interactive",
    half_even=False,
    min_spend=100,
    weekly_eligibility=False,
    coverage_message_only=True,
    zero_spend_waits=False,
)

WEEKLY = ScorecardProfile(
    name="weekly",
    half_even=True,
    min_spend=None,
    weekly_eligibility=True,
    coverage_message_only=False,
    zero_spend_waits=True,
)

# Weekly eligibility: an ad is judged when it spent lately or in the window.
WEEKLY_RECENT_SPEND_ABOVE = 50
WEEKLY_WINDOW_SPEND_ABOVE = 300

SELLER_REVENUE_FLOOR = 50000
SDR_LEADS_FLOOR = 5
EVALUATOR_ATTENDED_FLOOR = 5

COVERAGE_ALERT_DROP_POINTS = 10.0
