"""Business classifiers as column expressions.

Each function returns a built-in Spark expression, so the rules run on the
executors inside generated code and can be reused by every report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.config import VerdictRules

# Evaluation appointments: "avali" followed later by one of these product words.
EVALUATION_PATTERN = r"(?s)avali.*(lentes|protocolo|harmoniz|implant)"

# Product of a service name: first matching substring, in this order.
PRODUCT_RULES = (
    ("lentes", "Lentes"),
    ("protocolo", "Protocolo"),
    ("harmoniza", "HOF"),
    ("implant", "Implante"),
)
NAMED_PRODUCTS = ("Lentes", "Protocolo", "HOF", "Implante")
OTHER_PRODUCT = "Outros"

# Deal origins that are organic or referral traffic (exact, accent-sensitive).
ORGANIC_ORIGINS = (
    "Instagram Orgânico",
    "Whatsapp Orgânico",
    "Facebook Orgânico",
    "Indicação",
    "Outros",
    "Google Tráfego Pago",
)
PAID_FACEBOOK_ORIGIN = "Facebook Tráfego Pago"
PAID_WHATSAPP_ORIGIN = "Whatsapp Tráfego Pago"

# Campaign name hints, matched on the upper-cased campaign name.
FORM_HINTS = ("CADASTRO", "TYPEBO")
MESSAGE_HINTS = ("[MSG", "MSG]", "WHAT", "DIRECT")

ATTENDED_STATUS = 5
NO_SHOW_STATUSES = (6, 8)

# Verdict colours in tie order, and their display names.
COLOUR_ORDER = ("red", "tracking", "green", "yellow", "learning")
VERDICT_LABELS = {
    "green": "VERDE",
    "yellow": "AMARELO",
    "red": "VERMELHO",
    "learning": "EM APRENDIZADO",
    "tracking": "FALHA TRACKING",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_evaluation_name(service_name) -> Column:
    """Name test of an evaluation, ignoring the budget flag; NULL name is false."""
    return F.coalesce(F.lower(_col(service_name)).rlike(EVALUATION_PATTERN), F.lit(False))


def is_evaluation(service_name, service_budget) -> Column:
    """A quoted evaluation: budget flag set and an evaluation-like name."""
    return F.coalesce(_col(service_budget), F.lit(False)) & is_evaluation_name(service_name)


def product_of(service_name) -> Column:
    """Product named by a service, or NULL when none of the rules match."""
    lowered = F.lower(_col(service_name))
    expr = None
    for needle, product in PRODUCT_RULES:
        cond = lowered.contains(needle)
        expr = F.when(cond, product) if expr is None else expr.when(cond, product)
    return expr


def is_budget_implant(service_name, service_budget) -> Column:
    """Quoted implant service, which also closes deals without being an evaluation."""
    return F.coalesce(_col(service_budget), F.lit(False)) & F.coalesce(
        F.lower(_col(service_name)).contains("implant"), F.lit(False)
    )


def attended(status_id) -> Column:
    return F.coalesce(_col(status_id) == ATTENDED_STATUS, F.lit(False))


def no_show(status_id) -> Column:
    return F.coalesce(_col(status_id).isin(*NO_SHOW_STATUSES), F.lit(False))


def is_tracked(source_id, click_id) -> Column:
    """A lead keeps its tracking when it has an ad id or a click id (empty counts)."""
    return _col(source_id).isNotNull() | _col(click_id).isNotNull()


def loss_cause(origin) -> Column:
    """Likely reason an untracked lead lost its ad id, from its CRM origin."""
    o = _col(origin)
    return (
        F.when(o.isNull(), "no_crm_origin")
        .when(o.isin(*ORGANIC_ORIGINS), "organic")
        .when(o == PAID_FACEBOOK_ORIGIN, "form_parameter_lost")
        .when(o == PAID_WHATSAPP_ORIGIN, "whatsapp_click_not_forwarded")
        .otherwise("no_integration")
    )


# Acquisition channel of a lead from its CRM origin (exact, accent-sensitive).
CHANNELS = (
    ("Instagram Orgânico", "organic"),
    ("Whatsapp Orgânico", "organic"),
    ("Facebook Orgânico", "organic"),
    ("Indicação", "referral"),
    ("Google Tráfego Pago", "paid_google"),
    ("Facebook Tráfego Pago", "paid_facebook"),
    ("Whatsapp Tráfego Pago", "paid_whatsapp"),
)


def lead_channel(origin) -> Column:
    """Acquisition channel from the CRM origin; 'unknown' when missing, else 'other'."""
    o = _col(origin)
    expr = F.when(o.isNull(), "unknown")
    for name, channel in CHANNELS:
        expr = expr.when(o == name, channel)
    return expr.otherwise("other")


def funnel_type(campaign) -> Column:
    """Funnel of an ad from its campaign name: form, message or other."""
    up = F.upper(F.coalesce(_col(campaign), F.lit("")))
    form = None
    for h in FORM_HINTS:
        form = up.contains(h) if form is None else form | up.contains(h)
    msg = None
    for h in MESSAGE_HINTS:
        msg = up.contains(h) if msg is None else msg | up.contains(h)
    return F.when(form, "form").when(msg, "message").otherwise("other")


def verdict(spend, attended_, leads, age_days, coverage, conversations, cost,
            rules: VerdictRules = VerdictRules()) -> Column:
    """Ordered verdict rules; returns ``struct(colour, action)``.

    ``cost`` is the rounded spend per attendance (NULL when either is 0) and
    ``coverage`` the rounded lead share of conversations (NULL when unknown).
    """
    sp, at, ld = _col(spend), _col(attended_), _col(leads)
    age, cov, conv, c = _col(age_days), _col(coverage), _col(conversations), _col(cost)

    def pick(colour, action):
        return F.struct(F.lit(colour).alias("colour"), F.lit(action).alias("action"))

    return (
        F.when((age < rules.learning_age_days) & (ld < rules.learning_leads),
               pick("learning", "do_not_judge"))
        .when(cov.isNotNull() & (cov < rules.tracking_coverage_pct)
              & (conv >= rules.tracking_conversations), pick("tracking", "fix_tracking"))
        .when(c < rules.green_cost_below, pick("green", "scale_up"))
        .when(c <= rules.yellow_cost_up_to, pick("yellow", "keep"))
        .when(c.isNotNull(), pick("red", "cut_half"))
        .when((sp > rules.pause_spend_above) & (at == 0), pick("red", "pause"))
        .when(sp > 0, pick("yellow", "sample_too_small"))
        .otherwise(pick("learning", "wait"))
    )


def colour_rank(colour) -> Column:
    """Tie order of verdict colours: red first, learning last."""
    return F.array_position(F.array(*[F.lit(c) for c in COLOUR_ORDER]), _col(colour))


def band(value, low: float, high: float) -> Column:
    """'high' at or above ``high``, 'low' at or below ``low``, else 'mid'."""
    v = _col(value)
    return F.when(v >= high, "high").when(v <= low, "low").otherwise("mid")


def coverage_band(pct) -> Column:
    v = _col(pct)
    return F.when(v >= 75, "green").when(v >= 60, "yellow").otherwise("red")
