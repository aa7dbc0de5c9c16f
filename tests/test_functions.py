"""Column expressions on small hand-built rows, both sides of every threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.config import VerdictRules
from leadlens.functions import classify as C
from leadlens.functions.dates import ad_presets, calendar_periods, week_of_month
from leadlens.functions.numeric import rate, rounded_quotient
from leadlens.functions.text import NO_NAME, creative_key, strip_unicode


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("name,key", [
    ("v2[047][2025-X].mp4", "[047]"),
    ("[2026][promo].MOV", "[2026][promo]"),
    ("intro.mp4.mp4 CÓPIA 2", "intro"),
    ("clip Cópia", "clip"),
    ("clip copia 3", "clip"),
    ("Cópia", NO_NAME),
    ("", NO_NAME),
    ("   ", NO_NAME),
    (None, NO_NAME),
    ("a" * 50, "a" * 40),
    ("ação " + "é" * 45, ("ação " + "é" * 45)[:40]),
    ("[12] x", "[12]"),
    ("[1] only one digit", "[1] only one digit"),
    ("[١٢] arabic digits", "[١٢]"),
])
def test_creative_key(spark, name, key):
    assert one(spark, creative_key("n"), "n string", (name,)) == [key]


def test_strip_unicode_keeps_inner_space(spark):
    got = one(spark, strip_unicode("n"), "n string", ("  Ana  Paula \t",), (None,))
    assert got == ["Ana  Paula", None]


@pytest.mark.parametrize("campaign,funnel", [
    ("[MSG] typebot", "form"), ("[whats]", "message"), ("brand", "other"), (None, "other"),
    ("cadastro leads", "form"), ("Direct 2", "message"), ("msg] x", "message"),
])
def test_funnel_type(spark, campaign, funnel):
    assert one(spark, C.funnel_type("c"), "c string", (campaign,)) == [funnel]


@pytest.mark.parametrize("name,budget,is_eval,product", [
    ("Avaliação Harmonize Facial", True, True, None),
    ("AVALIAÇÃO - LENTES", True, True, "Lentes"),
    ("avaliacao lentes  ", True, True, "Lentes"),
    ("Avaliação Harmonização Facial", True, True, "HOF"),
    ("Avaliação Implante", False, False, "Implante"),
    ("Avaliação Implante", None, False, "Implante"),
    ("Cirurgia Implante", True, False, "Implante"),
    ("Lentes avaliação", True, False, "Lentes"),
    (None, True, False, None),
])
def test_evaluation_rules(spark, name, budget, is_eval, product):
    df = spark.createDataFrame([(name, budget)], "n string, b boolean")
    r = df.select(C.is_evaluation("n", "b"), C.product_of("n")).first()
    assert (r[0], r[1]) == (is_eval, product)


@pytest.mark.parametrize("origin,cause", [
    ("Instagram Orgânico", "organic"), ("Indicação", "organic"),
    ("Google Tráfego Pago", "organic"), ("Facebook Tráfego Pago", "form_parameter_lost"),
    ("Whatsapp Tráfego Pago", "whatsapp_click_not_forwarded"), (None, "no_crm_origin"),
    ("instagram orgânico", "no_integration"), ("TikTok", "no_integration"),
])
def test_loss_cause(spark, origin, cause):
    assert one(spark, C.loss_cause("o"), "o string", (origin,)) == [cause]


# spend, attended, leads, age, coverage, conversations -> colour, action (interactive)
VERDICTS = [
    (500, 1, 149, 20, 60.0, 248, "learning", "do_not_judge"),
    (500, 1, 150, 20, 60.0, 250, "green", "scale_up"),
    (500, 1, 19, 21, 38.0, 50, "tracking", "fix_tracking"),
    (500, 1, 19, 21, 38.8, 49, "green", "scale_up"),
    (699, 1, 20, 21, 40.0, 50, "green", "scale_up"),
    (700, 1, 20, 30, None, 0, "yellow", "keep"),
    (1500, 1, 20, 30, None, 0, "yellow", "keep"),
    (1501, 1, 20, 30, None, 0, "red", "cut_half"),
    (1501, 0, 20, 30, None, 0, "red", "pause"),
    (1500, 0, 20, 30, None, 0, "yellow", "sample_too_small"),
    (0, 0, 0, 30, None, 0, "learning", "wait"),
]


@pytest.mark.parametrize("row", VERDICTS)
def test_verdict_rules(spark, row):
    spend, att, leads, age, cov, conv, colour, action = row
    df = spark.createDataFrame([(spend, att, leads, age, cov, conv)],
                               "spend long, att long, leads long, age int, cov double, conv long")
    cost = F.when((F.col("spend") > 0) & (F.col("att") > 0),
                  rate("spend", "att", factor=1, scale=0))
    v = C.verdict("spend", "att", "leads", "age", "cov", "conv", cost, VerdictRules())
    r = df.select(v.alias("v")).first()["v"]
    assert (r["colour"], r["action"]) == (colour, action)


def test_cost_rounding_decides_verdict(spark):
    df = spark.createDataFrame([(3001, 2)], "s long, a long")
    r = df.select(rate("s", "a", factor=1, scale=0).alias("up"),
                  rate("s", "a", factor=1, scale=0, half_even=True).alias("even")).first()
    assert (r["up"], r["even"]) == (1501, 1500)


@pytest.mark.parametrize("num,den,up,even", [
    (1, 16, 6.3, 6.2), (3, 16, 18.8, 18.8), (1, 8, 12.5, 12.5), (247, 2000, 12.4, 12.4),
    (1, 3, 33.3, 33.3), (2, 3, 66.7, 66.7), (0, 5, 0.0, 0.0), (5, 4, 125.0, 125.0),
])
def test_exact_percent_rounding(spark, num, den, up, even):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    r = df.select(rate("n", "d").alias("u"), rate("n", "d", half_even=True).alias("e")).first()
    assert (r["u"], r["e"]) == (up, even)


def test_rate_zero_base(spark):
    df = spark.createDataFrame([(3, 0)], "n long, d long")
    r = df.select(rate("n", "d").alias("a"), rate("n", "d", on_zero=0.0).alias("b")).first()
    assert (r["a"], r["b"]) == (None, 0.0)


def test_cpl_half_even(spark):
    df = spark.createDataFrame([(93, 4)], "s long, l long")
    r = df.select(rate("s", "l", factor=1, scale=1, half_even=True).alias("e"),
                  rate("s", "l", factor=1, scale=1).alias("u")).first()
    assert (r["e"], r["u"]) == (23.2, 23.3)


def test_rounded_quotient_negative(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (-7, 2)], "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient("n", "d")).collect()]
    assert got == [-3, 3, -4]


@pytest.mark.parametrize("day,week", [(7, 1), (8, 2), (21, 3), (22, 4), (31, 4), (1, 1)])
def test_week_of_month(spark, day, week):
    d = dt.date(2026, 7, day)
    assert one(spark, week_of_month("d"), "d date", (d,)) == [week]


def test_calendar_periods():
    p = {n: (s, e) for n, s, e in calendar_periods(dt.date(2026, 7, 21))}  # a Tuesday
    assert p["this_week"] == (dt.date(2026, 7, 19), dt.date(2026, 7, 21))
    assert p["last_week"] == (dt.date(2026, 7, 12), dt.date(2026, 7, 18))
    assert p["last_7"] == (dt.date(2026, 7, 15), dt.date(2026, 7, 21))
    assert p["last_month"] == (dt.date(2026, 6, 1), dt.date(2026, 6, 30))
    assert p["this_year"] == (dt.date(2026, 1, 1), dt.date(2026, 7, 21))
    sunday = {n: (s, e) for n, s, e in calendar_periods(dt.date(2026, 7, 19))}
    assert sunday["this_week"] == (dt.date(2026, 7, 19), dt.date(2026, 7, 19))


def test_ad_presets():
    p = {n: (s, e) for n, s, e in ad_presets(dt.date(2026, 7, 21))}
    assert p["matured"] == (dt.date(2026, 6, 30), dt.date(2026, 7, 13))
    assert p["last_7"] == (dt.date(2026, 7, 14), dt.date(2026, 7, 21))
    assert p["max"] == (dt.date(2026, 3, 13), dt.date(2026, 7, 21))


def test_micros_ignore_the_session_zone(spark):
    from leadlens.functions.dates import ntz_micros
    old = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2026-03-08 01:30:00", "2026-03-08 03:30:00")],
                               "a string, b string")
    df = df.select(F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select((ntz_micros("b") - ntz_micros("a")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["d"] == 2 * 3600 * 10**6
