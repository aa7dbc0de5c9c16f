"""Laws the reports must keep: totals add up, round trips are exact, streams equal batches."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from leadlens import config, reports as R
from leadlens.functions.dates import days_before
from leadlens.plans import deals as DL
from leadlens.plans import funnel as FN
from leadlens.sources import store
from leadlens.sources.tables import Lake, SchemaMismatch, read_table

D = config.DEFAULT_AS_OF


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def sorted_rows(df):
    return rows_of_spark(df, df.columns)


def test_funnel_rollup_levels_add_up(spark, folder):
    r = R.funnel_rollup(spark, folder, D, dt.date(2026, 5, 20), dt.date(2026, 7, 10))
    sums = r.groupBy("tenant", "level").agg(*[F.sum(c).alias(c) for c in (
        "evaluations", "attended", "closings", "revenue")])
    per = {}
    for row in sums.collect():
        per.setdefault(row["tenant"], {})[row["level"]] = (
            row["evaluations"], row["attended"], row["closings"], round(row["revenue"], 2))
    assert per
    for levels in per.values():
        assert set(levels) == {"detail", "day", "week", "total"}
        assert len(set(levels.values())) == 1
    # A week row never mixes two months.
    weeks = r.filter("level = 'week'").select("tenant", "month", "week").distinct().count()
    assert weeks == r.filter("level = 'week'").count()


def test_loss_causes_add_up_to_untracked(spark, folder):
    causes = R.loss_causes(spark, folder).groupBy("tenant").agg(F.sum("leads").alias("n"))
    daily = R.coverage_daily_frame(spark, folder).groupBy("tenant").agg(
        (F.sum("leads") - F.sum("tracked")).alias("n"))
    got = {r["tenant"]: r["n"] for r in causes.collect()}
    want = {r["tenant"]: r["n"] for r in daily.collect() if r["n"] > 0}
    assert got == want


def test_ad_daily_sums_equal_inputs_for_kept_ads(spark, folder):
    daily = R.ad_daily_frame(spark, folder)
    kept = daily.select("tenant", "source_id").distinct()
    media = R.ad_media_daily(spark, folder).join(kept, ["tenant", "source_id"], "left_semi")
    leads = R.ad_lead_cohorts(spark, folder).join(kept, ["tenant", "source_id"], "left_semi")
    a = daily.agg(*[F.sum(c) for c in ("spend", "conversations", "leads", "sales")]).first()
    m = media.agg(F.sum("spend"), F.sum("conversations")).first()
    c = leads.agg(F.sum("leads"), F.sum("sales")).first()
    assert tuple(a) == (m[0], m[1], c[0], c[1])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ad_series_round_trip_is_exact(spark, scale):
    folder = data_dir(scale)
    daily = R.ad_daily_frame(spark, folder).select(
        "tenant", "source_id", "ad_name", "day", "spend", "conversations", "leads", "booked",
        "attended", "sales")
    back = R.ad_series_roundtrip(spark, folder)
    assert sorted_rows(back) == sorted_rows(daily)
    doc = R.ad_series_document(spark, folder)
    sizes = doc.select(F.size("days").alias("n")).agg(F.sum("n")).first()[0]
    assert sizes == daily.count()


def test_report_round_trip_keeps_nulls(spark):
    folder = data_dir("odd")
    back = R.report_roundtrip(spark, folder)
    assert back.filter(F.col("product").isNull()).count() > 0
    assert sorted_rows(back) == sorted_rows(R.daily_funnel_frame(spark, folder))


def test_deal_merge_is_idempotent(spark, folder):
    lake = Lake(spark, folder)
    once = DL.deal_merge(lake.deals, lake.deal_updates)
    twice = DL.deal_merge(once, lake.deal_updates)
    assert sorted_rows(twice) == sorted_rows(once)


def test_current_versions_equal_merge(spark, folder):
    lake = Lake(spark, folder)
    cols = ["deal_id", "tenant", "customer_appointment_date", "customer_appointment_status_id",
            "converted_at", "total_price"]
    cur = DL.deal_versions(lake.deals, lake.deal_updates).filter("is_current").select(*cols)
    merged = DL.deal_merge(lake.deals, lake.deal_updates).select(*cols)
    assert sorted_rows(cur) == sorted_rows(merged)


def test_lead_maturation_never_falls(spark, folder):
    rows = R.lead_maturation(spark, folder).orderBy("tenant", "age_days").collect()
    last = {}
    for r in rows:
        p = last.get(r["tenant"])
        if p:
            assert r["appointments_by_age"] >= p[0] and r["conversions_by_age"] >= p[1]
        last[r["tenant"]] = (r["appointments_by_age"], r["conversions_by_age"])
    assert {r["age_days"] for r in rows} == set(range(31))


def test_approximate_counts_within_tolerance(spark, folder):
    approx = R.approx_ad_reach(spark, folder)
    lake = Lake(spark, folder)
    d = lake.deals.filter(F.col("facebook_source_id").isNotNull()
                          & (F.to_date("created_at") >= F.lit(days_before(D, 130)))
                          & (F.to_date("created_at") <= F.lit(D)))
    exact = d.groupBy("tenant", F.col("facebook_source_id").alias("source_id")).agg(
        F.count_distinct("customer_id").alias("exact"))
    for r in approx.join(exact, ["tenant", "source_id"]).collect():
        assert abs(r["customers"] - r["exact"]) <= max(3, 0.15 * r["exact"])
    a2 = R.approx_customers_monthly(spark, folder)
    e2 = R.valid_orders(spark, folder).filter("seller is not null").groupBy(
        "tenant", "seller", "month").agg(F.count_distinct("customer_id").alias("exact"))
    for r in a2.join(e2, ["tenant", "seller", "month"]).collect():
        assert abs(r["customers"] - r["exact"]) <= max(3, 0.15 * r["exact"])


def test_lead_time_quantiles_within_rank_tolerance(spark, folder):
    q = {(r["tenant"], r["month"]): r for r in R.lead_time_quantiles(spark, folder).collect()}
    lake = Lake(spark, folder)
    d = lake.deals.dropDuplicates(["deal_id"]).filter(
        F.col("customer_appointment_date") >= F.col("created_at"))
    waits = d.select("tenant", F.trunc(F.to_date("created_at"), "month").alias("month"),
                     (F.timestamp_diff("MICROSECOND", F.col("created_at"),
                                       F.col("customer_appointment_date")) / 86400e6)
                     .alias("w")).groupBy("tenant", "month").agg(
        F.sort_array(F.collect_list("w")).alias("ws")).collect()
    for r in waits:
        ws, got = r["ws"], q[(r["tenant"], r["month"])]
        n = len(ws)
        assert got["booked"] == n
        tol = max(1, math.ceil(0.01 * n))
        for qq, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            rank = math.ceil(qq * n)
            ranks = [i + 1 for i, w in enumerate(ws) if abs(w - got[col]) < 1e-9]
            assert ranks and min(abs(k - rank) for k in ranks) <= tol


def test_product_summary_four_products(spark, folder):
    p = R.product_summary(spark, folder)
    per = p.groupBy("tenant").agg(F.count("*").alias("n"), F.collect_set("product").alias("s"))
    for r in per.collect():
        assert r["n"] == 4 and set(r["s"]) == {"Lentes", "Protocolo", "HOF", "Implante"}


def test_funnel_kpis_equal_daily_sums(spark, folder):
    k = R.funnel_kpis(spark, folder).agg(F.sum("evaluations"), F.sum("closings")).first()
    f = R.daily_funnel_frame(spark, folder).agg(F.sum("evaluations"), F.sum("closings")).first()
    assert tuple(k) == tuple(f)


def test_period_totals_match_direct_sums(spark, folder):
    p = R.funnel_period_totals(spark, folder).filter("period = 'last_28'")
    lake = Lake(spark, folder)
    direct = FN.funnel_counts(lake.appointments, lake.deals, days_before(D, 27), D).groupBy(
        "tenant").agg(F.sum("evaluations").alias("e"), F.sum("closings").alias("c"))
    want = {r["tenant"]: (r["e"], r["c"]) for r in direct.collect()}
    got = {r["tenant"]: (r["evaluations"], r["closings"]) for r in p.collect()
           if r["evaluations"] or r["closings"]}
    assert got == want


def test_presets_matured_equals_default_scorecard(spark, folder):
    pre = R.scorecard_presets(spark, folder).filter("preset = 'matured'")
    card = R.scorecard_summary(spark, folder)
    got = sorted_rows(pre.select("tenant", "ads", "spend", "green", "red", "learning"))
    want = sorted_rows(card.select("tenant", "ads", "spend", "green", "red", "learning"))
    assert got == want


def test_creative_spend_equals_ad_spend(spark, folder):
    ws, we = days_before(D, 21), days_before(D, 8)
    creative = R.creative_scorecard(spark, folder, min_spend=0).agg(F.sum("spend")).first()[0]
    ads = R.ad_daily_frame(spark, folder).filter(
        (F.col("day") >= F.lit(ws)) & (F.col("day") <= F.lit(we))).agg(F.sum("spend")).first()[0]
    assert creative == ads


def test_red_streaks_follow_backfill(spark, folder):
    back = R.scorecard_backfill(spark, folder)
    assert back.select("as_of").distinct().count() <= 13
    streaks = R.red_week_streaks(spark, folder)
    current = back.filter(F.col("as_of") == F.lit(D))
    assert streaks.count() == current.count()
    reds = {(r["tenant"], r["source_id"]) for r in current.filter("colour = 'red'").collect()}
    for r in streaks.collect():
        assert (r["red_weeks"] > 0) == ((r["tenant"], r["source_id"]) in reds)


def test_repartitioning_changes_nothing(spark, folder):
    base = sorted_rows(R.daily_funnel_frame(spark, folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted_rows(R.daily_funnel_frame(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_publish_only_on_change(spark, scratch_dir):
    df = spark.createDataFrame([(1, "á"), (2, None)], "k int, v string")
    a = store.publish_document(df, f"{scratch_dir}/doc", {"updated_at": "2026-07-21"})
    b = store.publish_document(df, f"{scratch_dir}/doc", {"updated_at": "2026-07-21"})
    c = store.publish_document(df.limit(1), f"{scratch_dir}/doc", {"updated_at": "2026-07-21"})
    assert a.changed and not b.changed and c.changed
    _, rows = store.read_document(spark, f"{scratch_dir}/doc", df.schema)
    assert rows.count() == 1


def test_schema_mismatch_fails(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "deal_id long, tenant string").write.parquet(
        f"{scratch_dir}/deals.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "deals")


def test_raw_ingest_counts(spark, scratch_dir):
    out = R.raw_ingest(spark, data_dir("odd"), out=scratch_dir)
    for r in out.collect():
        assert r["rows_read"] == r["duplicates_removed"] + r["quarantined"] + r["rows_written"]
        assert min(r["duplicates_removed"], r["quarantined"]) >= 0
    deals = {r["table_name"]: r for r in out.collect()}["deals"]
    assert deals["duplicates_removed"] > 0


def test_env_refresh_validates_before_reading(spark, scratch_dir):
    from leadlens.plans.jobs import SettingsError, funnel_env_refresh
    with pytest.raises(SettingsError):
        funnel_env_refresh(spark, "/nonexistent", {"LEADLENS_AS_OF": "2026-07-21",
                                                    "LEADLENS_OUTPUT": scratch_dir})
    with pytest.raises(SettingsError):
        funnel_env_refresh(spark, "/nonexistent", {"LEADLENS_TENANT": "t",
                                                    "LEADLENS_AS_OF": "21/07/2026",
                                                    "LEADLENS_OUTPUT": scratch_dir})
    assert not os.listdir(scratch_dir)


def test_env_refresh_one_tenant(spark, folder, scratch_dir):
    from leadlens.plans.jobs import funnel_env_refresh
    env = {"LEADLENS_TENANT": "odonto_vedesa", "LEADLENS_AS_OF": "2026-07-21",
           "LEADLENS_LOOKBACK_DAYS": "30", "LEADLENS_OUTPUT": scratch_dir}
    got = funnel_env_refresh(spark, folder, env)
    lake = Lake(spark, folder)
    want = FN.daily_funnel(lake.appointments, lake.deals, D, 30).filter(
        "tenant = 'odonto_vedesa'")
    assert got.count() > 0
    assert sorted_rows(got) == sorted_rows(want)


def test_commercial_refresh_rerun_is_unchanged(spark, folder, scratch_dir):
    first = sorted_rows(R.commercial_refresh(spark, folder, out=scratch_dir))
    versions = sorted(os.listdir(f"{scratch_dir}/documents/funnel"))
    second = sorted_rows(R.commercial_refresh(spark, folder, out=scratch_dir))
    assert first == second
    assert sorted(os.listdir(f"{scratch_dir}/documents/funnel")) == versions
    reports = {r[1] for r in first}
    assert reports == {"funnel", "team", "coverage"}


def test_weekly_job_scorecard_equals_weekly_scorecard(spark, folder, scratch_dir):
    from leadlens.plans import documents as DOC
    summary = R.weekly_ads_run(spark, folder, out=scratch_dir)
    assert summary.count() == R.ad_metadata(spark, folder).sparkSession.read.parquet(
        f"{folder}/ad_accounts.parquet").filter("is_calibrated").count()
    weekly = R.weekly_scorecard(spark, folder)
    doc = DOC.read_report(spark, f"{scratch_dir}/documents/scorecard", weekly.schema)
    assert sorted_rows(doc) == sorted_rows(weekly)


def test_backfill_equals_weekly_scorecard_per_date(spark, folder):
    back = R.scorecard_backfill(spark, folder)
    cols = ["tenant", "account_id", "source_id", "spend", "attended", "cost", "colour", "action"]
    for k in (0, 3, 12):
        a = days_before(D, 7 * k)
        got = back.filter(F.col("as_of") == F.lit(a)).select(*cols)
        want = R.weekly_scorecard(spark, folder, a).select(*cols)
        assert sorted_rows(got) == sorted_rows(want), a


def test_presets_equal_scorecard_per_range(spark, folder):
    from leadlens.functions.dates import ad_presets
    from leadlens.plans import scorecard as SC
    daily = R.ad_daily_frame(spark, folder)
    rows = SC.scorecards(daily, ad_presets(D), D)
    for name, s, e in ad_presets(D):
        got = rows.filter(F.col("range") == name).select(*SC.SCORECARD_COLUMNS)
        want = R.scorecard(spark, folder, D, s, e)
        assert sorted_rows(got) == sorted_rows(want), name


def test_report_changes_match_direct_comparison(spark, folder):
    ch = {(r["tenant"], r["source_id"]): r for r in R.report_changes(spark, folder).collect()}
    old = {(r["tenant"], r["source_id"]): r for r in
           R.weekly_scorecard(spark, folder, days_before(D, 7)).collect()}
    new = {(r["tenant"], r["source_id"]): r for r in R.weekly_scorecard(spark, folder).collect()}
    fields = ("colour", "action", "spend", "leads", "attended", "sales", "cost", "cpl", "coverage")
    want = {}
    for k in set(old) | set(new):
        if k not in old:
            want[k] = "added"
        elif k not in new:
            want[k] = "removed"
        elif any(old[k][f] != new[k][f] for f in fields):
            want[k] = "changed"
    assert {k: r["change"] for k, r in ch.items()} == want


def test_coverage_breaks_match_brute_force(spark):
    folder = data_dir("sf0.1")
    got = {r["tenant"]: (r["break_day"], r["drop_points"])
           for r in R.coverage_breaks(spark, folder).collect()}
    first = days_before(D, 88)
    lake = Lake(spark, folder)
    x = lake.deals.dropDuplicates(["deal_id"]).filter(
        (F.to_date("created_at") >= F.lit(first)) & (F.to_date("created_at") <= F.lit(D)))
    per = {}
    for r in x.select("tenant", F.to_date("created_at").alias("d"),
                      (F.col("facebook_source_id").isNotNull()
                       | F.col("facebook_wacl_id").isNotNull()).alias("t")).collect():
        n, t = per.setdefault(r["tenant"], {}).get(r["d"], (0, 0))
        per[r["tenant"]][r["d"]] = (n + 1, t + int(r["t"]))

    def window(days, lo, hi):
        n = sum(v[0] for k, v in days.items() if lo <= k <= hi)
        t = sum(v[1] for k, v in days.items() if lo <= k <= hi)
        return n, t

    def pct(t, n):
        return (2000 * t + n) // (2 * n) / 10.0

    want = {}
    one = dt.timedelta(days=1)
    for tenant, days in per.items():
        for day in sorted(days):
            if not (days_before(D, 60) <= day <= days_before(D, 6)):
                continue
            nb, tb = window(days, day - 28 * one, day - one)
            na, ta = window(days, day, day + 6 * one)
            ns, ts = window(days, day, D)
            if not nb or not na:
                continue
            drop = round(pct(tb, nb) - pct(ta, na), 1)
            if drop > 20 and round(pct(tb, nb) - pct(ts, ns), 1) > 20:
                want[tenant] = (day, drop)
                break
    assert got == want


def test_funnel_as_of_after_everything_equals_merged_funnel(spark, folder):
    lake = Lake(spark, folder)
    moment = dt.datetime(2031, 1, 1)
    got = DL.funnel_as_of(lake.appointments, lake.deals, lake.deal_updates, moment,
                          lookback_days=3000)
    merged = DL.deal_merge(lake.deals, lake.deal_updates)
    want = FN.daily_funnel(lake.appointments, merged, moment.date(), 3000)
    assert sorted_rows(got) == sorted_rows(want)


def test_funnel_as_of_hides_later_events(spark, folder):
    lake = Lake(spark, folder)
    moment = dt.datetime(2026, 6, 30, 12, 0, 0)
    f = DL.funnel_as_of(lake.appointments, lake.deals, lake.deal_updates, moment)
    assert f.filter(F.col("day") > F.lit(moment.date())).count() == 0
    known = DL.deals_as_known(lake.deals, lake.deal_updates, moment)
    assert known.filter(F.col("created_at") > F.lit(moment)).count() == 0
    assert known.filter(F.col("converted_at") > F.lit(moment)).count() == 0


def test_shared_folder_comes_from_the_session(spark):
    assert "checkpoints" in store.shared_dir(spark)  # the test session names this folder
    assert store.output_root(spark, "/x/out/") == "/x/out"


def test_team_document_rebuilds_the_monthly_tables(spark, folder):
    doc = R.team_document_frame(spark, folder).collect()
    monthly = {"seller": (R.seller_monthly(spark, folder), "seller",
                          ("orders", "revenue", "customers")),
               "sdr": (R.sdr_monthly(spark, folder), "name",
                       ("leads", "booked", "attended", "converted")),
               "evaluator": (R.evaluator_monthly(spark, folder), "name",
                             ("evaluations", "attended", "converted", "revenue"))}
    rank_by = {"seller": "revenue", "sdr": "leads", "evaluator": "converted"}
    for role, (df, name_col, measures) in monthly.items():
        want, totals = {}, {}
        for r in df.collect():
            key = (r["tenant"], r[name_col])
            want.setdefault(key, []).append(
                (r["month"].strftime("%Y-%m"), {m: float(r[m]) for m in measures}))
            totals[key] = totals.get(key, 0) + float(r[rank_by[role]])
        got = {(r["tenant"], r["name"]): [(m["month"], dict(m["measures"])) for m in r["months"]]
               for r in doc if r["role"] == role}
        assert got == {k: sorted(v, key=lambda x: x[0]) for k, v in want.items()}
        ranks = {(r["tenant"], r["name"]): r["rank"] for r in doc if r["role"] == role}
        for tenant in {k[0] for k in want}:
            people = sorted((k for k in want if k[0] == tenant),
                            key=lambda k: (-totals[k], k[1]))
            assert [ranks[k] for k in people] == list(range(1, len(people) + 1))


def test_commercial_refresh_counts_equal_the_reports(spark, folder, scratch_dir):
    got = {(r["tenant"], r["report"]): r["row_count"]
           for r in R.commercial_refresh(spark, folder, out=scratch_dir).collect()}
    want = {}

    def add(df, report):
        for r in df.groupBy("tenant").count().collect():
            want[(r["tenant"], report)] = want.get((r["tenant"], report), 0) + r["count"]

    add(R.daily_funnel_frame(spark, folder), "funnel")
    add(R.team_document_frame(spark, folder), "team")
    add(R.coverage_daily_frame(spark, folder), "coverage")
    add(R.coverage_monthly(spark, folder), "coverage")
    add(R.loss_causes(spark, folder), "coverage")
    assert got == want


def test_raw_ingest_counts_match_sql(spark, scratch_dir):
    from conftest import duck
    from leadlens.sources.tables import MONEY, RAW_TABLES, REQUIRED
    folder = data_dir("odd")
    got = {r["table_name"]: tuple(r)[1:] for r in R.raw_ingest(spark, folder,
                                                                out=scratch_dir).collect()}
    con = duck(folder)
    for t in RAW_TABLES:
        bad = [f"{c} IS NULL" for c in REQUIRED[t]] + [f"{c} < 0" for c in MONEY.get(t, ())]
        if t == "deal_updates":
            bad.append("op NOT IN ('I', 'U', 'D')")
        cond = " OR ".join(bad)
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        q = con.execute(f"SELECT count(*) FROM {t} WHERE {cond}").fetchone()[0]
        w = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t} "
                        f"WHERE NOT coalesce({cond}, false))").fetchone()[0]
        assert got[t] == (n, n - q - w, q, w), t
