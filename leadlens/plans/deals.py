"""Applying the deal change feed: merged snapshot, version history, restatements.

A deal's versions are its snapshot row (time ``updated_at``) and its feed
rows (time ``changed_at``).  The winner is the latest version; on equal time
a feed row beats the snapshot and a higher change id beats a lower one.  The
winner is picked with a ``max`` over an ordering struct, an aggregate that
combines map-side, so a deal changed many times never needs its whole history
in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions.dates import as_date, days_before, ntz_micros, ts_moment
from leadlens.operators.dedupe import once_per_row
from leadlens.plans import ads as A
from leadlens.plans import funnel as FN
from leadlens.sources.tables import SCHEMAS

DEAL_COLUMNS = (
    "tenant", "customer_id", "employee_name", "created_at", "converted_at",
    "customer_appointment_date", "customer_appointment_status_id", "total_price",
    "facebook_source_id", "facebook_wacl_id", "deal_origin_name")
SNAPSHOT, FEED = 0, 1


def snapshot_versions(deals: DataFrame) -> DataFrame:
    """Snapshot rows as versions (op 'S', rank 0)."""
    return deals.select(
        "deal_id", F.lit("S").alias("op"), F.lit(None).cast("long").alias("change_id"),
        F.col("updated_at").alias("time"), F.lit(SNAPSHOT).alias("rank"), *DEAL_COLUMNS)


def feed_versions(deal_updates: DataFrame) -> DataFrame:
    """Change-feed rows as versions (rank 1)."""
    return deal_updates.select(
        "deal_id", "op", "change_id", F.col("changed_at").alias("time"),
        F.lit(FEED).alias("rank"), *DEAL_COLUMNS)


def versions(deals: DataFrame, deal_updates: DataFrame) -> DataFrame:
    """All versions of every deal: deal_id, op, change_id, time, rank, deal columns.

    ``rank`` is 0 for the snapshot and 1 for feed rows.  Delivered copies stay: they
    cannot change which version is the latest, so only a history removes them.
    """
    return snapshot_versions(deals).unionByName(feed_versions(deal_updates))


def pick_winners(v: DataFrame) -> DataFrame:
    """The winning version per deal_id (columns as :func:`versions`)."""
    order = F.struct(F.col("time"), F.col("rank"),
                     F.coalesce(F.col("change_id"), F.lit(-1)).alias("cid"))
    payload = F.struct("op", "change_id", "time", "rank", *DEAL_COLUMNS)
    g = v.groupBy("deal_id").agg(F.max_by(payload, order).alias("w"))
    return g.select("deal_id", "w.*")


def deal_merge(deals: DataFrame, deal_updates: DataFrame) -> DataFrame:
    """Deals after applying the change feed: latest version wins, deletes remove."""
    w = pick_winners(versions(deals, deal_updates))
    return w.filter(F.col("op") != "D").select(
        "deal_id", *DEAL_COLUMNS, F.col("time").alias("updated_at"))


def deal_versions(deals: DataFrame, deal_updates: DataFrame) -> DataFrame:
    """Version history of every deal with validity intervals.

    The window runs per deal over that deal's versions only.
    """
    v = once_per_row(versions(deals, deal_updates))
    order = Window.partitionBy("deal_id").orderBy(
        "time", "rank", F.coalesce(F.col("change_id"), F.lit(-1)))
    v = v.withColumn("version", F.row_number().over(order).cast("int")).withColumn(
        "valid_to", F.lead("time").over(order))
    return v.select(
        "deal_id", "version", "op", "change_id", F.col("time").alias("valid_from"), "valid_to",
        (F.col("valid_to").isNull() & (F.col("op") != "D")).alias("is_current"),
        "tenant", "customer_appointment_date", "customer_appointment_status_id",
        "converted_at", "total_price")


def cohort_restatement(deals: DataFrame, deal_updates: DataFrame,
                       as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """How the matured window's ad cohorts change once the feed is applied."""
    d = as_date(as_of)
    ws = days_before(d, config.MATURED_WINDOW_START_LAG)
    we = days_before(d, config.MATURED_WINDOW_END_LAG)
    merged = deal_merge(deals, deal_updates)
    measures = ("leads", "booked", "attended", "sales")

    def side(df, tag):
        c = A.ad_lead_cohorts(df, ws, we)
        return c.groupBy("tenant", "source_id").agg(
            *[F.sum(m).cast("long").alias(f"{m}_{tag}") for m in measures])

    j = side(deals, "before").join(side(merged, "after"), ["tenant", "source_id"], "full")
    cols = [F.coalesce(F.col(f"{m}_{t}"), F.lit(0)).cast("long").alias(f"{m}_{t}")
            for m in measures for t in ("before", "after")]
    j = j.select("tenant", "source_id", *cols)
    differs = None
    for m in measures:
        x = F.col(f"{m}_before") != F.col(f"{m}_after")
        differs = x if differs is None else differs | x
    return j.filter(differs)


def deals_as_known(deals: DataFrame, deal_updates: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each deal as it was known at ``moment``.

    The latest version recorded by then; a deal created by then whose first
    recorded version is later falls back to that first version, even if that is a
    deletion.  A sale after the moment is hidden.
    """
    m = ts_moment(moment)
    v = versions(deals, deal_updates).filter(F.col("created_at") <= m)
    v = v.withColumn("known", F.col("time") <= m)
    # Known versions rank above unknown ones; among known the latest wins, among
    # unknown the earliest (its time negated).
    micros = ntz_micros("time")
    order = F.struct(F.col("known"), F.when(F.col("known"), micros).otherwise(-micros),
                     F.col("rank"), F.coalesce(F.col("change_id"), F.lit(-1)))
    payload = F.struct("op", "known", *DEAL_COLUMNS)
    w = v.groupBy("deal_id").agg(F.max_by(payload, order).alias("w")).select("deal_id", "w.*")
    w = w.filter((F.col("op") != "D") | ~F.col("known"))
    return w.select(
        "deal_id", *[c for c in DEAL_COLUMNS if c not in ("converted_at",)],
        F.when(F.col("converted_at") <= m, F.col("converted_at")).alias("converted_at"))


def appointments_as_known(appointments: DataFrame, changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """Appointments booked by ``moment`` with the status the CRM showed then.

    That is the latest change recorded by the moment, so an outcome that was entered or
    corrected later doesn't show.  An appointment without any recorded change keeps its
    status once it has started.
    """
    m = ts_moment(moment)
    recorded = F.when(F.col("status_changed_at") <= m, F.struct("status_changed_at", "change_id"))
    # A struct holds the status, as a cleared one is NULL; later changes have no order and drop out.
    history = changes.groupBy("appointment_id").agg(
        F.max_by(F.struct("status_id"), recorded).alias("then"), F.lit(True).alias("has_history"))
    a = appointments.filter(F.col("booked_at") <= m).join(history, "appointment_id", "left")
    status = F.when(F.col("has_history"), F.col("then.status_id")).when(F.col("start_date") <= m, F.col("status_id"))
    return a.select(*[status.alias(c) if c == "status_id" else F.col(c) for c in appointments.columns])


def funnel_as_of(appointments: DataFrame, deals: DataFrame, deal_updates: DataFrame, moment: dt.datetime,
                 lookback_days: int = config.FUNNEL_LOOKBACK_DAYS,
                 appointment_changes: DataFrame | None = None) -> DataFrame:
    """The daily funnel as it could have been computed at ``moment``.

    Without ``appointment_changes``, an outcome shows as soon as its appointment has started.
    """
    d = deals_as_known(deals, deal_updates, moment)
    if appointment_changes is None:
        appointment_changes = d.sparkSession.createDataFrame([], SCHEMAS["appointment_changes"])
    a = appointments_as_known(appointments, appointment_changes, moment)
    return FN.daily_funnel(a, d, moment.date(), lookback_days)
