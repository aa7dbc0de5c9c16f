"""Published tables brought up to date from what is new, instead of being built again.

The daily funnel follows the deal change feed: only days on which a changed deal closed, in
its old or its new version, are computed and, where their rows differ, replaced.  The
descriptive table of all ads is made of minimums and maximums, which merge with those of
new rows, so older rows are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions.dates import as_date, days_before, ts_moment, ts_on_days
from leadlens.plans import ads as A
from leadlens.plans import deals as DL
from leadlens.plans import funnel as FN
from leadlens.plans.documents import FUNNEL_SCHEMA
from leadlens.sources import store
from leadlens.sources.days import publish_days, read_days
from leadlens.sources.tables import Lake, table_path

# What the funnel takes from a deal.
_FUNNEL_FIELDS = ("tenant", "customer_id", "customer_appointment_date", "converted_at", "total_price")


def feed_effects(deals: DataFrame, deal_updates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every deal of the feed: its latest version, and the days of ``[start, end]`` it touches.

    ``days`` lists the closing days of all its versions, which are at most the days of the
    range.  It is empty when no version differs in what the funnel reads.
    """
    changed = deal_updates.select("deal_id").distinct()
    v = DL.versions(deals.join(changed, "deal_id", "left_semi"), deal_updates)
    closes = (F.col("op") != "D") & ts_on_days("converted_at", start, end)
    image = F.xxhash64(*[F.when(closes, F.col(c)) for c in _FUNNEL_FIELDS])
    order = F.struct("time", "rank", F.coalesce("change_id", F.lit(-1)))
    g = v.withColumn("image", image).groupBy("deal_id").agg(
        F.max_by(F.struct("op", *_FUNNEL_FIELDS), order).alias("last"),
        F.collect_set(F.when(closes, F.to_date("converted_at"))).alias("days"),
        ((F.min("image") != F.max("image")) | (F.min("rank") == DL.FEED)).alias("differs"))
    return g.select("deal_id", "last.*", F.when(F.col("differs"), F.col("days"))
                    .otherwise(F.array().cast("array<date>")).alias("days"))


def _day_hashes(df: DataFrame) -> dict[dt.date, tuple]:
    """A hash of each day's rows, whatever their order."""
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    g = df.groupBy("day").agg(F.sum(row).alias("h"), F.count(F.lit(1)).alias("n"))
    return {r["day"]: (r["h"], r["n"]) for r in g.collect()}


def _without_equal(rows: DataFrame, other: DataFrame, columns) -> DataFrame:
    """``rows`` with ``changed``: whether ``other`` has no row equal in ``columns``."""
    o = other.select(*[F.col(c).alias(f"_{c}") for c in columns], F.lit(True).alias("_equal"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(o, same, "left").select(*rows.columns, F.col("_equal").isNull().alias("changed"))


def funnel_incremental_refresh(spark: SparkSession, source: str | Lake, as_of=config.DEFAULT_AS_OF,
                               out: str | None = None) -> DataFrame:
    """The published daily funnel of ``D`` after the deal change feed.

    The first run for a snapshot publishes the funnel of the deals table as it is.  Every run applies
    the feed and replaces the days whose rows differ.  ``changed`` marks rows that the
    first published funnel lacked or had otherwise.
    """
    d = as_date(as_of)
    start = days_before(d, config.FUNNEL_LOOKBACK_DAYS)
    lake = Lake.of(spark, source)
    snapshot = "given" if lake.reader else store.source_state(spark, table_path(lake.folder, "deals"))
    base = (f"{store.output_root(spark, out, source)}/tables/live_funnel/as_of={d.isoformat()}"
            f"/snapshot={snapshot}")
    if not store.versions(spark, base):
        publish_days(FN.daily_funnel(lake.appointments, lake.deals, d), base)
    first = f"{base}/{store.versions(spark, base)[0][2]}"

    effects = feed_effects(lake.deals, lake.deal_updates, start, d).persist(StorageLevel.MEMORY_AND_DISK)
    days = [r["day"] for r in effects.select(F.explode("days").alias("day")).distinct().collect()]
    if days:
        current = (lake.deals.select("deal_id", *_FUNNEL_FIELDS)
                   .join(effects.select("deal_id"), "deal_id", "left_anti")
                   .unionByName(effects.where("op != 'D'").select("deal_id", *_FUNNEL_FIELDS)))
        # The filter on days moves down to both scans.
        rows = FN.daily_funnel(lake.appointments, current, d).where(F.col("day").isin(days)).persist(
            StorageLevel.MEMORY_AND_DISK)
        new = _day_hashes(rows)
        old = _day_hashes(read_days(spark, base, FUNNEL_SCHEMA).where(F.col("day").isin(days)))
        stale = [day for day in days if new.get(day) != old.get(day)]
        if stale:
            publish_days(rows.where(F.col("day").isin(stale)), base, stale)
        rows.unpersist()
    effects.unpersist()
    return _without_equal(read_days(spark, base, FUNNEL_SCHEMA), read_days(spark, base, FUNNEL_SCHEMA, first),
                          FUNNEL_SCHEMA.fieldNames())


AD_COLUMNS = ("account_id", "ad_name", "campaign", "first_spend_day", "last_spend_day")


def merge_ad_metadata(kept: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ad from two tables of ad metadata, whatever rows both have seen."""
    return kept.unionByName(new).groupBy("tenant", "source_id").agg(
        F.min("account_id").alias("account_id"), F.max("ad_name").alias("ad_name"),
        F.max("campaign").alias("campaign"), F.min("first_spend_day").alias("first_spend_day"),
        F.max("last_spend_day").alias("last_spend_day"))


def _metadata_base(lake: Lake, out: str | None) -> str:
    table = "given" if lake.reader else store.source_identity(lake.spark, table_path(lake.folder, "ad_spend"))
    return f"{store.output_root(lake.spark, out, lake)}/tables/ad_metadata/{table}"


def ad_metadata_refresh(spark: SparkSession, source: str | Lake, since: dt.datetime = config.AD_SYNC_SINCE,
                        out: str | None = None) -> DataFrame:
    """The kept table of all ads after the rows synced from ``since`` on.

    The first run publishes the metadata of all older rows; later runs read the kept table
    and the new rows only, and publish nothing when nothing differs.  ``change`` compares
    each ad with the first published table: 'new', 'changed' or 'same'.
    """
    lake = Lake.of(spark, source)
    base = _metadata_base(lake, out)
    state = _source_state(lake)
    moment = ts_moment(since)
    if not store.versions(spark, base):
        store.publish_table(A.ad_metadata(lake.ad_spend.where(F.col("synced_at") < moment)), base)
    first = f"{base}/{store.versions(spark, base)[0][2]}"
    kept = store.read_table_version(spark, base)
    merged = merge_ad_metadata(kept, A.ad_metadata(lake.ad_spend.where(F.col("synced_at") >= moment)))
    store.publish_table(merged, base, only_if_changed=True)
    if state:
        store.note(spark, base, f"covers-{state}")

    old = spark.read.parquet(f"{first}/data").select(
        "tenant", "source_id", F.struct(*AD_COLUMNS).alias("old"), F.lit(True).alias("known"))
    now = store.read_table_version(spark, base).join(old, ["tenant", "source_id"], "left")
    change = (F.when(F.col("known").isNull(), "new")
              .when(F.struct(*AD_COLUMNS).eqNullSafe(F.col("old")), "same").otherwise("changed"))
    return now.select("tenant", "source_id", *AD_COLUMNS, change.alias("change"))


def _source_state(lake: Lake) -> str | None:
    if lake.reader is not None or lake.tenant is not None:
        return None
    return store.source_state(lake.spark, table_path(lake.folder, "ad_spend"))


def kept_ad_metadata(spark: SparkSession, source: str | Lake, out: str | None = None) -> DataFrame | None:
    """The kept table of all ads, if it covers the ad-platform sync as it now is."""
    lake = Lake.of(spark, source)
    state, base = _source_state(lake), _metadata_base(lake, out)
    if state is None or not store.noted(spark, base, f"covers-{state}"):
        return None
    return store.read_table_version(spark, base)
