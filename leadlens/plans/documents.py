"""Report documents: what the refresh jobs publish for dashboards to load.

Every document carries a header with its dates and is written by the
executors as JSON lines (see :mod:`leadlens.sources.store`).  Dates in the
header come from the explicit as-of date, never from the clock, so a rerun
with the same inputs produces the same document and is not republished.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadlens import config
from leadlens.functions.dates import as_date, days_before
from leadlens.sources import store

AD_DATASET_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("account_id", T.StringType()), T.StructField("ad_name", T.StringType()),
    T.StructField("campaign", T.StringType()), T.StructField("creative_key", T.StringType()),
    T.StructField("first_spend_day", T.DateType()), T.StructField("last_spend_day", T.DateType()),
    T.StructField("days", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
])

FUNNEL_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("product", T.StringType()), T.StructField("evaluations", T.LongType()),
    T.StructField("attended", T.LongType()), T.StructField("no_shows", T.LongType()),
    T.StructField("attendance_pct", T.DoubleType()), T.StructField("closings", T.LongType()),
    T.StructField("conversion_pct", T.DoubleType()), T.StructField("revenue", T.DoubleType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("updated_at", T.DateType()),
    T.StructField("start", T.DateType()), T.StructField("end", T.DateType()),
    T.StructField("row_count", T.LongType()),
])


def document_base(root: str, name: str) -> str:
    return f"{root}/documents/{name}"


def publish_report(rows: DataFrame, name: str, updated_at, start, end, root: str,
                   sections: dict[str, DataFrame] | None = None, extra: dict | None = None,
                   only_if_changed: bool = True, order_by: tuple[str, ...] = ()) -> store.Published:
    """Publish ``rows`` as the document ``name`` with its date header.

    ``order_by`` sorts the rows for readers that page through the document;
    documents are report-sized, so the range-partitioned sort is cheap.
    """
    if order_by:
        rows = rows.orderBy(*order_by)
    header = {"report": name, "updated_at": as_date(updated_at).isoformat(),
              "start": as_date(start).isoformat(), "end": as_date(end).isoformat()}
    header.update(extra or {})
    return store.publish_document(rows, document_base(root, name), header, sections=sections,
                                  only_if_changed=only_if_changed)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a published document (a document folder or one of its versions)."""
    _, rows = store.read_document(spark, path, schema, HEADER_SCHEMA)
    return rows


def publish_ad_dataset(document: DataFrame, ad_accounts: DataFrame, as_of, root: str,
                       retention_days: int = config.AD_RETENTION_DAYS) -> store.Published:
    """The packed ad dataset with generation date, base date, retention and accounts."""
    d = as_date(as_of)
    accounts = ad_accounts.select("account_id", "tenant", "account_name", "is_calibrated")
    return publish_report(document, "ad_dataset", d, days_before(d, retention_days), d, root,
                          sections={"accounts": accounts},
                          extra={"base_date": days_before(d, retention_days).isoformat(),
                                 "retention_days": retention_days})


def read_ad_dataset(spark: SparkSession, path: str) -> DataFrame:
    return read_report(spark, path, AD_DATASET_SCHEMA)
