"""Declared schemas of the raw CRM and ad-platform tables, and their readers.

Tables are read with these schemas instead of inferring them, so a renamed or
retyped column fails loudly at the source instead of deep inside a report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEAL_FIELDS = (
    ("tenant", _S), ("customer_id", _L), ("employee_name", _S), ("created_at", _TS),
    ("converted_at", _TS), ("customer_appointment_date", _TS),
    ("customer_appointment_status_id", _I), ("total_price", _MONEY),
    ("facebook_source_id", _S), ("facebook_wacl_id", _S), ("deal_origin_name", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "deals": _schema(("deal_id", _L), *DEAL_FIELDS, ("updated_at", _TS)),
    "deal_updates": _schema(("change_id", _L), ("deal_id", _L), ("op", _S),
                            ("changed_at", _TS), *DEAL_FIELDS),
    "appointments": _schema(
        ("appointment_id", _L), ("tenant", _S), ("customer_id", _L), ("order_id", _L),
        ("employee_name", _S), ("service_name", _S), ("service_budget", _B),
        ("start_date", _TS), ("status_id", _I), ("booked_at", _TS)),
    "crm_orders": _schema(
        ("order_id", _L), ("tenant", _S), ("customer_id", _L), ("seller_name", _S),
        ("created_at", _TS), ("status", _S), ("total_price", _MONEY), ("updated_at", _TS)),
    "ad_spend": _schema(
        ("source_id", _S), ("account_id", _S), ("tenant", _S), ("date", _D),
        ("ad_name", _S), ("ad_campaign_name", _S), ("total_spent", _MONEY),
        ("started_messages", _L), ("synced_at", _TS)),
    "ad_accounts": _schema(
        ("account_id", _S), ("tenant", _S), ("account_name", _S), ("product_hint", _S),
        ("currency", _S), ("is_calibrated", _B), ("created_at", _TS)),
    "appointment_changes": _schema(
        ("change_id", _L), ("appointment_id", _L), ("tenant", _S), ("status_id", _I),
        ("status_changed_at", _TS)),
}

# Columns each table promises never to be NULL.
REQUIRED = {
    "deals": ("deal_id", "tenant", "created_at", "updated_at"),
    "deal_updates": ("change_id", "deal_id", "op", "changed_at", "tenant", "created_at"),
    "appointments": ("appointment_id", "tenant", "customer_id", "start_date", "booked_at"),
    "crm_orders": ("order_id", "tenant", "customer_id", "created_at", "updated_at"),
    "ad_spend": ("source_id", "account_id", "tenant", "date", "synced_at"),
    "ad_accounts": ("account_id", "tenant", "account_name", "is_calibrated", "created_at"),
}

# Money columns, which must not be negative.
MONEY = {
    "deals": ("total_price",),
    "deal_updates": ("total_price",),
    "crm_orders": ("total_price",),
    "ad_spend": ("total_spent",),
}

# The tables of every lake; the status history of appointments is an addition.
RAW_TABLES = tuple(name for name in SCHEMAS if name != "appointment_changes")


class SchemaMismatch(ValueError):
    """A source's columns do not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``check`` the file's own column names and types are compared with the
    declaration first (a footer read, no data scan) and a mismatch raises.
    """
    path = table_path(folder, name)
    schema = SCHEMAS[name]
    if check:
        found = spark.read.parquet(path).schema
        want = {f.name: f.dataType for f in schema.fields}
        got = {f.name: f.dataType for f in found.fields}
        if want != got:
            missing = sorted(set(want) - set(got))
            extra = sorted(set(got) - set(want))
            retyped = sorted(k for k in set(want) & set(got) if want[k] != got[k])
            raise SchemaMismatch(
                f"{name}: missing {missing}, unexpected {extra}, retyped {retyped}")
    return spark.read.schema(schema).parquet(path)


class Lake:
    """The raw tables of one folder, read lazily with declared schemas.

    Nothing is scanned until a report runs an action; every accessor returns a
    fresh lazy DataFrame so Catalyst prunes columns and pushes filters per use.
    Each table's file schema is compared with its declaration once per ``Lake``, and
    reports make a ``Lake`` for each run, so a changed source never reads as NULLs.
    With ``tenant`` every table is limited to that clinic's rows, a filter the
    Parquet scan applies to its row groups.

    ``reader`` gives a table by name and replaces the Parquet files, for example by those
    of a warehouse; ``folder`` then only names the source.  Every report takes a ``Lake``
    in place of a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, *, check: bool = True,
                 tenant: str | None = None,
                 reader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.tenant = tenant
        self.reader = reader
        self._check = check
        self._checked: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, source: str | Lake) -> Lake:
        """``source`` itself if it is a lake, else the lake of that folder."""
        return source if isinstance(source, Lake) else cls(spark, source)

    def replacing(self, **tables: DataFrame) -> Lake:
        """This lake with some tables replaced, for example ``deals`` by its merged version."""
        return Lake(self.spark, self.folder, tenant=self.tenant,
                    reader=lambda name: tables[name] if name in tables else self.table(name))

    def __str__(self) -> str:
        return self.folder

    def table(self, name: str) -> DataFrame:
        if self.reader is not None:
            df = self.reader(name)
        else:
            check = self._check and name not in self._checked
            df = read_table(self.spark, self.folder, name, check=check)
            self._checked.add(name)
        if self.tenant is not None:
            df = df.filter(F.col("tenant") == self.tenant)
        return df

    @property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @property
    def deal_updates(self) -> DataFrame:
        return self.table("deal_updates")

    @property
    def appointments(self) -> DataFrame:
        return self.table("appointments")

    @property
    def crm_orders(self) -> DataFrame:
        return self.table("crm_orders")

    @property
    def ad_spend(self) -> DataFrame:
        return self.table("ad_spend")

    @property
    def ad_accounts(self) -> DataFrame:
        return self.table("ad_accounts")

    @property
    def appointment_changes(self) -> DataFrame:
        return self.table("appointment_changes")
