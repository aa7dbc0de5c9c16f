"""Reading the raw tables straight from a SQL warehouse over JDBC.

Connection settings come from the environment so no credential lives in code
or job arguments.  Large tables are read in parallel: the read is split into
``num_partitions`` ranges of a numeric or date column, each fetched by its own
task, and every table keeps its declared schema (columns are selected and
cast to it), so the reports run unchanged on a warehouse or on Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import SCHEMAS

ENV_URL = "LEADLENS_JDBC_URL"
ENV_USER = "LEADLENS_JDBC_USER"
ENV_PASSWORD = "LEADLENS_JDBC_PASSWORD"
ENV_SCHEMA = "LEADLENS_JDBC_SCHEMA"

# Column used to split each table's read into parallel ranges.
SPLIT_COLUMNS = {
    "deals": "deal_id",
    "deal_updates": "change_id",
    "appointments": "appointment_id",
    "crm_orders": "order_id",
    "ad_spend": "date",
    "ad_accounts": None,
}


@dataclass(frozen=True)
class Connection:
    url: str
    user: str
    password: str
    schema: str | None = None

    @classmethod
    def from_env(cls, environ: Mapping[str, str] | None = None) -> Connection:
        env = os.environ if environ is None else environ
        missing = [k for k in (ENV_URL, ENV_USER, ENV_PASSWORD) if not env.get(k)]
        if missing:
            raise ValueError(f"missing warehouse settings: {', '.join(missing)}")
        return cls(env[ENV_URL], env[ENV_USER], env[ENV_PASSWORD], env.get(ENV_SCHEMA) or None)


def jdbc_options(conn: Connection, name: str, bounds: tuple | None = None,
                 num_partitions: int = 64, fetch_size: int = 10000) -> dict[str, str]:
    """Reader options for one table; ``bounds`` (low, high) split the read."""
    table = f"{conn.schema}.{name}" if conn.schema else name
    opts = {"url": conn.url, "dbtable": table, "user": conn.user, "password": conn.password,
            "fetchsize": str(fetch_size)}
    split = SPLIT_COLUMNS.get(name)
    if bounds is not None and split is not None:
        low, high = bounds
        opts.update(partitionColumn=split, lowerBound=str(low), upperBound=str(high),
                    numPartitions=str(num_partitions))
    return opts


def read_warehouse_table(spark: SparkSession, name: str, conn: Connection | None = None,
                         bounds: tuple | None = None, num_partitions: int = 64) -> DataFrame:
    """One raw table from the warehouse, with its declared column names and types."""
    conn = conn or Connection.from_env()
    raw = spark.read.format("jdbc").options(**jdbc_options(conn, name, bounds,
                                                           num_partitions)).load()
    schema = SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
