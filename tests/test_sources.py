"""Warehouse reads: settings from the environment and parallel range splits."""

from __future__ import annotations

import pytest

from leadlens.sources.warehouse import Connection, jdbc_options


def test_settings_are_required():
    with pytest.raises(ValueError):
        Connection.from_env({"LEADLENS_JDBC_URL": "jdbc:postgresql://host/db"})


def test_options_split_large_tables():
    # Made-up connection settings for the test.
    conn = Connection.from_env({"LEADLENS_JDBC_URL": "jdbc:postgresql://host/db",
                                "LEADLENS_JDBC_USER": "reader", "LEADLENS_JDBC_PASSWORD": "x",
                                "LEADLENS_JDBC_SCHEMA": "clinic"})
    o = jdbc_options(conn, "deals", bounds=(1, 1_000_000), num_partitions=32)
    assert o["dbtable"] == "clinic.deals"
    assert (o["partitionColumn"], o["lowerBound"], o["upperBound"], o["numPartitions"]) == (
        "deal_id", "1", "1000000", "32")
    small = jdbc_options(conn, "ad_accounts", bounds=(1, 10))
    assert "partitionColumn" not in small
