"""Spark session settings the reports are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a cluster run; ``builder`` applies them, and a managed session
# can take them from its own configuration instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading tens of terabytes.  Shuffles start wide
# (so no reducer holds more than a few hundred megabytes of the biggest
# stage) and adaptive execution coalesces them down to ~128 MB partitions for
# the many small aggregated stages; scans split files into 256 MB pieces; only
# sides measured under 64 MB at run time are broadcast; partitions more than
# five times the median and over 256 MB are split in joins.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}


def builder(master: str | None = None, app_name: str = "leadlens",
            shuffle_partitions: int | None = None, cluster: bool = False) -> SparkSession.Builder:
    """A session builder with the recommended settings (and the cluster sizing)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if cluster:
        for k, v in CLUSTER_CONF.items():
            b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
