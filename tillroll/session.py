"""A SparkSession configured for the order jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact decimals (ANSI on), wall-clock timestamps,
# adaptive execution for skewed keys, and broadcast decided at run time from
# measured sizes instead of file-size estimates.  Streams keep a row per order, on disk rather than in memory.
DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
