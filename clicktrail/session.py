"""Spark settings the jobs are designed for.

Adaptive execution re-plans at run time: it coalesces small shuffle partitions, splits skewed
join partitions and turns joins with a small side into broadcasts after measuring it.  The
RocksDB state store keeps streaming deduplication state on local disk rather than the heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "clicktrail", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds to them."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
