"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidewire", settings: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting, UTC time
    and RocksDB-backed streaming state.

    On a cluster, leave ``master`` unset; ``shuffle_partitions`` and any other
    ``settings`` (see the README's sizing notes) are passed through.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming state (one entry per distinct title) lives in RocksDB,
               # off the JVM heap, with incremental checkpoints.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (settings or {}).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()
