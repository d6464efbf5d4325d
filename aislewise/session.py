"""SparkSession builder with defaults tuned for this library's jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs run many short queries, so keep generated code cached and plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Use RocksDB because the streams keep state for every key they have seen, which outgrows the JVM heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    local_cores: int | None = None,
    local_memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session on the cluster the job was submitted to, or in local mode with ``local_cores`` threads.

    Job results do not depend on these settings, so any SparkSession can be used instead.
    """
    builder = SparkSession.builder.appName("aislewise").config(map=SETTINGS)
    if local_cores is not None:
        local_settings = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.memory": local_memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.python.unix.domain.socket.enabled": os.name == "posix",
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
