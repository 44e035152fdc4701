"""Spark session tuning for these jobs. The settings do not affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes one file per period or month partition, so larger tasks avoid small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and retries reuse the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site takes longer than building the expression itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unattended jobs do not need the Spark UI; the event log has the same information.
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS` and any overrides. spark-submit sets the master."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
