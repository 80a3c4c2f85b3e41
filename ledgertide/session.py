"""SparkSession setup with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and stability; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by high-volume wallets, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One ingestion batch generates more classes than the default of 100 can cache for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("ledgertide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"
