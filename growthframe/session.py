"""SparkSession setup with defaults tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Totals are shuffled in multi-day blocks, so even a small shuffle can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No job adds custom classes. With isolation enabled, codegen makes a network request for each class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    name: str = "growthframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master and cluster size through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
