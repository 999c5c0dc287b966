"""Spark session configuration for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sensor data compresses to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A report run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Stages repeat across passes and batches; compiled code is only reused if class names match.
    "spark.sql.codegen.useIdInClassName": "false",
    # There are no session-specific classes, so skip the executor lookups on each compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Only ASCII strings are case-folded, and the ICU tables take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ullage", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The settings only affect performance, not results."""
    spark_conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
