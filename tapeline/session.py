"""Default Spark session configuration. Master, memory and partition counts come from spark-submit."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Results don't depend on the session time zone; this only makes timestamps display in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tapeline") -> SparkSession.Builder:
    """Return a session builder configured with :data:`SETTINGS`. Query results don't depend on these settings."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
