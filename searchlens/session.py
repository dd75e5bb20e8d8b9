"""Spark session settings. They only affect performance: results do not depend on the time zone or ANSI mode."""

from pyspark.sql import SparkSession

DEFAULTS = {
    # Landed files expand 10x or more when read. With Spark's default open cost of 4 MB, which is also the minimum
    # split size, a week of input would be parsed by only a few tasks.
    "spark.sql.files.openCostInBytes": "64k",
    # Unlike the default INT96, this type has Parquet statistics, enabling data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` without overriding values already set on the session."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_session(app_name: str = "searchlens") -> SparkSession:
    """Return a session for a command-line job. The master and resources come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return apply_defaults(builder.getOrCreate())
