"""Spark session setup for the CLI and helpers for temporary job-level configuration.

Results never depend on these defaults, so the library also works with an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "meterlake",
    # Ingestion timestamps use the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # A reading takes about 7 bytes in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A run generates more classes than the default codegen cache holds. Disabling artifact
    # isolation lets streaming queries reuse cached classes instead of recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Create a session with the default configuration, or reuse the active session.

    ``settings`` apply in both cases. If ``master`` is omitted, it is left to ``spark-submit``.
    """
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_SPARK_CONF
    builder = SparkSession.builder.config(map={**defaults, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can currently run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session, unsetting them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
