"""Spark session setup for CLI jobs, and temporary configuration for individual steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These enable cleanup and speed up planning in long-running jobs. Results never depend on them:
# any session works, in any time zone.
_DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("vitalframe")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(options or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(options[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
