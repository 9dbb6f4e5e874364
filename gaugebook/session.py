"""SparkSession setup for the CLI, and configuration helpers that work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Unlike Spark's default type, this one has file statistics, so timestamp filters can skip files.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# None of these settings affects results, so the library also works with an external session.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **TIMESTAMP_PUSHDOWN_CONF,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the project's default configuration, overridden by `settings`."""
    return (
        SparkSession.builder.appName("gaugebook")
        .config(map={**_DEFAULT_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for work whose size Spark cannot estimate, such as downloads.

    This is the shuffle partition count if configured, otherwise the cluster's default parallelism.
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
