"""SparkSession setup for the CLI, and accessors for the library's session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.trendlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
BROADCAST_BYTES_KEY = "spark.trendlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
CSV_RANGE_BYTES_KEY = "spark.trendlens.csvRangeBytes"
DEFAULT_CSV_RANGE_BYTES = 8 * 1024 * 1024

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The six reports alone generate more classes than the default 100-entry cache can retain between batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "trendlens",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings inside the ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes on disk."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def csv_range_bytes(spark: SparkSession) -> int:
    """Return the chunk size in bytes for parsing CSV files and documents."""
    return int(spark.conf.get(CSV_RANGE_BYTES_KEY, str(DEFAULT_CSV_RANGE_BYTES)))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
