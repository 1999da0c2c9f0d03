"""Readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.files import escape_glob
from trendlens.sources.categories import parse_category_files
from trendlens.sources.schema import (
    DELIVERY_SCHEMA,
    FILE_SCHEMA,
    RECORD_SCHEMA,
    to_snapshots,
)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trending_snapshots`` as stored, leaving ``trending_date`` as a string."""
    return read_table(spark, data_dir, "trending_snapshots", RECORD_SCHEMA)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trending_snapshots`` with ``trending_date`` parsed into ``day``."""
    return to_snapshots(read_records(spark, data_dir))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``snapshot_feed``: late-arriving records with a ``delivery_id`` and ``received_at``."""
    return read_table(spark, data_dir, "snapshot_feed", DELIVERY_SCHEMA)


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category lookup from ``category_files``, which holds one JSON file per row."""
    return parse_category_files(
        read_table(spark, data_dir, "category_files", FILE_SCHEMA)
    )
