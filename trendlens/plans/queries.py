"""Entry points for running reports and table jobs on the Parquet tables in a data directory.

Each function writes to ``output_dir`` and returns its result as a DataFrame. If ``output_dir`` is omitted,
output goes to the shared scratch directory and is deleted when the application exits.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trendlens.plans.calendar_reports import monthly_tags_report, weekly_category_report
from trendlens.plans.channel_reports import (
    trending_channels_report,
    viewed_channels_report,
)
from trendlens.plans.publishing import publish, publish_all, refresh_changed
from trendlens.plans.report import Report
from trendlens.plans.snapshot_table import SnapshotTable
from trendlens.plans.takedown import summarise_takedown, take_down_channel
from trendlens.plans.video_reports import best_rated_report, top_videos_report
from trendlens.scratch import scratch_path
from trendlens.sources.csv_export import DOUBLED_QUOTES, read_csv, write_csv
from trendlens.sources.documents import read_documents
from trendlens.sources.month_store import (
    latest_month_rows,
    read_months,
    overwrite_months,
    summarise_months,
)
from trendlens.sources.schema import to_snapshots
from trendlens.sources.tables import (
    read_categories,
    read_deliveries,
    read_records,
    read_snapshots,
)


def top_trending_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 1: the ten most frequently trending videos per dataset, one row per history entry."""
    return _publish_report(top_videos_report, spark, data_dir, output_dir)


def weekly_top_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 2: the category with the highest view growth per dataset and week."""
    build = partial(weekly_category_report, categories=read_categories(spark, data_dir))
    return _publish_report(build, spark, data_dir, output_dir)


def monthly_top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 3: the ten most used tags per dataset and month, with their videos."""
    return _publish_report(monthly_tags_report, spark, data_dir, output_dir)


def most_viewed_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 4: the twenty most viewed channels per dataset, one row per latest video snapshot."""
    return _publish_report(viewed_channels_report, spark, data_dir, output_dir)


def most_trending_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 5: the top ten channels per dataset by trending days, one row per video and title."""
    return _publish_report(trending_channels_report, spark, data_dir, output_dir)


def best_rated_videos_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish report 6: the ten highest like-to-dislike ratios per category among popular snapshots."""
    build = partial(best_rated_report, categories=read_categories(spark, data_dir))
    return _publish_report(build, spark, data_dir, output_dir)


def report_documents_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all six reports for every dataset and return a listing of the published records."""
    output_dir = output_dir or scratch_path(spark, "documents")
    publish_all(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir), output_dir
    )
    return read_documents(spark, output_dir).drop("record_json")


def report_refresh_changed_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all datasets, refresh those with new feed records, and return a listing of the published records."""
    output_dir = output_dir or scratch_path(spark, "documents")
    snapshots = read_snapshots(spark, data_dir)
    categories = read_categories(spark, data_dir)
    new_snapshots = to_snapshots(read_deliveries(spark, data_dir))
    publish_all(snapshots, categories, output_dir)
    refreshed = refresh_changed(snapshots, new_snapshots, categories, output_dir)
    return (
        read_documents(spark, output_dir)
        .drop("root_key", "record_json")
        .join(refreshed.withColumn("refreshed", lit(True)), "dataset", "left")
        .fillna({"refreshed": False})
    )


def snapshot_store_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write snapshots partitioned by dataset and month, overwrite each latest month, and return control totals."""
    output_dir = output_dir or scratch_path(spark, "months")
    snapshots = read_snapshots(spark, data_dir)
    overwrite_months(snapshots, output_dir)
    overwrite_months(latest_month_rows(snapshots), output_dir)
    return summarise_months(read_months(spark, output_dir))


def channel_takedown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    channel: str = "Zorvelu Daily",
) -> DataFrame:
    """Write the snapshot table and reports, delete a channel and its videos from both, and return control totals."""
    output_dir = output_dir or scratch_path(spark, "takedown")
    table_dir = f"{output_dir}/snapshots"
    documents_dir = f"{output_dir}/documents"
    categories = read_categories(spark, data_dir)
    overwrite_months(read_snapshots(spark, data_dir), table_dir)
    # The stored rows are sorted by video, which reduces shuffle size for the reports.
    publish_all(read_months(spark, table_dir).drop("month"), categories, documents_dir)
    return summarise_takedown(
        spark,
        take_down_channel(channel, table_dir, documents_dir, categories),
        table_dir,
        documents_dir,
    )


def snapshot_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshots as CSV, escaping quotes by doubling them, and read them back."""
    output_dir = output_dir or scratch_path(spark, "csv")
    write_csv(read_records(spark, data_dir), output_dir, DOUBLED_QUOTES)
    return read_csv(spark, output_dir, DOUBLED_QUOTES)


def snapshot_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the snapshots, upsert the latest feed delivery per key, and return the resulting table."""
    table = SnapshotTable(spark, output_dir or scratch_path(spark, "snapshots"))
    table.load(read_snapshots(spark, data_dir))
    table.merge(read_deliveries(spark, data_dir))
    return (
        table.snapshots.read()
        .drop("received_at")
        .withColumnRenamed("day", "trending_date")
    )


def _publish_report(
    build: Callable[[DataFrame], Report],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir)
    report = build(snapshots)
    publish([report], snapshots, output_dir or scratch_path(spark, "documents"))
    return report.rows
