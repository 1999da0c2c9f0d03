"""Channel takedowns: delete a channel and its videos from the stored snapshots and published reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnull

from trendlens.functions.counters import null_to_zero
from trendlens.functions.names import is_valid_video_id
from trendlens.operators.joins import join_on
from trendlens.operators.key_filter import filter_by_keys
from trendlens.operators.skew import lookup_join
from trendlens.plans.publishing import publish_all
from trendlens.scratch import materialize
from trendlens.sources.documents import summarise_documents, tombstone_documents
from trendlens.sources.month_store import (
    PARTITION_COLUMNS,
    read_months,
    overwrite_months,
    summarise_months,
)


def take_down_channel(
    channel: str, table_dir: str, documents_dir: str, categories: DataFrame
) -> DataFrame:
    """Delete all rows for a channel and its videos, and return the ``removed`` count per dataset and month.

    Videos are matched by ID across all datasets and channels, unless the ID is null or malformed. Only affected
    partitions and documents are rewritten, and the operation is idempotent. Documents are updated before the
    table, so if the job fails in between, a retry can still find the rows to delete.
    """
    stored = read_months(categories.sparkSession, table_dir)
    is_target_channel = col("channel_title").eqNullSafe(channel)
    video_ids = stored.filter(is_target_channel & is_valid_video_id("video_id")).select(
        "video_id"
    )
    remaining = filter_by_keys(
        stored.filter(~is_target_channel),
        materialize(video_ids.distinct()),
        "left_anti",
    )
    removed_counts = materialize(_count_removed_rows(stored, remaining))
    changed_partitions = removed_counts.filter(col("removed") > 0)
    if not changed_partitions.isEmpty():
        datasets = removed_counts.groupBy("dataset").agg(
            F.sum("removed").alias("removed"), every("gone").alias("gone")
        )
        datasets = materialize(datasets.filter(col("removed") > 0))
        publish_all(
            lookup_join(remaining, datasets, ["dataset"], "left_semi").drop("month"),
            categories,
            documents_dir,
        )
        tombstone_documents(datasets.filter("gone"), documents_dir)
        overwrite_months(
            lookup_join(remaining, changed_partitions, PARTITION_COLUMNS, "left_semi"),
            table_dir,
            changed_partitions.filter("gone"),
        )
    return removed_counts.drop("gone")


def summarise_takedown(
    spark: SparkSession, removed_counts: DataFrame, table_dir: str, documents_dir: str
) -> DataFrame:
    """Join the result of :func:`take_down_channel` to current partition totals and each dataset's ``documents`` count."""
    month_totals = summarise_months(read_months(spark, table_dir)).select(
        *PARTITION_COLUMNS, "snapshots", "videos", "views_sum"
    )
    document_counts = (
        summarise_documents(spark, documents_dir)
        .groupBy("dataset")
        .agg(count("*").alias("documents"))
    )
    summary = join_on(
        join_on(removed_counts, month_totals, PARTITION_COLUMNS, "left"),
        document_counts,
        ["dataset"],
        "left",
    )
    return summary.fillna(0, ["snapshots", "videos", "documents"])


def _count_removed_rows(stored: DataFrame, remaining: DataFrame) -> DataFrame:
    """Return the ``removed`` row count per dataset and month, with ``gone`` flagging partitions left empty."""
    before, after = (
        df.groupBy(*PARTITION_COLUMNS).count() for df in (stored, remaining)
    )
    counts = join_on(
        before, after.withColumnRenamed("count", "kept"), PARTITION_COLUMNS, "left"
    )
    removed_count = col("count") - null_to_zero("kept")
    return counts.select(
        *PARTITION_COLUMNS, removed_count.alias("removed"), isnull("kept").alias("gone")
    )
