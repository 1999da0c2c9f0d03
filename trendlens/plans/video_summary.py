"""A summary table with one row per dataset and video, updated incrementally without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trendlens.operators.extremes import greatest_row
from trendlens.operators.keys import order_by_cardinality
from trendlens.operators.videos import VIDEO_KEYS
from trendlens.scratch import materialize, scratch_scope
from trendlens.sources.stored_table import KEY_BUCKETS, StoredTable, key_bucket

SUMMARY_SCHEMA = (
    "dataset string, video_id string, appearances bigint, first_day date, last_day date, "
    "peak_views bigint, latest_views bigint, title string, channel_title string"
)


class VideoSummary:
    """The summary table at ``path``, partitioned by dataset and bucketed by video ID into ``num_buckets`` buckets.

    Latest values come from each video's most recent snapshot, so late-arriving rows for earlier days do not overwrite them.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = KEY_BUCKETS):
        partition_by = ["dataset", key_bucket("video_id", num_buckets)]
        self.table = StoredTable(
            spark, path, SUMMARY_SCHEMA, key=VIDEO_KEYS, partition_by=partition_by
        )

    def load(self, snapshots: DataFrame) -> None:
        """Run the initial load from the full history. No-op if the table is already loaded."""
        self.table.replace(summarise_videos(snapshots), "first-load")

    def merge(self, snapshots: DataFrame, commit_label: str) -> None:
        """Merge a batch of snapshots into the summary. No-op if ``commit_label`` was already applied."""
        if self.table.has(commit_label):
            return
        with scratch_scope(snapshots.sparkSession):
            batch = materialize(summarise_videos(snapshots))
            self.table.upsert(
                _merge_summaries(
                    self.table.matching(batch, VIDEO_KEYS).unionByName(batch)
                ),
                commit_label,
            )


def summarise_videos(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots per video, skipping null IDs. Duplicates and rows with a null day are counted."""
    return _merge_summaries(
        snapshots.dropna(subset="video_id").select(
            *VIDEO_KEYS,
            lit(1).alias("appearances"),
            col("day").alias("first_day"),
            col("day").alias("last_day"),
            col("views").alias("peak_views"),
            col("views").alias("latest_views"),
            "title",
            "channel_title",
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return (
        summaries.groupBy(order_by_cardinality(*VIDEO_KEYS))
        .agg(
            F.sum("appearances").alias("appearances"),
            F.min("first_day").alias("first_day"),
            F.max("peak_views").alias("peak_views"),
            greatest_row("last_day", "latest_views", "title", "channel_title").alias(
                "latest"
            ),
        )
        .select("*", "latest.*")
        .drop("latest")
    )
