"""Incremental aggregates with retractions for late or newer rows. Each batch updates only its affected keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from trendlens.functions.counters import null_to_zero
from trendlens.functions.dates import month_start
from trendlens.operators.growth import (
    VIDEO_WEEK_KEYS,
    WEEK_KEYS,
    category_order,
    aggregate_daily_totals,
    filter_week_endpoints,
    merge_daily_totals,
    update_category_growth,
)
from trendlens.operators.joins import join_on
from trendlens.operators.keys import window_by
from trendlens.operators.videos import (
    CHANNEL_KEYS,
    VIDEO_KEYS,
    VIDEO_DAY_KEYS,
    filter_keyed_snapshots,
)
from trendlens.scratch import materialize
from trendlens.sources.categories import with_category_name
from trendlens.sources.schema import to_snapshots
from trendlens.sources.stored_table import KEY_BUCKETS, key_bucket
from trendlens.streaming.job import UpdatingJob

_TOTALS_SCHEMA = "rows bigint, measured bigint, views bigint"


class WeeklyTopCategory(UpdatingJob):
    """Maintain a weekly ranking of categories by view growth and report each week's top category.

    The job stores each video's first and last day per week. When a row changes either endpoint, the
    video's previous growth is retracted from its category and the new growth is added.
    """

    def __init__(self, spark: SparkSession, folder: str, categories: DataFrame):
        super().__init__(spark, folder)
        self.categories = categories
        week_ddl = "dataset string, week_start date"
        partition_by = [month_start("week_start")]
        self.endpoints = self.table(
            "endpoints",
            f"{week_ddl}, video_id string, day date, category_id int, {_TOTALS_SCHEMA}",
            VIDEO_WEEK_KEYS,
            partition_by,
        )
        self.standings = self.table(
            "standings",
            f"{week_ddl}, category_rank int, category_id int, pairs bigint, measured_pairs bigint, "
            "growth bigint, total_views bigint",
            key=WEEK_KEYS,
            partition_by=partition_by,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_snapshots(stream).select(*VIDEO_DAY_KEYS, "category_id", "views")

    def update(self, batch: DataFrame, label: str) -> None:
        batch_totals = materialize(aggregate_daily_totals(batch))
        stored_endpoints = materialize(
            self.endpoints.matching(batch_totals, VIDEO_WEEK_KEYS)
        )
        merged = merge_daily_totals(stored_endpoints, batch_totals)
        category_totals = update_category_growth(
            self.standings.matching(batch_totals, WEEK_KEYS), stored_endpoints, merged
        )
        rank = row_number().over(window_by(*WEEK_KEYS).orderBy(*category_order()))
        self.standings.upsert(category_totals.withColumn("category_rank", rank), label)
        self.endpoints.upsert(filter_week_endpoints(merged), label)

    def result(self) -> DataFrame:
        top_categories = with_category_name(
            self.standings.read().filter(col("category_rank") == 1), self.categories
        )
        video_count = col("pairs").alias("number_of_videos")
        return top_categories.select(
            *WEEK_KEYS, "category_id", "category_name", video_count, "total_views"
        )


class ChannelViews(UpdatingJob):
    """Maintain per-channel totals over the deliveries for each video's latest day.

    A newer day retracts a video's earlier rows, even from another channel, and channels with no remaining
    rows are deleted. Each dataset's videos and channels are stored in ``buckets`` partitions.
    """

    _MEASURES = ("rows", "measured", "views")

    def __init__(self, spark: SparkSession, folder: str, buckets: int = KEY_BUCKETS):
        super().__init__(spark, folder)
        self.current = self.table(
            "current",
            f"dataset string, video_id string, day date, channel_title string, {_TOTALS_SCHEMA}",
            key=[*VIDEO_DAY_KEYS, "channel_title"],
            partition_by=["dataset", key_bucket("video_id", buckets)],
        )
        self.totals = self.table(
            "totals",
            f"dataset string, channel_title string, videos bigint, {_TOTALS_SCHEMA}",
            key=CHANNEL_KEYS,
            partition_by=["dataset", key_bucket("channel_title", buckets)],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_snapshots(to_snapshots(stream)).select(
            *VIDEO_DAY_KEYS, "channel_title", "views"
        )

    def update(self, batch: DataFrame, label: str) -> None:
        merged = materialize(self._merged_with_stored(batch))
        was_current = col("old_rows") > 0
        current_flag = col("is_current").cast("int")
        deltas = merged.select(
            *CHANNEL_KEYS,
            (current_flag - was_current.cast("int")).alias("videos"),
            *(
                (current_flag * col(name) - col(f"old_{name}")).alias(name)
                for name in self._MEASURES
            ),
        )
        by_channel = (
            self.totals.matching(merged, CHANNEL_KEYS)
            .unionByName(deltas)
            .groupBy(*CHANNEL_KEYS)
        )
        self.totals.upsert(
            by_channel.agg(*_sum_columns("videos", *self._MEASURES)),
            label,
            delete_where=col("rows") == 0,
        )
        self.current.upsert(
            merged.filter(col("is_current") | was_current),
            label,
            delete_where=~col("is_current"),
        )

    def result(self) -> DataFrame:
        total_views = when(col("measured") > 0, col("views")).alias("total_views")
        return self.totals.read().select(
            *CHANNEL_KEYS, col("rows").alias("current_rows"), "videos", total_views
        )

    def _merged_with_stored(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch's videos by day and channel, with merged totals, stored totals and ``is_current``."""
        keys = [*VIDEO_DAY_KEYS, "channel_title"]
        batch_totals = materialize(
            batch.groupBy(*keys)
            .agg(count("*"), count("views"), F.sum("views"))
            .toDF(*keys, *self._MEASURES)
        )
        old_measures = {f"old_{name}": col(name) for name in self._MEASURES}
        stored = self.current.matching(batch_totals, VIDEO_KEYS).withColumns(
            old_measures
        )
        merged = materialize(
            stored.unionByName(batch_totals, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*_sum_columns(*self._MEASURES, *old_measures))
        )
        latest_days = merged.groupBy(*VIDEO_KEYS).agg(F.max("day").alias("latest_day"))
        return join_on(merged, latest_days, VIDEO_KEYS).withColumn(
            "is_current", col("day") == col("latest_day")
        )


def _sum_columns(*names: str) -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in names]
