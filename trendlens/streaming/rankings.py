"""Streaming top-k reports.

The ranking metrics never decrease, so an unranked entry can only enter the top k in a batch that
updates it. Each ranking is therefore computed incrementally from the previous one and the batch's updates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from trendlens.functions.counters import POPULAR_MIN_VIEWS
from trendlens.operators.extremes import greatest_row
from trendlens.operators.joins import join_on
from trendlens.operators.ranking import ascending, largest_first, top_k
from trendlens.operators.tag_index import MONTH_TAG_KEYS, dated_tag_texts, tag_postings
from trendlens.operators.videos import (
    CATEGORY_KEYS,
    VIDEO_KEYS,
    top_peak_ratios,
    compute_like_ratios,
)
from trendlens.scratch import materialize
from trendlens.sources.categories import with_category_name
from trendlens.sources.schema import COUNTER_COLUMNS, to_snapshots
from trendlens.streaming.deduplication import deduplicate_stream
from trendlens.streaming.job import UpdatingJob


class TopVideos(UpdatingJob):
    """Maintain each dataset's top ``k`` videos by delivery count, with the metrics from their latest day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        self.ranking = self.table(
            "ranking",
            "dataset string, video_rank bigint, video_id string, appearances bigint, latest_day date, "
            "latest_views bigint, latest_likes bigint, latest_dislikes bigint, title string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            to_snapshots(stream)
            .dropna(subset="video_id")
            .groupBy(*VIDEO_KEYS)
            .agg(
                count("*").alias("appearances"),
                greatest_row("day", *COUNTER_COLUMNS, "title").alias("latest"),
            )
            .select(*VIDEO_KEYS, "appearances", "latest.*")
            .withColumnsRenamed(
                {name: f"latest_{name}" for name in ("day", *COUNTER_COLUMNS)}
            )
        )

    def update(self, batch: DataFrame, label: str) -> None:
        order = largest_first("appearances", "video_id")
        batch_top_k = materialize(
            top_k(batch, ["dataset"], order, self.k, "video_rank").drop("video_rank")
        )
        ranking = _update_ranking(
            self.ranking.read(), batch_top_k, VIDEO_KEYS, order, self.k, "video_rank"
        )
        self.ranking.replace(ranking, label)

    def result(self) -> DataFrame:
        return self.ranking.read()


class MonthlyTopTags(UpdatingJob):
    """Maintain each month's tag counts and top ``k`` tags. Tag strings are deduplicated per video and month."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        month_ddl = "dataset string, month date"
        tag_ddl = "tag string, number_of_videos bigint"
        self.counts = self.table(
            "counts",
            f"{month_ddl}, {tag_ddl}",
            key=MONTH_TAG_KEYS,
            partition_by=["month"],
        )
        self.ranking = self.table("ranking", f"{month_ddl}, tag_rank bigint, {tag_ddl}")

    def transform(self, stream: DataFrame) -> DataFrame:
        postings = tag_postings(
            deduplicate_stream(dated_tag_texts(to_snapshots(stream)))
        )
        return postings.groupBy(*MONTH_TAG_KEYS).agg(
            count("*").alias("number_of_videos")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        updates = materialize(batch)
        self.counts.upsert(updates, label)
        order = largest_first("number_of_videos", "tag")
        self.ranking.replace(
            _update_ranking(
                self.ranking.read(), updates, MONTH_TAG_KEYS, order, self.k, "tag_rank"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class BestRatedVideos(UpdatingJob):
    """Maintain each category's top ``k`` like-to-dislike ratios, across all deliveries at a video's peak ratio.

    A higher ratio can replace several rows with one, allowing other videos to re-enter the ranking. The job
    therefore stores up to ``k`` rows for each of the top ``k`` videos, which are the only possible candidates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories: DataFrame,
        k: int = 10,
        min_views: int = POPULAR_MIN_VIEWS,
    ):
        super().__init__(spark, folder)
        self.categories = categories
        self.k = k
        self.min_views = min_views
        category_ddl = "dataset string, category_id int"
        rating_ddl = "video_id string, delivery_id bigint, ratio double, views bigint"
        self.contenders = self.table("contenders", f"{category_ddl}, {rating_ddl}")
        self.ranking = self.table(
            "ranking",
            f"{category_ddl}, category_name string, position bigint, {rating_ddl}",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_like_ratios(stream, self.min_views).select(
            *CATEGORY_KEYS, "video_id", "delivery_id", "ratio", "views"
        )

    def update(self, batch: DataFrame, label: str) -> None:
        video_keys = [*CATEGORY_KEYS, "video_id"]
        candidates = self.contenders.read().unionByName(batch)
        peak_rows = join_on(
            candidates,
            top_peak_ratios(candidates, self.k),
            [*video_keys, "ratio"],
            "left_semi",
        )
        self.contenders.replace(
            top_k(peak_rows, video_keys, ascending("delivery_id"), self.k, "place"),
            label,
        )

        order = largest_first("ratio", "video_id", "delivery_id")
        ranking = top_k(
            self.contenders.read(), CATEGORY_KEYS, order, self.k, "position"
        )
        self.ranking.replace(with_category_name(ranking, self.categories), label)

    def result(self) -> DataFrame:
        return self.ranking.read()


def _update_ranking(
    ranking: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Merge ``updates`` and recompute the top ``k``; ``keys`` lists the group columns, then one item column."""
    unchanged = join_on(
        ranking.drop(rank_column), updates.select(*keys), keys, "left_anti"
    )
    return top_k(unchanged.unionByName(updates), keys[:-1], order, k, rank_column)
