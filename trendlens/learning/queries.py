"""Machine learning jobs that run on the Parquet tables in a data folder.

Predictions cover a holdout period after the training period and are returned with the actual outcomes.
Without a ``model_dir``, a model is saved to the shared scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendlens.learning.categories import predict_categories
from trendlens.learning.engagement import cluster_by_engagement
from trendlens.learning.forecast import forecast_next_day
from trendlens.learning.long_runs import predict_long_runs
from trendlens.learning.suggestions import backtest
from trendlens.learning.topics import assign_topics, compute_monthly_shares
from trendlens.scratch import scratch_path
from trendlens.sources.tables import read_snapshots

DEFAULT_CUTOFF = date(2024, 4, 1)


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the category of each video first seen on or after ``cutoff`` from its text."""
    return predict_categories(
        read_snapshots(spark, data_dir),
        cutoff,
        model_dir or scratch_path(spark, "model"),
    )


def next_day_views_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast next-day views of trending videos from ``cutoff`` onward, using their history to date."""
    return forecast_next_day(
        read_snapshots(spark, data_dir),
        cutoff,
        model_dir or scratch_path(spark, "model"),
    )


def long_run_prediction(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 3, 1),
    score_from: date = date(2024, 3, 15),
    score_until: date = date(2024, 5, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability, as of a video's first trending day, that it trends for a week or more."""
    model_dir = model_dir or scratch_path(spark, "model")
    return predict_long_runs(
        read_snapshots(spark, data_dir), train_until, score_from, score_until, model_dir
    )


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group popular videos into up to four engagement clusters by likes and dislikes per view."""
    return cluster_by_engagement(read_snapshots(spark, data_dir))


def channel_tag_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new tags per channel from data before ``cutoff`` and backtest them against later usage."""
    return backtest(read_snapshots(spark, data_dir), cutoff)


def video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from video text and compute each topic's monthly share of the trending lists."""
    snapshots = read_snapshots(spark, data_dir)
    return compute_monthly_shares(snapshots, assign_topics(snapshots))
