"""Shared helpers for the ML jobs: video term extraction and model persistence."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, concat, lit, transform

from trendlens.functions.tags import fold_tag, tag_set
from trendlens.functions.text import words
from trendlens.operators.extremes import least_row
from trendlens.operators.videos import filter_keyed_snapshots

TAG_PREFIX = "#"


def extract_video_terms(snapshots: DataFrame) -> DataFrame:
    """Return ``first_day``, ``category_id`` and ``terms`` from each video's earliest snapshot across all datasets.

    The terms are the distinct words of its title and description, plus its tags prefixed with ``TAG_PREFIX``.
    """
    first_snapshot = least_row(
        "day", "dataset", "category_id", "title", "tags", "description"
    )
    tags = transform(
        tag_set(col("first.tags")), lambda tag: concat(lit(TAG_PREFIX), fold_tag(tag))
    )
    terms = array_distinct(
        concat(words("first.title"), tags, words("first.description"))
    )
    return (
        filter_keyed_snapshots(snapshots)
        .groupBy("video_id")
        .agg(first_snapshot.alias("first"))
        .select(
            "video_id",
            col("first.day").alias("first_day"),
            "first.category_id",
            terms.alias("terms"),
        )
    )


def fit_and_save(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, path: str
) -> PipelineModel:
    """Fit a pipeline, save it to a new ``path`` and return the reloaded model, as a downstream job would see it."""
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    return PipelineModel.load(path)
