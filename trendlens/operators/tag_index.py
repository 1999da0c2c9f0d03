"""Explode tags into rows and build the monthly inverted index from tags to videos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    sort_array,
    struct,
)

from trendlens.functions.dates import month_start
from trendlens.functions.tags import has_tags, tag_tokens
from trendlens.operators.expansion import run_length_decode

MONTH_KEYS = ["dataset", "month"]
MONTH_TAG_KEYS = [*MONTH_KEYS, "tag"]


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode the ``tags`` string into one row per non-empty ``tag``, keeping duplicates."""
    return (
        df.withColumn("tag", explode(tag_tokens(col("tags"))))
        .filter(col("tag") != "")
        .drop("tags")
    )


def video_tags(snapshots: DataFrame) -> DataFrame:
    """Return the distinct ``video_id`` and ``tag`` pairs across all snapshots, excluding null video ids."""
    return explode_tags(
        snapshots.dropna(subset="video_id").select("video_id", "tags").distinct()
    ).distinct()


def dated_tag_texts(snapshots: DataFrame) -> DataFrame:
    """Return the dataset, month, video and ``tags`` string of each snapshot that has a day and tags."""
    tagged = snapshots.filter(isnotnull("day") & has_tags(col("tags")))
    return tagged.select(
        "dataset", month_start("day").alias("month"), "video_id", "tags"
    )


def monthly_tag_texts(snapshots: DataFrame) -> DataFrame:
    """Return the distinct pairs of video and ``tags`` string for each month.

    A video counts once per month for each distinct ``tags`` string, regardless of how long it trends.
    """
    return dated_tag_texts(snapshots).distinct()


def tag_postings(tag_texts: DataFrame) -> DataFrame:
    """Return one row per token of :func:`monthly_tag_texts`: dataset, month, tag and video."""
    return tag_texts.select(
        *MONTH_KEYS, explode(tag_tokens(col("tags"))).alias("tag"), "video_id"
    )


def collect_sorted_ids(count_col: str) -> Column:
    """Aggregate to an array with each row's ``video_id`` repeated ``count_col`` times, ascending with nulls last.

    The whole array is held in a single value, so use this only where the output schema requires an array column.
    """
    return run_length_decode(
        sort_array(collect_list(struct(isnull("video_id"), "video_id", count_col))),
        "video_id",
        count_col,
    )
