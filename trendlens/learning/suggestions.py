"""Recommend tags to channels based on the tags that similar channels use.

MinHash bucketing avoids pairwise channel comparisons. Each of several hash functions selects one of a channel's
tags, and channels with the same MinHash form a peer group. Two channels share a group with a probability
equal to the Jaccard similarity of their tags, so votes summed over groups are weighted by similarity.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, xxhash64

from trendlens.operators.expansion import repeat_rows
from trendlens.operators.joins import join_on
from trendlens.operators.ranking import largest_first, with_row_number, top_k
from trendlens.operators.skew import lookup_join
from trendlens.operators.tag_index import explode_tags
from trendlens.scratch import materialize

_GROUPS_PER_CHANNEL = 8

# A group votes for tags used by at least this share of its channels. Shrinkage down-weights small groups
# by adding a pseudocount to the group size.
_MIN_GROUP_SHARE = 0.1
_SHRINKAGE = 5

_CHANNEL_TAG_KEY = ["channel_title", "tag"]


def get_channel_tags(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (channel, tag) pairs."""
    return explode_tags(
        snapshots.dropna(subset="channel_title")
        .select("channel_title", "tags")
        .distinct()
    ).distinct()


def suggest_tags(snapshots: DataFrame, k: int = 10, min_channels: int = 5) -> DataFrame:
    """Suggest ``k`` tags to each channel that uses a candidate tag (one used by at least ``min_channels`` channels).

    Suggestions are candidates that the channel does not use yet, ranked by peer votes and then by popularity.
    """
    all_channel_tags = materialize(get_channel_tags(snapshots))
    popular_tags = materialize(
        all_channel_tags.groupBy("tag").count().filter(col("count") >= min_channels)
    )
    candidates = materialize(
        with_row_number(popular_tags, [], largest_first("count", "tag"), "tag_no")
    )
    channel_tags = materialize(
        lookup_join(all_channel_tags, candidates, ["tag"], size="count").drop(
            "tag", "count"
        )
    )

    # Fall back to popular tags: a channel that uses n candidates has at least k unused tags among the top n + k.
    fallback_depths = channel_tags.groupBy("channel_title").agg(
        (count("*") + k).alias("depth")
    )
    fallback = repeat_rows(fallback_depths, "depth", "tag_no").select(
        "channel_title", "tag_no", lit(0.0).alias("vote")
    )
    votes = (
        _compute_peer_votes(channel_tags)
        .unionByName(fallback)
        .groupBy(*channel_tags.columns)
    )
    unused_tags = join_on(
        votes.agg(F.round(F.sum("vote"), 9).alias("votes")),
        channel_tags,
        channel_tags.columns,
        "left_anti",
    )
    top_tags = top_k(
        unused_tags, ["channel_title"], largest_first("votes", "tag_no"), k, "position"
    )
    return join_on(top_tags, candidates, ["tag_no"]).select(
        "channel_title", "position", "tag"
    )


def _compute_peer_votes(channel_tags: DataFrame) -> DataFrame:
    minhashes = [
        F.min(xxhash64(lit(seed), "tag_no")) for seed in range(_GROUPS_PER_CHANNEL)
    ]
    memberships = materialize(
        channel_tags.groupBy("channel_title")
        .agg(array(*minhashes).alias("groups"))
        .select("channel_title", explode("groups").alias("group"))
    )
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    group_tag_counts = (
        join_on(channel_tags, memberships, ["channel_title"])
        .groupBy("group", "tag_no")
        .count()
    )
    group_votes = (
        join_on(group_tag_counts.filter(col("count") > 1), group_sizes, ["group"])
        .filter(col("count") >= _MIN_GROUP_SHARE * col("size"))
        .select(
            "group", "tag_no", (col("count") / (col("size") + _SHRINKAGE)).alias("vote")
        )
    )
    return lookup_join(memberships, materialize(group_votes), ["group"]).drop("group")


def backtest(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Suggest tags from the rows before ``cutoff``; ``used_later`` flags those the channel used on or after it."""
    suggestions = suggest_tags(snapshots.filter(col("day") < cutoff))
    holdout_tags = get_channel_tags(snapshots.filter(col("day") >= cutoff)).withColumn(
        "used_later", lit(True)
    )
    return join_on(suggestions, holdout_tags, _CHANNEL_TAG_KEY, "left").fillna(
        {"used_later": False}
    )
