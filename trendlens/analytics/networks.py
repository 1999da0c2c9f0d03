"""Graph analytics on tags and channels: channel aliases, tag PageRank, tag communities and related channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from trendlens.functions.names import is_valid_video_id
from trendlens.operators.baskets import tag_links
from trendlens.operators.communities import (
    detect_communities,
    split_disconnected_communities,
)
from trendlens.operators.extremes import argmax_name
from trendlens.operators.graphs import compose_labels, connected_components
from trendlens.operators.joins import join_on
from trendlens.operators.ranking import largest_first, top_k
from trendlens.operators.tag_index import explode_tags
from trendlens.operators.videos import CHANNEL_KEYS
from trendlens.operators.walks import (
    iterate_with_checkpoints,
    propagate_scores,
    build_walk_nodes,
    build_transitions,
    with_scores,
)
from trendlens.scratch import materialize

# PageRank damping factor: the probability that a random walk follows an edge instead of restarting.
DAMPING = 0.85


def find_channel_aliases(snapshots: DataFrame) -> DataFrame:
    """Group channel names that share videos, directly or transitively, into connected components.

    Invalid and null video ids create no edges. Each channel name is linked only to the video's minimum
    channel name, which connects all of the video's names with one edge each.
    """
    valid_video_id = when(is_valid_video_id("video_id"), col("video_id")).alias(
        "video_id"
    )
    channel_videos = materialize(
        snapshots.dropna(subset="channel_title")
        .groupBy("channel_title", valid_video_id)
        .count()
    )
    shared_videos = (
        channel_videos.dropna(subset="video_id")
        .groupBy("video_id")
        .agg(F.min("channel_title").alias("neighbour"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    edges = join_on(channel_videos, shared_videos, ["video_id"]).select(
        col("channel_title").alias("node"), "neighbour"
    )
    name_totals = channel_videos.groupBy("channel_title").agg(
        F.sum("count").alias("trending_days")
    )
    labelled = materialize(
        compose_labels(
            name_totals.withColumn("label", col("channel_title")),
            connected_components(edges),
        )
    )
    alias_groups = labelled.groupBy("label").agg(
        argmax_name("trending_days", "channel_title").alias("main_name"),
        count("*").alias("group_names"),
        F.sum("trending_days").alias("group_days"),
    )
    return join_on(labelled, alias_groups, ["label"]).drop("label")


def rank_merged_channels(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Return each dataset's top ``k`` channels by row count, merging aliases from :func:`find_channel_aliases`.

    Each channel is reported under its ``main_name``, and ``names`` counts the names it used in the dataset.
    """
    canonical_names = find_channel_aliases(snapshots).select(
        "channel_title", "main_name"
    )
    totals = (
        join_on(
            snapshots.groupBy(*CHANNEL_KEYS).count(), canonical_names, ["channel_title"]
        )
        .groupBy("dataset", "main_name")
        .agg(F.sum("count").alias("trending_days"), count("*").alias("names"))
    )
    ranked = top_k(
        totals,
        ["dataset"],
        largest_first("trending_days", "main_name"),
        k,
        "channel_rank",
    )
    return ranked.select(
        "dataset", "channel_rank", "main_name", "trending_days", "names"
    )


def compute_tag_pagerank(snapshots: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the weighted PageRank ``score`` of every tag in the tag co-occurrence graph."""
    edges = tag_links(snapshots)
    tags = build_walk_nodes(edges)
    transitions = build_transitions(edges, tags, tags)
    uniform_score = 1 / max(tags.count(), 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        return propagate_scores(scores, transitions).withColumn(
            "score", (1 - DAMPING) * uniform_score + DAMPING * col("score")
        )

    scores = iterate_with_checkpoints(
        tags.withColumn("score", lit(uniform_score)),
        update_scores,
        iterations,
        cut_every=5,
    )
    return with_scores(tags, scores).select(
        col("node").alias("tag"), "links", "strength", "score"
    )


def detect_tag_communities(snapshots: DataFrame) -> DataFrame:
    """Detect communities in the tag co-occurrence graph, naming each after its lexicographically first tag."""
    edges = tag_links(snapshots)
    labelled_tags = materialize(
        split_disconnected_communities(edges, detect_communities(edges))
    )
    communities = labelled_tags.groupBy("label").agg(
        F.min("node").alias("community"), count("*").alias("community_size")
    )
    return (
        join_on(labelled_tags, communities, ["label"])
        .drop("label")
        .withColumnRenamed("node", "tag")
    )


def score_related_channels(snapshots: DataFrame, iterations: int = 10) -> DataFrame:
    """Score tagged channels by personalised PageRank on the channel-tag graph, seeded at the one that trends most."""
    tag_strings = materialize(
        snapshots.dropna(subset="channel_title")
        .groupBy("channel_title", "tags")
        .count()
    )
    channel_tags = materialize(explode_tags(tag_strings.drop("count")).distinct())
    edges = channel_tags.select("channel_title", "tag", lit(1)).toDF(
        "node", "neighbour", "weight"
    )
    reverse_edges = edges.toDF("neighbour", "node", "weight")
    channels = build_walk_nodes(edges)
    tags = build_walk_nodes(reverse_edges)
    channel_to_tag = build_transitions(edges, channels, tags)
    tag_to_channel = build_transitions(reverse_edges, tags, channels)

    row_counts = tag_strings.groupBy(col("channel_title").alias("node")).agg(
        F.sum("count").alias("rows")
    )
    source = (
        channels.join(row_counts, "node")
        .orderBy(*largest_first("rows", "node"))
        .first()
    )
    is_source = col("id") == lit(source and source.id)

    def update_scores(scores: DataFrame) -> DataFrame:
        score = when(is_source, 1 - DAMPING).otherwise(0.0) + DAMPING * col("score")
        return propagate_scores(
            propagate_scores(scores, channel_to_tag), tag_to_channel
        ).withColumn("score", score)

    scores = iterate_with_checkpoints(
        channels.filter(is_source).withColumn("score", lit(1.0)),
        update_scores,
        iterations,
        cut_every=2,
    )
    scored = with_scores(channels, scores).select("node", "links", is_source, "score")
    return scored.toDF("channel_title", "tags", "is_source", "score")
