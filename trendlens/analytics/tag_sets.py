"""Tag co-occurrence analytics: pair lift, frequent itemsets and videos with similar tag sets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    try_divide,
    xxhash64,
)

from trendlens.operators.baskets import (
    MIN_LINK_BASKETS,
    as_tag_pairs,
    count_baskets,
    frequent_sets,
    tag_baskets,
)
from trendlens.operators.expansion import many_to_many_join
from trendlens.operators.joins import join_on
from trendlens.operators.set_similarity import find_similar_sets
from trendlens.operators.skew import lookup_join
from trendlens.operators.tag_index import video_tags
from trendlens.scratch import materialize


def compute_pair_lift(
    snapshots: DataFrame, min_baskets: int = MIN_LINK_BASKETS
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_baskets`` baskets, with their ``lift`` (observed / expected)."""
    baskets = tag_baskets(snapshots)
    frequent_tags, frequent_pairs = frequent_sets(baskets, min_baskets, 2)
    pairs = as_tag_pairs(frequent_pairs)
    for side in "ab":
        tag_counts = frequent_tags.select("tag", "baskets").toDF(
            f"tag_{side}", f"baskets_{side}"
        )
        pairs = lookup_join(pairs, tag_counts, [f"tag_{side}"])
    lift_numerator = col("together").cast("double") * count_baskets(baskets)
    return pairs.withColumn(
        "lift", lift_numerator / (col("baskets_a").cast("double") * col("baskets_b"))
    )


def find_frequent_tag_sets(
    snapshots: DataFrame,
    max_size: int = 4,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` tags that meet both ``min_baskets`` and ``min_support``."""
    baskets = tag_baskets(snapshots)
    basket_count = count_baskets(baskets)
    itemsets_by_size = frequent_sets(
        baskets, max(min_baskets, math.ceil(basket_count * min_support)), max_size
    )
    sized_itemsets = [
        itemsets.withColumn("set_size", lit(size))
        for size, itemsets in enumerate(itemsets_by_size, 1)
    ]
    support = try_divide("baskets", lit(basket_count))
    return reduce(DataFrame.unionByName, sized_itemsets).select(
        concat("prefix", "tag").alias("tag_set"),
        "set_size",
        "baskets",
        support.alias("support"),
    )


def find_related_videos(
    snapshots: DataFrame, min_tags: int = 5, min_jaccard: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return video pairs, such as episodes of one series, whose all-time tag sets meet ``min_jaccard`` similarity.

    Identical tag sets are deduplicated before the similarity join. Every related pair is found, with exact scores.
    """
    video_tag_pairs = materialize(video_tags(snapshots))
    videos = _group_by_tag_set(video_tag_pairs, min_tags)
    distinct_sets = videos.filter(col("video_id") == col("set"))
    set_items = join_on(video_tag_pairs, distinct_sets, ["video_id"]).select(
        "set", "size", col("tag").alias("item")
    )

    self_pairs = distinct_sets.filter(col("videos") > 1).select(
        "set", "set", "size", lit(1.0)
    )
    set_pairs = find_similar_sets(materialize(set_items), min_jaccard).union(self_pairs)
    for side in "ab":
        video_counts = distinct_sets.select("set", "videos").toDF(
            f"set_{side}", f"videos_{side}"
        )
        set_pairs = join_on(set_pairs, video_counts, [f"set_{side}"])
    set_pairs = materialize(set_pairs)

    left = join_on(
        videos.select("set", "video_id").toDF("set_a", "one"), set_pairs, ["set_a"]
    )
    right = join_on(
        videos.select("set", "video_id").toDF("set_b", "other"), set_pairs, ["set_b"]
    )
    return (
        many_to_many_join(
            left,
            right.drop("shared", "jaccard"),
            ["set_a", "set_b"],
            "videos_a",
            "videos_b",
        )
        .filter((col("set_a") != col("set_b")) | (col("one") < col("other")))
        .select(least("one", "other"), greatest("one", "other"), "shared", "jaccard")
        .toDF("video_a", "video_b", "shared", "jaccard")
    )


def _group_by_tag_set(video_tag_pairs: DataFrame, min_tags: int) -> DataFrame:
    """Annotate each video with its tag set's id (``set``, the minimum video id), ``size`` and number of ``videos``.

    Sets are identified by a 128-bit fingerprint aggregated tag by tag, so they are never collected into arrays.
    """
    hash_aggregations = [
        bit_xor(xxhash64(lit(half), "tag")).alias(half) for half in ("high", "low")
    ]
    fingerprint_keys = ["size", "high", "low"]
    videos = materialize(
        video_tag_pairs.groupBy("video_id")
        .agg(count("*").alias("size"), *hash_aggregations)
        .filter(col("size") >= min_tags)
    )
    distinct_sets = videos.groupBy(*fingerprint_keys).agg(
        F.min("video_id").alias("set"), count("*").alias("videos")
    )
    return materialize(
        join_on(videos, distinct_sets, fingerprint_keys).select(
            "video_id", "set", "size", "videos"
        )
    )
