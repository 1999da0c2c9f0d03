"""Topic modelling on titles, tags and descriptions, independent of the predefined categories.

Titles and tags are short and descriptions are mostly boilerplate, so randomly initialised topic models end up
clustering videos by language. Topics are instead seeded from communities of co-occurring terms: first tags, then
the residual title and description words that the tags do not explain. A video whose terms clearly belong to one
community is a seed example for that topic, and the terms of the seed examples are used to classify all other videos.
All state is stored in DataFrames, so there is no limit on the number of topics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    ltrim,
    sort_array,
    struct,
)

from trendlens.functions.dates import month_start
from trendlens.functions.tags import TAG_SEPARATOR
from trendlens.learning.training import TAG_PREFIX, extract_video_terms
from trendlens.operators.baskets import MIN_LINK_BASKETS, tag_links
from trendlens.operators.communities import detect_communities
from trendlens.operators.extremes import argmax_name
from trendlens.operators.joins import join_on
from trendlens.operators.ranking import largest_first, with_row_number, top_k
from trendlens.operators.skew import lookup_join
from trendlens.operators.tag_index import video_tags
from trendlens.operators.videos import filter_keyed_snapshots
from trendlens.scratch import materialize

# A video is a seed example for a community that contains at least this many of its terms, and a majority of them.
_MIN_SEED_TERMS = 2
_TOP_TERMS_PER_TOPIC = 8


def assign_topics(snapshots: DataFrame) -> DataFrame:
    """Return each video's ``terms`` and ``topic``. Topics are numbered from 1 by descending seed example count.

    The topic is null for a video that shares no term with any seed example.
    """
    videos = materialize(extract_video_terms(snapshots).select("video_id", "terms"))
    tag_seeds = _select_seed_examples(filter_keyed_snapshots(snapshots), "tags")
    seeds = tag_seeds.unionByName(
        _select_seed_examples(_extract_residual_words(videos, tag_seeds), "words")
    )
    seed_counts = materialize(seeds.groupBy("theme").agg(count("*").alias("examples")))
    topics = materialize(
        with_row_number(seed_counts, [], largest_first("examples", "theme"), "topic")
    )
    seed_topics = lookup_join(seeds, topics, ["theme"], size="examples").drop("theme")
    videos = materialize(join_on(videos, seed_topics, ["video_id"], "left"))
    classified = join_on(
        videos, _assign_topics_by_terms(videos, seeds.count()), ["video_id"], "left"
    )
    return materialize(
        classified.select(
            "video_id",
            "terms",
            coalesce("topic", "likeliest").cast("int").alias("topic"),
        )
    )


def _select_seed_examples(videos: DataFrame, source: str) -> DataFrame:
    """Return the videos whose ``tags`` clearly belong to one community, with that community as ``theme``."""
    communities = (
        detect_communities(tag_links(videos))
        .select("node", concat(lit(f"{source}:"), "label"))
        .toDF("tag", "theme")
    )
    return materialize(
        lookup_join(video_tags(videos), communities, ["tag"])
        .groupBy("video_id", "theme")
        .count()
        .groupBy("video_id")
        .agg(
            argmax_name("count", "theme").alias("theme"),
            F.max("count").alias("own"),
            F.sum("count").alias("all"),
        )
        .filter((col("own") >= _MIN_SEED_TERMS) & (2 * col("own") > col("all")))
        .select("video_id", "theme")
    )


def _extract_residual_words(videos: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each non-seed video's words that are rare in the seed examples, concatenated into a ``tags`` string."""
    words = (
        join_on(videos, seeds, ["video_id"], "left")
        .withColumn("word", explode("terms"))
        .drop("terms")
    )
    words = words.filter(~col("word").startswith(TAG_PREFIX))
    word_counts = words.groupBy("word").agg(
        count_if(isnull("theme")).alias("others"), count("theme").alias("examples")
    )
    residual_vocab = word_counts.filter(
        (col("others") >= MIN_LINK_BASKETS) & (col("others") > 3 * col("examples"))
    )
    residual_words = lookup_join(
        words.filter(isnull("theme")),
        materialize(residual_vocab),
        ["word"],
        size="others",
    )
    return materialize(
        residual_words.groupBy("video_id").agg(
            concat_ws(TAG_SEPARATOR, collect_list("word")).alias("tags")
        )
    )


def _assign_topics_by_terms(videos: DataFrame, n_seeds: int) -> DataFrame:
    """Predict the ``likeliest`` topic for each unlabelled video.

    Each term votes for its highest-scoring topic, with its weighted pointwise mutual information (PMI) as the score.
    """
    video_terms = videos.select(
        "video_id", "topic", "examples", explode("terms").alias("term")
    )
    counts = materialize(
        video_terms.filter(isnotnull("topic"))
        .groupBy("term", "topic", "examples")
        .count()
    )
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    share = col("count") / (col("total") + 1)
    weighted_pmi = share * log(col("count") / col("total") * n_seeds / col("examples"))
    votes = (
        join_on(counts, totals, ["term"])
        .withColumn("vote", (weighted_pmi * 10**6).cast("long"))
        .groupBy("term")
    )
    term_topics = materialize(
        votes.agg(
            argmax_name("vote", "topic").alias("choice"), F.max("vote").alias("vote")
        )
    )
    return (
        lookup_join(video_terms.filter(isnull("topic")), term_topics, ["term"])
        .groupBy("video_id", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("video_id")
        .agg(argmax_name("votes", "choice").alias("likeliest"))
    )


def describe_topics(videos: DataFrame) -> DataFrame:
    """Return the top ``terms`` for each topic from :func:`assign_topics`, scored by frequency and exclusivity."""
    topic_terms = videos.select("topic", explode("terms").alias("term"))
    counts = topic_terms.groupBy(
        "topic", ltrim("term", lit(TAG_PREFIX)).alias("term")
    ).count()
    score = col("count") * (
        col("count") / F.sum("count").over(Window.partitionBy("term"))
    )
    top_terms = top_k(
        counts.withColumn("score", score),
        ["topic"],
        largest_first("score", "term"),
        _TOP_TERMS_PER_TOPIC,
        "n",
    )
    return top_terms.groupBy("topic").agg(
        sort_array(collect_list(struct("n", "term")))["term"].alias("terms")
    )


def compute_monthly_shares(snapshots: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the monthly video count, snapshot count and snapshot share of each topic from :func:`assign_topics`."""
    monthly_counts = (
        filter_keyed_snapshots(snapshots)
        .groupBy("video_id", month_start("day").alias("month"))
        .count()
    )
    totals = (
        join_on(monthly_counts, videos.drop("terms"), ["video_id"])
        .groupBy("month", "topic")
        .agg(count("*").alias("videos"), F.sum("count").alias("snapshots"))
        .withColumn(
            "share",
            col("snapshots") / F.sum("snapshots").over(Window.partitionBy("month")),
        )
    )
    return join_on(totals, describe_topics(videos), ["topic"])
