"""Approximate aggregations using bounded-size sketches, built map-side and merged after a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from trendlens.functions.counters import null_to_zero
from trendlens.functions.dates import month_start
from trendlens.functions.tags import tag_uses
from trendlens.operators.tag_index import MONTH_KEYS
from trendlens.operators.videos import CATEGORY_KEYS

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_HLL_BITS = 14

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000

# A frequent-items sketch overcounts by at most 3.5 * tokens / counters. With this many counters per
# potential heavy hitter, the error is well within the margin on either side of the reporting threshold.
_COUNTERS_PER_HEAVY_TAG = 20

_REACH_METRICS = ("videos", "channels", "tags")


def build_reach_sketches(snapshots: DataFrame) -> DataFrame:
    """Return a row count and HyperLogLog sketches of videos, channels and tags for each dataset and month."""

    def build_hll_sketch(column_name: str, condition: Column) -> Column:
        # Hash the values first so that empty strings, which the sketch would skip, are counted.
        return hll_sketch_agg(
            when(condition & isnotnull(column_name), xxhash64(column_name)), _HLL_BITS
        )

    exploded_tags = posexplode_outer(tag_uses(col("tags"))).alias("index", "tag")
    is_first_exploded_row = null_to_zero("index") == 0
    return (
        snapshots.dropna(subset="day")
        .withColumn("month", month_start("day"))
        .select(*MONTH_KEYS, "video_id", "channel_title", exploded_tags)
        .groupBy(*MONTH_KEYS)
        .agg(
            count_if(is_first_exploded_row).alias("snapshots"),
            build_hll_sketch("video_id", is_first_exploded_row).alias("videos"),
            build_hll_sketch("channel_title", is_first_exploded_row).alias("channels"),
            build_hll_sketch("tag", lit(True)).alias("tags"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per dataset (null month) and overall from :func:`build_reach_sketches`."""
    aggregations = [
        null_to_zero(F.sum("snapshots")).alias("snapshots"),
        *(
            hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
            for metric in _REACH_METRICS
        ),
    ]
    by_dataset = sketches.groupingSets([MONTH_KEYS, ["dataset"]], *MONTH_KEYS).agg(
        *aggregations
    )
    return by_dataset.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


def estimate_view_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate view percentiles per dataset and category. Every estimate is an observed value."""
    quantiles = percentile_approx(
        "views", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        snapshots.dropna(subset="views")
        .groupBy(*CATEGORY_KEYS)
        .agg(
            lit(list(percentiles)).alias("percent"),
            count("*").alias("snapshots"),
            quantiles.alias("views"),
        )
        .select(*CATEGORY_KEYS, "snapshots", inline(arrays_zip("percent", "views")))
        .select(*CATEGORY_KEYS, "percent", "snapshots", "views")
    )


def find_heavy_hitter_tags(snapshots: DataFrame, k: int = 1_000) -> DataFrame:
    """Find each dataset's most frequent tags without keeping a count for every tag.

    For a dataset with ``n`` tag tokens, every tag occurring at least ``2 * n / k`` times is reported, no tag
    occurring fewer than ``n / k`` times is reported, and each ``estimate`` is within ``n / k`` of the true count.
    """
    top_tags = call_function(
        "approx_top_k", col("tag"), lit(k), lit(_COUNTERS_PER_HEAVY_TAG * k)
    )
    return (
        snapshots.select("dataset", explode(tag_uses(col("tags"))).alias("tag"))
        .groupBy("dataset")
        .agg(count("*").alias("tokens"), top_tags.alias("leaders"))
        .select("dataset", "tokens", inline("leaders").alias("tag", "estimate"))
        .filter(col("estimate") * k >= 1.5 * col("tokens"))
        .select("dataset", "tag", "tokens", "estimate")
    )
