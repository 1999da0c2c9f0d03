"""Set similarity self-join that avoids comparing every pair of sets with a common item."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    xxhash64,
)

from trendlens.operators.expansion import many_to_many_join
from trendlens.operators.joins import join_on
from trendlens.operators.ranking import ascending, with_row_number
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

# Buckets with more sets than this are split by a second item. This affects performance only, not the result.
LARGE_BUCKET_SIZE = 100


def find_similar_sets(
    members: DataFrame, threshold: Fraction, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Return the pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` is a materialized table of distinct ``set`` and ``item`` pairs, with the set's ``size``. Each result
    row has ``set_a`` < ``set_b``, their exact intersection size ``shared`` and their ``jaccard`` similarity.

    With each set's items sorted by ascending frequency, two similar sets must share an item in their prefixes
    (prefix filtering; Xiao, Wang, Lin and Yu, 2008). They must also be similar in size and share a second item
    in their extended prefixes, which allows large buckets to be split without missing a pair.
    """
    candidates = materialize(candidate_pairs(members, threshold, large_bucket_size))
    items_a = join_on(
        members.select(col("set").alias("set_a"), "item"), candidates, ["set_a"]
    )
    items_b = members.select(col("set").alias("set_b"), "item")
    return (
        join_on(items_a, items_b, ["set_b", "item"], "left_semi")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), threshold))
        .select(
            "set_a",
            "set_b",
            "shared",
            (col("shared") / _union_size(col("shared"))).alias("jaccard"),
        )
    )


def _union_size(intersection_size: Column) -> Column:
    return col("size_a") + col("size_b") - intersection_size


def _meets_threshold(intersection_size: Column, threshold: Fraction) -> Column:
    return (
        intersection_size * threshold.denominator
        >= _union_size(intersection_size) * threshold.numerator
    )


def _build_prefix_index(
    members: DataFrame, threshold: Fraction, large_bucket_size: int
) -> DataFrame:
    """Index each set by its rarest items. ``rest`` is the length of the suffix starting at the indexed item."""
    item_frequencies = (
        members.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_items = materialize(
        lookup_join(members, materialize(item_frequencies), ["item"], size="holders")
    )
    frequency_order = [desc("holders"), *ascending("item")]

    def meets_min_overlap(item_count: Column) -> Column:
        return item_count * threshold.denominator >= col("size") * threshold.numerator

    extended_prefixes = materialize(
        with_row_number(shared_items, ["set"], frequency_order, "rest").filter(
            meets_min_overlap(col("rest") + 1)
        )
    )
    # Length filter: two similar sets fall in the same or adjacent size classes.
    size_class = floor(log(1.001 / float(threshold), "size"))
    entries = extended_prefixes.filter(meets_min_overlap(col("rest"))).withColumn(
        "class", explode(array(size_class, size_class + 1))
    )
    entries = entries.select(
        xxhash64("item", "class").alias("bucket"), "set", "size", "rest"
    )
    large_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > large_bucket_size)
    )
    entries = lookup_join(entries, large_buckets, ["bucket"], "left", size="count")

    second_items = extended_prefixes.select(
        "set", col("item").alias("second"), col("rest").alias("second_rest")
    )
    split_entries = (
        join_on(entries.filter(isnotnull("count")), second_items, ["set"])
        .filter(col("second_rest") < col("rest"))
        .withColumns(
            {"bucket": xxhash64("bucket", "second"), "rest": col("second_rest") + 1}
        )
    )
    unsplit_entries = entries.filter(isnull("count") | meets_min_overlap(lit(1))).drop(
        "count"
    )
    return materialize(
        unsplit_entries.unionByName(split_entries.select(unsplit_entries.columns))
    )


def candidate_pairs(
    members: DataFrame, threshold: Fraction, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Return pairs of sets that share a bucket and have enough remaining items to reach the threshold."""
    prefix_index = _build_prefix_index(members, threshold, large_bucket_size)
    shared_buckets = materialize(
        prefix_index.groupBy("bucket").count().filter(col("count") > 1)
    )
    entries = lookup_join(prefix_index, shared_buckets, ["bucket"], size="count")
    left, right = (
        entries.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("set", "size", "rest")}
        )
        for side in "ab"
    )
    return (
        many_to_many_join(left, right, ["bucket"], "count", "count")
        .filter(
            (col("set_a") < col("set_b"))
            & _meets_threshold(least("rest_a", "rest_b"), threshold)
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
