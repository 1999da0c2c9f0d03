"""Tests comparing distributed operators with plain Python, focusing on the code paths for skewed keys."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations
from statistics import median_low

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)
from trendlens.operators.expansion import (
    many_to_many_join,
    explode_ordered_pairs,
    repeat_rows,
)
from trendlens.operators.extremes import (
    greatest_row,
    argmax_name,
    least_row,
    rows_at_max,
)
from trendlens.operators.graphs import connected_components
from trendlens.operators.joins import join_on
from trendlens.operators.quantiles import lower_medians
from trendlens.operators.ranking import (
    ascending,
    descending,
    with_row_number,
    with_running_total,
    top_k,
)
from trendlens.operators.set_similarity import candidate_pairs, find_similar_sets
from trendlens.operators.skew import find_hot_keys, lookup_join
from trendlens.scratch import materialize
from trendlens.session import temporary_settings

KEYED_SCHEMA = "key string, value bigint"
NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.none() | st.integers(-3, 3),
    ),
    max_size=60,
)


def make_skewed_rows(num_rows: int = 300) -> list[tuple]:
    rng = random.Random(7)
    return [
        (rng.choice(["hot", None, f"key {n % 40}"]), rng.choice([None, *range(9)]))
        for n in range(num_rows)
    ]


def values_by_key(rows: list[tuple]) -> dict:
    """Return each key's values in descending order, nulls last."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0)))
    return {
        key: [value for row_key, value in sorted_rows if row_key == key]
        for key, _ in rows
    }


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=keyed_rows)
def test_row_numbers_match_sort_order(spark, rows):
    with temporary_settings(spark, LARGE_DATA_CONF):
        result = collect_sorted_tuples(
            with_row_number(
                make_df(spark, rows, KEYED_SCHEMA), ["key"], descending("value"), "n"
            )
        )
    expected = [
        (key, value, n)
        for key, values in values_by_key(rows).items()
        for n, value in enumerate(values, 1)
    ]
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("as_if_large")
def test_row_number_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(200, numPartitions=8).select(lit("hot").alias("key"))
    )
    result = with_row_number(duplicates_df, ["key"], ascending("key"), "n")
    assert collect_sorted_tuples(result, "n") == [(n,) for n in range(1, 201)]
    assert max_partition_share(result) <= 0.5


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    result = with_row_number(
        make_df(spark, make_skewed_rows(), KEYED_SCHEMA),
        ["key"],
        descending("value"),
        "n",
    )
    original_rows = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), original_rows)


@pytest.mark.usefixtures("as_if_large")
def test_running_total_without_partition_keys(spark):
    df = make_df(spark, [("hot", value) for value in range(50)], KEYED_SCHEMA)
    result = with_running_total(df, [], ascending("value"), col("value"), "total")
    assert collect_sorted_tuples(result, "value", "total") == list(
        enumerate(accumulate(range(50)))
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_below_and_above_window_group_limit_threshold(spark, threshold):
    rows = make_skewed_rows()
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        result = collect_sorted_tuples(
            top_k(
                make_df(spark, rows, KEYED_SCHEMA), ["key"], descending("value"), 3, "n"
            )
        )
    groups = values_by_key(rows).items()
    assert_same_rows(
        result,
        [
            (key, value, n)
            for key, values in groups
            for n, value in enumerate(values[:3], 1)
        ],
    )


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_rows_at_max_keeps_and_counts_all_ties(spark, session):
    rows = make_skewed_rows()
    with temporary_settings(spark, session):
        result = collect_sorted_tuples(
            rows_at_max(make_df(spark, rows, KEYED_SCHEMA), ["key"], "value")
        )
    max_rows = {
        (key, values[0])
        for key, values in values_by_key(rows).items()
        if values[0] is not None
    }
    assert_same_rows(
        result, [(*row, rows.count(row)) for row in rows if row in max_rows]
    )


def test_first_row_aggregates_sort_nulls_last(spark):
    df = make_df(
        spark, [(None, 9), ("b", None), ("b", 1), ("a", None), ("a", 2)], KEYED_SCHEMA
    )
    assert collect_sorted_tuples(
        df.agg(greatest_row("key", "value"), least_row("key", "value"))
    ) == [(("b", 1), ("a", 2))]
    tied_df = make_df(spark, [("c", -(2**63)), ("b", 2), ("a", 2)], KEYED_SCHEMA)
    assert collect_sorted_tuples(tied_df.agg(argmax_name("value", "key"))) == [("a",)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(spark, make_skewed_rows(), KEYED_SCHEMA)
    lookup_df = materialize(
        make_df(
            spark,
            [(None, 1), (None, 2), ("key 3", 3), ("absent", 4)],
            "key string, found int",
        )
    )
    assert collect_sorted_tuples(find_hot_keys(df, ["key"]), "key") == [
        ("hot",),
        (None,),
    ]
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(join_on(df, lookup_df, ["key"], how))


def test_salting_spreads_hot_key_across_partitions(spark):
    df = materialize(spark.range(400, numPartitions=8).select(lit("hot").alias("key")))
    with temporary_settings(spark, LARGE_DATA_CONF | NO_COALESCING_CONF):
        assert max_partition_share(join_on(df, df.distinct(), ["key"])) == 1
        assert (
            max_partition_share(lookup_join(df, materialize(df.distinct()), ["key"]))
            <= 0.5
        )


@pytest.mark.usefixtures("as_if_large")
def test_repeat_rows_spreads_copies_across_partitions(spark):
    result = repeat_rows(
        make_df(spark, [("many", 200), ("one", 1), ("none", 0)], KEYED_SCHEMA),
        "value",
        "copy",
    )
    assert collect_sorted_tuples(result, "key", "copy") == [
        *(("many", n) for n in range(1, 201)),
        ("one", 1),
    ]
    assert max_partition_share(result) <= 0.5


def test_ordered_pairs_of_short_and_long_arrays(spark):
    arrays = [[], [1], [2, 1], list(range(130))]
    result = explode_ordered_pairs(
        make_df(spark, [(items,) for items in arrays], "items array<int>"),
        "items",
        "a",
        "b",
    )
    assert collect_sorted_tuples(result) == sorted(
        pair for items in arrays for pair in combinations(items, 2)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("m", "n"), [(20, 15), (300, 1), (2, 150)])
def test_many_to_many_join_spreads_hot_key_across_partitions(spark, m, n):
    def make_join_input(id_col: str, num_rows: int):
        return make_df(
            spark,
            [("hot", i, m, n) for i in range(num_rows)],
            f"key string, {id_col} int, m int, n int",
        )

    result = many_to_many_join(
        make_join_input("a", m), make_join_input("b", n), ["key"], "m", "n"
    )
    assert collect_sorted_tuples(result) == [
        ("hot", a, b) for a in range(m) for b in range(n)
    ]
    assert max_partition_share(result) <= 0.5


def test_medians_are_exact_for_groups_exceeding_sketch_size(spark):
    rng = random.Random(1)
    groups = {
        "large": [rng.randrange(10**9) for _ in range(60_000)],
        "tied": [1, 1, 2, 2],
        None: [5],
    }
    df = materialize(
        make_df(
            spark,
            [(key, value) for key in groups for value in groups[key]],
            KEYED_SCHEMA,
        )
    )
    result = collect_sorted_tuples(lower_medians(df, ["key"], col("value"), "median"))
    assert_same_rows(
        result,
        [(key, len(values), median_low(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF])
def test_connected_components_of_long_chain_star_and_pair(spark, size):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1100)),
        (2001, 2000),
        (7, 7),
    ]
    components: dict[int, set[int]] = {}
    with temporary_settings(spark, size):
        labels_df = connected_components(
            make_df(spark, edges, "node int, neighbour int")
        )
    for node, label in collect_sorted_tuples(labels_df):
        components.setdefault(label, set()).add(node)
    assert sorted(components.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1100)),
        {2000, 2001},
    ]


@pytest.mark.parametrize("crowd", [10**6, 1])
def test_similar_sets_match_brute_force(spark, crowd):
    rng = random.Random(2)
    base_sets = [rng.sample(range(60), rng.randrange(5, 16)) for _ in range(25)]
    sets = [
        {*rng.choice(base_sets), *rng.sample(range(90), rng.randrange(4))}
        for _ in range(200)
    ] + [{1}, {1}]
    rows = [(n, len(items), item) for n, items in enumerate(sets) for item in items]
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 10 * len(set_a & set_b) >= 7 * len(set_a | set_b)
    }
    result = collect_sorted_tuples(
        find_similar_sets(
            make_df(spark, rows, "set int, size int, item int"), Fraction(7, 10), crowd
        )
    )
    assert result == sorted(expected) and len(result) > 100


def test_frequent_items_do_not_cause_candidate_pair_explosion(spark):
    rng = random.Random(3)
    sets = [{-1, *rng.sample(range(60), 9)} for _ in range(3000)]
    rows = [(n, 10, item) for n, items in enumerate(sets) for item in items]
    members_df = make_df(spark, rows, "set int, size int, item int")
    split_count, unsplit_count = (
        candidate_pairs(members_df, Fraction(7, 10), threshold).count()
        for threshold in (10, 10**6)
    )
    assert 4 * split_count < unsplit_count and split_count < 0.03 * len(sets) ** 2 / 2
