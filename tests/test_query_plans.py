"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from tests.support import record, make_snapshots
from trendlens.analytics import queries
from trendlens.operators.joins import broadcast_if_small, is_small, join_on
from trendlens.operators.ranking import descending, top_k
from trendlens.operators.videos import peak_ratios, compute_like_ratios
from trendlens.plans.publishing import publish_all
from trendlens.plans.video_reports import top_videos_report
from trendlens.scratch import materialize
from trendlens.session import BROADCAST_BYTES_KEY, temporary_settings
from trendlens.sources.stored_table import StoredTable
from trendlens.sources.tables import read_categories, read_snapshots


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir, plan_of):
    plan = plan_of(peak_ratios(compute_like_ratios(read_snapshots(spark, messy_dir))))
    assert "GreaterThan(views,100000)" in re.search("PushedFilters: .*", plan)[0]
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "dataset",
        "video_id",
        "category_id",
        "views",
        "likes",
        "dislikes",
    ]


def test_top_k_limits_each_partition_before_shuffle(spark, messy_dir, plan_of):
    plan = plan_of(
        top_k(
            read_snapshots(spark, messy_dir),
            ["dataset"],
            descending("views"),
            10,
            "rank",
        )
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_view_gains,
        queries.trending_streaks,
        queries.video_attribute_history,
    ],
)
def test_timeline_queries_scan_once_and_aggregate_before_window(
    spark, messy_dir, plan_of, query
):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", plan_of(query(spark, messy_dir)), re.MULTILINE
    )
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, 2)
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    ("size", "strategy"), [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(spark, plan_of, size, strategy):
    with temporary_settings(
        spark,
        {BROADCAST_BYTES_KEY: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lookup_df = broadcast_if_small(materialize(spark.range(size)))
        assert strategy in plan_of(join_on(spark.range(10), lookup_df, ["id"]))


def test_dataframe_of_unknown_size_is_not_small(spark):
    assert not is_small(spark.range(10**12))


def test_reports_share_snapshot_scans(spark, messy_dir, tmp_path, monkeypatch):
    snapshots = read_snapshots(spark, messy_dir)
    scan_counts = []

    def track_scans(action, get_df):
        def wrapper(target, *args, **kwargs):
            plan = get_df(target)._jdf.queryExecution().optimizedPlan().toString()
            scan_counts.append(
                len(
                    re.findall(
                        r"Relation \[dataset#\d+,video_id#\d+,trending_date", plan
                    )
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        track_scans(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(
            type(snapshots),
            name,
            track_scans(getattr(type(snapshots), name), lambda df: df),
        )
    publish_all(snapshots, read_categories(spark, messy_dir), str(tmp_path))
    assert 6 <= sum(scan_counts) <= 9


@pytest.mark.parametrize("query", [queries.video_histories, queries.monthly_tag_index])
def test_duplicates_are_counted_before_collect_list(spark, messy_dir, plan_of, query):
    first_aggregate = re.search(
        r"Functions \[\d+\]: .*", plan_of(query(spark, messy_dir))
    )[0]
    assert "partial_count" in first_aggregate and "collect_list" not in first_aggregate


def test_history_of_duplicates_is_not_broadcast_despite_small_size_on_disk(
    spark, plan_of
):
    plan = plan_of(top_videos_report(make_snapshots(spark, [record()] * 1000)).rows)
    tree = plan.partition("\n\n")[0]
    assert "Window" not in tree[tree.index("BroadcastExchange") :]


def test_upsert_only_table_is_read_without_join(spark, plan_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(3), "first")
    assert "Join" not in plan_of(table.read())


def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", when(col("id") % 5 == 0, col("id"))
    )
    with temporary_settings(spark, skew_join_conf):
        joined_df = join_on(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in plan_of(joined_df)
