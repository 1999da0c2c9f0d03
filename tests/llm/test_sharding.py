"""Tests for extendible hashing: shards respect the size limit, and buckets are split only when necessary."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.sharding import ROW_BYTES, assign_shards, write_shards

MAX_SHARD_SIZE = 2000


def assign_shards_recursively(sizes: dict[int, int], bucket: int = 1) -> dict[int, int]:
    """Map each 64-bit hash to its shard by recursively splitting oversized buckets."""
    if sum(sizes.values()) <= MAX_SHARD_SIZE or len(sizes) == 1:
        return dict.fromkeys(sizes, bucket)
    children = [
        {
            h: size
            for h, size in sizes.items()
            if h >> (64 - bucket.bit_length()) & 1 == bit
        }
        for bit in (0, 1)
    ]
    return assign_shards_recursively(
        children[0], 2 * bucket
    ) | assign_shards_recursively(children[1], 2 * bucket + 1)


def test_shard_assignments_match_recursive_bucket_splitting(spark):
    rng = random.Random(1)
    docs = make_documents(
        spark, ["é" * rng.choice([0, 20, 100, 600, 1500]) for _ in range(150)]
    )
    assigned_df, directory_df = assign_shards(docs, MAX_SHARD_SIZE)
    rows = collect_sorted_tuples(
        assigned_df.selectExpr(
            "xxhash64(doc_id, text)", f"octet_length(text) + {ROW_BYTES}", "shard"
        )
    )
    assert {h: shard for h, _, shard in rows} == assign_shards_recursively(
        {h: size for h, size, _ in rows}
    )
    assert dict(collect_sorted_tuples(directory_df, "shard", "n_documents")) == Counter(
        shard for *_, shard in rows
    )
    assert (
        len(rows) == 150
        and directory_df.filter(
            f"n_bytes > {MAX_SHARD_SIZE} AND n_documents > 1"
        ).isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_shards_within_size_limit(spark):
    docs = make_df(
        spark, [(1, "x" * 84)] * 200 + [(2, "y" * 84)], "doc_id long, text string"
    )
    assigned_df, _ = assign_shards(docs, MAX_SHARD_SIZE)
    rows_per_shard = Counter(collect_sorted_tuples(assigned_df, "shard"))
    assert (
        rows_per_shard.total() == 201
        and max(rows_per_shard.values()) <= MAX_SHARD_SIZE / 100
    )


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    written_df, directory_df = write_shards(docs, str(tmp_path / "shards"), 250_000)
    assert collect_sorted_tuples(written_df.drop("shard")) == collect_sorted_tuples(
        docs
    )
    assert (
        len(list(tmp_path.glob("shards/documents/shard=*/*.parquet")))
        == directory_df.count()
        > 1
    )


def test_empty_table_produces_no_shards(spark, tmp_path):
    assert [
        df.count()
        for df in write_shards(make_documents(spark, []), str(tmp_path / "shards"))
    ] == [0, 0]
