"""Tests for scaled sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, size

from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.fingerprints import (
    compare_texts,
    estimate_containment,
    estimate_group_containment,
    merge,
    merge_sketches_by,
    compute_sketch,
    with_sketches,
)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.12)])
def test_estimates_are_accurate_for_very_different_text_lengths(
    spark, scale, tolerance
):
    rng = random.Random(1)
    shared_text = generate_text(rng, 600)
    book = generate_text(rng, 30_000)
    pairs = [
        (
            f"{shared_text} {generate_text(rng, n_extra)}",
            f"{book} {shared_text.upper()}",
        )
        for n_extra in (0, 200, 1800)
    ]
    df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, text string, book string",
    )
    result = collect_sorted_tuples(
        compare_texts(df, {"book": "book"}, scale), "n", "within_book", "near_book"
    )
    for (_, containment, jaccard), (text_shingles, book_shingles) in zip(
        result, (map(shingles, pair) for pair in pairs), strict=True
    ):
        assert containment == pytest.approx(
            len(text_shingles & book_shingles) / len(text_shingles), abs=tolerance
        )
        assert jaccard == pytest.approx(
            len(text_shingles & book_shingles) / len(text_shingles | book_shingles),
            abs=tolerance / 10,
        )


def test_sketches_keep_all_hashes_below_threshold_and_are_mergeable(spark):
    rng = random.Random(2)
    words = generate_text(rng, 900).split()
    df = make_df(
        spark,
        [tuple(map(" ".join, (words, words[:404], words[400:])))],
        "whole string, a string, b string",
    )
    full_sketch, sketch_a, sketch_b = (compute_sketch(col(name)) for name in df.columns)
    [(all_hashes, sampled_hashes, merged_hashes, containment)] = collect_sorted_tuples(
        df.select(
            compute_sketch(col("whole"), 1),
            full_sketch,
            merge(sketch_a, sketch_b),
            estimate_containment(sketch_a, full_sketch),
        ).toDF(*"wxyz")
    )
    assert (
        sampled_hashes
        == merged_hashes
        == tuple(value for value in all_hashes if value < 2**63 / 8)
    )
    assert containment == 1


def test_group_containment_attributes_document_to_overlapping_sources(spark):
    rng = random.Random(3)
    source_rows = [
        (generate_text(rng, 300), source)
        for source in ("web", "web", "web", None, "books")
    ]
    combined_text = " ".join(text for text, _ in source_rows[:4])
    source_sketches_df = merge_sketches_by(
        make_df(spark, source_rows * 2, "text string, source string"), "source", scale=1
    )
    docs = make_df(
        spark,
        [(1, combined_text), (1, combined_text), (2, None)],
        "doc_id long, text string",
    )
    assert collect_sorted_tuples(
        estimate_group_containment(docs, source_sketches_df, scale=1)
    ) == [(1, "web", 888 / 1196), (1, None, 296 / 1196)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sketched_df = with_sketches(docs, scale=1)
    assert collect_sorted_tuples(sketched_df.drop("sketch")) == collect_sorted_tuples(
        docs
    )
    sizes = dict(
        collect_sorted_tuples(
            sketched_df.filter("doc_id IS NOT NULL").select("doc_id", size("sketch"))
        )
    )
    assert [sizes[doc_id] for doc_id in (1, 2, 3, 4, 6)] == [0, 0, 0, 26, 1]
    comparison_df = compare_texts(docs, {"self": "text"})
    assert set(
        collect_sorted_tuples(
            comparison_df.selectExpr(
                "near_self", "fingerprint = self_fingerprint", "sketches"
            )
        )
    ) == {(1.0, True, "sketches")}
    assert compare_texts(docs.limit(0), {"self": "text"}).count() == 0
