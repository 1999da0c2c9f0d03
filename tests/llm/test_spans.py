"""Tests for span expressions against pure Python reference implementations."""

import random
import re

from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.spans import matches, merge_spans, replace_spans


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "12", "😀1 é22\x003", "none", "7 " * 3000]
    matches_df = make_df(spark, enumerate(texts), "n int, text string").select(
        "n", matches(col("text"), "[0-9]+")
    )
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]
    assert [
        [match[:3] for match in spans] for _, spans in collect_sorted_tuples(matches_df)
    ] == expected


def test_overlapping_spans_are_merged_and_replaced(spark):
    rng, text = random.Random(1), "a😀b\nc" * 8
    starts_per_row = [rng.sample(range(len(text)), count) for count in range(12)]
    rows = [
        (i, [(start, min(len(text), start + rng.randint(1, 6))) for start in starts])
        for i, starts in enumerate(starts_per_row)
    ]
    spans_df = make_df(spark, rows, "n int, spans array<struct<start: int, end: int>>")
    result_df = spans_df.select(
        "n",
        merge_spans(col("spans")),
        replace_spans(lit(text), col("spans"), lambda _: lit("#")),
    )
    for (_, input_spans), (_, merged_spans, replaced_text) in zip(
        rows, collect_sorted_tuples(result_df), strict=True
    ):
        masked = "".join(
            "#" if any(start <= pos < end for start, end in input_spans) else char
            for pos, char in enumerate(text)
        )
        assert list(merged_spans) == [
            match.span() for match in re.finditer("#+", masked)
        ]
        assert replaced_text == re.sub("#+", "#", masked)
