"""Tests for the suffix automaton and benchmark decontamination against a brute-force n-gram search."""

import random
import re
from importlib.resources import files

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql, make_df, sample_dir, collect_sorted_tuples
from trendlens.llm.decontamination import Limits, find_overlaps, remove_overlaps
from trendlens.llm.queries import benchmark_overlap
from trendlens.llm.suffix_automaton import SuffixAutomaton
from trendlens.llm.window_filter import fit_window_filter

token_lists = st.lists(st.integers(0, 2), max_size=12)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngrams(sequence: list, length: int) -> list[list]:
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(token_lists, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3), max_size=25),
)
def test_automaton_finds_longest_matches_and_all_ngram_occurrences(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [length for _, length in items]
    )
    for end, (_, match_length) in enumerate(automaton.longest_matches(text), 1):
        lengths = [
            n
            for n in range(end + 1)
            for item, _ in items
            if text[end - n : end] in ngrams(item, n)
        ]
        assert match_length == max(lengths, default=0)
    actual = [
        (start, end, item)
        for start, end, window, _ in automaton.occurrences(text)
        for item in automaton.items_with(window)
    ]
    assert sorted(actual) == sorted(
        (start, start + length, item_index)
        for item_index, (item, length) in enumerate(items)
        for start, ngram in enumerate(ngrams(text, length))
        if ngram in ngrams(item, length)
    )


@pytest.mark.parametrize(
    "limits",
    [Limits(), Limits(block_bytes=400), Limits(block_bytes=600, filter_bytes=8)],
)
def test_overlaps_match_brute_force_search(spark, limits):
    rng = random.Random(1)
    shared_text = generate_text(rng, 12)
    items = [(i + 7, generate_text(rng, 25, "fr")) for i in range(3)]
    items += [
        (1, shared_text),
        (2, f"{shared_text} more"),
        (3, "Short É one"),
        (4, "one"),
        (5, "?!"),
        (6, None),
        (None, "x y"),
    ]
    passages = [text for _, text in items if text] + ["SHORT, é_one", "😀"]
    texts = [None, ""]
    for _ in range(60):
        excerpts = [
            rng.choice(passages).split()[rng.choice([0, 0, 2, 15]) :][
                : rng.choice([9, 10, 30])
            ]
            for _ in "abc"
        ]
        texts.append(rng.choice([" ", ".\n"]).join(sum(excerpts, [])))

    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in (
            (item_id, words_of(text)) for item_id, text in items if words_of(text)
        ):
            length = min(10, len(item))
            for start in (
                start
                for start, ngram in enumerate(ngrams(words, length))
                if ngram in ngrams(item, length)
            ):
                matched_positions |= set(range(start, start + length))
                matched_item_ids |= {str(item_id)} - {"None"}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_item_ids)),
            )
        )
    overlaps_df = find_overlaps(
        make_documents(spark, texts),
        make_df(spark, items * 2, BENCHMARK_SCHEMA),
        limits,
    )
    assert (
        collect_sorted_tuples(overlaps_df, "doc_id", "n_words", "n_hit", "items")
        == expected
    )


def test_window_filter_flags_only_texts_with_benchmark_ngrams(spark):
    rng = random.Random(3)
    items = [generate_text(rng, size, "fr") for size in (4, 10, 30, 30)]
    benchmark = make_df(spark, enumerate([*items, "?!"]), BENCHMARK_SCHEMA)
    window_filter = fit_window_filter(benchmark, Limits().window_length, 1 << 20)
    words = items[2].split()
    contaminated = [
        f"{generate_text(rng, 20)}, {passage}"
        for passage in (items[0], items[1], " ".join(words[20:]))
    ]
    clean = [
        "",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        *(generate_text(rng, 100) for _ in range(50)),
    ]
    assert window_filter.screen(pa.array(contaminated + clean)) == [
        (len(words_of(text)), text in contaminated) for text in contaminated + clean
    ]


def test_corpus_is_scanned_once_regardless_of_block_count(spark):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_edge_case_documents(spark)
    items = [generate_text(rng, 20, "ru") for _ in range(4)] + [
        docs.filter("doc_id = 4").first().text
    ]
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    multi_block_rows = collect_sorted_tuples(
        find_overlaps(
            docs.mapInArrow(count_rows, docs.schema), benchmark, Limits(block_bytes=300)
        )
    )
    assert rows_read.value == docs.count()
    assert multi_block_rows == collect_sorted_tuples(find_overlaps(docs, benchmark))


def test_large_benchmark_broadcasts_only_window_filter(spark, as_if_large, monkeypatch):
    rng = random.Random(5)
    items = [generate_text(rng, 20, "fr") for _ in range(12)]
    texts = [
        f"{generate_text(rng, 10)} {item}"
        for item in [*items, *[items[0]] * 40, " ".join(items), ""]
    ]
    docs = make_documents(spark, texts)
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    expected = collect_sorted_tuples(find_overlaps(docs, benchmark))

    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    assert (
        collect_sorted_tuples(find_overlaps(docs, benchmark, Limits(block_bytes=300)))
        == expected
    )
    assert len(broadcast_values) == 1


def test_removes_overlaps_iteratively_and_drops_mostly_contaminated_documents(spark):
    rng = random.Random(2)
    item = generate_text(rng, 14)
    clean_text = "😀 " + generate_text(rng, 40, "fr")
    texts = [
        f"{clean_text}: {item.upper()}!",
        f"{item} really",
        f"{clean_text} red {item} fox",
        clean_text,
    ]
    benchmark = make_df(spark, [(1, item), (2, "red fox")], BENCHMARK_SCHEMA)
    expected = {0: f"{clean_text}: !", 2: f"{clean_text} ", 3: clean_text}
    cleaned_df = remove_overlaps(make_documents(spark, texts), benchmark)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs = make_edge_case_documents(spark)
    benchmark = make_df(spark, [(1, "x" * 100_000)], BENCHMARK_SCHEMA)
    cleaned_df = remove_overlaps(docs, benchmark)
    assert collect_sorted_tuples(
        cleaned_df.filter("NOT doc_id <=> 6")
    ) == collect_sorted_tuples(docs.filter("NOT doc_id <=> 6"))
    assert collect_sorted_tuples(cleaned_df.filter("doc_id = 6"), "n_chars", "row") == [
        (100_001, "row")
    ]
    assert (
        collect_sorted_tuples(find_overlaps(docs, benchmark.limit(0)), "n_hit")
        == [(0,)] * 9
    )


def test_benchmark_overlap_matches_reference_sql_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    reference_sql = (files("trendlens.llm") / "sql/benchmark_overlap.sql").read_text()
    result_df = benchmark_overlap(spark, data_dir).drop("longest_match")
    assert (
        assert_matches_sql(result_df, reference_sql, data_dir)
        > result_df.filter("contaminated").count()
        > 0
    )
