"""Tests for Order MinHash, banded alignment and duplicate clustering against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted_tuples
from trendlens.llm.alignment import within_edits
from trendlens.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from trendlens.llm.order_minhash import OrderMinHash, hash_word_sequences

sequences = st.lists(st.integers(0, 3), max_size=25)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingles = [
        [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        for words in map(str.split, texts)
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        max_len = max(len(left), len(right))
        if (
            labels[i] != labels[j]
            and 2 * len({*left} & {*right}) > max_len
            and 5 * edit_distance(left, right) <= max_len
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@settings(max_examples=400, deadline=None)
@given(sequences, sequences, st.integers(-2, 2))
def test_banded_alignment_matches_full_edit_distance(left, right, delta):
    distance = edit_distance(left, right)
    max_edits = max(0, distance + delta)
    assert within_edits(np.array(left, int), np.array(right, int), max_edits) == (
        distance <= max_edits
    )


def test_minhash_keys_are_sensitive_to_order_and_repetition():
    rng = random.Random(1)
    passages = [generate_text(rng, 100) for _ in range(10)]
    texts = [
        " ".join(passages),
        " ".join(passages).upper(),
        " ".join(passages[::-1]),
        " ".join(passages * 4),
    ]
    original_keys, *variant_keys = (
        OrderMinHash(bands=200).keys(words)
        for words in hash_word_sequences(pa.array(texts))
    )
    uppercase_similarity, reordered_similarity, repeated_similarity = (
        np.mean(original_keys == keys) for keys in variant_keys
    )
    assert (
        uppercase_similarity == 1
        and reordered_similarity < 0.1
        and repeated_similarity < 0.1
    )


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    original = generate_text(rng, 80)
    passage = generate_text(rng, 60)
    mutation_chain = [generate_text(rng, 60)]
    for _ in range(15):
        mutation_chain.append(mutate_text(rng, mutation_chain[-1], 2))
    texts = [
        *(mutate_text(rng, original, rng.randrange(7)) for _ in range(150)),
        *(
            f"{generate_text(rng, rng.randrange(12))} {passage} {generate_text(rng, rng.randrange(25))}"
            for _ in range(40)
        ),
        *(generate_text(rng, rng.randrange(1, 90)) for _ in range(20)),
        *mutation_chain,
        *[original] * 30,
    ]
    rng.shuffle(texts)
    actual = collect_sorted_tuples(
        find_duplicate_clusters(make_documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == list(enumerate(brute_force_clusters(texts)))


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    )
