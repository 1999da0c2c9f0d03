"""Tests for language identification: the forward algorithm against brute-force segmentation, and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.language_id import fit_languages, with_language
from trendlens.llm.segmentation import Lattice, Vocabulary
from trendlens.llm.words import Words

PIECES = [
    f"{prefix}{syllable}"
    for syllables in SYLLABLES.values()
    for syllable in syllables
    for prefix in ("", " ")
]
VOCABULARY = Vocabulary([piece.encode() for piece in PIECES])


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    prefixes = [(i, piece) for i, piece in enumerate(pieces) if word.startswith(piece)]
    return (
        [
            [i, *rest]
            for i, piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 50, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    return fit_languages(
        make_df(spark, [*rows, (None, "en"), ("x", None)], "text string, lang string"),
        VOCABULARY,
    )


def test_likelihoods_and_counts_sum_over_all_segmentations():
    vocabulary = Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", b"bb"])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary.pieces)))
    words = [b"a", b"ababa", b"bbb", b"abab\xff"]
    frequencies = np.array([1, 2, 3, 4])
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(words, frequencies):
        path_probabilities = {
            tuple(path): math.prod(probabilities[path])
            for path in enumerate_segmentations(b" " + word, vocabulary.pieces)
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            for piece_id in path:
                counts[piece_id] += frequency * probability / likelihoods[-1]
    lattice = Lattice(Words.of(pa.array(words)), vocabulary)
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, frequencies) == pytest.approx(counts)


def test_predicts_language_of_held_out_texts_using_all_words(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    rows.append((f"{generate_text(rng, 500)} {generate_text(rng, 3000, 'fr')}", "fr"))
    assert (
        with_language(make_df(spark, rows, "text string, lang string"), model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    predictions_df = with_language(docs, model)
    assert collect_sorted_tuples(
        predictions_df.drop("lang_pred", "score")
    ) == collect_sorted_tuples(docs)
    predictions_by_id = {
        doc_id: rest
        for doc_id, *rest in collect_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "score"
        )
    }
    assert [predictions_by_id[doc_id] for doc_id in (1, 2, 3, 5)] == [
        ["und", 0.0]
    ] * 3 + [["en", 1.0]]
    assert (
        0 <= predictions_by_id[6][1] <= 1
        and with_language(docs.limit(0), model).collect() == []
    )


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(make_documents(spark, []), VOCABULARY, iterations=1)
    assert collect_sorted_tuples(
        with_language(make_documents(spark, ["there"]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
