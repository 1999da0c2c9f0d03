"""Tests for domain posteriors, fitted sampling rates and resampling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.mixing import (
    compute_domain_posteriors,
    fit_domains,
    fit_rates,
    resample,
    compute_target_shares,
)

MEMBERSHIPS_SCHEMA = (
    "doc_id long, text_hash long, n_rows long, n_tokens long, posteriors array<double>"
)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 300, lang), lang)
        for lang in ("en", "fr")
        for _ in range(10)
    ]
    return fit_domains(
        make_df(spark, [*rows, ("x", None)], "text string, domain string")
    )


def test_target_shares_use_explicit_values_and_default_to_sqrt_weights():
    shares = compute_target_shares(
        {"a": 900, "b": 100, "c": 5, "d": 0}, {"c": 0.2, "d": 0.3, "unknown": 0.1}
    )
    assert shares == pytest.approx({"a": 0.6, "b": 0.2, "c": 0.2, "d": 0})
    with pytest.raises(ValueError, match="negative"):
        compute_target_shares({"a": 1}, {"a": -1})


def test_classifies_held_out_texts_and_returns_priors_for_null_text(spark, classifier):
    rng = random.Random(2)
    docs = make_documents(
        spark, [generate_text(rng, 60), generate_text(rng, 60, "fr"), None]
    )
    english_row, french_row, null_row = collect_sorted_tuples(
        compute_domain_posteriors(docs, classifier), "doc_id", "n_tokens", "posteriors"
    )
    assert english_row[1] == 60 and english_row[2][0] > 0.99 and french_row[2][1] > 0.99
    assert null_row == (2, 0, (0.5, 0.5))


def test_expected_and_sampled_token_counts_match_targets_under_soft_membership(spark):
    rng = np.random.default_rng(3)
    target_shares = {"a": 0.45, "b": 0.3, "c": 0.25}
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 3000)
    token_counts = rng.integers(1, 200, 3000)
    rows = [
        (i, i, 1, int(count), list(posterior))
        for i, (count, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    rates_df = fit_rates(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA).coalesce(2),
        list(target_shares),
        target_shares,
        size=0.5,
    )
    _, rates, copies = np.array(
        collect_sorted_tuples(rates_df, "doc_id", "rate", "copies")
    ).T
    target_tokens = 0.5 * token_counts.sum() * np.array(list(target_shares.values()))
    assert rates.min() >= 0
    assert (rates * token_counts) @ posteriors == pytest.approx(
        target_tokens, rel=0.005
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        target_tokens, rel=0.08
    )


def test_rates_are_clamped_for_infeasible_targets(spark):
    rows = [(0, 0, 1, 1000, [1.0, 0.0]), (1, 1, 1, 1, [0.0, 1.0])]
    rates_df = fit_rates(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA), ["a", "b"], {"a": 0, "b": 1}
    )
    assert collect_sorted_tuples(rates_df, "rate", "copies") == [(0.0, 0), (4.0, 4)]


@pytest.mark.usefixtures("as_if_large")
def test_resample_replicates_edge_case_rows_by_copy_count(spark, classifier):
    docs = make_edge_case_documents(spark)
    memberships_df = compute_domain_posteriors(docs, classifier)
    assert collect_sorted_tuples(
        memberships_df.filter("doc_id = 4"), "n_rows", "n_tokens"
    ) == [(2, 30)]
    assert collect_sorted_tuples(
        resample(docs, memberships_df.withColumn("copies", lit(2)))
    ) == collect_sorted_tuples(docs.union(docs))


def test_samples_each_row_once_without_training_data(spark):
    docs = make_edge_case_documents(spark)
    classifier = fit_domains(make_df(spark, [], "text string, domain string"))
    assert collect_sorted_tuples(
        resample(docs, fit_rates(compute_domain_posteriors(docs, classifier), [], {}))
    ) == collect_sorted_tuples(docs)
