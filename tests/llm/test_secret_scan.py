"""Tests for secret detection rules, CNN gradients and held-out accuracy. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest

from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.calibration import calibrate
from trendlens.llm.char_cnn import CharCnn
from trendlens.llm.secret_scan import fit_secrets, with_secrets
from trendlens.llm.spans import SPANS_TYPE

ANNOTATED_SCHEMA = f"text string, spans {SPANS_TYPE}"


def make_annotated_texts(seed: int, count: int) -> list[tuple[str, list]]:
    """Generate annotated texts in which only the context makes a token a secret. File paths are never secrets."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        context = rng.choice(["Bearer", "trace id"])
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(16, 40))
        )
        value = rng.choice([token, token, f"/var/log/{generate_text(rng, 1)}.txt"])
        prefix = f"{generate_text(rng, 6)} {context} "
        spans = [("model", len(prefix), len(prefix + value))] * (
            context == "Bearer" and value == token
        )
        rows.append((f"{prefix}{value} {generate_text(rng, 4)}", spans))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_secrets(
        make_df(
            spark, [*make_annotated_texts(1, 1200), (None, None)], ANNOTATED_SCHEMA
        ).coalesce(2)
    )


def test_gradients_match_finite_differences():
    network, rng = CharCnn(), np.random.default_rng(1)
    network.parameters = [
        param + rng.normal(0, 0.01, param.shape) for param in network.parameters
    ]
    examples = [("key=", "aB3xQ9zz", ""), ("", "plain-é", " end")]
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return np.logaddexp(0, network.margins(examples) * (1 - 2 * labels)).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(examples, labels), strict=True
    ):
        step = rng.normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-3, abs=0
        )


def test_margins_are_independent_of_batch_boundaries():
    network = CharCnn()
    examples = [("key=", "aB3x" * length, " end") for length in (2, 9000, 3, 5000)]
    assert network.margins(examples) == pytest.approx(
        [network.margins([example])[0] for example in examples], abs=1e-3
    )


def test_calibration_lowers_threshold_to_meet_target_recall(spark):
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 2 * margins))
    calibration = calibrate(
        make_df(spark, zip(margins, labels), "margin double, label boolean"), 0.99
    )
    assert calibration[:2] == pytest.approx((2, -1), abs=0.1)
    assert (
        0.99
        <= np.mean(calibration.probabilities(margins[labels]) >= calibration.threshold)
        < 0.992
    )


def test_distinguishes_held_out_secrets_from_hard_negatives(spark, model):
    rows = make_annotated_texts(2, 300)
    detections = collect_sorted_tuples(
        with_secrets(make_documents(spark, [text for text, _ in rows]), model),
        "doc_id",
        "spans",
    )
    assert sum(
        list(spans) == rows[doc_id][1] for doc_id, spans in detections
    ) >= 0.97 * len(rows)


def test_rules_detect_secrets_without_training_data(spark):
    cases = {
        '😀 API_Key" : "' + "ab" * 12: [("assign", 2, 38), ("hex", 14, 38)],
        "token=12345 secret:123456": [("assign", 12, 25)],
        "token=token: 123456": [],
        "ſecret=123456": [],
        "AKIA" + "Q" * 15 + " xAKIA" + "Q" * 16: [("access", 21, 41)],
        "f" * 23 + "F" + "0" * 24: [("hex", 24, 48)],
    }
    detections_df = with_secrets(
        make_documents(spark, cases), fit_secrets(make_df(spark, [], ANNOTATED_SCHEMA))
    )
    assert [
        list(spans)
        for _, spans in collect_sorted_tuples(detections_df, "doc_id", "spans")
    ] == list(cases.values())


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    detections_df = with_secrets(docs, model)
    assert collect_sorted_tuples(
        detections_df.drop("base_spans", "spans")
    ) == collect_sorted_tuples(docs)
    assert collect_sorted_tuples(
        detections_df.filter("size(base_spans) > 0"), "doc_id", "base_spans"
    ) == [(6, (("hex", 100_001, 200_001),))]
    assert with_secrets(docs.limit(0), model).collect() == []


def test_detects_full_span_of_short_special_character_and_dictionary_word_secrets(
    spark,
):
    # These passwords are synthetic test data.
    secrets = [
        ("pwd=", "hunter2", ""),
        ("pwd=", "Tr0ub!e#42x", ""),
        ("passphrase ", "correcthorsebattery", ""),
    ]
    secrets += [("note: pwd = '", "red fox 7", "'"), ("secret key ", "abcd1234e!é", "")]
    rng, rows = random.Random(3), []
    for context, value, suffix in [
        *secrets,
        ("mode=", "fast", ""),
        ("see: ", "below", ""),
    ] * 40:
        prefix = f"{generate_text(rng, 6)} {context}"
        spans = [("model", len(prefix), len(prefix + value))] * (
            (context, value, suffix) in secrets
        )
        rows.append((f"{prefix}{value}{suffix} {generate_text(rng, 4)}", spans))
    model = fit_secrets(make_df(spark, rows[7:], ANNOTATED_SCHEMA).coalesce(2))
    detections_df = with_secrets(
        make_documents(spark, [text for text, _ in rows[:7]]), model
    )
    assert [
        list(spans)
        for _, spans in collect_sorted_tuples(detections_df, "doc_id", "spans")
    ] == [spans for _, spans in rows[:7]]


def test_annotated_secret_without_candidate_counts_as_false_negative(spark):
    rng = random.Random(4)
    no_candidate_rows = [
        (f"sesame {generate_text(rng, 6)}", [("model", 0, 6)]) for _ in range(100)
    ]
    with pytest.warns(UserWarning, match="held-out recall"):
        model = fit_secrets(
            make_df(
                spark,
                make_annotated_texts(1, 300) + no_candidate_rows,
                ANNOTATED_SCHEMA,
            ).coalesce(2)
        )
    assert 0.3 < model.calibration.recall < 0.7


def test_threshold_compensates_for_spans_without_candidates(spark):
    positive_class_margins = [5.0] * 97 + [-3.0, -4.0]
    scored_df = make_df(
        spark,
        [(margin, True) for margin in positive_class_margins] + [(-2.0, False)] * 99,
        "margin double, label boolean",
    )
    annotated_df = make_df(
        spark,
        [(margin,) for margin in [*positive_class_margins, *[None] * 4]],
        "margin double",
    )
    assert calibrate(scored_df, 0.95).threshold == 0.5
    assert calibrate(scored_df, 0.95, annotated_df).recall == pytest.approx(98 / 103)
