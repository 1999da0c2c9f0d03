"""Tests for PII rules against reference regexes and for boosted-tree held-out accuracy. All PII is synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.boosted_trees import fit_trees, predict_margin
from trendlens.llm.personal_data import fit_personal_data, redact, with_personal_data
from trendlens.llm.spans import SPANS_TYPE

ANNOTATED_SCHEMA = f"text string, spans {SPANS_TYPE}"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def make_annotated_texts(seed: int, count: int) -> list[tuple[str, list]]:
    """Generate annotated texts in which only the context determines whether a number or date is PII."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        number = f"{rng.randrange(200, 999)}-555-0{rng.randrange(100, 200)}"
        date = f"19{rng.randrange(40, 99)}-04-12"
        kind, context, value = rng.choice(
            [
                ("phone", "call", number),
                (None, "order", number),
                ("birth_date", "born", date),
                (None, "on", date),
            ]
        )
        prefix = f"{generate_text(rng, 5, 'ru')} {context} "
        rows.append(
            (
                f"{prefix}{value} {generate_text(rng, 3)}",
                [(kind, len(prefix), len(prefix + value))] * bool(kind),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(
        make_df(
            spark, [*make_annotated_texts(1, 400), (None, None)], ANNOTATED_SCHEMA
        ).coalesce(2)
    )


def test_trees_learn_feature_interaction_and_predict_in_spark(spark):
    features = np.random.default_rng(1).integers(0, 10, (1500, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 6)
    trees = fit_trees(features[:1000], labels[:1000])
    held_out_df = make_df(
        spark,
        zip(features[1000:].tolist(), labels[1000:]),
        "features array<int>, label boolean",
    )
    assert held_out_df.filter(
        (predict_margin(trees, col("features")) > 0) != col("label")
    ).isEmpty()


def test_rules_match_reference_regexes_without_training_data(spark):
    rng = random.Random(2)
    fragments = [
        *"@.-+ _(😀\x00a07",
        "a@b.c",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "+1 (202) 555-0147",
        "x.y",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)),
    ]
    detections_df = with_personal_data(
        make_documents(spark, texts),
        fit_personal_data(make_df(spark, [], ANNOTATED_SCHEMA)),
    )
    for text, (_, base_spans, spans) in zip(
        texts,
        collect_sorted_tuples(detections_df, "doc_id", "base_spans", "spans"),
        strict=True,
    ):
        regex_matches = [
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = sorted(
            (kind, *match.span())
            for kind, match in regex_matches
            if is_valid(kind, match[0])
        )
        assert sorted(base_spans) == sorted(spans) == expected


def test_classifies_held_out_candidates_by_context_without_python_udfs_or_shuffles(
    spark, model
):
    rows = make_annotated_texts(3, 200)
    detections_df = with_personal_data(
        make_documents(spark, [text for text, _ in rows]), model
    )
    assert [
        list(spans)
        for _, spans in collect_sorted_tuples(detections_df, "doc_id", "spans")
    ] == [spans for _, spans in rows]
    assert not re.search(
        "Python|Exchange", detections_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, model):
    text = "😀 call 202-555-0147 or a@example.org\n"
    docs = make_edge_case_documents(spark)
    redacted_df = redact(
        docs.withColumn(
            "text", when(col("doc_id") == 7, text * 2000).otherwise(docs.text)
        ),
        model,
    )
    rows = collect_sorted_tuples(redacted_df, "text", "redacted", "found")
    assert len(rows) == 10 and {extra for *_, extra in rows} == {"found"}
    assert [after for before, after, _ in rows if after != before] == [
        "😀 call [PHONE] or [EMAIL]\n" * 2000
    ]


def test_annotated_span_without_candidate_counts_as_false_negative(spark):
    rng = random.Random(5)
    no_candidate_rows = [
        (f"first of May {generate_text(rng, 6)}", [("birth_date", 0, 12)])
        for _ in range(100)
    ]
    with pytest.warns(UserWarning, match="held-out recall"):
        model = fit_personal_data(
            make_df(
                spark,
                make_annotated_texts(1, 200) + no_candidate_rows,
                ANNOTATED_SCHEMA,
            ).coalesce(2)
        )
    assert 0.3 < model.calibration.recall < 0.7
