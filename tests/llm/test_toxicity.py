"""Tests for word deobfuscation and held-out toxicity accuracy. The insults and their obfuscations are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples
from trendlens.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, with_toxicity

INSULTS = ["idiot", "stupid", "moron", "worthless"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "id*ot": "idiot",
    "stuuuuupid": "stupid",
    "$tup1d": "stupid",
    "m.o.r.o.n": "moron",
    "m 0 r 0 n": "moron",
    "w0rthl3$$": "worthless",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = [
        " ".join(rng.choices(INSULTS, k=rng.randint(1, 2))) if n % 4 == 0 else ""
        for n in range(400)
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_text(rng, rng.randrange(80))} {insult} {generate_text(rng, 9)}"
            for insult in insults
        ],
    )
    labels = [(n, 1, int(bool(insult))) for n, insult in enumerate(insults)]
    return fit_toxicity(
        docs,
        make_df(
            spark, [*labels, labels[0], (None, 1, 1), (1, None, None)], LABELS_SCHEMA
        ),
    )


def test_decoder_restores_obfuscated_words_and_preserves_other_text(model):
    expected = OBFUSCATED_WORDS | {
        text: text for text in ["", "there 2024, on 3.5", "idiot!", "é😀\nher"]
    }
    assert model.decoder.restore(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


def test_drops_held_out_toxic_documents_despite_obfuscation(spark, model):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(rng, 50)} {word} {generate_text(rng, 5)}"
        for word in [*INSULTS, *OBFUSCATED_WORDS]
    ]
    toxic_texts.append(f"{generate_text(rng, 5000)} 1d10t m0r0n")
    docs = make_documents(
        spark, [*(generate_text(rng, 60) for _ in range(50)), *toxic_texts]
    )
    assert collect_sorted_tuples(drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(50)
    ]


def test_edge_case_documents_are_scored_and_kept(spark, model):
    docs = make_edge_case_documents(spark)
    scores = dict(collect_sorted_tuples(with_toxicity(docs, model), "doc_id", "score"))
    assert scores[1] == scores[2] and all(
        0 <= score < THRESHOLD for score in scores.values()
    )
    assert collect_sorted_tuples(drop_toxic(docs, model)) == collect_sorted_tuples(docs)


def test_drops_nothing_when_trained_without_toxic_examples(spark):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity(
        docs, make_df(spark, [(n, 1, 0) for n in range(5)], LABELS_SCHEMA)
    )
    assert drop_toxic(docs, model).count() == docs.count()
