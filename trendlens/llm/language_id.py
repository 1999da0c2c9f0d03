"""Language identification with unigram models marginalised over segmentations.

Each language has a probability for every subword piece in a fixed, public vocabulary. A word's likelihood is
summed over all its segmentations, so it does not depend on the merges that the tokenizer would choose. The
probabilities are fitted by expectation-maximisation (EM) on the word counts of all labelled documents.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from trendlens.llm.rows import pack_rows, text_or_empty, unpack_rows
from trendlens.llm.segmentation import Lattice, Vocabulary, split_long_words
from trendlens.llm.tasks import (
    iter_text_chunks,
    make_text_udf,
    broadcast_model,
    sum_over_batches,
)
from trendlens.llm.words import Words, split_words
from trendlens.scratch import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 512

_SMOOTHING = 0.01
_CHUNK_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    """Sorted ``languages``, each with a log prior and one row of piece ``probabilities``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words, word_indices, text_indices = _extract_distinct_words(texts)
        lattice = Lattice(words, self.vocabulary)
        word_scores = (
            lattice.log_likelihoods(probabilities)[word_indices]
            for probabilities in self.probabilities
        )
        return np.column_stack(
            [np.bincount(text_indices, scores, len(texts)) for scores in word_scores]
        )

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (self.languages[best], posterior)
            for best, posterior in zip(log_joint.argmax(axis=1), posteriors)
        ]


def load_public_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_languages(
    labelled: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Raises ``ValueError`` for more than :data:`MAX_LANGUAGES` languages, since the model is broadcast.
    """
    labelled = labelled.select("lang", "text").filter(col("lang").isNotNull())
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = list(doc_counts)

    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word binary, times long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "lang").agg(F.sum("times").alias("times"))
    )
    probabilities = np.full(
        (len(languages), len(vocabulary.pieces)), 1 / len(vocabulary.pieces)
    )
    model = LanguageModel(
        vocabulary, languages, np.log(list(doc_counts.values())), probabilities
    )
    for _ in range(iterations):
        counts = _compute_expected_counts(word_counts, model) + _SMOOTHING
        model = model._replace(probabilities=counts / counts.sum(axis=1, keepdims=True))
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior ``score``, computed only from each row's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows and other columns are preserved.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: model_broadcast.value.predict(texts),
        "lang string, score double",
        _CHUNK_BYTES,
    )
    rows = pack_rows(
        docs,
        predict_udf("text").alias("best"),
        text_or_empty().rlike(r"\p{L}").alias("has_letter"),
    )
    return unpack_rows(
        rows,
        lang_pred=when(col("has_letter"), col("best.lang")).otherwise(UNDETERMINED),
        score=when(col("has_letter"), col("best.score")).otherwise(0.0),
    )


def _extract_distinct_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words, plus the word index and text index of each occurrence."""
    tokenized = split_words(pc.utf8_lower(texts))
    words, part_counts = split_long_words(tokenized.words)
    return *words.distinct(), np.repeat(tokenized.owners(), part_counts)


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for texts in iter_text_chunks(rows["text"], _CHUNK_BYTES):
                words, word_indices, _ = _extract_distinct_words(texts)
                counts = np.bincount(word_indices)
                columns = [
                    pa.repeat(language, len(counts)),
                    words.to_arrow().cast(pa.binary()),
                    pa.array(counts),
                ]
                yield pa.record_batch(columns, ["lang", "word", "times"])


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step: compute expected piece counts per language over all segmentations of its words."""
    model_broadcast = broadcast_model(word_counts.sparkSession, model)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        local_model = model_broadcast.value
        counts = np.zeros_like(local_model.probabilities)
        for language, rows in _split_by_language(batch):
            lang_idx = local_model.languages.index(language)
            lattice = Lattice(Words.of(rows["word"]), local_model.vocabulary)
            counts[lang_idx] = lattice.expected_counts(
                local_model.probabilities[lang_idx], rows["times"].to_numpy()
            )
        return counts

    return sum_over_batches(
        word_counts, compute_batch_counts, model.probabilities.shape
    )
