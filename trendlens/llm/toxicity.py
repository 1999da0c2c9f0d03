"""Document toxicity scoring that first reverses the obfuscation used to evade blocklists.

Every text is deobfuscated by :mod:`trendlens.llm.deobfuscation`, then scored by a logistic regression on feature
counts. The features (``cues``) are words, prefixes and suffixes that are significantly more common in toxic
documents. Their weights are non-negative, so padding an insult with harmless text does little to lower its score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, xxhash64

from trendlens.llm.adam import Adam
from trendlens.llm.calibration import sigmoid
from trendlens.llm.deobfuscation import Decoder, fit_decoder
from trendlens.llm.rows import bounded_sample, pack_rows, unpack_rows
from trendlens.llm.tasks import iter_text_chunks, make_text_udf, broadcast_model
from trendlens.llm.words import SplitTexts, Words, split_words
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import shuffle_partition_count

THRESHOLD = 0.7
MAX_EXAMPLES = 10_000
MAX_FEATURES = 2_000

_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (5,)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 4
_MIN_EVIDENCE = 7.0
_L2_PENALTY = 0.5
_CHUNK_BYTES = 2 << 20
_TOTALS_SCHEMA = pa.schema(
    {"feature": pa.int64()}
    | dict.fromkeys(["toxic", "clean", "documents"], pa.float64())
)


class SparseFeatures(NamedTuple):
    """A feature matrix in COO format: text ``owners[i]`` has value ``values[i]`` for feature ``cues[i]``."""

    owners: np.ndarray
    cues: np.ndarray
    values: np.ndarray
    n_words: np.ndarray


class ToxicityModel(NamedTuple):
    """A decoder, the sorted feature hashes, their weights, and a baseline (intercept and text length coefficient)."""

    decoder: Decoder
    cues: np.ndarray
    weights: np.ndarray
    baseline: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _vectorize_texts(self.decoder.restore(texts), self.cues)
        return sigmoid(_margins(features, self.weights, self.baseline))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the classifier on those with ``toxic`` 0 or 1 in ``labels``.

    The classifier trains on at most ``max_examples`` distinct texts per class, using the ``max_features`` most
    significant features. Null labels and ids are ignored, and a document or text with both labels counts as toxic.
    Without examples of both classes no text reaches the threshold.
    """
    spark = docs.sparkSession
    decoder = fit_decoder(docs)
    examples = _sample_training_examples(docs, labels, decoder, max_examples)
    feature_hashes = _select_features(examples, max_features)

    hashes_broadcast = broadcast_model(spark, feature_hashes)
    vectorize_udf = make_text_udf(
        lambda texts: _features_to_rows(
            _vectorize_texts(texts, hashes_broadcast.value)
        ),
        "struct<cues: array<long>, values: array<double>, n_words: long>",
        _CHUNK_BYTES,
    )
    table = (
        examples.select("toxic", vectorize_udf("text").alias("x"))
        .select("toxic", "x.*")
        .toArrow()
    )
    features = SparseFeatures(
        pc.list_parent_indices(table["cues"]).to_numpy(),
        pc.list_flatten(table["cues"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        table["n_words"].to_numpy(),
    )
    return ToxicityModel(
        decoder,
        feature_hashes,
        *_fit_regression(features, table["toxic"].to_numpy(), len(feature_hashes)),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the column ``score``, a value from 0 to 1 computed solely from the row's full text.

    A null text is scored as an empty string. Duplicate rows and other columns are preserved.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unpack_rows(
        pack_rows(docs, _score_column(docs, model).alias("score")).filter(
            col("score") < threshold
        )
    )


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: model_broadcast.value.scores(texts), "double", _CHUNK_BYTES
    )("text")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, decoder: Decoder, limit: int
) -> DataFrame:
    """Return the deobfuscated ``text`` and boolean ``toxic`` label of at most ``limit`` documents per class."""
    labelled = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    toxic, clean = (
        bounded_sample(labelled.filter(col("toxic") == label), limit, "doc_id")
        for label in (True, False)
    )
    sampled = lookup_join(
        docs.select("doc_id", "text"), materialize(toxic.unionByName(clean)), ["doc_id"]
    )
    unique_docs = sampled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    unique_texts = unique_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    repartitioned = unique_texts.repartition(
        shuffle_partition_count(docs.sparkSession), xxhash64("text")
    )
    decoder_broadcast = broadcast_model(docs.sparkSession, decoder)
    deobfuscate_udf = make_text_udf(
        lambda texts: decoder_broadcast.value.restore(texts), "string"
    )
    return materialize(repartitioned.withColumn("text", deobfuscate_udf("text")))


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of the features most associated with toxicity, by log-likelihood ratio (LLR)."""
    n_toxic, n_total = examples.agg(count_if("toxic"), count("*")).first()
    if n_toxic in (0, n_total):
        return np.empty(0, np.uint64)
    prior = n_toxic / n_total
    totals = (
        examples.select("text", "toxic")
        .mapInArrow(
            _feature_totals,
            "feature long, toxic double, clean double, documents double",
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "documents")))
    )
    toxic = col("toxic")
    clean = col("clean") + 1e-9
    llr = toxic * log(toxic / (toxic + clean) / prior) + clean * log(
        clean / (toxic + clean) / (1 - prior)
    )
    is_significant = (
        (col("documents") >= _MIN_TOXIC_DOCUMENTS)
        & (toxic / prior >= _MIN_LIFT * clean / (1 - prior))
        & (llr >= _MIN_EVIDENCE)
    )
    top_features = (
        totals.filter(is_significant).orderBy(llr.desc(), "feature").limit(limit)
    )
    return np.sort(
        top_features.select("feature").toArrow()[0].to_numpy().view(np.uint64)
    )


def _feature_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            tokenized = split_words(texts)
            vocabulary, word_ids = tokenized.words.distinct()
            feature_word_ids, hashes = _extract_features(vocabulary)
            feature_hashes, feature_ids = np.unique(hashes, return_inverse=True)
            features = _count_features(
                tokenized, word_ids, feature_word_ids, feature_ids
            )
            is_toxic = labels[features.owners]
            labels = labels[len(texts) :]
            weights = {
                "toxic": features.values * is_toxic,
                "clean": features.values * ~is_toxic,
                "documents": is_toxic,
            }
            totals = {
                name: np.bincount(features.cues, weight, len(feature_hashes))
                for name, weight in weights.items()
            }
            yield pa.record_batch(
                {"feature": feature_hashes.view(np.int64)} | totals, _TOTALS_SCHEMA
            )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every whole-word, prefix and suffix feature, in word order."""
    starts = words.bounds[:-1, None]
    ends = words.bounds[1:, None]
    prefix_lengths = np.array(_PREFIX_BYTES)
    suffix_lengths = np.array(_SUFFIX_BYTES)
    span_starts = np.hstack(
        [starts, starts + 0 * prefix_lengths, ends - suffix_lengths]
    )
    span_ends = np.hstack([ends, starts + prefix_lengths, ends + 0 * suffix_lengths])
    word_ids, kinds = np.nonzero((span_starts >= starts) & (span_ends <= ends))
    return word_ids, words.range_hashes(
        span_starts[word_ids, kinds], span_ends[word_ids, kinds]
    ) + kinds.astype(np.uint64)


def _vectorize_texts(texts: pa.Array, feature_hashes: np.ndarray) -> SparseFeatures:
    tokenized = split_words(texts)
    vocabulary, word_ids = tokenized.words.distinct()
    feature_word_ids, hashes = _extract_features(vocabulary)
    feature_ids = pc.index_in(hashes, pa.array(feature_hashes)).fill_null(-1).to_numpy()
    return _count_features(
        tokenized,
        word_ids,
        feature_word_ids[feature_ids >= 0],
        feature_ids[feature_ids >= 0],
    )


def _count_features(
    tokenized: SplitTexts,
    word_ids: np.ndarray,
    feature_word_ids: np.ndarray,
    feature_ids: np.ndarray,
) -> SparseFeatures:
    """Return log-scaled feature counts per text, given each token's word id and the (word id, feature id) pairs."""
    features_per_word = np.bincount(
        feature_word_ids, minlength=word_ids.max(initial=0) + 1
    )
    repeats = features_per_word[word_ids]
    indices = np.repeat(
        features_per_word.cumsum()[word_ids] - repeats.cumsum(), repeats
    ) + np.arange(repeats.sum())
    pairs, counts = np.unique(
        np.repeat(tokenized.owners(), repeats) << 32 | feature_ids[indices],
        return_counts=True,
    )
    return SparseFeatures(
        pairs >> 32, pairs & 0xFFFFFFFF, np.log2(1 + counts), np.diff(tokenized.first)
    )


def _features_to_rows(features: SparseFeatures) -> list[tuple]:
    offsets = np.searchsorted(features.owners, np.arange(1, len(features.n_words)))
    return list(
        zip(
            np.split(features.cues, offsets),
            np.split(features.values, offsets),
            features.n_words,
        )
    )


def _length_terms(n_words: np.ndarray) -> np.ndarray:
    """Return the intercept and log-length terms, which let the baseline offset chance matches in long texts."""
    return np.c_[np.ones(len(n_words)), np.log1p(n_words / 200)]


def _margins(
    features: SparseFeatures, weights: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    weighted_sums = np.bincount(
        features.owners, features.values * weights[features.cues], len(features.n_words)
    )
    return weighted_sums + _length_terms(features.n_words) @ baseline


def _fit_regression(
    features: SparseFeatures, is_toxic: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and a non-positive baseline, upweighting a toxic minority to balance the classes."""
    sample_weights = np.where(
        is_toxic, max(1, np.sum(~is_toxic) / max(1, np.sum(is_toxic))), 1
    )
    weights = np.zeros(n_features)
    baseline = np.zeros(2)
    optimiser = Adam([weights, baseline], rate=0.05)
    for _ in range(400):
        errors = sample_weights * (
            sigmoid(_margins(features, weights, baseline)) - is_toxic
        )
        gradient = np.bincount(
            features.cues, features.values * errors[features.owners], n_features
        )
        optimiser.step(
            [gradient + _L2_PENALTY * weights, errors @ _length_terms(features.n_words)]
        )
        np.maximum(weights, 0, out=weights)
        np.minimum(baseline, 0, out=baseline)
    return weights, baseline
