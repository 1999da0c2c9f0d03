"""Jobs that run the corpus operators on Parquet tables stored at ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The secret and PII detection models are trained on
``marked_secrets`` and ``marked_personal_data`` (text, and spans of kind, start and end), which may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
    zeroifnull,
)

from trendlens.files import escape_glob
from trendlens.llm import (
    decontamination,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    secret_scan,
    sharding,
    toxicity,
    warc,
)
from trendlens.llm.rows import pack_rows, text_or_empty, unpack_rows
from trendlens.llm.spans import listing
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize, scratch_path

LOW_QUALITY = "low_quality"
# Target shares of the training mix. Languages split the rest in proportion to the square root of their token counts.
MIX_TARGETS = {LOW_QUALITY: 0.03}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``fingerprint`` of each document's full text."""
    sketches_df = fingerprints.with_sketches(read(spark, data_dir, "documents"))
    return sketches_df.select(
        "doc_id", fingerprints.to_fingerprint(col("sketch")).alias("fingerprint")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id``, ``kind``, ``start`` and ``end`` of each detected secret, omitting its value."""
    model = secret_scan.fit_secrets(read(spark, data_dir, "marked_secrets"))
    return secret_scan.with_secrets(read(spark, data_dir, "documents"), model).select(
        "doc_id", inline("spans")
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by placeholders and ``n_chars`` recomputed."""
    model = personal_data.fit_personal_data(
        read(spark, data_dir, "marked_personal_data")
    )
    redacted_df = personal_data.redact(
        pack_rows(read(spark, data_dir, "documents"), "text"), model
    )
    return unpack_rows(
        redacted_df,
        text=col("redacted"),
        n_chars=length(text_or_empty("redacted")).cast("long"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (``class_id``) and flag the representative as ``kept``."""
    clusters_df = near_duplicates.find_duplicate_clusters(
        read(spark, data_dir, "documents")
    )
    return clusters_df.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third are ``held_out`` of training for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of each document. One quarter are ``held_out`` of training for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.fit_languages(
        docs.filter(~held_out), language_id.load_public_vocabulary(tokenizer_dir)
    )
    predictions_df = language_id.with_language(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain ``posteriors``, sampling ``rate`` and number of ``copies`` in the training mix."""
    rates_df, domains = fit_mixture(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    domain_names = array(*map(lit, domains)).cast("array<string>")
    posteriors = arrays_zip(
        domain_names.alias("domain"), col("posteriors").alias("posterior")
    ).alias("posteriors")
    return rates_df.select("doc_id", "n_tokens", posteriors, "rate", "copies")


def shard_assignments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shards, then read back each document's shard along with its depth and size."""
    docs, directory_df = sharding.write_shards(
        read(spark, data_dir, "documents"), folder or scratch_path(spark, "shards")
    )
    assigned_df = docs.select(
        "doc_id",
        "shard",
        zeroifnull(octet_length("text")).cast("long").alias("text_bytes"),
    )
    shards_df = directory_df.withColumnsRenamed(
        {"n_bytes": "shard_bytes", "n_documents": "shard_documents"}
    )
    return lookup_join(assigned_df, shards_df, ["shard"], size="shard_documents")


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC records, then read them back and summarize each record."""
    folder = folder or scratch_path(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    return warc.describe_payloads(warc.read_archive(spark, folder))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    overlaps_df = decontamination.find_overlaps(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def fit_mixture(docs: DataFrame, labels_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the sampling rates that fit ``docs`` to :data:`MIX_TARGETS`, and the domains in posterior order.

    The domain classifier trains on documents with a quality label: one domain per language, plus one for low quality.
    """
    quality_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled_df = lookup_join(
        docs.select("doc_id", "lang", "text"), materialize(quality_df), ["doc_id"]
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    classifier = mixing.fit_domains(labelled_df.withColumn("domain", domain))
    posteriors_df = mixing.compute_domain_posteriors(docs, classifier)
    return (
        mixing.fit_rates(posteriors_df, classifier.domains, MIX_TARGETS),
        classifier.domains,
    )


def build_findings_report(
    findings_df: DataFrame, base_kinds: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Summarize each document's ``base_spans`` as per-kind counts and a digest, and serialize its ``spans``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(listing(col("base_spans"), kinds), 256).alias("base_sha256"),
        listing(col("spans"), kinds).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
