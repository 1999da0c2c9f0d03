"""Near-duplicate clustering, using Order MinHash LSH for candidate generation and banded alignment for verification.

Two texts are similar if their sequences of five-word k-mers have an edit similarity of at least 0.8. Similar texts
that share a band key always end up in the same cluster, and each cluster is connected by similar pairs. The
algorithm avoids enumerating all pairs in a bucket without capping bucket size:

1. Collapse exact duplicates to one representative.
2. Align every bucket member with the bucket's anchor. This clusters a group of duplicates in linear time.
3. For buckets that still span several clusters, re-index the members by their rarest k-mers, at least one of which
   similar texts must share (prefix filtering; Xiao, Wang, Lin and Yu, 2008). This loses no edges and splits the
   buckets caused by boilerplate shared across many different documents.
4. In the new buckets, compare each member outside the anchor's cluster with the other members in rounds of
   increasing size, until it joins that cluster or has been compared with all of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trendlens.llm.alignment import are_similar
from trendlens.llm.order_minhash import (
    OrderMinHash,
    hash_kmers,
    hash_with_occurrence,
    hash_word_sequences,
)
from trendlens.llm.rows import pack_rows, text_or_empty, unpack_rows
from trendlens.llm.tasks import make_text_udf
from trendlens.operators.expansion import many_to_many_join
from trendlens.operators.graphs import compose_labels, connected_components, find_root
from trendlens.operators.joins import join_on
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

SIMILARITY_THRESHOLD = 0.8

_ROUND_GROWTH_FACTOR = 64


def find_duplicate_clusters(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its cluster) and row count ``n_rows``.

    Null and blank texts are duplicates of each other. Texts under five words match only the same word sequence.
    Rows that share an id form one document, which can match on any of their texts. Rows with a null id produce one
    row with a null ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    band_keys_udf = make_text_udf(
        lambda chunk: [sketcher.keys(words) for words in hash_word_sequences(chunk)],
        "array<long>",
    )
    texts_with_id = texts.filter(col("node").isNotNull())
    sketches = materialize(
        texts_with_id.select(
            "node", md5("text").alias("digest"), band_keys_udf("text").alias("keys")
        )
    )
    distinct_texts = materialize(
        sketches.groupBy("digest", "keys").agg(
            F.min("node").alias("node"), count("*").alias("copies")
        )
    )

    exact_duplicates = distinct_texts.filter(col("copies") > 1).select(
        "digest", col("node").alias("label"), "copies"
    )
    exact_edges = lookup_join(
        sketches.drop("keys"), materialize(exact_duplicates), ["digest"], size="copies"
    )
    near_edges = _DuplicateClusterer(
        texts_with_id, distinct_texts.select("node", "keys"), threshold, sketcher.k
    ).classes()
    labels = connected_components(
        exact_edges.select("node", "label")
        .unionByName(near_edges)
        .toDF("node", "neighbour")
    )

    cluster_ids = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("class_id"), count("*").alias("size")
        )
    )
    clusters = lookup_join(labels, cluster_ids, ["label"], size="size")
    row_counts = texts.groupBy("node").agg(count("*").alias("n_rows"))
    return row_counts.join(clusters, "node", "left").select(
        col("node").alias("doc_id"),
        coalesce("class_id", "node").alias("class_id"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep one row per cluster, chosen by smallest id and then smallest text, preserving all columns.

    Rows with a null id are always kept. See :func:`find_duplicate_clusters` for other edge cases.
    """
    is_canonical = col("doc_id") == col("class_id")
    clusters = find_duplicate_clusters(docs, threshold, sketcher).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        clusters.filter(~is_canonical | (col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        )
    )
    flagged = lookup_join(pack_rows(docs, "doc_id"), duplicate_ids, ["doc_id"], "left")
    deduplicated = flagged.filter(col("stays").isNull()).select("row")
    if not duplicate_ids.filter("stays").isEmpty():
        first_per_id = (
            flagged.filter("stays")
            .groupBy("doc_id")
            .agg(min_by("row", text_or_empty("row.text")).alias("row"))
        )
        deduplicated = deduplicated.unionByName(first_per_id.select("row"))
    return unpack_rows(deduplicated)


def _build_lsh_buckets(postings: DataFrame) -> DataFrame:
    """Return the ``node`` rows of each shared ``key``, with the bucket ``size`` and a pseudo-random ``anchor`` member.

    Buckets with identical members are deduplicated using the XOR of their ``token`` hashes.
    """
    anchor = min_by("node", xxhash64("key", "node")).alias("anchor")
    buckets = (
        postings.groupBy("key")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("least"),
            bit_xor("token").alias("members"),
            anchor,
        )
        .filter(col("size") > 1)
        .groupBy("members", "least", "size")
        .agg(F.min("key").alias("key"), min_by("anchor", "key").alias("anchor"))
        .select("key", "size", "anchor")
    )
    return materialize(
        lookup_join(postings.drop("token"), materialize(buckets), ["key"], size="size")
    )


def _filter_unresolved_buckets(
    members: DataFrame, clusters: DataFrame
) -> DataFrame | None:
    """Keep the buckets that have unmatched members, or return None if there are none.

    A member is unmatched if its ``label`` differs from ``anchor_label``; ``outsiders`` holds the count per bucket.
    """
    anchors = clusters.select(
        col("node").alias("anchor"), col("label").alias("anchor_label")
    )
    members = materialize(
        lookup_join(lookup_join(members, clusters, ["node"]), anchors, ["anchor"])
    )
    unmatched = members.filter(col("label") != col("anchor_label"))
    counts = materialize(unmatched.groupBy("key").agg(count("*").alias("outsiders")))
    return None if counts.isEmpty() else lookup_join(members, counts, ["key"])


def _candidate_pairs_for_round(members: DataFrame, start: int, end: int) -> DataFrame:
    """Pair each bucket's unmatched members with those whose hash modulo bucket size is in [``start``, ``end``)."""
    members = members.withColumn("partners", least("size", lit(end)) - start)
    bucket_cols = ["key", "outsiders", "partners"]
    unmatched = members.filter(col("label") != col("anchor_label")).select(
        *bucket_cols, "node", "label"
    )
    partners = members.filter(pmod(xxhash64("node"), "size").between(start, end - 1))
    partners = partners.select(
        *bucket_cols, col("node").alias("partner"), col("label").alias("partner_label")
    )
    pairs = many_to_many_join(unmatched, partners, ["key"], "outsiders", "partners")
    return pairs.filter(col("label") != col("partner_label")).drop("key")


class _DuplicateClusterer:
    """Clusters distinct texts, given the band ``keys`` of each ``node``.

    Word sequences and k-mers are as large as their texts, so they are never broadcast. They use regular joins and
    rely on adaptive query execution to split skewed keys.
    """

    def __init__(self, texts: DataFrame, sketches: DataFrame, threshold: float, k: int):
        self._similarity, self._k = threshold, k
        hashed_sketches = sketches.withColumn("token", xxhash64("node", "keys"))
        self._members = _build_lsh_buckets(
            hashed_sketches.select("node", "token", explode("keys").alias("key"))
        )
        self._nodes = materialize(self._members.select("node").distinct())
        word_hashes_udf = make_text_udf(
            lambda chunk: [words.tobytes() for words in hash_word_sequences(chunk)],
            "binary",
        )
        candidates = lookup_join(texts, self._nodes, ["node"])
        self._words = materialize(
            candidates.select("node", word_hashes_udf("text").alias("words")).distinct()
        )

    def classes(self) -> DataFrame:
        """Return every ``node`` that shares a bucket, with a ``label`` that uniquely identifies its cluster."""
        non_anchors = self._members.filter(col("node") != col("anchor"))
        pairs = non_anchors.select("node", "node", "anchor", "anchor").toDF(
            "node", "label", "partner", "partner_label"
        )
        clusters = self._merged(self._nodes.withColumn("label", col("node")), pairs)

        unresolved = _filter_unresolved_buckets(
            non_anchors.filter(col("size") > 2), clusters
        )
        if unresolved is None:
            return clusters
        members = _build_lsh_buckets(
            self._rarest_kmers(unresolved.select("node", "label").distinct())
        )
        start, end = 0, _ROUND_GROWTH_FACTOR
        while (
            unresolved := _filter_unresolved_buckets(
                members.filter(col("size") > start), clusters
            )
        ) is not None:
            clusters = self._merged(
                clusters, _candidate_pairs_for_round(unresolved, start, end)
            )
            start, end = end, end * _ROUND_GROWTH_FACTOR
        return clusters

    def _rarest_kmers(self, nodes: DataFrame) -> DataFrame:
        """Build prefix-filter postings, so that similar texts in different clusters share at least one key.

        Each text is indexed by its k-mers that also occur in other clusters, excluding the ``min_overlap - 1`` most
        frequent, which cannot meet the threshold on their own.
        """
        k = self._k
        kmers_udf = make_text_udf(
            lambda chunk: [
                _occurrence_kmer_hashes(words, k) for words in chunk.to_pylist()
            ],
            "array<long>",
        )
        texts = materialize(
            self._words.join(nodes, "node").select(
                "node",
                "label",
                xxhash64("node", "words").alias("token"),
                kmers_udf("words").alias("kmers"),
            )
        )
        min_overlap = (
            greatest(ceil(self._similarity * size("kmers") - 1e-6), lit(1))
            .cast("int")
            .alias("needed")
        )
        postings = texts.select(
            "node", "label", "token", min_overlap, "kmers"
        ).withColumn("key", explode("kmers"))
        kmer_stats = postings.groupBy("key").agg(
            count("*").alias("uses"), (F.min("label") < F.max("label")).alias("shared")
        )
        return materialize(
            join_on(postings, kmer_stats.filter("shared"), ["key"])
            .groupBy("node", "token", "needed")
            .agg(
                sort_array(collect_list(struct("uses", "key")), asc=False)["key"].alias(
                    "keys"
                )
            )
            .select(
                "node",
                "token",
                explode(F.slice("keys", col("needed"), size("keys"))).alias("key"),
            )
        )

    def _merged(self, clusters: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by alignment and merge the clusters of similar pairs."""
        pairs = join_on(
            pairs.distinct(), self._words.toDF("partner", "partner_words"), ["partner"]
        )
        pairs = join_on(pairs, self._words, ["node"]).select(
            "label", "partner_label", "words", "partner_words"
        )
        threshold, k = self._similarity, self._k
        edges = pairs.mapInArrow(
            lambda batches: _find_similarity_edges(batches, threshold, k),
            "node long, neighbour long",
        )
        # A retried task may connect the same labels with different edges, so materialize them before any shuffle.
        return materialize(
            compose_labels(clusters, connected_components(materialize(edges)))
        )


def _occurrence_kmer_hashes(words: bytes, k: int) -> np.ndarray:
    return hash_with_occurrence(hash_kmers(np.frombuffer(words, np.uint32), k)).view(
        np.int64
    )


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], threshold: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the labels of similar pairs, using a per-batch union-find to skip connected pairs."""
    for batch in batches:
        parents: dict[int, int] = {}
        for label, partner_label, *sequences in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2], batch[3]
        ):
            root = find_root(parents, label)
            partner_root = find_root(parents, partner_label)
            if root != partner_root:
                left, right = (
                    hash_kmers(np.frombuffer(words.as_py(), np.uint32), k)
                    for words in sequences
                )
                if are_similar(left, right, threshold):
                    parents[root] = partner_root
        endpoints = [
            pa.array(list(labels), pa.int64())
            for labels in (parents.keys(), parents.values())
        ]
        yield pa.record_batch(endpoints, ["node", "neighbour"])
