"""Benchmark decontamination: find and remove passages of training documents that also occur in benchmark items.

Texts are tokenised into words: runs of digits, letters and non-ASCII characters, with A to Z lowercased. The items
are indexed in a suffix automaton, and every document's words are streamed through it. A match qualifies once it
reaches ``min_words`` words or, for a shorter item, covers the fraction ``item_coverage`` of that item.

Each automaton indexes about ``block_bytes`` of the benchmark. A single-block benchmark is broadcast, so no text is
shuffled. A larger one is never collected to the driver: a Bloom filter of all windows prunes texts that cannot match,
the rest are routed to the blocks they share a window with, and the automata are built on the executors. Both
strategies give the same result and read the corpus once.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trendlens.llm.rows import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_rows,
    unpack_rows,
)
from trendlens.llm.spans import let, merge_spans, replace_spans
from trendlens.llm.suffix_automaton import SuffixAutomaton
from trendlens.llm.tasks import iter_text_chunks, make_text_udf, broadcast_model
from trendlens.llm.window_filter import fit_window_filter, window_hashes
from trendlens.llm.words import SplitTexts, split_words
from trendlens.operators.joins import join_on
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import shuffle_partition_count

MAX_HIT_SHARE = 0.5

# Each task builds one automaton and scans about this multiple of ``block_bytes`` of text with it.
_TEXT_PER_BLOCK = 8

_RANGES_TYPE = "array<struct<start: int, end: int>>"
_OVERLAP_SCHEMA = f"n_words long, longest_match long, word_spans {_RANGES_TYPE}, spans {_RANGES_TYPE}, items array<string>"


class Limits(NamedTuple):
    """Match thresholds, benchmark block size per automaton, and maximum Bloom filter size."""

    min_words: int = 10
    item_coverage: float = 1.0
    block_bytes: int = 4 << 20
    filter_bytes: int = 64 << 20

    def window_length(self, n_item_words: int) -> int:
        """Return the minimum number of consecutive words required to match an item of the given length."""
        return max(1, min(self.min_words, math.ceil(self.item_coverage * n_item_words)))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    The output columns are ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words in qualifying matches),
    ``longest_match`` (in words), the matched ``spans`` (in code points), and the matched ``items`` as sorted strings.

    A null text has no words, and an item without words matches nothing. An item with a null id can match but is not
    listed. Rows are deduplicated by id and text, with null treated as a regular id. Other columns are
    ignored. An empty benchmark produces no matches.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(col("text").isNotNull())
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / limits.block_bytes
    )
    scan_results = (
        _scan_candidate_blocks(docs, materialize(items), n_blocks, limits)
        if n_blocks > 1
        else _scan_single_block(docs, items, limits)
    )

    def collect_flattened(name: str) -> Column:
        return flatten(collect_set(name)).alias(name)

    overlaps = scan_results.groupBy(*IDENTITY_COLUMNS, "n_words").agg(
        F.max("longest_match").alias("longest_match"),
        *map(collect_flattened, ["word_spans", "spans", "items"]),
    )
    n_hit = aggregate(
        merge_spans(col("word_spans")),
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return overlaps.select(
        *IDENTITY_COLUMNS,
        "n_words",
        n_hit.alias("n_hit"),
        zeroifnull("longest_match").alias("longest_match"),
        _merge_adjacent_spans(col("spans"), col("word_spans")).alias("spans"),
        sort_array(array_distinct("items")).alias("items"),
    )


def remove_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: Limits = Limits(),
    max_hit_share: float = MAX_HIT_SHARE,
) -> DataFrame:
    """Remove matched spans from each text, and drop documents whose share of matched words exceeds ``max_hit_share``.

    Removing a span can join words into a new match, so modified texts are rescanned until no matches remain.
    ``n_chars``, if present, is recomputed for them. All other rows and columns are preserved, including duplicates.
    """
    clean_dfs = []
    while True:
        overlaps = find_overlaps(docs, benchmark, limits).where(col("n_hit") > 0)
        should_drop = col("n_hit") > max_hit_share * col("n_words")
        matches = materialize(
            overlaps.select(*IDENTITY_COLUMNS, "spans", should_drop.alias("spoilt"))
        )
        if matches.isEmpty():
            return reduce(DataFrame.union, clean_dfs, docs)
        annotated = lookup_join(
            pack_rows(docs, *identity_columns()), matches, IDENTITY_COLUMNS, "left"
        )
        clean_dfs.append(unpack_rows(annotated.where(col("spoilt").isNull())))
        modified = annotated.where(~col("spoilt")).withColumn(
            "text", replace_spans(col("row.text"), col("spans"), lambda _: lit(""))
        )
        length_update = {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
        docs = materialize(unpack_rows(modified, text=col("text"), **length_update))


def _merge_adjacent_spans(spans: Column, word_spans: Column) -> Column:
    """Merge spans that have no word between them, including spans matched by different blocks."""

    def merge_boundaries(boundaries: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(boundaries[2], i) > get(boundaries[3], i - 1), lit(True)
            )

        starts = F.filter(boundaries[0], lambda _, i: has_gap_before(i))
        ends = F.filter(boundaries[1], lambda _, i: has_gap_before(i + 1))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    # Word and code point offsets have the same order, so the boundary arrays stay aligned when sorted independently.
    return let(
        array(
            *(
                sort_array(span_col[field])
                for span_col in (spans, word_spans)
                for field in ("start", "end")
            )
        ),
        merge_boundaries,
    )


def _scan_candidate_blocks(
    docs: DataFrame, items: DataFrame, n_blocks: int, limits: Limits
) -> DataFrame:
    """Return every document's ``n_words`` and its overlap with each block that it shares a window with."""
    broadcast_filter = broadcast_model(
        docs.sparkSession,
        fit_window_filter(items, limits.window_length, limits.filter_bytes),
    )
    screen_udf = make_text_udf(
        lambda texts: broadcast_filter.value.screen(texts),
        "n_words long, is_suspect boolean",
    )
    screened = materialize(
        docs.select(
            *identity_columns(), "text", screen_udf("text").alias("screen")
        ).select(
            *IDENTITY_COLUMNS,
            "screen.n_words",
            when(col("screen.is_suspect"), col("text")).alias("text"),
        )
    )
    candidates = materialize(
        screened.select(*IDENTITY_COLUMNS, "text").dropna(subset="text").distinct()
    )
    candidate_windows_udf = make_text_udf(
        lambda texts: broadcast_filter.value.possible_windows(texts), "array<long>"
    )
    doc_windows = materialize(
        candidates.select(
            *IDENTITY_COLUMNS, explode(candidate_windows_udf("text")).alias("window")
        )
    )

    items = items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks))
    window_hashes_udf = make_text_udf(
        lambda texts: window_hashes(texts, limits.window_length), "array<long>"
    )
    item_windows = items.select(
        "block", explode(window_hashes_udf("text")).alias("window")
    )
    blocks_by_window = materialize(
        item_windows.groupBy("window").agg(collect_set("block").alias("blocks"))
    )
    doc_blocks = (
        lookup_join(doc_windows, blocks_by_window, ["window"])
        .select(*IDENTITY_COLUMNS, explode("blocks").alias("block"))
        .distinct()
    )
    routed_docs = materialize(
        join_on(candidates, doc_blocks.hint("shuffle_hash"), IDENTITY_COLUMNS)
    )
    return screened.drop("text").unionByName(
        _scan_blocks(routed_docs, items, limits), allowMissingColumns=True
    )


def _scan_blocks(routed_docs: DataFrame, items: DataFrame, limits: Limits) -> DataFrame:
    """Scan each text with the automaton of its ``block``. Skewed blocks are salted and rebuilt in several tasks."""
    n_tasks = ceil(
        F.sum(octet_length("text")) / (_TEXT_PER_BLOCK * limits.block_bytes)
    ).alias("tasks")
    block_stats = materialize(
        routed_docs.groupBy("block").agg(n_tasks, count("*").alias("texts"))
    )
    doc_salt = pmod(xxhash64(*IDENTITY_COLUMNS), col("tasks"))
    all_salts = explode(sequence(lit(0), col("tasks") - 1))
    salted_docs = lookup_join(
        routed_docs, block_stats, ["block"], size="texts"
    ).withColumn("salt", doc_salt)
    replicated_items = lookup_join(items, block_stats, ["block"]).withColumn(
        "salt", all_salts
    )
    overlap_type = StructType.fromDDL(_OVERLAP_SCHEMA)
    arrow_type = to_arrow_type(overlap_type)

    def scan_group(rows: pa.Table) -> pa.Table:
        matcher = _Matcher(rows.filter(rows["text_hash"].is_null()), limits)
        docs = rows.filter(rows["text_hash"].is_valid())
        overlaps = [
            pa.array(matcher.overlaps(texts), arrow_type)
            for texts in iter_text_chunks(docs["text"].combine_chunks())
        ]
        return docs.select(IDENTITY_COLUMNS).append_column(
            "overlap", pa.chunked_array(overlaps, arrow_type)
        )

    rows = salted_docs.unionByName(replicated_items, allowMissingColumns=True).drop(
        "tasks", "texts"
    )
    groups = rows.repartition(
        shuffle_partition_count(rows.sparkSession), "block", "salt"
    ).groupBy("block", "salt")
    schema = rows.select(
        *IDENTITY_COLUMNS, lit(None).cast(overlap_type).alias("overlap")
    ).schema
    return groups.applyInArrow(scan_group, schema).select(
        *IDENTITY_COLUMNS, "overlap.*"
    )


def _scan_single_block(docs: DataFrame, items: DataFrame, limits: Limits) -> DataFrame:
    """Return every document's overlap with a single-block benchmark, using a broadcast matcher."""
    broadcast_matcher = broadcast_model(
        docs.sparkSession, _Matcher(items.toArrow(), limits)
    )
    overlap_udf = make_text_udf(
        lambda texts: broadcast_matcher.value.overlaps(texts), _OVERLAP_SCHEMA
    )
    return docs.select(
        *identity_columns(), overlap_udf("text").alias("overlap")
    ).select(*IDENTITY_COLUMNS, "overlap.*")


class _Matcher:
    """A suffix automaton for one block of items, with the vocabulary that maps words to its token ids."""

    def __init__(self, block: pa.Table, limits: Limits):
        tokenised = split_words(block["text"].combine_chunks())
        vocabulary, tokens = tokenised.words.distinct()
        items = [
            tokens[start:end].tolist()
            for start, end in zip(tokenised.first, tokenised.first[1:])
        ]
        window_lengths = [limits.window_length(len(item)) for item in items]
        self._item_ids = block["item_id"].to_pylist()
        self._vocabulary = vocabulary.to_arrow()
        self._shortest = min(
            (length for length, item in zip(window_lengths, items) if item), default=1
        )
        self._automaton = SuffixAutomaton(items, window_lengths)

    def overlaps(self, texts: pa.Array) -> list[tuple]:
        """Return one tuple matching ``_OVERLAP_SCHEMA`` for each text."""
        tokenised = split_words(texts)
        tokens = (
            pc.index_in(tokenised.words.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, run_start, run_end in self._known_runs(tokens, tokenised):
            occurrences = self._automaton.occurrences(
                tokens[run_start:run_end].tolist()
            )
            matches[text_idx] += [
                (run_start + start, run_start + end, *rest)
                for start, end, *rest in occurrences
            ]
        return [
            (
                n_words,
                *(
                    self._summary(
                        texts[text_idx], tokenised, text_idx, matches[text_idx]
                    )
                    if matches[text_idx]
                    else (0, [], [], [])
                ),
            )
            for text_idx, n_words in enumerate(np.diff(tokenised.first).tolist())
        ]

    def _known_runs(self, tokens: np.ndarray, tokenised: SplitTexts) -> list[list[int]]:
        """Return the text index, start and end of every run of in-vocabulary words long enough to contain a window.

        Out-of-vocabulary words are skipped because they would only reset the automaton to its initial state.
        """
        in_vocab = tokens >= 0
        is_boundary = np.r_[True, in_vocab[1:] != in_vocab[:-1], True][
            : len(tokens) + 1
        ]
        is_boundary[tokenised.first] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = in_vocab[boundaries[:-1]] & (
            np.diff(boundaries) >= self._shortest
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        return np.c_[
            np.searchsorted(tokenised.first, starts, "right") - 1, starts, ends
        ].tolist()

    def _summary(
        self,
        text: pa.Scalar,
        tokenised: SplitTexts,
        text_idx: int,
        occurrences: list[tuple],
    ) -> tuple:
        starts, ends, windows, match_lengths = np.array(sorted(occurrences)).T
        max_ends = np.maximum.accumulate(ends)
        is_span_start = np.r_[True, starts[1:] > max_ends[:-1]]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]

        bounds = tokenised.words.bounds
        byte_spans = np.c_[
            tokenised.starts[starts],
            tokenised.starts[ends - 1] + bounds[ends] - bounds[ends - 1],
        ]
        code_point_offsets = np.r_[
            0, np.cumsum(np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80)
        ]
        word_spans = np.c_[starts, ends] - tokenised.first[text_idx]
        spans = code_point_offsets[byte_spans]
        item_ids = {
            self._item_ids[item]
            for window in set(windows)
            for item in self._automaton.items_with(window)
        }
        return (
            match_lengths.max(),
            list(map(tuple, word_spans)),
            list(map(tuple, spans)),
            sorted(item_ids - {None}),
        )
