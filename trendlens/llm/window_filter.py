"""A Bloom filter of benchmark windows (word n-grams), used to find candidate texts in a single pass.

There are no false negatives. A filter that is too small for its benchmark only has a higher false positive rate.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from trendlens.llm.tasks import iter_text_chunks, make_text_udf
from trendlens.llm.words import ODD_MULTIPLIER, SplitTexts, mix64, split_words

# These settings give a false positive rate of about one in three million n-grams.
_BITS_PER_WINDOW, _PROBES = 32, 16
_CELL_BITS = 64


class WindowFilter(NamedTuple):
    """A Bloom filter's bit array, packed into 64-bit ``cells``, and its window ``lengths`` in words."""

    cells: np.ndarray
    lengths: frozenset[int]

    def screen(self, texts: pa.Array) -> list[tuple[int, bool]]:
        """Return each text's word count and whether it may contain a window."""
        tokenized = split_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        for text_indices, _ in self._passing(tokenized):
            is_candidate[text_indices] = True
        return list(zip(np.diff(tokenized.first).tolist(), is_candidate.tolist()))

    def possible_windows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct n-gram hashes that pass the filter."""
        return _group_hashes_by_text(self._passing(split_words(texts)), len(texts))

    def _passing(
        self, tokenized: SplitTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, text_indices, hashes in _iter_ngram_hashes(tokenized, self.lengths):
            for probe in range(_PROBES):
                cell_indices, masks = _probe_bits(hashes, probe, len(self.cells))
                is_set = (self.cells[cell_indices] & masks) != 0
                text_indices = text_indices[is_set]
                hashes = hashes[is_set]
            yield text_indices, hashes


def fit_window_filter(
    items: DataFrame, window_length: Callable[[int], int], max_bytes: int
) -> WindowFilter:
    """Build a filter of all ``text`` windows within ``max_bytes``. ``window_length`` maps word count to window size."""
    n_words = make_text_udf(lambda texts: np.diff(split_words(texts).first), "long")(
        "text"
    ).alias("n_words")
    item_sizes = (
        items.select(n_words).filter("n_words > 0").groupBy("n_words").count().collect()
    )
    n_windows = sum(
        (size - window_length(size) + 1) * count for size, count in item_sizes
    )
    n_cells = max(1, min(n_windows * _BITS_PER_WINDOW, 8 * max_bytes) // _CELL_BITS)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_cells = np.zeros(n_cells, np.int64)
        for tokenized in (
            split_words(texts)
            for batch in batches
            for texts in iter_text_chunks(batch[0])
        ):
            for _, hashes in _iter_window_hashes(tokenized, window_length):
                for probe in range(_PROBES):
                    np.bitwise_or.at(
                        partial_cells, *_probe_bits(hashes, probe, n_cells)
                    )
        nonzero_indices = np.flatnonzero(partial_cells)
        yield pa.record_batch(
            {"cell": nonzero_indices, "bits": partial_cells[nonzero_indices]}
        )

    partial_filters = items.select("text").mapInArrow(
        build_partial_filter, "cell long, bits long"
    )
    merged = partial_filters.groupBy("cell").agg(bit_or("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[merged[0].to_numpy()] = merged[1].to_numpy()
    return WindowFilter(cells, frozenset(window_length(size) for size, _ in item_sizes))


def window_hashes(
    texts: pa.Array, window_length: Callable[[int], int]
) -> list[np.ndarray]:
    """Return the distinct window hashes of each item's text."""
    return _group_hashes_by_text(
        _iter_window_hashes(split_words(texts), window_length), len(texts)
    )


def _iter_window_hashes(
    tokenized: SplitTexts, window_length: Callable[[int], int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the item index and hash of every window, grouped by window length."""
    lengths = np.array(
        [window_length(size) for size in np.diff(tokenized.first).tolist()]
    )
    for length, text_indices, hashes in _iter_ngram_hashes(
        tokenized, set(lengths.tolist())
    ):
        is_window = lengths[text_indices] == length
        yield text_indices[is_window], hashes[is_window]


def _group_hashes_by_text(
    ngrams: Iterable[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> list[np.ndarray]:
    text_indices, hashes = map(
        np.concatenate, zip((np.empty(0, np.int64), np.empty(0, np.uint64)), *ngrams)
    )
    ends = np.bincount(text_indices, minlength=n_texts).cumsum()
    return [
        np.unique(group)
        for group in np.split(hashes[np.argsort(text_indices)].view(np.int64), ends)[
            :-1
        ]
    ]


def _iter_ngram_hashes(
    tokenized: SplitTexts, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n in ``lengths``, yield n with the text indices and hashes of all word n-grams."""
    word_hashes = tokenized.words.hashes()
    text_indices = tokenized.owners()
    hashes = np.ones(len(word_hashes), np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        end_word_hashes = word_hashes[length - 1 :]
        end_text_indices = text_indices[length - 1 :]
        hashes = hashes[: len(end_word_hashes)] * ODD_MULTIPLIER + end_word_hashes
        if length in lengths:
            in_same_text = text_indices[: len(hashes)] == end_text_indices
            yield length, end_text_indices[in_same_text], hashes[in_same_text]


def _probe_bits(
    hashes: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bit mask for the given probe."""
    positions = (
        mix64(hashes * ODD_MULTIPLIER + probe) % (n_cells * _CELL_BITS)
    ).astype(np.int64)
    return positions // _CELL_BITS, 1 << (positions % _CELL_BITS)
