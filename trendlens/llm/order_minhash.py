"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) of word k-mer sequences.

Each k-mer is labelled with its occurrence index so that repeats stay distinct. For each band, a hash function
selects the few labelled k-mers with the smallest hashes, which are combined in text order to form the band key. Two
texts share a key only if they select the same k-mers in the same order, so collision probability tracks edit similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendlens.llm.words import NON_SPACE, ODD_MULTIPLIER, mix64, split_words

_MAX_CELLS_PER_BATCH = 1 << 21


def hash_word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """Return the 32-bit hashes of each text's whitespace-separated words, ignoring ASCII case."""
    tokenized = split_words(texts, NON_SPACE)
    return np.split(tokenized.words.hashes().astype(np.uint32), tokenized.first[1:-1])


def hash_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hash each window of ``k`` consecutive words. A shorter or empty sequence counts as one k-mer."""
    n_kmers = max(1, len(words) - k + 1)
    hashes = np.ones(n_kmers, np.uint64)
    for offset in range(min(k, len(words))):
        hashes = hashes * ODD_MULTIPLIER + words[offset : offset + n_kmers]
    return hashes


def hash_with_occurrence(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its zero-based occurrence index."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[order] = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    return mix64(mix64(kmers) + occurrence_indices)


class OrderMinHash(NamedTuple):
    """Sketch parameters: words per k-mer, k-mers selected per band, and number of bands.

    Texts that align at a similarity of 0.8 share two thirds of their labelled k-mers in the same order. With the
    defaults, the false negative rate (no shared key) is 1 in 4,600 at 0.8 and below 1 in 100 million at 0.9.
    """

    k: int = 5
    picks: int = 3
    bands: int = 24

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band for a sequence of words."""
        kmers = hash_kmers(words, self.k)
        hashes = hash_with_occurrence(kmers)
        seeds = mix64(np.arange(1, self.bands + 1, dtype=np.uint64)) | 1
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(kmers))
        positions = np.vstack(
            [
                self._picked(hashes, seeds[i : i + batch_size])
                for i in range(0, self.bands, batch_size)
            ]
        )
        keys = seeds
        for column in mix64(kmers[positions]).T:
            keys = keys * ODD_MULTIPLIER + column
        return keys.view(np.int64)

    def _picked(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked hashes for each seed."""
        ranks = seeds[:, None] * hashes
        positions = np.empty((len(seeds), min(self.picks, len(hashes))), np.intp)
        for column in positions.T:
            column[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(seeds)), column] = (1 << 64) - 1
        return np.sort(positions, axis=1)
