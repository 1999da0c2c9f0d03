"""Vectorized word tokenization and hashing over the UTF-8 bytes of a chunk of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the bytes that count as part of a word. All non-ASCII bytes are included.
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
NON_SPACE = np.arange(256) > 0x20

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE_MULTIPLIER = pow(ODD_MULTIPLIER, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """A list of words: word ``i`` is ``letters[bounds[i]:bounds[i + 1]]``."""

    letters: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(values: pa.Array) -> "Words":
        """Build from a string or binary array without nulls, treating each value as one word."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return Words(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as a binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.to_arrow().dictionary_encode()
        return Words.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return self.range_hashes(self.bounds[:-1], self.bounds[1:])

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ranges of ``letters`` by their content, each in constant time from polynomial prefix sums."""
        size = len(self.letters)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            self.letters * np.full(size, ODD_MULTIPLIER, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(size + 1, _INVERSE_MULTIPLIER, np.uint64).cumprod()
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class SplitTexts(NamedTuple):
    """A chunk of tokenized texts. Text ``t`` spans ``words`` from ``first[t]`` to ``first[t + 1]`` (exclusive).

    ``starts`` gives each word's byte offset within its text.
    """

    words: Words
    first: np.ndarray
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> SplitTexts:
    """Tokenize non-null texts into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    data, offsets = Words.of(padded)
    is_word_byte = word_bytes.take(data)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_indices = np.searchsorted(starts, offsets)
    words = Words(data[is_word_byte], np.r_[0, np.cumsum(ends - starts)])
    return SplitTexts(
        words,
        first_word_indices,
        starts - np.repeat(offsets[:-1], np.diff(first_word_indices)),
    )
