"""Subword segmentation over a fixed vocabulary, summing over all segmentations with the forward-backward algorithm."""

import base64
from pathlib import Path

import numpy as np
import pandas as pd

from trendlens.llm.words import Words

# Longer words are scored in chunks of this many bytes to keep the sums within the range of a double.
MAX_WORD_BYTES = 31
# To avoid underflow, piece probabilities are multiplied by this factor once per byte. The scaling is undone at the end.
_SCALE_FACTOR = 1e7


class Vocabulary:
    """A trie of byte-level subword pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        valid_pieces = {
            piece for piece in pieces if 0 < len(piece) <= MAX_WORD_BYTES + 1
        }
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        self.gains = _SCALE_FACTOR ** np.array(
            [len(piece) for piece in self.pieces], float
        )
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self.piece_at = np.full(len(edges) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @staticmethod
    def from_rank_file(path: str) -> "Vocabulary":
        """Read a tiktoken rank file: one base64 piece and its rank per line."""
        return Vocabulary(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the given byte, or 0 (also the root's ID) if there is none."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


def split_long_words(words: Words) -> tuple[Words, np.ndarray]:
    """Split words into chunks of at most :data:`MAX_WORD_BYTES` bytes; also return the chunk count per word."""
    chunk_counts = -(-np.diff(words.bounds) // MAX_WORD_BYTES)
    chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(
        chunk_counts.cumsum() - chunk_counts, chunk_counts
    )
    starts = np.repeat(words.bounds[:-1], chunk_counts) + chunk_indices * MAX_WORD_BYTES
    return Words(words.letters, np.r_[starts, words.bounds[-1]]), chunk_counts


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    States are byte boundaries within a word, and arcs are vocabulary pieces. Arcs are grouped by offset and length.
    No two arcs in a group share a state, so each group is processed in one vectorized operation.
    """

    def __init__(self, words: Words, vocabulary: Vocabulary):
        self._gains = vocabulary.gains
        self._lengths = np.diff(words.bounds) + 1
        self._first = words.bounds[:-1] + 2 * np.arange(len(self._lengths))
        self._last = self._first + self._lengths
        self._states = len(words.letters) + 2 * len(self._lengths)
        self._arcs: list[tuple[np.ndarray, int, np.ndarray]] = []

        text = np.full(self._states, ord(" "), np.uint8)
        is_letter = np.ones(self._states, bool)
        is_letter[self._first] = is_letter[self._last] = False
        text[is_letter] = words.letters
        offset_starts = self._first
        while len(offset_starts):
            starts = offset_starts
            nodes = np.zeros(len(offset_starts), np.int64)
            length = 0
            while len(starts):
                nodes = vocabulary.children(nodes, text[starts + length])
                length += 1
                piece_ids = vocabulary.piece_at[nodes]
                self._arcs.append(
                    (starts[piece_ids >= 0], length, piece_ids[piece_ids >= 0])
                )
                can_extend = (nodes > 0) & is_letter[starts + length]
                starts = starts[can_extend]
                nodes = nodes[can_extend]
            offset_starts = offset_starts[is_letter[offset_starts + 1]] + 1

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return np.log(
            self._forward(probabilities * self._gains)[self._last]
        ) - self._lengths * np.log(_SCALE_FACTOR)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, with words weighted by ``word_counts``."""
        weights = probabilities * self._gains
        forward = self._forward(weights)
        backward = np.zeros(self._states)
        counts = np.zeros(len(weights))
        backward[self._last] = word_counts / forward[self._last]
        for starts, length, piece_ids in reversed(self._arcs):
            suffix_weights = weights[piece_ids] * backward[starts + length]
            backward[starts] += suffix_weights
            np.add.at(counts, piece_ids, forward[starts] * suffix_weights)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._states)
        forward[self._first] = 1
        for starts, length, piece_ids in self._arcs:
            forward[starts + length] += forward[starts] * weights[piece_ids]
        return forward
