"""Edit distance threshold checks using banded sequence alignment."""

import numpy as np

_UNREACHED = -(1 << 40)


def are_similar(left: np.ndarray, right: np.ndarray, min_similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max_length`` is at least ``min_similarity``."""
    return within_edits(
        left, right, int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    )


def within_edits(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if len(left) == len(right) and np.count_nonzero(left != right) <= max_edits:
        return True
    symbols, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = codes[: len(left)], codes[len(left) :]
    n_common = np.minimum(
        np.bincount(left, minlength=len(symbols)),
        np.bincount(right, minlength=len(symbols)),
    ).sum()
    return bool(
        max(len(left), len(right)) - n_common <= max_edits
    ) and _within_edits_banded(left, right, max_edits)


def _within_edits_banded(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Run Ukkonen's algorithm (1985): after each edit, track the furthest row reached on every diagonal of the band.

    The band contains the diagonals that are reachable with the edits so far and from which the final cell is
    still reachable with the remaining edits.
    """
    n_rows, n_cols = len(left), len(right)
    target_diagonal = n_cols - n_rows
    left = np.append(left, -1)
    right = np.append(right, -2)
    offset = max_edits + 1
    furthest = np.full(2 * max_edits + 3, _UNREACHED)
    furthest[offset] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, -n_rows, target_diagonal - (max_edits - edits))
        high = min(edits, n_cols, target_diagonal + (max_edits - edits))
        diagonals = np.arange(low, high + 1)
        padded_band = furthest[offset + low - 1 : offset + high + 2]
        frontier = np.maximum(
            padded_band[:-2], np.maximum(padded_band[1:-1], padded_band[2:]) + 1
        )
        frontier = np.minimum(frontier, np.minimum(n_rows, n_cols - diagonals))
        for i in np.flatnonzero(left[frontier] == right[frontier + diagonals]):
            row = frontier[i]
            frontier[i] += _common_prefix_length(
                left[row:], right[row + diagonals[i] :]
            )
        padded_band[1:-1] = frontier
        if furthest[offset + target_diagonal] == n_rows:
            return True
    return False


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix of two sequences. Each must end in its own unique sentinel."""
    length = 64
    while True:
        length = min(4 * length, len(left), len(right))
        mismatches = left[:length] != right[:length]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return first_mismatch
