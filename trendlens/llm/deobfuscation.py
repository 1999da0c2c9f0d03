"""Deobfuscate leetspeak, inserted separators and repeated characters with noisy-channel decoding.

Each potentially obfuscated span is converted to a lattice: every run of identical characters has several candidate
decodings, scored by the channel model. The Viterbi algorithm finds the most likely decoding under those scores
and a character 4-gram model trained on the unobfuscated text of the whole corpus.
"""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlens.llm.tasks import iter_text_chunks, sum_over_batches

# Candidate letters for each leetspeak character, and separators that may be inserted between letters.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-./_~"

# Channel log-probabilities for each edit to a character run, and for an ambiguous character being literal.
_SUBSTITUTED, _INSERTED, _STRETCHED, _DOUBLED = map(math.log, (0.2, 0.6, 0.4, 0.03))
_LITERAL_LOG_PROBS = {" ": math.log(0.1)} | dict.fromkeys(LEETSPEAK, math.log(0.02))

# The model's alphabet: a word boundary, a to z, and one symbol for all other letters.
_BOUNDARY = 0
_OTHER_LETTER = 27
_SYMBOLS = 28
_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_CODE_POINT_TO_SYMBOL = np.array(
    [point - 96 if 97 <= point <= 122 else _BOUNDARY for point in range(128)]
    + [_OTHER_LETTER]
)
_IS_LEET, _IS_SEPARATOR = (
    np.isin(np.arange(129), [*map(ord, chars)]) for chars in (LEETSPEAK, SEPARATORS[1:])
)


def fit_decoder(corpus: DataFrame) -> "Decoder":
    """Fit the character n-gram model on the full ``text`` of every row and return a decoder."""
    counts = sum_over_batches(
        corpus.select("text"),
        lambda batch: sum(map(_count_ngrams, iter_text_chunks(batch[0]))),
        (_SYMBOLS**_ORDER,),
    )
    return Decoder(_smooth_witten_bell(counts.reshape((_SYMBOLS,) * _ORDER)))


class Decoder:
    """Viterbi decoder that uses the probability of each symbol given the previous three."""

    def __init__(self, probabilities: np.ndarray):
        self._log_probabilities = np.log(probabilities).astype(np.float32).ravel()

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each potentially obfuscated span with its most likely decoding."""
        joined, code_points, text_starts = _concat_texts(texts)
        spans = _find_ambiguous_spans(code_points).tolist()
        decodings = {
            span: self.decode(span)
            for span in {joined[start:end] for start, end in spans}
        }
        span_offsets = np.searchsorted(
            [start for start, _ in spans], text_starts
        ).tolist()
        restored = []
        for text_idx, position in enumerate(text_starts[:-1].tolist()):
            pieces = []
            for start, end in spans[
                span_offsets[text_idx] : span_offsets[text_idx + 1]
            ]:
                pieces += joined[position:start], decodings[joined[start:end]]
                position = end
            restored.append(
                "".join([*pieces, joined[position : text_starts[text_idx + 1] - 1]])
            )
        return pa.array(restored, pa.string())

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lowercase span."""
        log_probabilities = memoryview(self._log_probabilities)
        runs = [(character, len(list(run))) for character, run in groupby(span)]
        lattice = [
            _get_candidate_decodings(*run, is_last=position == len(runs))
            for position, run in enumerate(runs, 1)
        ]
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in [*lattice, [(" ", 0.0)]]:
            next_states = {}
            for decoding, channel_log_prob in candidates:
                symbols = _encode_symbols(decoding)
                for context, (score, path) in states.items():
                    score += channel_log_prob
                    for symbol in symbols:
                        if symbol or context:
                            score += log_probabilities[context * _SYMBOLS + symbol]
                            context = (
                                symbol and (context * _SYMBOLS + symbol) % _NUM_CONTEXTS
                            )
                    if context not in next_states or score > next_states[context][0]:
                        next_states[context] = score, (path, decoding)
            states = next_states
        pieces, path = [], states[0][1][0]
        while path:
            path, decoding = path
            pieces.append(decoding)
        return "".join(reversed(pieces))


def _encode_symbols(text: str) -> list[int]:
    return [
        ord(c) - 96 if "a" <= c <= "z" else _BOUNDARY if c.isascii() else _OTHER_LETTER
        for c in text
    ]


def _get_candidate_decodings(
    character: str, run_length: int, is_last: bool
) -> list[tuple[str, float]]:
    """Return the candidate decodings of a character run with their channel log-probabilities."""
    if is_last and character in "!*":
        return [(character * run_length, 0.0)]
    lengths = {1: {1: 0.0}, 2: {2: 0.0, 1: _DOUBLED}}.get(
        run_length, {1: _STRETCHED, 2: _STRETCHED}
    )
    letters = LEETSPEAK.get(character, "")
    sources = (
        {character: 0.0}
        if character.isalpha()
        else {c: _SUBSTITUTED - math.log(len(letters)) for c in letters}
    )
    candidates = {
        letter * n: score + length_score
        for letter, score in sources.items()
        for n, length_score in lengths.items()
    }
    candidates[character * run_length] = _LITERAL_LOG_PROBS.get(character, 0.0)
    if character in SEPARATORS:
        candidates[""] = _INSERTED
    return list(candidates.items())


def _concat_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the lowercased, newline-delimited texts, their code points clipped to 128, and their start offsets."""
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = "\n".join(["", *lowered, ""])
    code_points = np.minimum(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), 128
    ).astype(np.uint8)
    return joined, code_points, np.cumsum([1, *(len(text) + 1 for text in lowered)])


def _find_ambiguous_spans(code_points: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of every potentially obfuscated span.

    A word matches if it has a leetspeak character next to a letter, a separator between letters, or the same letter
    three times in a row. A sequence of three or more space-separated single characters also matches.
    """

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1)

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1)

    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    is_letter = is_latin | (code_points == 128)
    is_leet = _IS_LEET.take(code_points)
    is_word_char = is_letter | is_leet
    is_isolated = (
        is_word_char
        & ~lag(is_word_char)
        & ~lead(is_word_char & (code_points != ord("!")))
    )
    is_inner_space = (code_points == ord(" ")) & lag(is_isolated) & lead(is_isolated)
    is_ambiguous = (
        (is_leet & (lag(is_letter) | lead(is_letter)))
        | (_IS_SEPARATOR.take(code_points) & lag(is_letter) & lead(is_letter))
        | (
            is_latin
            & (code_points == lag(code_points))
            & (code_points == lead(code_points))
        )
        | (is_letter & lag(is_inner_space) & lead(is_inner_space))
    )
    boundaries = np.flatnonzero((code_points <= ord(" ")) & ~is_inner_space)
    end_indices = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_ambiguous)))
    return np.c_[boundaries[end_indices - 1] + 1, boundaries[end_indices]]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character 4-grams within words, skipping ambiguous spans so the model does not learn obfuscations."""
    _, code_points, _ = _concat_texts(texts)
    span_markers = np.zeros(len(code_points), np.int8)
    span_markers[_find_ambiguous_spans(code_points)] = 1, -1
    symbols = _CODE_POINT_TO_SYMBOL.astype(np.int32).take(code_points) * (
        span_markers.cumsum(dtype=np.int8) == 0
    )
    follows_letter = np.roll(symbols, 1) != _BOUNDARY
    ngrams = symbols
    for _ in range(_ORDER - 1):
        ngrams = np.roll(ngrams, 1) * follows_letter * _SYMBOLS + symbols
    counts = np.bincount(ngrams, minlength=_SYMBOLS**_ORDER)
    counts[_BOUNDARY] = 0
    return counts


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return conditional probabilities, interpolating each order with the next lower by distinct successor count."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.full(_SYMBOLS, 1 / _SYMBOLS)
    )
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
