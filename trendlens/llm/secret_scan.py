"""Detection of passwords, keys and tokens in documents.

Three fixed rules produce the base spans, which are always kept. Additional candidates are long tokens that are not
plain words, and whole values that follow a credential keyword or an assignment operator. A character-level CNN
scores each candidate with its context. The margin is calibrated on held-out candidates, and the threshold is chosen
to reach a target recall over all annotated secrets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    inline,
    lit,
    size,
)

from trendlens.llm.calibration import (
    Calibration,
    calibrate,
    is_calibration_holdout,
    compute_span_margins,
)
from trendlens.llm.char_cnn import CharCnn, Example
from trendlens.llm.rows import bounded_sample, pack_rows, unpack_rows
from trendlens.llm.spans import SPANS_TYPE
from trendlens.llm.tasks import make_text_udf, broadcast_model
from trendlens.scratch import materialize

MIN_RECALL = 0.98
MAX_EXAMPLES = 50_000
CONTEXT_CHARS = 24


class _Rule(NamedTuple):
    """A detection rule: a ``pattern`` match is reported if its ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int
    min_length: int


_RULES = {
    "assign": _Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": _Rule(r"AKIA[A-Z0-9]+", 0, 20),
    "hex": _Rule(r"[0-9a-f]{24,}", 0, 24),
}
BASE_KINDS = tuple(_RULES)
MODEL_KIND = "model"
KINDS = (*BASE_KINDS, MODEL_KIND)

# Matches tokens of eight or more characters, except plain words of up to 24 letters. Excludes a trailing period.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/~.-])(?=[\w+/~.-]{8})(?![A-Za-z][a-z]{0,23}+\.*+(?![\w+/~-]))[\w+/~.-]{7,}[\w+/~-]={0,2}",
    re.ASCII,
)

_ASSIGNMENT_PATTERN = r"[:=][:=]*+(?:>(?=[\s\"']))?"
_CREDENTIAL_PATTERN = r"(?:p(?:ass(?:word|wd|phrase|code)?|wd?|in)|secret|token|key|credential|auth(?:orization)?|bearer)s?"
_VALUE_PREFIX_PATTERNS = [
    re.compile(rf"{_ASSIGNMENT_PATTERN}\s*+"),
    re.compile(
        rf"""(?=[abckpstABCKPST])(?ai:{_CREDENTIAL_PATTERN})(?:["']?\s*+{_ASSIGNMENT_PATTERN}|\s++is:?\s|\s)\s*+"""
    ),
]
# Captures the contents of a quoted string, or else everything up to the next whitespace.
_VALUE_PATTERN = re.compile(
    r""""((?:[^"\\\n]|\\.)++)"(?!\w)|'((?:[^'\\\n]|\\.)++)'(?!\w)|(\S++)"""
)
_PUNCTUATION = "\"'.,;:()[]{}"

Span = tuple[str, int, int]


class SecretModel(NamedTuple):
    """A fitted character-level CNN and its calibration."""

    network: CharCnn
    calibration: Calibration

    def findings(self, texts: pa.Array) -> list[tuple[list[Span], list[Span]]]:
        """Return each text's base spans and the model detections that are not nested in another span."""
        base_spans = _find_base_spans(texts)
        model_spans: list[list[Span]] = [[] for _ in base_spans]
        strings = texts.to_pylist()
        candidates = [
            (text_idx, *candidate)
            for text_idx, text in enumerate(strings)
            for candidate in _find_candidates(text)
        ]
        probabilities = self.calibration.probabilities(
            self.network.margins([example for *_, example in candidates])
        )
        for candidate_idx in np.flatnonzero(
            probabilities >= self.calibration.threshold
        ):
            text_idx, start, end, _ = candidates[candidate_idx]
            model_spans[text_idx].append((MODEL_KIND, start, end))
        return [
            (base, _filter_uncovered_spans(text, predicted, base))
            for text, base, predicted in zip(strings, base_spans, model_spans)
        ]


def fit_secrets(
    annotated_df: DataFrame,
    min_recall: float = MIN_RECALL,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Fit a secret detection model on annotated texts with columns ``text`` and ``spans`` (``start``, ``end``).

    A candidate is positive if it overlaps an annotation. The network trains on at most ``max_examples`` candidates,
    and the threshold is calibrated on all held-out candidates. If none of those is positive, the model adds no spans.
    Recall covers all held-out annotations, so one that no rule match or candidate fully contains is a false negative.
    """
    candidates_udf = make_text_udf(
        lambda texts: [list(_find_candidates(text)) for text in texts.to_pylist()],
        "array<struct<start: int, end: int, example: array<string>>>",
    )
    overlaps_annotation = exists(
        "spans",
        lambda span: (span["start"] < col("end")) & (span["end"] > col("start")),
    )
    examples_df = materialize(
        annotated_df.select(
            "spans",
            is_calibration_holdout(col("text")).alias("held_out"),
            candidates_udf("text").alias("found"),
        )
        .select("spans", "held_out", inline("found"))
        .select(
            "example",
            "held_out",
            coalesce(overlaps_annotation, lit(False)).alias("label"),
        )
    )
    train_table = bounded_sample(
        examples_df.filter(~col("held_out")), max_examples, "example", "label"
    ).toArrow()
    network = CharCnn()
    network.fit(train_table["example"].to_pylist(), train_table["label"].to_numpy())

    margin_udf = arrow_udf(
        lambda examples: pa.array(network.margins(examples.to_pylist())), "double"
    )
    scored_df = examples_df.filter("held_out").select(
        margin_udf("example").alias("margin"), "label"
    )
    score_candidates_udf = make_text_udf(
        lambda texts: [_judged(text, network) for text in texts.to_pylist()],
        "array<struct<start: int, end: int, margin: double>>",
    )
    holdout_df = annotated_df.filter(
        is_calibration_holdout(col("text")) & (size("spans") > 0)
    ).select(
        "spans",
        make_text_udf(_find_base_spans, SPANS_TYPE)("text").alias("base"),
        score_candidates_udf("text").alias("candidates"),
    )
    return SecretModel(
        network, calibrate(scored_df, min_recall, compute_span_margins(holdout_df))
    )


def with_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``base_spans`` (rule matches) and ``spans`` (rule matches plus model detections).

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as code point offsets into the text. Assignment
    spans include the key name. Null or empty text has no spans. Duplicate rows and other columns are preserved.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    findings_udf = make_text_udf(
        lambda texts: model_broadcast.value.findings(texts),
        f"base {SPANS_TYPE}, added {SPANS_TYPE}",
    )
    packed_df = pack_rows(docs, findings_udf("text").alias("found"))
    return unpack_rows(
        packed_df,
        base_spans=col("found.base"),
        spans=concat("found.base", "found.added"),
    )


def _find_base_spans(texts: pa.Array) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, rule in _RULES.items():
        # Prefilter with Arrow's regex matcher: it returns no offsets, but rejects most texts much faster than Python's.
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            matches = re.finditer(rule.pattern, texts[text_idx].as_py(), re.ASCII)
            spans[text_idx] += [
                (kind, *match.span())
                for match in matches
                if len(match[rule.group]) >= rule.min_length
            ]
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _find_candidates(text: str) -> Iterator[tuple[int, int, Example]]:
    """Yield candidates by start offset, longest first. Skip values that only add surrounding punctuation to a token."""
    token_spans = {match.span() for match in _CANDIDATE_PATTERN.finditer(text)}
    value_spans = {
        span
        for span in _find_value_spans(text)
        if _strip_punctuation(text, *span) not in token_spans
    }
    for start, end in sorted(
        token_spans | value_spans, key=lambda span: (span[0], -span[1])
    ):
        yield start, end, (
            text[max(0, start - CONTEXT_CHARS) : start],
            text[start:end],
            text[end : end + CONTEXT_CHARS],
        )


def _find_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the value span after each prefix. Skip values starting inside the previous one to keep runtime linear."""
    for prefix_pattern in _VALUE_PREFIX_PATTERNS:
        prev_end = 0
        for match in prefix_pattern.finditer(text):
            if match.end() >= prev_end and (
                value_match := _VALUE_PATTERN.match(text, match.end())
            ):
                prev_end = value_match.end()
                yield value_match.span(value_match.lastindex)


def _strip_punctuation(text: str, start: int, end: int) -> tuple[int, int]:
    left_stripped = text[start:end].lstrip(_PUNCTUATION)
    new_start = end - len(left_stripped)
    return (
        (new_start, new_start + len(left_stripped.rstrip(_PUNCTUATION)))
        if left_stripped
        else (start, end)
    )


def _judged(text: str, network: CharCnn) -> list[tuple[int, int, float]]:
    candidates = list(_find_candidates(text))
    margins = network.margins([example for *_, example in candidates])
    return [
        (start, end, float(margin))
        for (start, end, _), margin in zip(candidates, margins)
    ]


def _filter_uncovered_spans(
    text: str, spans: list[Span], base_spans: list[Span]
) -> list[Span]:
    """Return the outermost spans that add more than punctuation to ``base_spans``. Inputs must be sorted by start."""
    starts = [start for _, start, _ in base_spans]
    max_ends = list(accumulate((end for *_, end in base_spans), max, initial=0))
    uncovered: list[Span] = []
    for span in spans:
        start, end = _strip_punctuation(text, *span[1:])
        if max_ends[bisect_right(starts, start)] < end and (
            not uncovered or uncovered[-1][2] < span[2]
        ):
            uncovered.append(span)
    return uncovered
