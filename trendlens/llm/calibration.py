"""Probability calibration for classifier margins, and threshold selection for a target recall."""

import math
import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    tanh,
    transform,
    when,
)

from trendlens.llm.rows import deterministic_uniform
from trendlens.scratch import materialize

CALIBRATION_SHARE = 0.3

# Margins are clipped to this limit and binned in steps of 1/64, which bounds the histogram at 8,193 rows.
_MARGIN_LIMIT, _STEPS_PER_UNIT = 64, 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Return the logistic function of an array, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Calibration(NamedTuple):
    """Platt scaling parameters and the probability threshold for accepting a candidate.

    ``recall`` is the holdout recall at this threshold, or None if the holdout set has no positives.
    """

    slope: float
    offset: float
    threshold: float
    recall: float | None = None

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for an array of margins."""
        return sigmoid(self.slope * margins + self.offset)

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability for a margin column."""
        return 0.5 + 0.5 * tanh(0.5 * (self.slope * margin + self.offset))


ACCEPT_NONE = Calibration(0.0, 0.0, 1.0)


def is_calibration_holdout(text: Column) -> Column:
    """Return whether a labelled text is held out of training. Duplicates are assigned to the same split."""
    return deterministic_uniform(lit("calibration"), text) < CALIBRATION_SHARE


def compute_span_margins(texts: DataFrame) -> DataFrame:
    """For each of the labelled ``spans``, return the highest ``margin`` among the ``candidates`` that fully contain it.

    The margin is infinite if a ``base`` span contains it, as those are always accepted, and null if nothing does.
    """

    def get_max_margin(span: Column) -> Column:
        def contains_span(candidate: Column) -> Column:
            return (candidate["start"] <= span["start"]) & (
                candidate["end"] >= span["end"]
            )

        return when(exists("base", contains_span), math.inf).otherwise(
            array_max(F.filter("candidates", contains_span)["margin"])
        )

    return materialize(texts).select(
        explode(transform("spans", get_max_margin)).alias("margin")
    )


def calibrate(
    scored: DataFrame, min_recall: float, span_margins: DataFrame | None = None
) -> Calibration:
    """Fit a :class:`Calibration` to all held-out rows of ``margin`` and boolean ``label``.

    The threshold is 0.5, lowered as needed to reach ``min_recall`` on both the positive rows and the ``span_margins``
    from :func:`compute_span_margins`. If candidates cover too few spans, all covered spans are accepted and a warning
    reports the achieved recall. If there are no positive rows, nothing is accepted.
    """
    clipped = greatest(least("margin", lit(_MARGIN_LIMIT)), lit(-_MARGIN_LIMIT))
    binned = floor(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
    histogram = scored.groupBy(binned).agg(count_if("label"), count("*")).collect()
    margins, positives, totals = (
        np.array(sorted(histogram, reverse=True), float).reshape(-1, 3).T
    )
    span_bins, span_counts = margins, positives
    if span_margins is not None:
        bin_expr = (
            when(isnull("margin"), -math.inf)
            .when(col("margin") == math.inf, math.inf)
            .otherwise(binned)
        )
        span_bins, span_counts = (
            np.array(
                sorted(span_margins.groupBy(bin_expr).count().collect(), reverse=True),
                float,
            )
            .reshape(-1, 2)
            .T
        )

    calibration = ACCEPT_NONE
    is_detected = span_bins == math.inf
    is_covered = span_bins > -math.inf
    if positives.any():
        slope, offset = _fit_platt_scaling(margins, positives, totals - positives)
        target_count = min(
            min_recall * span_counts.sum(), span_counts[is_covered].sum()
        )
        min_margin = min(
            _find_margin_threshold(margins, positives, min_recall * positives.sum()),
            _find_margin_threshold(span_bins, span_counts, target_count),
        )
        calibration = Calibration(
            slope, offset, min(0.5, float(sigmoid(slope * min_margin + offset)))
        )
        is_detected = calibration.probabilities(span_bins) >= calibration.threshold
    if not span_counts.any():
        return calibration
    recall = float(span_counts[is_detected].sum() / span_counts.sum())
    if recall < min_recall:
        warnings.warn(
            f"The held-out recall is {recall:.3f}, short of {min_recall}.", stacklevel=2
        )
    return calibration._replace(recall=recall)


def _find_margin_threshold(
    margins: np.ndarray, counts: np.ndarray, target_count: float
) -> float:
    """Return the first of the descending ``margins`` at which the cumulative count reaches ``target_count``."""
    return (
        margins[np.argmax(np.cumsum(counts) >= target_count)]
        if target_count
        else math.inf
    )


def _fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve by Newton's method. Platt's smoothed targets keep coefficients finite on separable data."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.c_[margins, np.ones_like(margins)]
    totals = positives + negatives
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = (
            design.T * (totals * fitted * (1 - fitted))
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - totals * fitted))
    return max(float(coefficients[0]), 1e-6), float(coefficients[1])
