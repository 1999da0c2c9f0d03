"""Gradient-boosted trees (Friedman, 2001) that are fitted on a bounded sample and applied as a SQL expression."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sequence

from trendlens.llm.calibration import sigmoid

# Features are integers from 0 to this value, which allows an exhaustive split search.
MAX_FEATURE_VALUE = 63

_SHRINKAGE, _L2 = 0.3, 1.0


class Tree(NamedTuple):
    """A complete binary tree. Node ``n`` routes values above its threshold to ``2n + 2``, others to ``2n + 1``."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 4
) -> list[Tree]:
    """Fit trees to boolean labels using Newton steps on the logistic loss."""
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees if len(labels) else 0):
        predicted = sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes, tree = np.zeros(len(labels), np.intp), Tree([], [], [])
        for level in range(depth):
            split_features, thresholds = _find_best_splits(
                features, nodes, 2**level, gradients, hessians
            )
            tree.features.extend(split_features.tolist())
            tree.cuts.extend(thresholds.tolist())
            nodes = 2 * nodes + (
                features[np.arange(len(nodes)), split_features[nodes]]
                > thresholds[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        leaf_values = -_SHRINKAGE * grad_sum / (hess_sum + _L2)
        tree.leaves.extend(leaf_values.tolist())
        margins += leaf_values[nodes]
        trees.append(tree)
    return trees


def predict_margin(trees: list[Tree], features: Column) -> Column:
    """Return the sum of the trees' leaf values for a feature array. Pass a column or a lambda variable."""
    if not trees:
        return lit(0.0)
    n_internal_nodes = len(trees[0].cuts)
    levels = sequence(lit(1), lit(n_internal_nodes.bit_length()))
    ensemble = from_json(
        lit(json.dumps([tree._asdict() for tree in trees])),
        "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>",
    )

    def predict_tree(tree: Column) -> Column:
        def select_child(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree["features"][node]] > tree["cuts"][node]).cast("int")
            )

        return tree["leaves"][
            aggregate(levels, lit(0), select_child) - n_internal_nodes
        ]

    return aggregate(ensemble, lit(0.0), lambda acc, tree: acc + predict_tree(tree))


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and threshold with the highest gain for each node of a level."""
    shape = (n_nodes, features.shape[1], MAX_FEATURE_VALUE + 1)
    bin_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), features), shape
    ).ravel()
    grad_sum, hess_sum = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    gain = grad_sum**2 / (hess_sum + _L2) + (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2
    )
    return np.unravel_index(gain.reshape(n_nodes, -1).argmax(axis=1), shape[1:])
