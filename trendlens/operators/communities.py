"""Community detection on weighted graphs, using a synchronous Louvain method (Blondel et al., 2008)."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from trendlens.functions.counters import null_to_zero
from trendlens.operators.graphs import (
    compose_labels,
    connected_components,
    relabel_edges,
    node_strengths,
)
from trendlens.operators.joins import join_on
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

# Percentage of nodes that may move per sweep. If all moved at once, neighbours would swap communities indefinitely.
_MOVING_PERCENT = 70

# Minimum modularity gain that counts as progress. Nodes are sampled, so one idle sweep does not imply convergence.
_TOLERANCE = 0.001
_MAX_IDLE_SWEEPS = 2


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` and the ``label`` of its community.

    ``edges`` has ``node``, ``neighbour`` and ``weight``, in both directions. Nodes move to the neighbouring
    community with the largest modularity gain until convergence. The communities then become the nodes of
    the next level, until a level no longer improves modularity.
    """
    graph = edges
    nodes = materialize(node_strengths(edges).drop("links"))
    total_strength = nodes.agg(F.sum("strength")).first()[0] or 1
    labels = nodes.withColumn("label", col("node"))
    for level in count():
        level_labels = _optimize_modularity(graph, nodes, total_strength, level)
        if level_labels is None:
            return materialize(labels)
        labels = compose_labels(labels, level_labels)
        graph = materialize(
            relabel_edges(graph, level_labels)
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        nodes = materialize(node_strengths(graph).drop("links"))


def _optimize_modularity(
    edges: DataFrame, nodes: DataFrame, total_strength: int, level: int
) -> DataFrame | None:
    """Return the highest-modularity labels found at one level, or None if none improve on singleton communities."""
    labels = nodes.withColumn("label", col("node"))
    best_labels = None
    best_score = -math.inf
    idle_sweeps = 0
    for sweep in count():
        moves = materialize(_evaluate_moves(edges, labels, total_strength))
        score, projected_score = (
            value / total_strength
            for value in moves.agg(
                *(null_to_zero(F.sum(c)) for c in ("fit", "hoped"))
            ).first()
        )
        if score >= best_score + _TOLERANCE:
            best_labels = labels if sweep else None
            best_score = score
            idle_sweeps = 0
        else:
            idle_sweeps += 1
        if projected_score < score + _TOLERANCE or idle_sweeps > _MAX_IDLE_SWEEPS:
            return best_labels
        should_move = (
            pmod(xxhash64(lit(f"{level}/{sweep}"), "node"), lit(100)) < _MOVING_PERCENT
        )
        label = when(should_move, col("best")).otherwise(col("present"))
        labels = moves.select("node", "strength", label.alias("label"))


def _evaluate_moves(
    edges: DataFrame, labels: DataFrame, total_strength: int
) -> DataFrame:
    """Return each node's ``present`` and ``best`` labels and their modularity contributions, ``fit`` and ``hoped``.

    Up to a constant, ``sum(fit) / total_strength`` is the modularity of ``labels``. Ties keep the current label.
    """
    neighbour_labels = labels.select(col("node").alias("neighbour"), "label")
    candidates = (
        lookup_join(
            edges.filter(col("node") != col("neighbour")),
            neighbour_labels,
            ["neighbour"],
        )
        .select("node", "label", "weight")
        .unionByName(labels.select("node", "label", lit(0).alias("weight")))
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = labels.groupBy("label").agg(F.sum("strength").alias("volume"))
    current_labels = labels.select("node", "strength", col("label").alias("present"))
    is_current = col("label") == col("present")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("weight") - col("strength") * (volume_without_node / total_strength)
    return (
        join_on(join_on(candidates, volumes, ["label"]), current_labels, ["node"])
        .groupBy("node", "strength", "present")
        .agg(
            F.max(struct(gain, is_current, "label"))["label"].alias("best"),
            F.max(when(is_current, gain)).alias("fit"),
            F.max(gain).alias("hoped"),
        )
    )


def split_disconnected_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Split communities from :func:`detect_communities` that became disconnected when a bridge node moved out."""
    internal_edges = lookup_join(
        lookup_join(edges, labels.select("node", "label"), ["node"]),
        labels.select(col("node").alias("neighbour"), "label"),
        ["neighbour", "label"],
        "left_semi",
    )
    return compose_labels(
        labels.withColumn("label", col("node")), connected_components(internal_edges)
    )
