"""Connected components and relabelling on an edge list with ``node`` and ``neighbour`` columns.

Each iteration is a join and an aggregation, so the edges of a high-degree node are never collected in one task.
Intermediate results are materialized to truncate lineage and survive executor loss.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from trendlens.operators.joins import join_on
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import rows_per_task
from trendlens.sources.arrow_files import register_module_by_value

register_module_by_value(__name__)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    return edges.select(inline(directions), *edges.drop("node", "neighbour").columns)


def node_strengths(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s degree as ``links`` and its total edge weight as ``strength``."""
    return edges.groupBy("node").agg(
        count("*").alias("links"), F.sum("weight").alias("strength")
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their ``label`` from ``labels``, a materialized table keyed by ``node``."""
    for endpoint in ("node", "neighbour"):
        endpoint_labels = labels.select(col("node").alias(endpoint), "label")
        edges = (
            lookup_join(edges, endpoint_labels, [endpoint])
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges


def compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each node's ``label`` through ``next_labels``, leaving unmatched labels unchanged."""
    label_mapping = next_labels.select(
        col("node").alias("label"), col("label").alias("onward")
    )
    joined = join_on(labels, label_mapping, ["label"], "left")
    return joined.withColumn("label", coalesce("onward", "label")).drop("onward")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with a ``label``, the representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is relabelled to the node with the
    lowest hash among itself and its neighbours, which shrinks the graph by a constant factor. The number of
    iterations is logarithmic in the component size, even for a long chain. Each hash function is reused for three
    iterations, so a star collapses fully instead of being halved. Overhead would dominate the final iterations,
    so the algorithm switches to union-find once the remaining edges fit in one task.
    """

    def simplify_graph(graph: DataFrame) -> DataFrame:
        endpoints = [
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        ]
        return materialize(
            graph.filter(col("node") != col("neighbour")).select(endpoints).distinct()
        )

    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(len(contractions) // 3), endpoint).alias("hash"),
            col(endpoint).alias("label"),
        )

    remaining_edges = simplify_graph(edges)
    contractions: list[DataFrame] = []
    while remaining_edges.count() > rows_per_task(edges.sparkSession):
        min_hash_label = F.min(
            least(hash_priority("node"), hash_priority("neighbour"))
        )["label"]
        contractions.append(
            materialize(
                symmetrize_edges(remaining_edges)
                .groupBy("node")
                .agg(min_hash_label.alias("label"))
            )
        )
        remaining_edges = simplify_graph(
            relabel_edges(remaining_edges, contractions[-1])
        )

    labels = (
        remaining_edges.coalesce(1)
        .mapInArrow(_local_components, remaining_edges.schema)
        .toDF("node", "label")
    )
    for contraction in reversed(contractions):
        labels = compose_labels(contraction, labels)
    return materialize(labels)


def find_root(parents: dict, node: Hashable) -> Hashable:
    """Return a node's root in a union-find forest, using path halving. Roots have no entry in ``parents``."""
    while node in parents:
        parent = parents[node]
        parents[node] = node = parents.get(parent, parent)
    return node


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on an edge list that fits in memory and yield each node with its component's root."""
    parents, nodes = {}, set()
    for batch in batches:
        for edge in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            nodes.update(edge)
            min_root, max_root = sorted(
                find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
    if nodes:
        yield pa.record_batch(
            [list(nodes), [find_root(parents, node) for node in nodes]], batch.schema
        )
