"""Random walks on an edge list with ``node``, ``neighbour`` and ``weight`` columns.

Nodes are assigned numeric ids, so each iteration shuffles only a few numbers per edge. To avoid skew, the edges
of a high-degree node are sharded and its score is replicated to each shard.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from trendlens.operators.graphs import node_strengths
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import rows_per_task


def build_walk_nodes(edges: DataFrame) -> DataFrame:
    """Materialize each ``node``'s degree (``links``), ``strength``, numeric ``id`` and number of ``shards``."""
    num_shards = ceil(col("links") / rows_per_task(edges.sparkSession)).cast("int")
    return materialize(
        node_strengths(edges).withColumns(
            {"id": monotonically_increasing_id(), "shards": num_shards}
        )
    )


def build_transitions(
    edges: DataFrame, source_nodes: DataFrame, target_nodes: DataFrame
) -> DataFrame:
    """Materialize the edges between two :func:`build_walk_nodes` tables, with transition probability ``share``."""
    target_lookup = target_nodes.select("node", "links", "id", "shards").toDF(
        "neighbour", "next_links", "next_id", "next_shards"
    )
    shard = pmod(F.hash("neighbour"), "shards").alias("shard")
    probability = (col("weight") / col("strength")).alias("share")
    outgoing_edges = lookup_join(edges, source_nodes, ["node"], size="links")
    transitions = lookup_join(
        outgoing_edges, target_lookup, ["neighbour"], size="next_links"
    )
    return materialize(
        transitions.select("id", shard, "next_id", "next_shards", probability)
    )


def propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate scores (``id``, ``shards``, ``score``) one step along the edges from :func:`build_transitions`.

    Scores are evenly distributed and far fewer than edges, so a shuffle hash join is cheaper than sorting the
    edges on every iteration.
    """
    replicated_scores = scores.select(
        "id", explode(sequence(lit(0), col("shards") - 1)).alias("shard"), "score"
    )
    return (
        transitions.join(replicated_scores.hint("shuffle_hash"), ["id", "shard"])
        .groupBy("next_id", "next_shards")
        .agg(F.sum(col("score") * col("share")))
        .toDF("id", "shards", "score")
    )


def iterate_with_checkpoints(
    initial_state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    cut_every: int,
) -> DataFrame:
    """Apply ``step_fn`` ``num_iterations`` times, checkpointing every ``cut_every`` iterations and after the last.

    The iterations between two checkpoints reuse a single shuffle of the edges.
    """
    state = initial_state
    for iteration in range(1, num_iterations + 1):
        state = step_fn(state)
        if iteration % cut_every == 0 or iteration == num_iterations:
            state = materialize(state)
    return state


def with_scores(nodes: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``score`` to the :func:`build_walk_nodes` table, defaulting to 0 for nodes the walk has not reached."""
    return nodes.join(scores.select("id", "score"), "id", "left").fillna({"score": 0.0})
