"""The null-safe equi-join used by all plans, and the size check for broadcast joins."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from trendlens.files import file_size
from trendlens.operators.keys import order_by_cardinality
from trendlens.session import broadcast_bytes


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Each join key appears once in the result.

    A null channel or category is a valid group, so null keys must match. Null-safe keys also force a
    separate shuffle on each side, even one already grouped by the same columns, which adaptive query
    execution (AQE) needs to split a hot key across tasks. Pass the large side as ``left``.
    """
    right_aliases = {key: f"_right_{key}" for key in order_by_cardinality(*keys)}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def is_small(lookup: DataFrame) -> bool:
    """Return whether the files backing a materialized table, or a selection from one, fit the broadcast limit.

    Pass only deduplicated tables: duplicate rows compress so well that the size on disk is misleading.
    A DataFrame with no input files has an unknown size and is not considered small.
    """
    spark = lookup.sparkSession
    files = lookup.inputFiles()
    max_bytes = broadcast_bytes(spark)
    return bool(files) and all(
        total_bytes <= max_bytes
        for total_bytes in accumulate(file_size(spark, unquote(uri)) for uri in files)
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table :func:`is_small`. Larger tables use a shuffle join."""
    return broadcast(lookup) if is_small(lookup) else lookup
