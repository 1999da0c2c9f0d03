"""Hot key detection and salted joins for skewed data.

Adaptive query execution detects skew by compressed size, so it misses large numbers of identical rows. Plans
that join unaggregated rows therefore detect hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from trendlens.operators.joins import broadcast_if_small, is_small, join_on
from trendlens.scratch import materialize
from trendlens.session import rows_per_task

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLES_PER_TASK = 100


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame | None:
    """Return the keys above the per-task row limit and the ``_tasks`` each needs, or None if there are none.

    ``key_counts`` has the key columns followed by a row count. If omitted, counts are estimated from a sample,
    which affects only how rows are partitioned, never which rows are processed.
    """
    max_rows = rows_per_task(df.sparkSession)
    if key_counts is not None:
        return _keys_above(key_counts, keys, key_counts.columns[-1], max_rows)
    sample_threshold = min(max_rows, _SAMPLES_PER_TASK)
    sample_counts = (
        df.select(*keys)
        .sample(sample_threshold / max_rows, seed=1)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    return _keys_above(sample_counts, keys, "_rows", sample_threshold)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Run a skew-aware inner or left :func:`join_on` against a materialized ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted across as many tasks as it needs. If the
    lookup has a column with each key's row count in ``df``, pass its name as ``size``; without it, detecting
    hot keys takes an extra scan of the join keys.
    """
    if is_small(lookup):
        return join_on(df, broadcast(lookup), keys, how)
    hot_keys = (
        _keys_above(lookup, keys, size, rows_per_task(df.sparkSession))
        if size
        else find_hot_keys(df, keys)
    )
    if hot_keys is None:
        return join_on(df, lookup, keys, how)

    num_salts = coalesce("_tasks", lit(1))
    # Salt by input partition id, which, unlike a random number, is stable across task retries.
    with_task_counts = join_on(
        df.withColumn("_origin", spark_partition_id()), hot_keys, keys, "left"
    )
    salted = with_task_counts.select(
        *df.columns, (col("_origin") % num_salts).alias("_salt")
    )
    salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated = join_on(lookup, hot_keys, keys, "left").select(*lookup.columns, salts)
    return join_on(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _keys_above(
    key_counts: DataFrame, keys: Sequence[str], count_col: str, threshold: int
) -> DataFrame | None:
    num_tasks = ceil(col(count_col) / threshold).cast("int").alias("_tasks")
    hot_keys = materialize(
        key_counts.filter(col(count_col) > threshold).select(*keys, num_tasks)
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)
