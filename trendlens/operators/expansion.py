"""Row-expanding transforms that distribute work across tasks, even when a single input row has a large fan-out."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    xxhash64,
)

from trendlens.session import rows_per_task, shuffle_partition_count

# Maximum number of copies built as a single array.
_MAX_RUN_LENGTH = 10_000

# Number of array elements per chunk. One task pairs each element of a chunk with all later elements.
_CHUNK_SIZE = 64


def run_length_decode(runs: Column, value_field: str, count_field: str) -> Column:
    """Expand an array of structs by repeating each struct's ``value_field`` ``count_field`` times."""
    return flatten(
        transform(
            runs,
            lambda run: array_repeat(run[value_field], run[count_field].cast("int")),
        )
    )


def split_into_runs(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row representing ``count_col`` copies into runs of bounded length.

    In the result, ``count_col`` is the run length and ``first_copy`` is the 1-based index of the run's first copy.
    """
    max_run_length = min(rows_per_task(df.sparkSession), _MAX_RUN_LENGTH)
    return (
        df.filter(col(count_col) > 0)
        .withColumn(
            "first_copy",
            explode(sequence(lit(1).cast("long"), count_col, lit(max_run_length))),
        )
        .withColumn(
            count_col,
            least(col(count_col) - col("first_copy") + 1, lit(max_run_length)),
        )
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based copy index in ``index_col``.

    Each row's runs are repartitioned across the cluster before they are exploded.
    """
    runs = split_into_runs(df, count_col)
    copy_index = explode(sequence("first_copy", col("first_copy") + col(count_col) - 1))
    repartitioned = runs.repartition(
        shuffle_partition_count(df.sparkSession), *runs.columns
    )
    return repartitioned.withColumn(index_col, copy_index).drop(count_col, "first_copy")


def explode_ordered_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of an element (``first_col``) and a later one (``second_col``).

    Intended for arrays that are already pruned and deduplicated. Follow it with an aggregation, so that the
    pairs are counted map-side. Long arrays are split into chunks that are processed by different tasks.
    """
    chunks = (
        df.filter(size(array_col) > 1)
        .withColumn(
            "_from", explode(sequence(lit(1), size(array_col) - 1, lit(_CHUNK_SIZE)))
        )
        .repartition(shuffle_partition_count(df.sparkSession), *df.columns, "_from")
    )
    later_elements = F.slice(
        array_col, col("_from") + col("_offset") + 1, size(array_col)
    )
    return (
        chunks.select(
            "*",
            posexplode(F.slice(array_col, col("_from"), _CHUNK_SIZE)).alias(
                "_offset", first_col
            ),
        )
        .withColumn(second_col, explode(later_elements))
        .drop(array_col, "_from", "_offset")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count_col: str,
    right_count_col: str,
) -> DataFrame:
    """Perform a salted many-to-many join on non-null ``keys``, for results that require one row per match.

    Both sides must have ``left_count_col`` and ``right_count_col``, each side's row count for the join key.
    A skewed key is split into a grid of tiles that each yield about one task's worth of rows; any other
    key has a single tile and is not replicated.
    """
    spark = left.sparkSession
    salted_keys = [*keys, "_left_band", "_right_band"]
    tile_rows = rows_per_task(spark)

    def count_salt_buckets(count_col: str, other_count_col: str) -> Column:
        # Tiles are square unless the other side has too few rows, in which case this side's buckets are larger.
        return ceil(
            col(count_col)
            * least(col(other_count_col), lit(math.isqrt(tile_rows)))
            / tile_rows
        )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ) -> DataFrame:
        return (
            df.withColumn(
                salt_col,
                pmod(
                    xxhash64(*df.columns),
                    count_salt_buckets(count_col, other_count_col),
                ),
            )
            .withColumn(
                other_salt_col,
                explode(
                    sequence(
                        lit(0).cast("long"),
                        count_salt_buckets(other_count_col, count_col) - 1,
                    )
                ),
            )
            .drop(left_count_col, right_count_col)
            .repartition(shuffle_partition_count(spark), *salted_keys)
        )

    salted_left = salt_and_replicate(
        left, "_left_band", left_count_col, "_right_band", right_count_col
    )
    salted_right = salt_and_replicate(
        right, "_right_band", right_count_col, "_left_band", left_count_col
    )
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_left_band", "_right_band"
    )
