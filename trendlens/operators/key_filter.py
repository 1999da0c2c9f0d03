"""Semi and anti joins against large key sets, using a Bloom filter to avoid shuffling non-matching rows."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from trendlens.operators.joins import is_small
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 2
# Caps the broadcast size. More keys raise the false positive rate, which only sends more rows to the exact join.
_MAX_WORDS = 2**20


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the null-safe ``left_semi`` or ``left_anti`` join with ``keys_df``, a materialized table of distinct keys.

    If the keys are too large to broadcast, rows are prefiltered with a Bloom filter stored as a table of 64-bit
    words, and only possible matches are shuffled for the exact join.
    """
    if is_small(keys_df):
        return lookup_join(rows, keys_df, keys_df.columns, how)
    num_words = min(_MAX_WORDS, max(1, math.ceil(keys_df.count() / _KEYS_PER_WORD)))
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    mask = _bloom_mask(key_hash)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    with_bloom = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = lookup_join(
        with_bloom.filter(may_match).select(rows.columns), keys_df, keys_df.columns, how
    )
    return (
        joined
        if how == "left_semi"
        else with_bloom.filter(~may_match).select(rows.columns).unionByName(joined)
    )


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = [
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
