"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

Each document has a hash address. A bucket is the set of addresses that share a prefix, and its ID is that prefix
with a leading 1 bit: bucket 1 is the root, and bucket ``b`` splits into ``2b`` and ``2b + 1``. Only buckets over
the byte limit split, so documents in all other shards keep their assignments as the corpus grows.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from trendlens.files import escape_glob
from trendlens.llm.rows import pack_rows, text_or_empty, unpack_rows
from trendlens.operators.joins import broadcast_if_small
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import shuffle_partition_count

SHARD_BYTES = 16 << 20
# Per-row overhead added to the text size. It also bounds the number of empty documents in a shard.
ROW_BYTES = 16

_ADDRESS_BITS = 62
_BITS_PER_PASS = 4
_TOTAL_COLUMNS = ("n_bytes", "n_documents", "n_addresses")


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``shard``, and the shard directory (``shard``, ``depth``, ``n_bytes``, ``n_documents``).

    A shard's size (UTF-8 text plus :data:`ROW_BYTES` per row) is at most ``max_bytes``, except that a single oversized
    document gets its own shard. The address is a hash of ``doc_id`` and ``text``; either may be null.
    Duplicate rows are preserved: they share a shard if they fit and are salted across several otherwise.
    An existing ``shard`` column is replaced. Empty input produces no shards.
    """
    row_size = octet_length(text_or_empty()).cast("long") + ROW_BYTES
    packed_df = pack_rows(
        docs,
        _hash_address("doc_id", "text").alias("address"),
        row_size.alias("n_bytes"),
    )
    sizes_df = _aggregate_address_sizes(packed_df)
    oversized_df = sizes_df.filter(
        (col("n_bytes") > max_bytes) & (col("n_documents") > 1)
    )
    if not oversized_df.isEmpty():
        packed_df = _salt_oversized_addresses(
            packed_df, materialize(oversized_df.select("address", "n_documents"))
        )
        sizes_df = _aggregate_address_sizes(packed_df)

    directory_df = _build_shard_directory(sizes_df, max_bytes)
    # Joining on the prefix at the minimum depth yields a few directory entries, one of which is a prefix of the address.
    min_depth = lit(directory_df.agg(F.min("depth")).first()[0] or 0)
    lookup_df = directory_df.select(
        "shard",
        "depth",
        _bucket_at_depth(col("shard"), min_depth, col("depth")).alias("slot"),
    )
    assigned_df = (
        packed_df.withColumn("slot", _bucket_at_depth(col("address"), min_depth))
        .join(broadcast_if_small(lookup_df), "slot")
        .filter(_bucket_at_depth(col("address"), col("depth")) == col("shard"))
    )
    return unpack_rows(assigned_df, shard=col("shard")), directory_df


def repartition_by_shard(assigned_df: DataFrame) -> DataFrame:
    """Repartition by ``shard`` and sort each shard's rows by ``doc_id``."""
    num_partitions = shuffle_partition_count(assigned_df.sparkSession)
    return assigned_df.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard to ``documents/shard=<n>`` in a new ``output_dir``, then write ``directory``.

    Returns both :func:`assign_shards` tables, read back from the written files.
    """
    assigned_df, directory_df = assign_shards(docs, max_bytes)
    repartition_by_shard(assigned_df).write.partitionBy("shard").parquet(
        f"{output_dir}/documents", compression="zstd"
    )
    directory_df.write.parquet(f"{output_dir}/directory")
    reader = docs.sparkSession.read
    return (
        reader.schema(assigned_df.schema).parquet(
            escape_glob(f"{output_dir}/documents")
        ),
        reader.schema(directory_df.schema).parquet(
            escape_glob(f"{output_dir}/directory")
        ),
    )


def _hash_address(*keys: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _ADDRESS_BITS).bitwiseOR(
        1 << _ADDRESS_BITS
    )


def _bucket_at_depth(
    address: Column, depth: Column, address_bits: Column | int = _ADDRESS_BITS
) -> Column:
    """Return the bucket at ``depth`` that contains ``address``, a full address or a bucket at depth ``address_bits``."""
    return call_function("shiftright", address, address_bits - depth)


def _aggregate_address_sizes(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("address").agg(F.sum("n_bytes"), count("*"), lit(1))
    return materialize(totals_df.toDF("address", *_TOTAL_COLUMNS))


def _salt_oversized_addresses(df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Salt each row whose address is in ``oversized_df``, since bucket splits cannot separate identical addresses.

    Duplicates differ only by row position, so the salt is nondeterministic and is materialized to keep it stable.
    """
    joined_df = lookup_join(df, oversized_df, ["address"], "left", size="n_documents")
    is_oversized = col("n_documents").isNotNull()
    salted_df = joined_df.filter(is_oversized).withColumn(
        "address", _hash_address("address", monotonically_increasing_id())
    )
    return (
        joined_df.filter(~is_oversized)
        .unionByName(materialize(salted_df))
        .drop("n_documents")
    )


def _build_shard_directory(sizes_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets: those that need no split but whose parents do.

    Each pass over the addresses resolves several levels of splits. The first goes a few bits beyond the depth
    estimated from the total size, and later passes scan only the addresses in buckets that are still oversized.
    """
    total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    max_depth = math.ceil(math.log2(max(1, total_bytes / max_bytes)))
    sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    must_split = (col("n_bytes") > max_bytes) & (col("n_addresses") > 1)
    shard_dfs = []
    while True:
        max_depth = min(max_depth + _BITS_PER_PASS, _ADDRESS_BITS)
        deepest_bucket = _bucket_at_depth(col("address"), lit(max_depth))
        buckets_df = materialize(
            sizes_df.groupBy(deepest_bucket.alias("cell"))
            .agg(*sum_exprs)
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(
                _bucket_at_depth(col("cell"), col("depth"), max_depth).alias("shard"),
                "depth",
            )
            .agg(*sum_exprs)
        )
        split_df = buckets_df.filter(must_split).select(
            col("shard").alias("parent"), col("depth").alias("level")
        )
        unsplit_df = buckets_df.filter(~must_split)
        shard_dfs.append(unsplit_df.filter(col("depth") == min_depth))
        shard_dfs.append(
            unsplit_df.join(
                split_df, shiftright("shard", 1) == col("parent"), "left_semi"
            )
        )
        pending_df = split_df.filter(col("level") == max_depth)
        if pending_df.isEmpty():
            return materialize(
                reduce(DataFrame.unionByName, shard_dfs).drop("n_addresses")
            )
        sizes_df = materialize(
            sizes_df.join(pending_df, deepest_bucket == col("parent"), "left_semi")
        )
        min_depth = max_depth + 1
