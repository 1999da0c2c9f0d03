"""Threshold-scaled document sketches (FracMinHash), built from SQL functions alone.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Whether a shingle is kept does
not depend on its document. So a sketch grows with its text, the union of sketches is the sketch of all their
shingles, and the share of a paragraph that lies in a book can be estimated, which a sketch of fixed size cannot do.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    xxhash64,
)

from trendlens.llm.rows import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_rows,
    unpack_rows,
)
from trendlens.llm.spans import indices, let
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

SCALE = 8
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes that are kept of a whole text's shingles.

    Words are separated by white space and compared in lower case. A text with fewer words than a shingle is
    one shingle. A null or blank text has an empty sketch, and a short text may have one too.
    """

    def shingle_hashes(words: Column) -> Column:
        count = least(size(words), greatest(size(words) - shingle_words + 1, lit(1)))
        return transform(
            indices(lit(0), count),
            lambda i: shiftrightunsigned(
                xxhash64(*(get(words, i + k) for k in range(shingle_words))), 1
            ),
        )

    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s"), "")
    kept = F.filter(
        let(words, shingle_hashes), lambda value: value <= (1 << 63) // scale - 1
    )
    return sort_array(array_distinct(kept))


def merge(*sketches: Column) -> Column:
    """Return the sketch of the shingles of several texts together. All must have the same scale."""
    return sort_array(array_distinct(concat(*sketches)))


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimate the share of one text's shingles that another holds. It is null if ``part`` is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Equal sketches give 1, even if empty."""
    return let(
        size(array_intersect(left, right)),
        lambda common: coalesce(
            try_divide(common, size(left) + size(right) - common), lit(1.0)
        ),
    )


def to_fingerprint(hashes: Column, scale: int = SCALE) -> Column:
    """Write a sketch as text: its scale, a colon, and 16 hexadecimal digits for each hash."""
    digits = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return concat(lit(f"{scale}:"), lower(array_join(digits, "")))


def with_sketches(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """Add or replace the column ``sketch``. Every row is treated on its own and keeps its other columns."""
    return docs.withColumn("sketch", compute_sketch(col("text"), scale))


def merge_sketches_by(docs: DataFrame, group: str, scale: int = SCALE) -> DataFrame:
    """Merge the sketches of each ``group``, such as a source, into a table of ``group`` and ``hash``.

    A merged sketch is held as rows, so a group may be of any size. Null is a group like any other.
    """
    sketched = docs.select(
        col(group).alias("group"), compute_sketch(col("text"), scale).alias("sketch")
    )
    return materialize(_explode_sketch(sketched).distinct())


def estimate_group_containment(
    docs: DataFrame, merged: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Return ``doc_id``, ``group`` and ``containment`` for each group of :func:`merge_by` that a document overlaps.

    Rows with the same id and text give one result, and a document with an empty sketch gives none.
    """
    sketched = materialize(
        docs.select(
            *identity_columns(), compute_sketch(col("text"), scale).alias("sketch")
        ).distinct()
    )
    hashes = _explode_sketch(sketched.withColumn("size", size("sketch")))
    common = (
        lookup_join(hashes, merged, ["hash"])
        .groupBy(*IDENTITY_COLUMNS, "size", "group")
        .count()
    )
    return common.select(
        "doc_id", "group", (col("count") / col("size")).alias("containment")
    )


def compare_texts(
    docs: DataFrame, others: Mapping[str, str], scale: int = SCALE
) -> DataFrame:
    """Compare each row's ``text`` with further texts of the same row; ``others`` maps a name to their column.

    This adds or replaces ``fingerprint`` and, for each name, ``<name>_fingerprint``, the :func:`resemblance`
    ``near_<name>`` and the :func:`containment` of ``text`` in the other, ``within_<name>``. Null texts count as
    empty. Rows are neither dropped nor merged, and nothing is shuffled.
    """
    columns = ["text", *others.values()]
    sketches = array(*(compute_sketch(col(column), scale) for column in columns)).alias(
        "sketches"
    )
    own = col("sketches")[0]
    added = {"fingerprint": to_fingerprint(own, scale)}
    for place, name in enumerate(others, 1):
        other = col("sketches")[place]
        added[f"{name}_fingerprint"] = to_fingerprint(other, scale)
        added[f"near_{name}"] = estimate_jaccard(own, other)
        added[f"within_{name}"] = estimate_containment(own, other)
    return unpack_rows(pack_rows(docs, sketches), **added)


def _explode_sketch(sketched: DataFrame) -> DataFrame:
    """Replace ``sketch`` by one row per ``hash``. A plain explode would compute it again, for an inferred filter."""
    return (
        sketched.withColumn("hash", explode_outer("sketch"))
        .drop("sketch")
        .dropna(subset="hash")
    )
