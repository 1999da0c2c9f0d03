"""View, like and dislike counters."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

# A snapshot is popular if it has strictly more views than this.
POPULAR_MIN_VIEWS = 100_000


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse a plain integer. Return null for padded, formatted or out-of-range values."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def like_ratio(likes: Column | str, dislikes: Column | str) -> Column:
    """Return the like-to-dislike ratio, or null if ``dislikes`` is zero or either counter is null."""
    return try_divide(likes, dislikes)


def null_to_zero(count: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(count, lit(0))
