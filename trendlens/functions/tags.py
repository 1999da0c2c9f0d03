"""Parsing and normalization of a snapshot's tag string, such as ``"pop"|"live"``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Tags are pipe-delimited. The exact string "[none]" is the sentinel for a video with no tags.
TAG_SEPARATOR = "|"
NO_TAGS = "[none]"


def has_tags(text: Column) -> Column:
    """Return whether a tag string differs from the ``NO_TAGS`` sentinel, or null for null input."""
    return text != NO_TAGS


def tag_tokens(text: Column) -> Column:
    """Tokenize a tag string, removing double quotes but preserving case, spaces, duplicates and empty tokens."""
    tokens = split(replace(text, lit('"'), lit("")), "\\" + TAG_SEPARATOR)
    return when(has_tags(text), tokens).otherwise(array().cast("array<string>"))


def tag_uses(text: Column) -> Column:
    """Return the non-empty tokens of a tag string, including duplicates."""
    return array_remove(tag_tokens(text), "")


def tag_set(text: Column) -> Column:
    """Return the distinct non-empty tokens of a tag string."""
    return array_distinct(tag_uses(text))


def fold_tag(tag: Column) -> Column:
    """Normalize a tag by trimming, collapsing repeated spaces and lowercasing."""
    return lower(regexp_replace(trim(tag), " {2,}", " "))
