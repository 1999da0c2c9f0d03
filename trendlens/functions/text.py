"""Link extraction, tokenization and hashing for titles and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    unhex,
)


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\n\r]")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, so strings can be compared without shuffling the full text."""
    return unhex(sha2(text, 256))


def extract_link_authorities(text: Column | str) -> Column:
    """Extract URL authorities: the letters, digits, dots and hyphens after each ``http://`` or ``https://``."""
    return regexp_extract_all(text, lit("https?://([A-Za-z0-9.-]+)"), 1)


def host_name(authority: Column | str) -> Column:
    """Normalize a URL host by lowercasing it and stripping trailing dots and one leading ``www.``."""
    return regexp_replace(rtrim(lower(authority), lit(".")), r"\Awww\.", "")


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, excluding URLs. Null input gives an empty array."""
    cleaned_text = regexp_replace(lower(coalesce(text, lit(""))), r"https?://\S+", " ")
    return regexp_extract_all(cleaned_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
