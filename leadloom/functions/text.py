"""Text helpers that handle all Unicode whitespace, unlike Spark's defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters for which str.isspace is true; the highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters as Java regex character classes.
_SPACES = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
SPACE = f"[{_SPACES}]"
NON_SPACE = f"[^{_SPACES}]"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_empty(text: Column) -> Column:
    """Return ``text``, or an empty string if it is null."""
    return F.coalesce(text, F.lit(""))


def or_else(text: Column, fallback: Column | str | None) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text`` for comparison."""
    return F.lower(strip(text))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, or the given capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_words(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited words, preserving their order."""
    return find_all(text, f"{NON_SPACE}+")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for an empty string."""
    return F.array_size(split_words(text)).cast("long")


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Values are inserted verbatim, never parsed as format strings."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))
