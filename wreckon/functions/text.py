"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_code(column: str) -> Column:
    """Trim and uppercase a code."""
    return F.upper(F.trim(column))


def tidy_zip(column: str) -> Column:
    """Normalize a ZIP code to five zero-padded digits with no suffix, or null if it is invalid."""
    return F.lpad(
        F.regexp_substr(F.trim(column), F.lit(r"\A[0-9]{3,5}(?=-|\z)")), 5, "0"
    )


def tidy_text(column: str) -> Column:
    """Uppercase and trim text, collapsing consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(F.upper(column), r"[ \t\r\n]+", " "))


def words_only(column: str) -> Column:
    """Normalize text to uppercase, space-separated words without digits or punctuation."""
    return F.trim(F.regexp_replace(F.upper(column), r"[^\p{L}\p{M}]+", " "))


def char_ngrams(column: str, length: int) -> Column:
    """Return the distinct character n-grams of size `length`, padding each end with a space.

    A typo affects only the few n-grams that overlap it, which makes them robust features.
    """
    padded = F.concat(F.lit(" "), column, F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."))
    )
