"""Parse a review's ``--`` delimited tags in two forms: raw for models and normalized for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import normalize_whitespace, strip_space


def split_tags(tag_text: Column) -> Column:
    """Split a tag string on the delimiter without trimming."""
    return F.split(F.coalesce(tag_text, F.lit("")), "--")


def typed_tags(tag_text: Column) -> Column:
    """Return the trimmed, non-empty tags, preserving order, case, internal whitespace and duplicates."""
    return F.array_remove(F.transform(split_tags(tag_text), strip_space), "")


def title_case(text: Column) -> Column:
    """Capitalize each sequence of cased letters, so ``3rd-year`` becomes ``3Rd-Year``."""
    words = F.regexp_extract_all(text, F.lit(r"(\p{LC}*)\P{LC}*"), 1)
    separators = F.regexp_extract_all(text, F.lit(r"\p{LC}*(\P{LC}*)"), 1)
    return F.array_join(
        F.zip_with(words, separators, lambda word, sep: F.concat(F.initcap(word), sep)),
        "",
    )


def display_tag(piece: Column) -> Column:
    """Normalize a tag's case and whitespace for display. A blank tag becomes an empty string."""
    return normalize_whitespace(title_case(piece))


def display_tags(tag_text: Column) -> Column:
    """Return the normalized, non-empty tags, preserving order and duplicates."""
    return F.array_remove(F.transform(split_tags(tag_text), display_tag), "")


def tag_count(tag_text: Column) -> Column:
    """Count the non-blank tags, including duplicates."""
    return F.size(
        F.filter(split_tags(tag_text), lambda piece: piece.rlike(r"\P{IsWhite_Space}"))
    )


def tag_column_name(tag: Column, prefix: str = "tag") -> Column:
    """Build a tag's indicator column name by joining the prefix and the tag's ASCII words with underscores."""
    slug = F.lower(
        F.array_join(F.regexp_extract_all(tag, F.lit("[0-9A-Za-z]+"), 0), "_")
    )
    return F.concat(F.lit(f"{prefix}_"), F.when(slug == "", "unknown").otherwise(slug))
