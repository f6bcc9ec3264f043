"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
FINGERPRINT_COLUMNS = ["hash", "check"]


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into non-empty words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def fingerprint(text: Column) -> dict[str, Column]:
    """Return a 96-bit fingerprint, as the two ``FINGERPRINT_COLUMNS``, to replace ``text`` in joins and shuffles.

    The probability of any collision among 10^11 distinct texts is below one in ten million.
    """
    return {"hash": F.xxhash64(text), "check": F.crc32(text.cast("binary"))}


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies a document even if its ID is null or reused for a different text."""
    return {"doc_id": F.col("doc_id"), **fingerprint(text_or_empty())}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]
