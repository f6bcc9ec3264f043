"""Comment cleaning and tokenization. Whitespace means Unicode whitespace throughout."""

from __future__ import annotations

import unicodedata
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for whitespace, word characters, and decimal, hexadecimal or named HTML entities.
# Patterns test a-z first as a fast path that avoids a Unicode property lookup for most characters.
SPACE = r"\p{IsWhite_Space}"
WORD = r"a-z\p{L}\p{N}_"
HTML_ENTITY = r"&(?:#\p{Nd}+|#x[0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]+);"
# Maximum number of words per n-gram.
MAX_NGRAM_LENGTH = 3


def _replace_with_space(text: Column, extra_chars: str = "") -> Column:
    """Collapse each run of whitespace and ``extra_chars`` (no letters) to one space and trim. Null becomes empty."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), f"(?! ?[a-z])[{SPACE}{extra_chars}]+", " "
        )
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return _replace_with_space(text)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing whitespace, preserving internal whitespace."""
    return F.regexp_replace(text, rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def sanitize(comment: Column) -> Column:
    """Normalize a raw comment to a single line without control characters."""
    return _replace_with_space(comment, r"\x00-\x1F\x7F-\x9F")


def is_placeholder(comment: Column) -> Column:
    """Check whether the comment is just the site's "No Comments" placeholder."""
    return F.coalesce(
        comment.rlike(rf"(?i)^{SPACE}*+no comments{SPACE}*+\z"), F.lit(False)
    )


def has_html_entity(comment: Column) -> Column:
    """Check whether the comment contains an HTML entity such as ``&amp;``, which indicates a malformed scrape."""
    return F.coalesce(comment.contains("&") & comment.rlike(HTML_ENTITY), F.lit(False))


def without_digits(comment: Column) -> Column:
    """Replace Unicode digits with a space, including digits inside words."""
    return _replace_with_space(comment, r"\p{Nd}")


def without_repeated_character_words(text: Column) -> Column:
    """Remove words made of a single repeated character, such as ``zzz``. Expects normalized whitespace."""
    pattern = rf"(?![a-z])([^{WORD}])([{WORD}])\2++(?![{WORD}])"
    replaced = F.regexp_replace(F.concat(F.lit(" "), text), pattern, "$1 ")
    return F.trim(F.regexp_replace(replaced, "  +", " "))


def clean_comment(comment: Column) -> Column:
    """Clean a comment for modelling by removing digits and repeated-character words."""
    return without_repeated_character_words(without_digits(comment))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0))


def _remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    return (
        F.filter(words, lambda word: ~word.isin(sorted(stop_words)))
        if stop_words
        else words
    )


def content_words(text: Column, stop_words: Collection[str]) -> Column:
    """Extract lowercased words of four or more ASCII letters or apostrophes, excluding stop words."""
    return _remove_stop_words(
        F.regexp_extract_all(F.lower(text), F.lit("[a-z']{4,}"), 0), stop_words
    )


def _fold_batch(texts: pa.Array) -> pa.Array:
    def normalize_text(text: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFKD", text.lower())
            if not unicodedata.combining(char)
        )

    return pa.array(
        [text and normalize_text(text) for text in texts.to_pylist()], pa.string()
    )


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text, expand ligatures and strip accents.

    Spark has no built-in Unicode normalization, so the few non-ASCII values are processed by a Python UDF.
    """
    non_ascii_text = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(F.arrow_udf(_fold_batch, "string")(non_ascii_text), F.lower(text))


def tokens(text: Column, stop_words: Collection[str]) -> Column:
    """Tokenize text into normalized words of three or more characters, in order, excluding stop words."""
    return _remove_stop_words(
        F.regexp_extract_all(fold_case_and_accents(text), F.lit(f"[{WORD}]{{3,}}"), 0),
        stop_words,
    )


def terms(words: Column, longest: int = MAX_NGRAM_LENGTH) -> Column:
    """Return the distinct space-joined n-grams of 1 to ``longest`` words."""
    # A regex lookahead at each space extracts overlapping n-grams almost twice as fast as joining array elements.
    line = F.concat(F.lit(" "), F.array_join(words, " "))
    patterns = (" ".join(["[^ ]++"] * n) for n in range(2, longest + 1))
    return F.array_distinct(
        F.concat(
            words,
            *(F.regexp_extract_all(line, F.lit(f" (?=({pat}))")) for pat in patterns),
        )
    )
