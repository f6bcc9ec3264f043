"""Unit tests for column expressions. Edge-case and malformed strings are synthetic."""

import random
import re
import unicodedata
from datetime import datetime

import pytest

from lectern.functions import dates, numbers, ratings, tags, text
from lectern.operators.crawl import node_id
from lectern.session import ship_package
from tests.support import apply_column_function

CASES = {
    text.is_placeholder: {
        " No Comments\xa0": True,
        "NO COMMENTS\n": True,
        "no comments!": False,
        None: False,
    },
    text.has_html_entity: {
        "a &amp; b": True,
        "&#39;": True,
        "&#x2F;": True,
        "&#X2F;": False,
        "&x;": False,
        None: False,
    },
    text.without_digits: {
        "abc123def 45": "abc def",
        "٣ x ８": "x",
        "x²": "x²",
        None: "",
    },
    text.without_repeated_character_words: {
        "zzz aa ab Aa éé ___ I'll": "ab Aa I'",
        "aa-aa": "-",
        "z" * 50_000: "",
    },
    text.sanitize: {"a\x01\x85b\n c ": "a b c", None: ""},
    text.word_count: {" a\xa0b\tc ": 3, "": 0, None: 0},
    tags.tag_column_name: {
        "Skip class? You won't pass.": "tag_skip_class_you_won_t_pass",
        "!!": "tag_unknown",
    },
    tags.typed_tags: {
        "a---b-- --\xa0c  d\t--a": ["a", "-b", "c  d", "a"],
        " -- ": [],
        None: [],
    },
    tags.display_tags: {
        "you'll  SEE-- --3rd-year": ["You'Ll See", "3Rd-Year"],
        "中a ßx": ["中A Ssx"],
        None: [],
    },
    tags.tag_count: {"a--a--\xa0--": 2, None: 0},
    numbers.parse_decimal: {
        " +4.5e0 ": 4.5,
        ".5": 0.5,
        "4,5": None,
        "1d": None,
        "NaN": None,
        "1e999": None,
        "٣": None,
    },
    numbers.parse_id: {
        " 007 ": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "-1": None,
        "1.0": None,
    },
    numbers.parse_positive_int: {"5.0": 5, "5.5": None, "0": None, "2147483648": None},
    node_id: {"742": "VGVhY2hlci03NDI="},
    dates.posted_at: {
        "2024-01-02 03:04:05 +0000 UTC": datetime(2024, 1, 2, 3, 4, 5),
        "2024-03-10 02:30:00 +0000": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:00:00 -0130": datetime(2024, 3, 1, 0, 30),
        "2023-02-29 00:00:00 +0000": None,
        "2024-01-02 24:00:00 +0000": None,
        "2024-01-02 03:04:05 +0000\n": None,
        "2024-1-2 03:04:05 +0000": None,
        "junk": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert apply_column_function(spark, function, list(CASES[function])) == list(
        CASES[function].values()
    )


@pytest.fixture(scope="module")
def scribbles():
    alphabet = "aaabbAB  \t\xa0_'-1٣²éÉéﬁİßΣ𝐀𝐀🔥中한"
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(4000)]


def test_clean_comment_matches_python_reference(spark, scribbles):
    def clean(comment):
        parts = re.split(
            r"(\w+)",
            "".join(
                " " if character.isdecimal() else character for character in comment
            ),
        )
        cleaned_parts = (
            " " if i % 2 and len(part) > len(set(part)) == 1 else part
            for i, part in enumerate(parts)
        )
        return " ".join("".join(cleaned_parts).split())

    assert apply_column_function(spark, text.clean_comment, scribbles) == list(
        map(clean, scribbles)
    )


def test_tokens_match_python_reference(spark, scribbles):
    def tokenize(comment):
        normalized = "".join(
            c
            for c in unicodedata.normalize("NFKD", comment.lower())
            if unicodedata.combining(c) == 0
        )
        return [
            word
            for word in re.findall(r"\w+", normalized)
            if len(word) > 2 and word != "aab"
        ]

    ship_package(spark)
    assert apply_column_function(
        spark, lambda value: text.tokens(value, {"aab"}), scribbles
    ) == list(map(tokenize, scribbles))


def test_terms_are_distinct_ngrams_up_to_trigrams(spark):
    ngrams = apply_column_function(
        spark, text.terms, [[], ["a"], ["a", "b", "a", "b"]], "array<string>"
    )
    assert ngrams == [[], ["a"], ["a", "b", "a b", "b a", "a b a", "b a b"]]


def test_ratings_are_range_checked_before_truncation(spark):
    assert apply_column_function(
        spark, ratings.whole_rating, [0.9, 1, 4.5, 5, 5.1, 1e300], "double"
    ) == [None, 1, 4, 5, None, None]


def test_estimates_round_half_to_even_and_are_clipped(spark):
    assert apply_column_function(
        spark, ratings.nearest_rating, [0.2, 2.5, 3.5, 9, -1e300, None], "double"
    ) == [1, 2, 4, 5, 1, None]


def test_non_monotonic_cumulative_probabilities_are_renormalized(spark):
    [probabilities] = apply_column_function(
        spark, ratings.ordinal_probabilities, [[0.9, 0.6, 0.7, 0.1]], "array<double>"
    )
    assert probabilities == pytest.approx([p / 1.1 for p in (0.1, 0.3, 0, 0.6, 0.1)])
