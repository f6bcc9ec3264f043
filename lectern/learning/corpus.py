"""Cleaned and tokenized reviews, the shared input of all text jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import text
from lectern.functions.sharing import projection_barrier
from lectern.operators.cleaning import unpivot_targets, with_labels
from lectern.operators.splits import build_holdout_condition, professor_sizes
from lectern.operators.tag_encoding import TagEncoder
from lectern.session import materialize, ship_package


def with_tokens(cleaned_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Tokenize ``comment_clean`` into a ``tokens`` column."""
    ship_package(cleaned_df.sparkSession)
    return cleaned_df.withColumn(
        "tokens", projection_barrier(text.tokens(F.col("comment_clean"), stop_words))
    )


def with_terms(tokenized_df: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the distinct unigrams, bigrams and trigrams of ``tokens``."""
    return tokenized_df.withColumn("terms", text.terms(F.col("tokens")))


def documents(
    reviews: DataFrame, stop_words: Collection[str], target: str
) -> DataFrame:
    """Return the valid reviews for ``target`` with ``rating``, ``tokens`` and ``terms``, for single-pass use."""
    valid_df = unpivot_targets(with_labels(reviews, [target]), [target])
    terms = projection_barrier(text.terms(F.col("tokens"))).alias("terms")
    return with_tokens(valid_df, stop_words).select(
        "review_id", "prof_id", "rating", "tags", "tokens", terms
    )


class Corpus:
    """Cleaned and tokenized reviews, materialized once for reuse across the passes of a modelling job."""

    def __init__(
        self, reviews: DataFrame, stop_words: Collection[str], targets: Sequence[str]
    ) -> None:
        tokenized_df = with_tokens(with_labels(reviews, targets), stop_words)
        self._rows = materialize(
            tokenized_df.select("review_id", "prof_id", "tags", "tokens", *targets)
        )
        self._sizes: dict[str, DataFrame] = {}

    @cached_property
    def tag_encoder(self) -> TagEncoder:
        """The tag encoder, fitted on all cleaned reviews so that every target and split has the same tag columns."""
        return TagEncoder.fit(self._rows)

    def documents(self, target: str) -> DataFrame:
        """Return the same rows as :func:`documents`, read from the materialized corpus."""
        valid_df = self._rows.filter(F.col(target).isNotNull())
        return with_terms(
            valid_df.select(
                "review_id", "prof_id", F.col(target).alias("rating"), "tags", "tokens"
            )
        )

    def professor_sizes(self, target: str) -> DataFrame:
        """Return the document count per professor."""
        if target not in self._sizes:
            self._sizes[target] = materialize(professor_sizes(self.documents(target)))
        return self._sizes[target]

    def is_test(self, target: str, test_share: float = 0.2, seed: int = 42) -> Column:
        """Return a predicate that is true for documents in the test set."""
        return build_holdout_condition(self.professor_sizes(target), test_share, seed)
