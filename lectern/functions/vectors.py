"""Vocabulary lookups and multi-hot encoding for string arrays, executed entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_multi_hot_vector(
    df: DataFrame, input_col: str, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a sparse multi-hot encoding of ``input_col``. The vocabulary must be non-empty."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), input_col, output_col, binary=True
    ).transform(df)


def with_vocabulary_indices(
    df: DataFrame, input_col: str, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the ascending vocabulary indices of ``input_col``, skipping out-of-vocabulary strings."""
    if not vocabulary:
        return df.withColumn(output_col, F.array().cast("array<int>"))
    return with_multi_hot_vector(df, input_col, vocabulary, output_col).withColumn(
        output_col, F.unwrap_udt(output_col)["indices"]
    )


def lookup_vocabulary_entries(vocabulary: Sequence[str], indices: Column) -> Column:
    """Map indices to vocabulary entries.

    Entries must not contain newlines: they are joined into a single literal in the query plan, regardless of count.
    """
    entries = F.split(F.lit("\n".join(vocabulary)), "\n")
    return F.transform(indices, lambda index: entries[index])


def to_multi_hot_array(indices: Column, size: int) -> Column:
    """Return a dense array of length ``size`` with ones at ``indices`` and zeros elsewhere."""

    def encode(active_indices: Column) -> Column:
        return F.transform(
            F.array_repeat(F.lit(0), size),
            lambda _, i: F.array_contains(active_indices, i).cast("int"),
        )

    # Wrap the indices in a single-element array so they are evaluated once rather than once per output element.
    return F.transform(F.array(indices), encode)[0]
