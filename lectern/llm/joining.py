"""Helpers for joining wide tables that contain document text with narrow lookup tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.columns import alias_columns
from lectern.operators.joins import salted_join, unique_column_name

PREFILTER_WORDS = 1 << 20


def join_lookup(
    df: DataFrame,
    key: dict[str, Column],
    lookup_df: DataFrame,
    hot_keys: bool = False,
    number_copies: str | None = None,
) -> DataFrame:
    """Left-join the non-key columns of ``lookup_df``, which must have at most one row per ``key``, onto ``df``.

    Key comparison is null-safe. Lookup columns replace columns of the same name, and all other columns of ``df`` are
    unchanged. If ``hot_keys`` is true, skewed keys are salted. ``number_copies`` names an optional extra column with
    a zero-based row number per key, computed using the join's partitioning.
    """
    key_col = unique_column_name("joint", df, lookup_df)
    values_col = unique_column_name("found", df, lookup_df)
    value_names = [name for name in lookup_df.columns if name not in key]
    # Use the same key type on both sides to avoid implicit casts, so later steps can reuse the join's partitioning.
    key_type = lookup_df.select(*key).schema.toNullable()
    left = df.withColumn(key_col, F.struct(*alias_columns(key)).cast(key_type))
    right = lookup_df.select(
        F.struct(*key).cast(key_type).alias(key_col),
        F.struct(*value_names).alias(values_col),
    )
    joined = (
        salted_join(left, right, [key_col])
        if hot_keys
        else left.join(right, key_col, "left")
    )
    if number_copies:
        joined = joined.withColumn(
            number_copies,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1,
        )
    return joined.withColumns(
        {name: F.col(values_col)[name] for name in value_names}
    ).drop(key_col, values_col)


def prefilter_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose 64-bit hash ``key`` is not in the single-column ``keys_df``, without shuffling ``df``.

    There are no false negatives, so an exact join can follow. The keys are broadcast as a Bloom filter of at most
    ``PREFILTER_WORDS`` rows regardless of their count. Tens of millions of keys or more only raise the false positive rate.
    """
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)

    def word_index(value: Column) -> Column:
        return F.shiftrightunsigned(value, 18) % PREFILTER_WORDS

    def bit_mask(value: Column) -> Column:
        positions = (
            (F.shiftrightunsigned(value, shift).bitwiseAND(63)).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    bloom = keys_df.groupBy(word_index(keys_df[0]).alias(word_col)).agg(
        F.bit_or(bit_mask(keys_df[0])).alias(bits_col)
    )
    all_bits_set = F.col(bits_col).bitwiseAND(bit_mask(key)) == bit_mask(key)
    return df.join(
        F.broadcast(bloom),
        (word_index(key) == F.col(word_col)) & all_bits_set,
        "left_semi",
    )
