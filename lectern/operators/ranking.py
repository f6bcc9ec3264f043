"""Ranking operators that avoid shuffling an entire table or skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies a small limit within each input partition before the shuffle, so a hot key contributes at most
    ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based rank. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_chunked_row_number(
    df: DataFrame, chunk_key: Column, row_number_col: str
) -> DataFrame:
    """Add 1-based row numbers to rows already sorted within chunks (partitions, file splits) without shuffling them.

    ``chunk_key`` identifies each row's chunk and defines the chunk order. Positions within partitions are materialized,
    because recomputation could partition the data differently, then offset by the sizes of the preceding chunks.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_chunk": chunk_key, "_position": F.monotonically_increasing_id()}
        )
    )
    chunk_stats_df = indexed_df.groupBy("_chunk").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    offsets_df = chunk_stats_df.select(
        "_chunk",
        (F.sum("size").over(Window.orderBy("_chunk")) - F.col("last")).alias("_shift"),
    )
    return indexed_df.join(F.broadcast(offsets_df), "_chunk").select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(row_number_col)
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a distributed sort."""
    return with_chunked_row_number(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        F.spark_partition_id(),
        rank_col,
    )
