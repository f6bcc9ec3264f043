"""Grouped holdout splits and cross-validation folds that keep each professor in a single split or fold."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.numbers import ratio_or_zero
from lectern.functions.ratings import RATINGS
from lectern.operators.joins import collect_at_most
from lectern.operators.ranking import with_global_rank

_HASH_BUCKET_BITS = 14
# n rows have fewer than sqrt(2n) distinct group sizes, so this limit supports eight trillion rows.
_MAX_GROUP_SIZES = 4_000_000


def professor_sizes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` per ``keys`` and ``prof_id``."""
    return df.groupBy(*keys, "prof_id").agg(F.count("*").alias("row_count"))


def build_holdout_condition(
    professors: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> Column:
    """Build a ``prof_id`` predicate that selects exactly ``test_fraction`` of the distinct ``professors``, rounded up.

    Professors with the lowest seeded hashes of their IDs form the test set. Only the cutoff hash is needed, and it is
    located with a histogram of the hashes' leading bits. Rows can then be assigned to a split without a join.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    sort_key = F.struct(
        F.xxhash64(F.lit(seed).cast("bigint"), "prof_id").alias("draw"), "prof_id"
    )
    bucket = F.shiftright(sort_key["draw"], 64 - _HASH_BUCKET_BITS)
    histogram = sorted(professors.groupBy(bucket).count().collect())
    remaining = math.ceil(
        Fraction(str(test_fraction)) * sum(size for _, size in histogram)
    )
    for bucket_id, size in histogram:
        if remaining <= size:
            selected_df = (
                professors.filter(bucket == bucket_id)
                .select(sort_key.alias("lot"))
                .orderBy("lot")
                .limit(remaining)
            )
            cutoff = selected_df.agg(F.max("lot")).first()[0]
            return sort_key <= F.struct(
                F.lit(cutoff.draw).alias("draw"), F.lit(cutoff.prof_id).alias("prof_id")
            )
        remaining -= size
    return F.lit(False)


def side(is_test: Column) -> Column:
    """Return the split label, ``test`` or ``train``, as the ``side`` column."""
    return F.when(is_test, "test").otherwise("train").alias("side")


def split_totals(split_assignments: DataFrame, *keys: str) -> DataFrame:
    """Count rows and professors per split, given per-professor row counts labeled with ``side``."""
    return split_assignments.groupBy(*keys, "side").agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("professors")
    )


def _allocate_folds(
    size_counts: Iterable[tuple[int, int]], num_folds: int
) -> Iterator[list[dict]]:
    """Greedily assign professors to the least-loaded fold, batching those with the same row count.

    A fold's level is its load floor-divided by the current group size. Folds at the lowest level are filled round-robin
    until they reach the next fold's level, so each batch needs at most ``num_folds`` segments, each a repeating cycle
    of folds. Yields the segments of each batch with their starting ranks.
    """
    loads, rank = [0] * num_folds, 1
    for group_size, remaining in size_counts:
        segments = []
        while remaining:
            levels = [load // group_size for load in loads]
            min_level, *higher_levels = sorted(set(levels))
            cycle = sorted(
                (fold for fold in range(num_folds) if levels[fold] == min_level),
                key=loads.__getitem__,
            )
            num_assigned = (
                min(remaining, (higher_levels[0] - min_level) * len(cycle))
                if higher_levels
                else remaining
            )
            for cycle_index, fold in enumerate(cycle):
                loads[fold] += group_size * len(
                    range(cycle_index, num_assigned, len(cycle))
                )
            segments.append({"start": rank, "cycle": [fold + 1 for fold in cycle]})
            rank = rank + num_assigned
            remaining = remaining - num_assigned
        yield segments


def assign_folds(group_sizes: DataFrame, fold_counts: Mapping[str, int]) -> DataFrame:
    """Add a 1-based fold column to the output of :func:`professor_sizes` for each ``{column: number of folds}`` entry.

    Professors are ordered by descending row count, with ties broken by ID, and each is assigned to the fold with the
    fewest rows so far. This greedy algorithm is sequential but depends only on the number of professors of each size,
    so it runs on that small histogram and each professor's fold is then looked up by rank.
    """
    histogram = collect_at_most(
        group_sizes.groupBy("row_count").count(), _MAX_GROUP_SIZES, "group sizes"
    )
    histogram.sort(reverse=True)
    num_professors = sum(count for _, count in histogram)
    for num_folds in fold_counts.values():
        if not 2 <= num_folds <= num_professors:
            raise ValueError(
                f"Cannot divide {num_professors} professors into {num_folds} folds."
            )

    allocations = {
        name: list(_allocate_folds(histogram, num_folds))
        for name, num_folds in fold_counts.items()
    }
    allocations_df = group_sizes.sparkSession.createDataFrame(
        pa.table({"row_count": [size for size, _ in histogram], **allocations})
    )
    rank = F.col("_rank")

    def lookup_fold(name: str) -> Column:
        segment = F.element_at(
            F.filter(name, lambda candidate: candidate["start"] <= rank), -1
        )
        cycle_index = F.pmod(rank - segment["start"], F.size(segment["cycle"])).cast(
            "int"
        )
        return segment["cycle"][cycle_index].cast("int").alias(name)

    ranked_df = with_global_rank(group_sizes, [F.desc("row_count"), "prof_id"], "_rank")
    return ranked_df.join(F.broadcast(allocations_df), "row_count").select(
        *group_sizes.columns, *map(lookup_fold, fold_counts)
    )


def rating_balance(rating_counts: DataFrame, num_folds: int) -> DataFrame:
    """Compute each fold's rating distribution from ``row_count`` per ``prof_id``, ``fold`` and ``rating``."""
    grid_df = rating_counts.sparkSession.range(
        1, num_folds + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("fold"),
        F.explode(F.lit(list(RATINGS))).alias("rating"),
    )
    counts_df = rating_counts.groupBy("fold", "rating").agg(
        F.sum("row_count").alias("valid_rows"), F.count("*").alias("valid_professors")
    )
    validation_rows = F.col("valid_rows")
    rating_total, fold_total, grand_total = (
        F.sum(validation_rows).over(Window.partitionBy(*keys))
        for keys in (["rating"], ["fold"], [])
    )
    return (
        grid_df.join(counts_df, ["fold", "rating"], "left")
        .fillna(0)
        .withColumn("train_rows", rating_total - validation_rows)
        .withColumn("valid_share", ratio_or_zero(validation_rows, fold_total))
        .withColumn(
            "train_share", ratio_or_zero(F.col("train_rows"), grand_total - fold_total)
        )
    )
