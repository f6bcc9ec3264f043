"""Prefix sums within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import materialize


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows with the same ``group_col``.

    Nulls form their own group, and ``order_cols`` must have no ties. Rows are range-partitioned about evenly, so a
    large group spans many tasks. Only a group that continues from the previous partition needs an offset, so at most
    one row per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", group_col).alias("_run")
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", group_col)
        .agg(F.sum(value_col).alias("_sum"))
        .select(join_key, F.sum("_sum").over(offset_window).alias("_carry"))
        .dropna(subset="_carry")
    )
    running_window = (
        Window.partitionBy("_range", group_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .select(
            "*",
            join_key,
            (F.sum(value_col).over(running_window) - F.col(value_col)).alias("_within"),
        )
        .join(F.broadcast(offsets), "_run", "left")
        .select(
            *df.columns,
            (F.col("_within") + F.coalesce("_carry", F.lit(0))).alias(output_col),
        )
    )
