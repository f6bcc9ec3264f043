"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000
# Caps the broadcast list of hot keys. Any remaining hot keys are joined unsalted, with the same result.
MAX_HOT_KEYS = 100_000


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Broadcasts the lookup table if it fits in ``broadcast_bytes`` and otherwise falls back to :func:`salted_join`.
    Estimating its size takes an extra scan, so materialize it first if it is expensive to compute.
    """
    estimated_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, rows_per_salt)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join like :func:`lookup_join`, using key salting for a lookup table whose size grows with ``df``.

    Rows for each hot key, including null, are spread across tasks, and the key's lookup row is replicated per salt.
    """
    hash_col, salt_count_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("key", "salts", "salt")
    )
    key_hash = F.xxhash64(*join_keys).alias(hash_col)
    hot_keys = materialize(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias(salt_count_col))
        .filter(F.col(salt_count_col) > 1)
        .orderBy(F.desc(salt_count_col))
        .limit(MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(join_keys), how)
    broadcast_hot_keys = F.broadcast(hot_keys)
    salt_count = F.coalesce(salt_count_col, F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.select("*", key_hash)
            .join(broadcast_hot_keys, hash_col, "left")
            .withColumn(salt_col, salt)
            .drop(hash_col, salt_count_col)
        )

    salted_df = add_salt(df, F.pmod(F.spark_partition_id(), salt_count))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, salt_col], how).drop(
        salt_col
    )


class TooManyRowsError(ValueError):
    """Raised when a DataFrame exceeds the row limit for collecting to the driver."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a DataFrame that is expected to be small, raising above ``limit`` rows to protect driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}.")
    return rows
