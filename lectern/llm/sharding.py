"""Bin-pack documents into shards of similar byte size, keeping each group in a single shard.

Spark computes the group sizes and sorts the groups by size. Best-fit decreasing runs on the size histogram alone and
produces a plan that maps rank ranges of the sorted groups to shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm import best_fit
from lectern.llm.columns import document_key, fingerprint, alias_columns, text_or_empty
from lectern.llm.joining import join_lookup
from lectern.llm.running_totals import with_exclusive_running_total
from lectern.operators.joins import lookup_join, unique_column_name
from lectern.operators.ranking import with_global_rank
from lectern.session import materialize, scratch_scope
from lectern.sources.tables import create_small_df

RECORD_OVERHEAD = 16
# Group sizes are rounded up to this many significant bits. This wastes under 0.05% of a shard and limits the
# histogram to 110,000 rows for any input.
SIZE_BITS = 12


def _record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return F.call_function(
        "shiftleft",
        F.call_function("shiftright", size - 1, excess_bits) + 1,
        excess_bits,
    )


def _pack_groups(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign each ``group`` to a ``shard`` based on its ``size``."""
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    rank_ranges = (
        best_fit.pack_best_fit(histogram, capacity)
        if shards is None
        else best_fit.pack_into_bins(histogram, shards)
    )

    # Bucket the range join into blocks of the average range length, so each rank is compared with only a few ranges.
    block_length = -(-rank_ranges[-1].stop // len(rank_ranges)) if rank_ranges else 1
    plan = create_small_df(
        groups.sparkSession, rank_ranges, "start long, stop long, shard int"
    ).withColumn(
        "block",
        F.explode(
            F.sequence(
                F.expr(f"start div {block_length}"),
                F.expr(f"(stop - 1) div {block_length}"),
            )
        ),
    )
    ranked = with_global_rank(groups, [F.desc("size"), "group"], "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    return (
        lookup_join(
            ranked.withColumn("block", F.expr(f"rank div {block_length}")),
            plan,
            ["block"],
            "inner",
        )
        .filter((F.col("start") <= F.col("rank")) & (F.col("rank") < F.col("stop")))
        .select("group", "shard")
    )


def assign_shards(
    documents: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within that shard.

    Pass either ``capacity`` (bytes per shard) to use as few shards as best-fit decreasing allows, or ``shards`` (the
    maximum shard count) to minimize the capacity. A document's size is the UTF-8 byte length of its text plus
    ``RECORD_OVERHEAD``.

    Documents with the same ``group`` (by default, the same text) share a shard. Nulls form their own group, and a
    group larger than the capacity gets a dedicated shard. Groups of equal size are assigned in key order.
    Slots are ordered by id, nulls first, and each duplicate row gets its own slot.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    group = (
        F.struct(*alias_columns(fingerprint(text_or_empty())))
        if group is None
        else group
    )
    join_key = {**document_key(), "group": group}
    with scratch_scope() as keep:
        distinct_docs = materialize(
            documents.select(*alias_columns(join_key), _record_size().alias("size"))
            .groupBy(*join_key)
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        )
        groups = materialize(
            distinct_docs.groupBy("group").agg(
                _round_up_size(F.sum("size")).alias("size")
            )
        )
        group_shards = materialize(_pack_groups(groups, capacity, shards))
        doc_shards = join_lookup(
            distinct_docs, {"group": F.col("group")}, group_shards, hot_keys=True
        )
        slots = with_exclusive_running_total(
            doc_shards, "shard", list(join_key), "rows", "slot"
        )
        manifest = keep(slots.select(*join_key, "shard", "slot"))

    copy_index_col = unique_column_name("copy", documents)
    assigned = join_lookup(documents, join_key, manifest, number_copies=copy_index_col)
    return assigned.withColumns(
        {"size": _record_size(), "slot": F.col("slot") + F.col(copy_index_col)}
    ).drop(copy_index_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by ``shard`` and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
