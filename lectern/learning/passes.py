"""Distributed passes over the data: aggregating statistics for training, and scoring individual rows."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice, product
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.learning.arrays import blocks
from lectern.session import ship_package

Statistics = Iterable[tuple[Hashable, np.ndarray]]
Sums = dict[Hashable, np.ndarray]
StatisticsFunction = Callable[[pa.RecordBatch, Any], Statistics]

# Approximate number of partial sums merged at each node of the tree aggregation.
_FAN_IN = 32
# Up to this many partial sums are merged on the driver, since an extra reduce stage is not worth the overhead.
_MAX_COLLECTED_SUMS = 4
_BLOCK_BYTES = 16 << 20
# Blocks are bundled so that large models are sent to a task's Python worker only once per bundle.
_BLOCKS_PER_BUNDLE = 4


def group_indices_by_fit(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct fit ID in the batch with its row indices."""
    fit_ids = batch["fit"].to_numpy()
    return (
        (int(fit_id), np.flatnonzero(fit_ids == fit_id))
        for fit_id in np.unique(fit_ids)
    )


def _accumulate(totals: Sums, statistics: Statistics) -> Sums:
    for key, values in statistics:
        totals[key] = totals[key] + values if key in totals else values
    return totals


def _merge_sums(totals: Sums, others: Sums) -> Sums:
    return _accumulate(totals, others.items())


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})


def _to_batch_rdd(rows: DataFrame, block_bytes: int = 0) -> RDD[pa.RecordBatch]:
    ship_package(rows.sparkSession)
    streams = rows.mapInArrow(
        lambda batches: _serialize_batches(blocks(batches, block_bytes)),
        "stream binary",
    ).rdd
    return streams.flatMap(lambda row: pa.ipc.open_stream(row.stream))


@contextmanager
def scanning(rows: DataFrame) -> Iterator[Callable[[StatisticsFunction, Any], Sums]]:
    """Cache the rows as Arrow batches for iterative training, and yield ``aggregate(compute_stats, parameters)``.

    Each call sums the arrays from ``compute_stats(batch, parameters)`` by key, with one task per partition. The arrays
    must be small, with a size that depends only on the model and not on the row count: they are summed on the
    executors, but every scan collects the totals to the driver. Use :func:`fit_on_executors` for large models.
    """
    batches = _to_batch_rdd(rows).persist(StorageLevel.MEMORY_AND_DISK)

    def aggregate(compute_stats: StatisticsFunction, parameters: Any) -> Sums:
        broadcast_params = batches.context.broadcast(parameters)
        try:
            partial_sums = _compute_partial_sums(
                batches.map(lambda batch: (batch, (0, broadcast_params.value))),
                compute_stats,
                1,
            )
            if partial_sums.getNumPartitions() > _MAX_COLLECTED_SUMS:
                partial_sums = partial_sums.reduceByKey(_merge_sums, 1)
            return reduce(_merge_sums, partial_sums.values().collect(), {})
        finally:
            broadcast_params.destroy()

    try:
        yield aggregate
    finally:
        batches.unpersist()


class IterativeFit(Protocol):
    """An iterative fit that requests one set of aggregate statistics per scan."""

    def question(self) -> Any | None:
        """Return the statistics request for the next scan, or None if the fit has finished."""

    def advance(self, sums: Sums) -> None:
        """Update the fit with the requested statistics, summed over all rows."""

    def result(self) -> Any:
        """Return the final result of the fit."""


def _compute_partial_sums(
    block_requests: RDD, compute_stats: Callable[[Any, Any], Statistics], fits: int
) -> RDD[tuple[int, Sums]]:
    """Tree-aggregate statistics for ``(block, (fit_id, request))`` pairs into at most ``_FAN_IN`` sums per fit."""

    def aggregate_partition(
        partition_id: int, records: Iterable[tuple[Any, tuple[int, Any]]]
    ) -> Iterator[tuple[tuple[int, int], Sums]]:
        totals: dict[tuple[int, int], Sums] = {}
        for block, (fit_id, request) in records:
            _accumulate(
                totals.setdefault((fit_id, partition_id // _FAN_IN), {}),
                compute_stats(block, request),
            )
        while totals:
            yield totals.popitem()

    partial_sums = block_requests.mapPartitionsWithIndex(aggregate_partition)
    num_groups = block_requests.getNumPartitions()
    while num_groups > _FAN_IN:
        num_groups = -(-num_groups // _FAN_IN)
        merged = partial_sums.reduceByKey(_merge_sums, num_groups * fits)
        partial_sums = merged.map(
            lambda entry: ((entry[0][0], entry[0][1] // _FAN_IN), entry[1])
        )
    return partial_sums.map(lambda entry: (entry[0][0], entry[1]))


def _advance_fits(
    entries: Iterable[tuple[int, Sums | IterativeFit]],
) -> Iterator[tuple[int, IterativeFit]]:
    fits, totals = {}, {}
    for fit_id, entry in entries:
        if isinstance(entry, dict):
            _accumulate(totals.setdefault(fit_id, {}), entry.items())
        else:
            fits[fit_id] = entry
    for fit_id, sums in totals.items():
        fits[fit_id].advance(sums)
    return iter(fits.items())


def _bundle_blocks(prepared: Iterator[Any]) -> Iterator[list[Any]]:
    while bundle := list(islice(prepared, _BLOCKS_PER_BUNDLE)):
        yield bundle


def _cross_join_requests(
    bundles: RDD[list[Any]], requests: RDD[tuple[int, Any]]
) -> RDD:
    """Cross join blocks with requests. Bundles are on the left so that tasks run where they are cached."""
    return bundles.cartesian(requests.coalesce(1).glom()).flatMap(
        lambda pair: product(*pair)
    )


def fit_on_executors(
    rows: DataFrame,
    preprocess: Callable[[pa.RecordBatch], Any],
    compute_stats: Callable[[Any, Any], Statistics],
    fit_factories: Sequence[Callable[[], IterativeFit]],
) -> list[Any]:
    """Run the fits created by ``fit_factories`` to completion, sharing each scan, and return their results.

    Blocks of rows are passed through ``preprocess`` and cached. Each fit's state is stored in its own partition, to
    which the sums of ``compute_stats(block, request)`` are shuffled. Until all fits finish, the driver receives only
    the number of active fits.
    """
    bundles = (
        _to_batch_rdd(rows, _BLOCK_BYTES)
        .map(preprocess)
        .mapPartitions(_bundle_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sc, persisted_rdds = bundles.context, []
    fits = sc.parallelize(list(enumerate(fit_factories)), len(fit_factories)).mapValues(
        lambda factory: factory()
    )
    # Replicate on a cluster so that losing an executor does not force recomputing all previous scans.
    storage_level = (
        StorageLevel.MEMORY_AND_DISK
        if sc.master.startswith("local[")
        else StorageLevel.MEMORY_AND_DISK_2
    )
    try:
        while True:
            all_requests = fits.persist(storage_level).mapValues(
                lambda fit: fit.question()
            )
            active_requests = all_requests.filter(
                lambda entry: entry[1] is not None
            ).persist(storage_level)
            persisted_rdds += [fits, active_requests]
            num_active = active_requests.count()
            fits.cleanShuffleDependencies()
            while len(persisted_rdds) > 2:
                persisted_rdds.pop(0).unpersist()
            if not num_active:
                return [
                    result
                    for _, result in sorted(
                        fits.mapValues(lambda fit: fit.result()).collect()
                    )
                ]
            partial_sums = _compute_partial_sums(
                _cross_join_requests(bundles, active_requests),
                compute_stats,
                len(fit_factories),
            )
            fits = (
                partial_sums.union(fits)
                .partitionBy(len(fit_factories), int)
                .mapPartitions(_advance_fits)
            )
    finally:
        for rdd in (bundles, *persisted_rdds):
            rdd.unpersist()


def apply_per_fit(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    parameters: Mapping[int, Any],
    columns: Iterable[str],
) -> Column:
    """Return ``function(parameters[fit], *columns)`` as an ``array<double>`` column, using each row's ``fit``."""
    ship_package(spark)
    broadcast_params = spark.sparkContext.broadcast(dict(parameters))

    def apply(fits: pa.Array, *arrays: pa.Array) -> pa.Array:
        indices_by_fit = dict(group_indices_by_fit(pa.record_batch({"fit": fits})))
        results = [
            function(
                broadcast_params.value[fit_id],
                *(array.take(indices) for array in arrays),
            )
            for fit_id, indices in indices_by_fit.items()
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(list(indices_by_fit.values())))
        )

    return F.arrow_udf(apply, "array<double>")("fit", *columns)
