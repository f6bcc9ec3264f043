"""Test how much data the scans of an iterative fit transfer between processes."""

import pickle

import numpy as np
from pyspark import RDD

from lectern.learning import passes


def test_scan_collects_totals_once_regardless_of_partition_count(spark, monkeypatch):
    payload_sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        payload_sizes.append(len(pickle.dumps(collected := original_collect(rdd))))
        return collected

    monkeypatch.setattr(RDD, "collect", spy_collect)
    with passes.scanning(spark.range(100, numPartitions=8)) as aggregate:
        sums = aggregate(
            lambda batch, width: [("rows", np.full(width, len(batch)))], 10_000
        )
    assert sums["rows"].tolist() == [100] * 10_000
    assert sum(payload_sizes) < 1.1 * sums["rows"].nbytes


def test_model_is_not_resent_for_every_block(spark, monkeypatch):
    class SingleScanSolver:
        sums = None

        def question(self):
            return None if self.sums else []

        def advance(self, sums):
            self.sums = sums

        def result(self):
            return self.sums

    def compute_statistics(ids, seen_blocks):
        seen_blocks.append(len(ids))
        return [
            ("rows", len(ids)),
            ("blocks", 1),
            ("models", int(len(seen_blocks) == 1)),
        ]

    monkeypatch.setattr(passes, "_BLOCK_BYTES", 0)
    df = spark.range(80_000, numPartitions=1)
    results = passes.fit_on_executors(
        df, lambda batch: batch["id"].to_numpy(), compute_statistics, [SingleScanSolver]
    )
    assert results == [{"rows": 80_000, "blocks": 8, "models": 2}]
