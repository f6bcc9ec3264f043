"""From raw documents to shards of training data: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Every stage handles nulls in any column, empty tables and extra columns, and preserves existing values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import decontamination, jaccard_join, mixing, quality, sharding
from lectern.llm.queries import MIXTURE, SHARDS, training_labels
from lectern.session import IterationCheckpoint, build_session, scratch_scope
from lectern.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Drops nothing if no document is labelled bad."""
    return quality.drop_low_quality(
        docs, quality.fit_classifier(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group. Texts without words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, reaches its target weight."""
    return mixing.mix_corpus(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard``, ``slot`` and ``size`` columns. Copies of a document get the same shard but distinct slots."""
    return sharding.assign_shards(docs, shards=SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to the shared directory."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with scratch_scope() as persist_result:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        for stage in upstream_stages:
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="a folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus-pipeline"), arguments.data), arguments.output
    )
