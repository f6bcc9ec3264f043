"""Scoring texts with an n-gram language model whose counts live in a log-frequency Bloom filter.

The model is interpolated absolute discounting. The discount D is below one, so an n-gram seen once keeps some weight:

    P(word | context) = (max(count(context word) - D, 0) + D * successors(context) * P(word | shorter context))
                        / count(context)

It rests on an additively smoothed word distribution. Every count in it is read by probing the filter.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm import tokens
from lectern.llm.columns import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    alias_columns,
    text_or_empty,
)
from lectern.llm.joining import join_lookup
from lectern.llm.ngram_counts import (
    STATISTICS,
    LoadedShards,
    NgramCounts,
    extract_ngrams,
    serialize_shards,
    group_by_shard,
    flatten_column,
)
from lectern.operators.joins import unique_column_name
from lectern.session import materialize, new_folder_path, scratch_scope, ship_package
from lectern.sources import files

BROADCAST_BYTES = 256 << 20
PSEUDO_COUNT = 0.1
DISCOUNT = 0.75
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_RESPONSE_SCHEMA = ", ".join(
    ["asker long, shard int", *(f"{name} array<double>" for name in STATISTICS)]
)

StatisticsReader = Callable[[np.ndarray], dict[str, np.ndarray]]
Scorer = Callable[[pa.Array, StatisticsReader], pa.RecordBatch]


def _make_scorer(counts: NgramCounts) -> Scorer:
    """Return a function that scores texts, given a reader for the statistics of their sorted, distinct n-grams."""
    order = counts.order
    smoothed_tokens = counts.tokens + PSEUDO_COUNT * (counts.vocabulary + 1)

    def score_batch(texts: pa.Array, read_stats: StatisticsReader) -> pa.RecordBatch:
        ngrams = extract_ngrams(texts, order)
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        stats = read_stats(keys)
        per_text = tokens.RaggedArray(ngrams.keys[0], ngrams.offsets)
        count = stats["count"][inverse[0]]
        probability = (count + PSEUDO_COUNT) / smoothed_tokens
        for context_length in range(1, order):
            context_indices = np.roll(inverse[context_length - 1], 1)
            context_count = stats["count"][context_indices]
            successors = np.minimum(stats["successors"][context_indices], context_count)
            has_context = (successors > 0) & (
                keys[context_indices] == ngrams.stems[context_length]
            )
            # An n-gram cannot be more frequent than its suffix or context. Capping its count removes most false positives.
            count = np.minimum(count, stats["count"][inverse[context_length]])
            numerator = (
                np.maximum(np.minimum(count, context_count) - DISCOUNT, 0)
                + DISCOUNT * successors * probability
            )
            np.divide(numerator, context_count, out=probability, where=has_context)
        word_counts = stats["word_count"][inverse[0]]
        scores = {
            "n_tokens": per_text.lengths,
            "n_known": per_text.sums(word_counts > 0),
            "base_score": per_text.sums(
                np.log10((word_counts + PSEUDO_COUNT) / smoothed_tokens)
            ),
            "score": per_text.sums(np.log10(np.minimum(probability, 1))),
        }
        return pa.record_batch(scores)

    return score_batch


def _broadcast_shards(counts: NgramCounts) -> Callable[[], LoadedShards]:
    """Distribute all shards to every executor and return a function that opens them there.

    The shards are written to a file that an executor's Python workers memory-map and share, whereas each would hold its
    own copy of a broadcast variable. The file stays in the shared folder until the application ends, for executors that
    join later. If that folder is mounted, workers map the file directly. Otherwise Spark copies it to each executor.
    """
    spark = counts.table.sparkSession
    n_shards = counts.shards
    filename = f"ngram-filter-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, folder := new_folder_path(spark, "filter"))
    files.write_chunks(
        spark, f"{folder}/{filename}", serialize_shards(counts.table.toLocalIterator())
    )
    uri = files.qualify_path(spark, f"{folder}/{filename}")
    if uri.startswith("file:"):
        return lambda: LoadedShards(
            np.memmap(unquote(urlsplit(uri).path), mode="r"), n_shards
        )
    spark.sparkContext.addFile(uri)
    return lambda: LoadedShards(np.memmap(SparkFiles.get(filename), mode="r"), n_shards)


def _score_by_broadcast(documents: DataFrame, counts: NgramCounts) -> DataFrame:
    """Broadcast the filter to every worker and score the texts without a shuffle."""
    open_shards = _broadcast_shards(counts)
    score_batch = _make_scorer(counts)

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        shards = open_shards()
        batches = [
            score_batch(texts.slice(*bounds), shards.read)
            for bounds in tokens.chunk_bounds(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    scores_col = unique_column_name("scores", documents)
    scored = documents.withColumn(scores_col, score_udf(text_or_empty()))
    return scored.withColumns(
        {name: F.col(scores_col)[name] for name in score_udf.returnType.names}
    ).drop(scores_col)


def _score_by_shuffle(documents: DataFrame, counts: NgramCounts) -> DataFrame:
    """Score texts against the distributed shards, looking up each distinct n-gram once per chunk of distinct texts."""
    order = counts.order
    n_shards = counts.shards
    score_batch = _make_scorer(counts)

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys = tokens.distinct(
            extract_ngrams(chunk["text"].combine_chunks(), order).keys.ravel()
        )
        requests = pa.Table.from_batches([group_by_shard(keys, n_shards, asked=keys)])
        return requests.append_column(
            "chunk", pa.repeat(chunk["chunk"][0], len(requests))
        )

    def lookup_stats(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            flatten_column(requests, "asked").view(np.uint64), return_inverse=True
        )
        offsets = np.cumsum(
            [0, *requests["asked"].combine_chunks().value_lengths().to_numpy()],
            dtype=np.int32,
        )
        stats = LoadedShards(
            b"".join(serialize_shards(shard.to_pylist())), n_shards
        ).read(keys)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, values[inverse])
            for name, values in stats.items()
        }
        return pa.table(
            {"asker": requests["chunk"], "shard": requests["shard"], **arrays}
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        scores = score_batch(
            chunk["text"].combine_chunks(),
            lambda _: {name: flatten_column(responses, name) for name in STATISTICS},
        )
        return pa.table(
            [*chunk.select(FINGERPRINT_COLUMNS).columns, *scores.columns],
            [*FINGERPRINT_COLUMNS, *scores.column_names],
        )

    join_key = fingerprint(text_or_empty())
    with scratch_scope() as keep_result:
        texts = materialize(
            documents.select(
                *alias_columns(join_key), text_or_empty().alias("text")
            ).dropDuplicates(FINGERPRINT_COLUMNS)
        )
        chunk_count = (
            texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        ) // tokens.CHUNK_BYTES + 1
        chunks = texts.withColumn("chunk", F.pmod("hash", F.lit(chunk_count))).groupBy(
            "chunk"
        )
        responses = (
            chunks.applyInArrow(
                build_requests, "shard int, asked array<long>, chunk long"
            )
            .groupBy("shard")
            .cogroup(counts.table.groupBy("shard"))
            .applyInArrow(lookup_stats, _RESPONSE_SCHEMA)
        )
        scored = chunks.cogroup(responses.groupBy("asker")).applyInArrow(
            score_chunk, f"hash long, check long, {_SCORE_SCHEMA}"
        )
        return join_lookup(documents, join_key, keep_result(scored), hot_keys=True)


def score_texts(
    documents: DataFrame, counts: NgramCounts, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score each document, adding ``n_tokens``, ``n_known``, ``base_score`` and ``score`` columns.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Empty or null text has only the
    end token. ``score`` is the text's log10 probability under the model. ``base_score`` is its log10 probability under
    the exact unigram counts alone, which also determine ``n_known``. A model of an empty corpus scores every text 0.

    Counts of up to ``broadcast_bytes`` are broadcast. Larger ones are queried through a shuffle, with the same result.
    """
    ship_package(documents.sparkSession)
    return (
        _score_by_broadcast
        if counts.size_bytes <= broadcast_bytes
        else _score_by_shuffle
    )(documents, counts)
