"""The Bloom-filter language model against one with exact counts."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm import frequency_filter, queries, sql
from lectern.llm.language_model import score_texts
from lectern.llm.ngram_counts import count_ngrams
from lectern.session import materialize
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import column, make_documents_df, random_words, run_duckdb_sql
from tests.support import assert_same_rows


def generate_markov_words(seed, length):
    """Generate words from a Markov chain with three possible successors per word."""
    rng, states = random.Random(seed), [0]
    for _ in range(length):
        states.append((7 * states[-1] + rng.randrange(3)) % 200)
    return [f"w{state}" for state in states[1:]]


TRAINING_TEXTS = [generate_markov_words(seed, seed % 90) for seed in range(300)]


def ngrams(words, order):
    padded = ["<start>", "<end>", *words, "<end>"]
    return [
        [tuple(padded[end - n : end]) for n in range(1, order + 1)]
        for end in range(3, len(padded) + 1)
    ]


def exact_scores(texts, order):
    counts = Counter(
        ngram
        for words in TRAINING_TEXTS
        for token_ngrams in ngrams(words, order)
        for ngram in token_ngrams
    )
    context_counts = Counter()
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count

    def compute_probability(unigram, *higher_order_ngrams):
        prob = (counts[unigram] + 0.1) / (
            context_counts[()] + 0.1 * (successor_counts[()] + 1)
        )
        for ngram in higher_order_ngrams:
            if context_counts[ngram[:-1]]:
                prob = (
                    max(counts[ngram] - 0.75, 0)
                    + 0.75 * successor_counts[ngram[:-1]] * prob
                ) / context_counts[ngram[:-1]]
        return prob

    return [
        sum(
            math.log10(compute_probability(*token_ngrams))
            for token_ngrams in ngrams(words, order)
        )
        for words in texts
    ]


def test_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(1.3, 50_000) % 10**15 + 1
    filter_words = frequency_filter.build_filter(keys[:50_000], counts)
    estimates = frequency_filter.estimate_counts(
        filter_words,
        np.zeros(len(keys), int),
        np.full(len(keys), len(filter_words)),
        keys,
    )
    ratios = estimates[:50_000] / counts
    assert (
        ratios.min() > 0.83
        and np.mean(ratios > 1.2) < 0.01
        and np.mean(estimates[50_000:] > 0) < 0.01
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_model_with_and_without_broadcast(spark, order):
    counts = count_ngrams(
        make_documents_df(spark, map(" ".join, TRAINING_TEXTS)),
        order,
        shard_text_bytes=6000,
    )
    texts = [
        generate_markov_words(1000, 400),
        generate_markov_words(1000, 400)[::-1],
        random_words(1, 400),
        [],
        generate_markov_words(1000, 400),
    ]
    documents_df = make_documents_df(spark, map(" ".join, texts))
    scored_df = score_texts(documents_df, counts)
    for words, score, expected in zip(
        texts, column(scored_df, "score"), exact_scores(texts, order)
    ):
        assert score == pytest.approx(expected, abs=0.2 + 0.03 * len(words))
    assert_same_rows(score_texts(documents_df, counts, broadcast_bytes=0), scored_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_bigram_seen_once_scores_higher_than_unseen_bigram(spark, broadcast_bytes):
    seen, unseen = (
        [f"a{n} b{(n + shift) % 50}" for n in range(50)] for shift in (0, 1)
    )
    scored_df = score_texts(
        make_documents_df(spark, seen + unseen),
        count_ngrams(make_documents_df(spark, seen)),
        broadcast_bytes,
    )
    seen_scores, unseen_scores = np.reshape(column(scored_df, "score"), (2, 50))
    # Use the median to tolerate the Bloom filter's rare false positives.
    assert seen_scores.min() > np.median(unseen_scores) + 1


def test_shard_count_and_filter_size_scale_with_corpus(spark):
    texts = [" ".join(random_words(seed, 300, vocabulary=10**5)) for seed in range(100)]
    small, large = (
        count_ngrams(make_documents_df(spark, texts[:size]), shard_text_bytes=10_000)
        for size in (20, 100)
    )
    assert large.shards > 4 * small.shards and large.size_bytes > 4 * small.size_bytes


def test_count_ngrams_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    # Materialize the input first so its shuffle files are not mistaken for the n-gram shuffle.
    documents_df = materialize(
        make_documents_df(
            spark,
            [
                " ".join(random_words(seed, 300, vocabulary=10**5))
                for seed in range(100)
            ],
        )
    )
    existing_files = list_shuffle_files()
    counts = count_ngrams(documents_df)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < counts.size_bytes / 10
    )


def test_filter_on_mounted_storage_is_not_copied_to_executors(spark):
    documents_df = make_documents_df(spark, ["a b", "b"])
    existing_files = set(spark.sparkContext.listFiles)
    assert column(score_texts(documents_df, count_ngrams(documents_df)), "n_known") == [
        3,
        2,
    ]
    assert not [
        name
        for name in set(spark.sparkContext.listFiles) - existing_files
        if "ngram-filter" in name
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_empty_model_returns_zero_scores(spark, broadcast_bytes):
    scored_df = score_texts(
        make_documents_df(spark, [None, "a B"]),
        count_ngrams(make_documents_df(spark, [])),
        broadcast_bytes,
    )
    assert column(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_query_has_exact_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, data
):
    documents_df = read_with_inferred_schema(spark, data, "documents")
    doc_ids = column(documents_df, "doc_id")
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids
            ],
        }
    )
    scored_df = queries.language_model_scores(spark, data)
    assert_same_rows(
        scored_df.drop("score"),
        run_duckdb_sql(sql.WORD_COUNT_SCORES, documents=documents_df, folds=folds),
    )
    model_score, baseline_score = (
        scored_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert baseline_score < model_score < 0
