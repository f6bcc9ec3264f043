"""Queries that run the corpus operators with default settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    ngram_counts,
    quality,
    sharding,
    url_filter,
)
from lectern.llm.columns import text_or_empty
from lectern.session import ensure_min_partitions
from lectern.sources.tables import read_with_inferred_schema

SHARDS = 40
MIXTURE = mixing.Mixture(mixing.cyclic_weights((5, 2, 1)), budget=1.0, max_epochs=3)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_LANGUAGE_MODEL_FOLDS = 10
_QUALITY_FOLDS = 5


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% held out to test the classifier."""
    return read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out(_QUALITY_FOLDS)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five documents; return each document's line counts and a hash of the remaining text."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    cleaned = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote a benchmark item, with the number of verified hits and the first matching item."""
    documents, benchmark = (
        read_with_inferred_schema(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark).select(
        "doc_id", "contaminated", "n_hits", "item_id"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of similar byte size, co-locating identical texts."""
    return sharding.assign_shards(
        read_with_inferred_schema(spark, data_dir, "documents"), shards=SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and ``kept`` flag at a cosine threshold of 0.98 within its label."""
    linked = embedding_dedup.link_near_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings")
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix with cyclic source weights 5, 2, 1 and up to three epochs."""
    plan = mixing.plan_mix(
        read_with_inferred_schema(spark, data_dir, "documents"), MIXTURE
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under bigram and unigram models trained on 90% of the documents."""
    documents = ensure_min_partitions(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    counts = ngram_counts.count_ngrams(documents.filter(~held_out))
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(documents, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = url_filter.rule_table(spark, URL_RULES)
    verdicts = url_filter.apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using a block classifier fitted to the pages' own markup."""
    pages = ensure_min_partitions(read_with_inferred_schema(spark, data_dir, "pages"))
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, component and link count at a Jaccard threshold of 0.75."""
    documents = ensure_min_partitions(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    return jaccard_join.link_similar(documents).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a classifier fitted to the training labels."""
    documents = ensure_min_partitions(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored = quality.score_quality(
        documents, quality.fit_classifier(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out(_QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )
