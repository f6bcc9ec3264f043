"""Term vocabularies and L2-normalized binary TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.sharing import projection_barrier
from lectern.functions.text import MAX_NGRAM_LENGTH
from lectern.functions.vectors import lookup_vocabulary_entries, with_multi_hot_vector
from lectern.learning.arrays import SparseBinaryMatrix, blocks, parent_indices
from lectern.learning.term_lists import (
    distinct_pairs,
    lookup_term_indices,
    extract_ngram_occurrences,
)
from lectern.operators.ranking import with_global_rank
from lectern.session import materialize, ship_package

MAX_LOADED_TERMS = 5_000_000
# Bytes of documents that a task processes before emitting partial term counts.
_COUNT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class VocabularyLimits:
    """Keep the ``max_terms`` most frequent terms found in at least ``min_docs`` and at most ``max_share`` of docs."""

    min_docs: int = 200
    max_share: float = 0.6
    max_terms: int = 200_000


DEFAULT_LIMITS = VocabularyLimits()


def _term_source(documents: DataFrame) -> tuple[str, int]:
    """Return the column to read terms from and the maximum n-gram length.

    If documents have ``tokens``, their terms are token n-grams, which are much cheaper to index than to build as
    strings.
    """
    return (
        ("tokens", MAX_NGRAM_LENGTH) if "tokens" in documents.columns else ("terms", 1)
    )


def fit_vocabularies(
    documents: DataFrame,
    subsets: Sequence[Column],
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit one vocabulary for each subset of the documents, counting all of them in a single scan and shuffle.

    Returns ``subset`` (its index in ``subsets``), ``term``, ``doc_count``, ``idf`` and ``other_docs``, the number of
    documents outside the subset that contain the term.
    """
    subset_cols = [f"in_{i}" for i in range(len(subsets))]
    source_col, max_ngram_length = _term_source(documents)
    flagged = documents.select(
        source_col, *(subset.alias(name) for subset, name in zip(subsets, subset_cols))
    )
    names = ["term", "all_docs", *subset_cols]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _COUNT_BATCH_BYTES):
            terms, *occurrences = extract_ngram_occurrences(
                block[source_col], max_ngram_length
            )
            rows, ids = distinct_pairs(*occurrences)
            masks = [np.asarray(block[name].fill_null(False)) for name in subset_cols]
            selectors = [slice(None), *(mask[rows] for mask in masks)]
            doc_counts = (
                np.bincount(ids[selector], minlength=len(terms))
                for selector in selectors
            )
            yield pa.record_batch([terms, *doc_counts], names).filter(terms.is_valid())
            # A sentinel row with a null term carries the total document counts.
            yield pa.record_batch(
                [
                    pa.nulls(1, terms.type),
                    [len(block)],
                    *([mask.sum()] for mask in masks),
                ],
                names,
            )

    ship_package(documents.sparkSession)
    term_counts = materialize(
        flagged.mapInArrow(
            count_terms,
            ", ".join(["term string", *(f"{name} long" for name in names[1:])]),
        )
        .groupBy("term")
        .agg(
            F.sum("all_docs").alias("all_docs"),
            F.array(*map(F.sum, subset_cols)).alias("doc_counts"),
        )
        .filter(F.isnull("term") | (F.col("all_docs") >= limits.min_docs))
    )
    [subset_sizes] = term_counts.filter(F.isnull("term")).select(
        "doc_counts"
    ).first() or [[0] * len(subsets)]
    per_subset = F.posexplode("doc_counts").alias("subset", "doc_count")
    subset_counts = term_counts.filter(F.isnotnull("term")).select(
        "term", "all_docs", per_subset
    )
    subset_size = F.lit(subset_sizes)[F.col("subset")]
    doc_count = F.col("doc_count")
    max_docs = F.lit(str(limits.max_share)).cast("decimal(12,10)") * subset_size
    eligible = subset_counts.filter(
        doc_count.between(max(limits.min_docs, 1), max_docs)
    ).select(
        "subset",
        "term",
        "doc_count",
        (F.ln((subset_size + 1.0) / (doc_count + 1.0)) + 1).alias("idf"),
        (F.col("all_docs") - doc_count).alias("other_docs"),
    )
    return _select_top_terms(materialize(eligible), limits.max_terms)


def _select_top_terms(eligible: DataFrame, limit: int) -> DataFrame:
    if eligible.groupBy("subset").count().filter(F.col("count") > limit).isEmpty():
        return eligible
    ranked = with_global_rank(eligible, ["subset", F.desc("doc_count"), "term"], "rank")
    start_ranks = ranked.groupBy("subset").agg(F.min("rank").alias("start"))
    top_terms = ranked.join(F.broadcast(start_ranks), "subset").filter(
        F.col("rank") < F.col("start") + limit
    )
    return top_terms.select(*eligible.columns)


def fit_vocabulary(
    documents: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit a vocabulary on all documents: ``term``, ``term_index`` in code point order, ``doc_count`` and ``idf``."""
    term_index = F.row_number().over(Window.partitionBy("subset").orderBy("term")) - 1
    vocabulary = fit_vocabularies(documents, [F.lit(True)], limits)
    return vocabulary.select("term", term_index.alias("term_index"), "doc_count", "idf")


def load_terms(table: DataFrame) -> pa.Table:
    """Collect a table sorted by ``term`` in code point order, failing if it exceeds ``MAX_LOADED_TERMS`` rows."""
    rows = table.limit(MAX_LOADED_TERMS + 1).toArrow()
    if rows.num_rows > MAX_LOADED_TERMS:
        raise ValueError(f"There are more than {MAX_LOADED_TERMS:,} terms.")
    return rows.sort_by("term")


def term_matrix(term_ids: pa.ListArray) -> SparseBinaryMatrix:
    """Build the binary document-term matrix, with documents as rows and terms as columns."""
    return SparseBinaryMatrix(
        term_ids.value_lengths().to_numpy(), term_ids.flatten().to_numpy()
    )


def document_matrix(term_ids: pa.ListArray, vocab_size: int) -> SparseBinaryMatrix:
    """Build the transpose of :func:`term_matrix` for a vocabulary of ``vocab_size`` terms."""
    ids = term_ids.flatten().to_numpy().astype(np.int64)
    packed_pairs = np.sort(
        ids << 32 | parent_indices(term_ids.value_lengths().to_numpy())
    )
    return SparseBinaryMatrix(
        np.bincount(ids, minlength=vocab_size), packed_pairs.astype(np.int32)
    )


def l2_scale_factors(doc_terms: SparseBinaryMatrix, idf: np.ndarray) -> np.ndarray:
    """Return the factor that L2-normalizes the TF-IDF vector of each :func:`term_matrix` row, or 0 if it is empty."""
    norms = np.sqrt(doc_terms @ idf[:, None] ** 2)[:, 0]
    return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code point order with their inverse document frequencies.

    A term whose ``idf`` is 0 has no effect. This lets the vocabularies of several folds share one list of terms, and
    therefore one encoding of the documents.
    """

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Load a vocabulary from ``term`` and ``idf`` columns."""
        rows = load_terms(table.select("term", "idf"))
        terms = pc.unique(rows["term"])
        idf = np.zeros(len(terms))
        idf[pc.index_in(rows["term"], terms).to_numpy()] = rows["idf"].to_numpy()
        return cls(terms, idf)

    @classmethod
    def from_subsets(cls, table: DataFrame, subset_count: int) -> list[Vocabulary]:
        """Load the result of :func:`fit_vocabularies` as vocabularies over shared terms, collecting each term once."""
        idfs = (
            F.when(F.col("subset") == subset, F.col("idf")).otherwise(0.0)
            for subset in range(subset_count)
        )
        rows = load_terms(table.groupBy("term").agg(*map(F.max, idfs)))
        terms = rows["term"].combine_chunks()
        return [cls(terms, idf.to_numpy()) for idf in rows.columns[1:]]

    def prefixes(self) -> np.ndarray:
        """Return the index of each term's prefix (the term without its last word), or -1 if there is none."""
        prefix_terms = pc.struct_field(
            pc.extract_regex(self.terms, "^(?P<words>.*) "), "words"
        )
        return (
            pc.index_in(prefix_terms, self.terms, skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``term_ids``, the sorted indices of each document's in-vocabulary ``terms``, without a shuffle."""
        ship_package(documents.sparkSession)
        source_col, max_ngram_length = _term_source(documents)
        terms_bc = documents.sparkSession.sparkContext.broadcast(self.terms)

        def encode_batch(token_lists: pa.Array) -> pa.Array:
            return lookup_term_indices(token_lists, max_ngram_length, terms_bc.value)

        return documents.withColumn(
            "term_ids", F.arrow_udf(encode_batch, "array<int>")(source_col)
        )

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Add ``vector``: the ``term``, ``term_index`` and ``weight`` of each known term, in code point order."""
        if not (terms := self.terms.to_pylist()):
            entries = "array<struct<term string, term_index int, weight double>>"
            return documents.withColumn("vector", F.array().cast(entries))
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="present", outputCol="weighted"
        )
        normalizer = Normalizer(inputCol="weighted", outputCol="vector")
        tfidf = normalizer.transform(
            idf_scaler.transform(
                with_multi_hot_vector(documents, "terms", terms, "present")
            )
        )
        indices = F.col("vector.indices")
        weights = F.col("vector.values")
        names = lookup_vocabulary_entries(terms, indices).alias("term")
        entries = F.arrays_zip(
            names, indices.alias("term_index"), weights.alias("weight")
        )
        unwrapped = tfidf.select(
            *documents.columns,
            projection_barrier(F.unwrap_udt("vector")).alias("vector"),
        )
        return unwrapped.withColumn("vector", entries)


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial row counts, rating sums and distinct professor counts per term from batches sorted by professor.

    The first and last professor of a batch may also appear in other batches, so they are emitted by ID instead of
    being counted.
    """
    names = ["term_index", "is_named", "prof_id", "rows", "sum", "professors"]
    for batch in batches:
        ids = batch["term_ids"].flatten().to_numpy()
        rows = parent_indices(batch["term_ids"].value_lengths().to_numpy())
        professors = batch["prof_id"].dictionary_encode(null_encoding="encode")
        pair_profs, pair_terms = distinct_pairs(
            professors.indices.to_numpy()[rows], ids
        )
        is_boundary = (pair_profs == 0) | (pair_profs == len(professors.dictionary) - 1)
        prof_ids = professors.dictionary.take(pair_profs[is_boundary])
        zeros = np.zeros(is_boundary.sum(), np.int64)
        keys = pair_terms[is_boundary], pa.repeat(True, len(prof_ids)), prof_ids
        yield pa.record_batch([*keys, zeros, zeros.astype(float), zeros], names)

        support, sums = np.bincount(ids), np.bincount(
            ids, batch["rating"].fill_null(0).to_numpy()[rows]
        ).astype(float)
        present = np.flatnonzero(support).astype(np.int32)
        totals = (
            x[present]
            for x in (
                support,
                sums,
                np.bincount(pair_terms[~is_boundary], minlength=len(support)),
            )
        )
        keys = (
            present,
            pa.repeat(False, len(present)),
            pa.nulls(len(present), prof_ids.type),
        )
        yield pa.record_batch([*keys, *totals], names)


def term_rating_lift(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compare the mean rating of documents with and without each term of a :func:`fit_vocabulary` result."""
    term_index = F.row_number().over(Window.orderBy("term")) - 1
    term_lookup = F.broadcast(vocabulary.select("term", term_index.alias("term_index")))
    # The second partition key limits skew by letting a professor with many documents span several partitions.
    sorted_docs = (
        documents.select(
            "prof_id",
            "rating",
            _term_source(documents)[0],
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange("prof_id", "origin")
        .sortWithinPartitions("prof_id")
    )
    key_schema = (
        f"term_index int, is_named boolean, prof_id {dict(documents.dtypes)['prof_id']}"
    )
    term_stats = (
        Vocabulary.from_table(vocabulary)
        .encode(sorted_docs)
        .select("prof_id", "rating", "term_ids")
        .mapInArrow(
            _aggregate_term_stats,
            f"{key_schema}, rows long, sum double, professors long",
        )
        .groupBy("term_index", "is_named", "prof_id")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "sum", "professors")))
        .groupBy("term_index")
        .agg(
            F.sum("rows").alias("support"),
            (F.sum("professors") + F.count_if("is_named")).alias("professors"),
            F.sum("sum").alias("sum"),
        )
    )
    global_totals = documents.agg(
        F.struct(F.count("*").alias("rows"), F.sum("rating").alias("sum"))
    ).scalar()
    mean_when_present = F.col("sum") / F.col("support")
    mean_when_absent = F.try_divide(
        global_totals["sum"] - F.col("sum"), global_totals["rows"] - F.col("support")
    )
    return term_stats.join(term_lookup, "term_index").select(
        "term",
        "support",
        "professors",
        mean_when_present.alias("mean_when_present"),
        mean_when_absent.alias("mean_when_absent"),
        (mean_when_present - mean_when_absent).alias("rating_lift"),
    )
