"""Tests for the data scanned and collected when fitting per-fold vocabularies. All terms are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.learning.vocabulary import Vocabulary, VocabularyLimits, fit_vocabularies

FOLDS = 5


@pytest.fixture
def documents(spark):
    fold = F.col("id") % FOLDS
    terms = F.array(
        F.lit("everywhere"),
        F.format_string("fold %d", fold),
        F.format_string("group %d", F.col("id") % 4),
    )
    return spark.range(100, numPartitions=3).select(
        fold.alias("fold"), terms.alias("terms")
    )


def fit_out_of_fold_vocabularies(documents_df):
    return fit_vocabularies(
        documents_df,
        [F.col("fold") != fold for fold in range(FOLDS)],
        VocabularyLimits(min_docs=2),
    )


def test_terms_shared_across_folds_are_collected_once(documents, monkeypatch):
    collected_terms = []
    original_to_arrow = type(documents).toArrow

    def spy_to_arrow(df):
        collected_terms.extend((table := original_to_arrow(df))["term"].to_pylist())
        return table

    monkeypatch.setattr(type(documents), "toArrow", spy_to_arrow)
    vocabularies = Vocabulary.from_subsets(
        fit_out_of_fold_vocabularies(documents), FOLDS
    )
    terms = [
        *(f"fold {fold}" for fold in range(FOLDS)),
        *(f"group {group}" for group in range(4)),
    ]
    assert [vocabulary.terms.to_pylist() for vocabulary in vocabularies] == [
        terms
    ] * FOLDS
    expected_idf = (np.log(81 / 21) + 1) * (1 - np.eye(FOLDS, len(terms)))
    assert np.array([vocabulary.idf for vocabulary in vocabularies]) == pytest.approx(
        expected_idf
    )
    assert sorted(collected_terms) == terms


def test_documents_are_scanned_once(spark, documents):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        fit_out_of_fold_vocabularies(
            documents.mapInArrow(count_rows, documents.schema)
        ).count()
        == 8 * FOLDS
    )
    assert rows_read.value == 100


def test_idf_counts_empty_documents_and_ignores_null_terms(spark):
    documents_df = spark.createDataFrame(
        [(["a", None],), (["a"],), ([None],), ([],)], "terms array<string>"
    )
    [row] = fit_vocabularies(
        documents_df, [F.lit(True)], VocabularyLimits(min_docs=1)
    ).collect()
    assert (row.term, row.doc_count, row.idf) == (
        "a",
        2,
        pytest.approx(np.log(5 / 3) + 1),
    )


def test_empty_input_produces_empty_vocabularies(documents):
    vocabularies = Vocabulary.from_subsets(
        fit_out_of_fold_vocabularies(documents.limit(0)), FOLDS
    )
    assert [
        (len(vocabulary.terms), len(vocabulary.idf)) for vocabulary in vocabularies
    ] == [(0, 0)] * FOLDS
