"""Test every operator and pipeline stage with nulls, duplicates, empty tables and column name collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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
    queries,
    sharding,
    url_filter,
)
from tests.llm.support import random_words, table
from tests.support import assert_same_rows

# One table serves as documents, pages, embeddings, labels and benchmark.
SCHEMA = "doc_id bigint, text string, source string, embedding array<float>, label int"
ALIASES = {
    "page_id": "doc_id",
    "vec_id": "doc_id",
    "html": "text",
    "url": "source",
    "quality": "label",
}
SENTENCE = " ".join(random_words(1, 30))
ROWS = [
    (None, None, None, None, None),
    (None, SENTENCE, "http://a.org/", [1.0, 2.0], 1),
    *[(1, SENTENCE, "http://a.org/", [1.0, 2.0], 1)] * 2,
    (1, "the same id with another text", "", [None, 2.0], 1),
    (2, "", "", [], 0),
    (-(2**63), " \n\t", "b", [0.0, 0.0], 0),
    (2**63 - 1, "x" * 3_000_000, "b", [2.0, 4.0], 1),
]
INTERNAL_COLUMN_NAMES = (
    "hash CHECK node group block line position seed start tokens rank count weight draw before words prefix digest "
    "_joint __JOINT _found _key _salt _salts _copy _copies _word _words _bits _bitmap _lines _kept _hits _leads "
    "_scores _range _chunk a.b"
).split()

OPERATORS = {
    "lines": lambda df: line_dedup.apply_bitmaps(
        df, line_dedup.build_keep_bitmaps(df, min_documents=2)
    ),
    "overlaps": lambda df: decontamination.flag_contaminated(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "shards": lambda df: sharding.assign_shards(df, shards=3),
    "vectors": embedding_dedup.link_near_vectors,
    "mix": lambda df: mixing.plan_mix(df, queries.MIXTURE),
    "language model": lambda df: language_model.score_texts(
        df, ngram_counts.count_ngrams(df)
    ),
    "urls": lambda df: url_filter.apply_url_rules(
        df, table(df.sparkSession, url_filter.RULE_SCHEMA, queries.URL_RULES)
    ),
    "similar texts": jaccard_join.link_similar,
    "main text": lambda df: html_extraction.extract_main_text(
        df, html_extraction.fit_block_weights(df)
    ),
    "quality": lambda df: quality.score_quality(
        df, quality.fit_classifier(df, df.select("doc_id", "quality"))
    ),
}
NATIVE_OPERATORS = ("lines", "overlaps", "mix", "urls")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    documents_df = table(spark, SCHEMA, ROWS).withColumns(
        {alias: F.col(name) for alias, name in ALIASES.items()}
    )
    tables = {
        "documents": documents_df,
        "empty": documents_df.limit(0),
        "labels": documents_df.select("doc_id", "quality"),
        "benchmark": table(
            spark,
            "item_id bigint, text string",
            [(None, None), (1, " ".join(random_words(2, 20)))],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def odd(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def empty(spark, folder):
    return spark.read.parquet(f"{folder}/empty.parquet")


def with_extra_columns(df, column_names):
    return df.withColumns(dict.fromkeys(column_names, F.lit("theirs")))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_modifies_only_output_columns(odd, empty, name):
    result_df = OPERATORS[name](odd)
    assert_same_rows(result_df.select("doc_id", "html"), odd.select("doc_id", "html"))

    output_columns = result_df.columns[len(odd.columns) :]
    collision_result_df = OPERATORS[name](
        with_extra_columns(odd.coalesce(1), [*output_columns, *INTERNAL_COLUMN_NAMES])
    )
    assert_same_rows(
        collision_result_df, with_extra_columns(result_df, INTERNAL_COLUMN_NAMES)
    )

    empty_result_df = OPERATORS[name](empty)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_passes_rows_through_unchanged(spark, folder, odd, empty, name, stage):
    result_df = stage(spark, odd, folder)
    assert result_df.columns == odd.columns or name == "sharding"
    assert (
        not result_df.isEmpty()
        and result_df.select(*odd.columns).subtract(odd).isEmpty()
    )
    expected = with_extra_columns(result_df, INTERNAL_COLUMN_NAMES).toArrow()
    collision_result = stage(
        spark, with_extra_columns(odd, INTERNAL_COLUMN_NAMES), folder
    ).toArrow()
    assert_same_rows(collision_result.select(expected.column_names), expected)
    assert stage(spark, empty, folder).collect() == []


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operator_does_not_start_python_worker(spark, odd, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert OPERATORS[name](odd).toArrow().num_rows == len(ROWS)
