"""Test line-level deduplication across documents."""

import random

import pytest
from pyspark.sql import functions as F

from lectern.llm import line_dedup, queries, sql
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column,
    make_documents_df,
    run_duckdb_sql,
    table,
    disable_partition_coalescing,
)
from tests.support import assert_same_rows, get_physical_plan

BOILERPLATE_LINE = "This made-up notice is long enough to count."


def deduplicate_lines(documents_df, **options):
    return line_dedup.apply_bitmaps(
        documents_df, line_dedup.build_keep_bitmaps(documents_df, **options)
    )


def test_query_matches_reference_sql(spark, data):
    expected = run_duckdb_sql(
        sql.DEDUPLICATED_LINES,
        documents=read_with_inferred_schema(spark, data, "documents"),
    )
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.deduplicated_lines(spark, data), expected)


@pytest.mark.parametrize("probe_share", [0.0, 0.05, 1.0])
def test_result_is_independent_of_hot_key_splitting(spark, probe_share):
    rng = random.Random(1)
    common_lines = [
        BOILERPLATE_LINE,
        BOILERPLATE_LINE.upper(),
        f" \t{BOILERPLATE_LINE}\r\x0b",
        f"\xa0{BOILERPLATE_LINE}",
        "É" * 40,
        "é" * 40,
        "🔥" * 39,
        "",
    ]

    def generate_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.4
            else f"{BOILERPLATE_LINE} {rng.randrange(600)}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.choice([1, 3, 64, 65, 200])))
        for _ in range(60)
    ]
    documents_df = make_documents_df(spark, [*texts, None, "", "\n"])
    with disable_partition_coalescing(spark):
        result_df = deduplicate_lines(documents_df, probe_share=probe_share)
    digests_df = result_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
    assert_same_rows(
        digests_df, run_duckdb_sql(sql.DEDUPLICATED_LINES, documents=documents_df)
    )


def test_dedup_requires_five_documents_and_keeps_all_occurrences_in_one(spark):
    text = f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}"
    assert (
        column(deduplicate_lines(make_documents_df(spark, [text] * 4)), "text")
        == [text] * 4
    )
    assert column(
        deduplicate_lines(make_documents_df(spark, [BOILERPLATE_LINE] + [text] * 4)),
        "text",
    ) == ["", "own", "own", "own", text]
    assert column(
        deduplicate_lines(make_documents_df(spark, [text] * 5), largest_id_first=False),
        "n_dropped",
    ) == [0, 2, 2, 2, 2]


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    documents_df = make_documents_df(
        spark, ["x\n" * 191 + BOILERPLATE_LINE, BOILERPLATE_LINE]
    )
    [row] = line_dedup.build_keep_bitmaps(documents_df, min_documents=2).collect()
    assert (row.doc_id, row.keep_bitmap) == (0, {2: 2**63 - 1})


def test_duplicate_ids_count_as_one_document_and_null_ids_rank_last(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\na"),
        (1, f"b\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
    ]
    documents_df = table(spark, DOCUMENT_SCHEMA, rows)
    assert column(deduplicate_lines(documents_df, min_documents=3), "text") == [
        "",
        "",
        "a",
        "b",
        BOILERPLATE_LINE,
    ]
    assert (
        column(deduplicate_lines(documents_df, min_documents=4), "n_dropped") == [0] * 5
    )


def test_plan_shuffles_and_sorts_once_without_line_text(spark, monkeypatch):
    plans, original_repeats = [], line_dedup._repeats

    def record_plan(*args):
        duplicates_df = original_repeats(*args)
        plans.append(get_physical_plan(duplicates_df))
        return duplicates_df

    monkeypatch.setattr(line_dedup, "_repeats", record_plan)
    line_dedup.build_keep_bitmaps(make_documents_df(spark, [BOILERPLATE_LINE]))
    patterns = ("rangepartitioning", "hashpartitioning", "Sort [", ":string")
    assert [plans[0].count(pattern) for pattern in patterns] == [1, 0, 1, 0]
