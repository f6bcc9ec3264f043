"""Tests for batch job outputs, input validation and reruns. The pages and reviews built here are synthetic."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.operators import profile, words
from lectern.operators.cleaning import select_valid_review_tags
from lectern.operators.tag_encoding import TagEncoder
from lectern.plans import collection
from lectern.plans.report import publish_review_report
from lectern.queries.catalog import QUERIES
from lectern.sources import files
from lectern.sources.pages import parse_review_pages
from lectern.sources.published import require_current_version, read_published
from lectern.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    make_fetch_row,
    make_df,
    make_page_body,
    run_reference_sql,
)


def test_review_collection_quarantines_with_reasons_and_round_trips(spark, tmp_path):
    body = make_page_body(
        [None, {"legacyId": 5, "comment": ' a,"b"\ud83d\n🔥'}, {"comment": "no id"}]
    )
    fetch_rows = [
        make_fetch_row(1, None, http_status=None),
        make_fetch_row(2, "Slow down", http_status=429),
        make_fetch_row(3, body, http_status=500),
        make_fetch_row(4, body[:-1]),
        make_fetch_row(5, body),
        make_fetch_row(6, make_page_body([{"legacyId": 6}])),
        make_fetch_row(7, body, walk_id=2, prof_id=99),
    ]
    professors_df = make_df(spark, "professors", [{"prof_id": 1}] * 2)
    collected_df = collection.collect_reviews(
        make_df(spark, "review_pages", fetch_rows), professors_df, str(tmp_path)
    )
    assert collected_df.select(
        "fetch_id", "edge_no", "review_id", "comment_text"
    ).collect() == [(5, 2, 5, 'a,"b" 🔥')]
    assert_same_rows(
        collection.read_collected(spark, str(tmp_path), "reviews"),
        collected_df.drop("fetch_id", "edge_no"),
    )
    quarantine_df = read_published(spark, str(tmp_path), "quarantine")
    assert sorted(quarantine_df.select("fetch_id", "edge_no", "reason").collect()) == [
        (1, None, "connection_failure"),
        (2, None, "throttled"),
        (3, None, "http_error"),
        (4, None, "bad_body"),
        (5, 1, "edge_without_id"),
        (5, 3, "edge_without_id"),
    ]


def test_loading_exports_separates_valid_and_malformed_records(
    spark, awkward_data, tmp_path
):
    counts = dict(
        QUERIES["review_csv_load"](spark, awkward_data, str(tmp_path))
        .groupBy("status")
        .count()
        .collect()
    )
    quarantine_df = read_published(spark, str(tmp_path), "quarantine")
    assert quarantine_df.columns == ["line_id", "file_name", "line_text"]
    assert counts == {
        "ok": read_published(spark, str(tmp_path), "reviews").count(),
        "malformed": quarantine_df.count(),
    }


def test_late_arriving_page_does_not_overwrite_newer_records(spark, tmp_path):
    existing_df = make_df(
        spark,
        "professors",
        [{"prof_id": n, "department": "stored"} for n in (1, 1, 2, 2)],
    )
    schools_df = make_df(spark, "schools", [{"school_id": 1}])

    def merge_page(fetch_id, age_days, department, prof_ids):
        body = make_page_body(
            [{"legacyId": n, "department": department} for n in prof_ids],
            crawl="professors",
        )
        pages_df = make_df(
            spark,
            "professor_pages",
            [
                make_fetch_row(
                    fetch_id, body, fetched_at=NOON - timedelta(days=age_days)
                )
            ],
        )
        merged_df = collection.merge_professors(
            existing_df, pages_df, schools_df, str(tmp_path)
        )
        return sorted(merged_df.select("prof_id", "department", "change").collect())

    unchanged_rows = [(2, "stored", "kept")] * 2
    assert merge_page(1, 0, "new", [1]) == [(1, "new", "replaced"), *unchanged_rows]
    assert merge_page(2, 5, "old", [1, 3]) == [
        (1, "new", "kept"),
        *unchanged_rows,
        (3, "old", "inserted"),
    ]


def test_review_upsert_is_idempotent(spark, awkward_data, tmp_path):
    first_df, second_df = (
        QUERIES["review_upsert"](spark, awkward_data, str(tmp_path)).drop("change")
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


def test_empty_tag_vocabulary_produces_no_indicators(spark):
    encoder = TagEncoder.fit(
        select_valid_review_tags(make_df(spark, "reviews", [{"review_id": 1}]))
    )
    tagged_df = make_df(spark, "tags array<string>", [{"tags": ["new", "new"]}])
    assert encoder.encode(tagged_df).first() == (["new", "new"], [], [])
    assert encoder.one_hot(tagged_df).columns == ["tags"]


@pytest.mark.parametrize("trailer", ["] junk {", "]", ",1]", ",1", " x"])
def test_rejects_json_body_with_trailing_content(spark, trailer):
    body = make_page_body([{"legacyId": 5}])
    parsed_df = parse_review_pages(
        make_df(
            spark,
            "review_pages",
            [make_fetch_row(1, f"{body} \n"), make_fetch_row(2, body + trailer)],
        )
    )
    assert dict(parsed_df.select("fetch_id", "failure").collect()) == {
        1: None,
        2: "bad_body",
    }


def test_holdout_split_preserves_rows_without_professor_overlap(
    spark, awkward_data, tmp_path
):
    splits_df = QUERIES["group_holdout_split"](spark, awkward_data, str(tmp_path))
    assert_same_rows(
        splits_df.drop("side"),
        run_reference_sql("group_folds", awkward_data).drop(["fold", "fold_of_two"]),
    )
    split_sizes = QUERIES["holdout_split_sizes"](spark, awkward_data).collect()
    assert len(split_sizes) == 4
    for target, split, row_count, professor_count in split_sizes:
        written_counts = (
            read_published(spark, str(tmp_path), f"{target}/{split}")
            .groupBy("prof_id")
            .count()
            .collect()
        )
        target_rows = splits_df.where(F.col("target_col") == target).collect()
        assert dict(written_counts) == {
            row.prof_id: row.row_count for row in target_rows if row.side == split
        }
        assert (row_count, professor_count) == (
            sum(dict(written_counts).values()),
            len(written_counts),
        )
        assert split == "train" or professor_count == -(-len(target_rows) // 5)


def test_report_writes_all_tables_and_handles_constant_ratings(spark, tmp_path):
    reviews_df = make_df(
        spark,
        "reviews",
        (
            {"review_id": n, "clarity_rating": 3.0, "difficulty_rating": n}
            for n in (1, 2)
        ),
    )
    metrics = {
        row.metric: row[1:]
        for row in publish_review_report(reviews_df, (), str(tmp_path)).collect()
    }
    assert (
        metrics["clarity_difficulty_corr"] == metrics["most_common_tag"] == (None, None)
    )
    assert metrics["difficulty_mean"] == (1.5, None)
    assert (
        len(
            [
                name
                for name in files.children(
                    spark, require_current_version(spark, str(tmp_path))
                )
                if name[0] != "_"
            ]
        )
        == 9
    )
    with pytest.raises(KeyError, match="date_text"):
        publish_review_report(reviews_df.drop("date_text"), (), str(tmp_path))


@pytest.fixture(scope="module")
def periods(spark, data):
    pdf = profile.with_derived_columns(read_table(spark, data, "reviews")).toPandas()
    return dict(
        list(pdf.groupby(pdf.posted_at.dt.strftime("%Y").fillna("unknown")))
    ) | {"all": pdf}


def test_approx_distinct_counts_are_within_tolerance(spark, data, periods):
    estimates = QUERIES["approx_distinct_profile"](spark, data).collect()
    assert {row.period: row.review_rows for row in estimates} == {
        period: len(pdf) for period, pdf in periods.items()
    }
    for row in estimates:
        assert list(row[2:]) == pytest.approx(
            periods[row.period][["review_id", "prof_id", "class_name"]]
            .nunique()
            .tolist(),
            rel=0.05,
        )


def test_approx_distinct_counts_ignore_duplicates_and_partitioning(spark):
    reviews_df = spark.range(120_000).selectExpr(
        "id review_id", "id % 40000 prof_id", "'' class_name", "'' date_text"
    )
    baseline_df = profile.approx_distinct_profile(reviews_df).drop("review_rows")
    assert baseline_df.first()[1:] == pytest.approx((120_000, 40_000, 1), rel=0.03)
    assert_same_rows(
        profile.approx_distinct_profile(
            reviews_df.union(reviews_df).repartition(3)
        ).drop("review_rows"),
        baseline_df,
    )


def test_length_quantiles_are_within_rank_error(spark, data, periods):
    quantiles = QUERIES["approx_length_quantiles"](spark, data).collect()
    assert len(quantiles) == 5 * len(periods)
    for period, percentile, size, length in quantiles:
        lengths = periods[period].word_count
        assert size == len(lengths) and (lengths == length).any()
        tolerance = 1 + size / 1000
        assert (
            (lengths < length).sum() - tolerance
            <= size * percentile / 100
            <= (lengths <= length).sum() + tolerance
        )


def test_word_counts_are_exact_for_small_tables_and_proportional_when_sampled(
    spark, data
):
    exact_counts = {
        row["word"]: row["occurrences"]
        for row in run_reference_sql("top_words", data).to_pylist()
    }
    assert (
        dict(
            QUERIES["sampled_top_words"](spark, data)
            .select("word", "sample_count")
            .collect()
        )
        == exact_counts
    )
    reviews_df = read_table(spark, data, "reviews")
    stop_words = words.stop_word_set(read_table(spark, data, "stop_words"), "english")
    for row in words.sampled_top_words(
        reviews_df, stop_words, size=5000, limit=5
    ).collect():
        assert row.sample_count == pytest.approx(
            exact_counts[row.word] * row.sample_rows / reviews_df.count(), rel=0.1
        )
