"""Tests that force the code paths for large or skewed inputs on small data and compare them with reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.operators import splits, tag_encoding, walks, words
from lectern.operators.joins import collect_at_most, lookup_join
from lectern.operators.ranking import first_per_group, with_global_rank
from lectern.queries.catalog import QUERIES
from lectern.sources.pages import parse_review_pages
from lectern.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    configured,
    make_fetch_row,
    make_df,
    make_page_body,
    get_physical_plan,
    run_reference_sql,
)


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 50)
    return spark.range(900, numPartitions=6).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(30).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted_df = lookup_join(
        skewed, lookup_df, ["key"], how, broadcast_bytes=0, rows_per_salt=100
    )
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_first_per_group_limits_groups_before_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(first_per_group(skewed, ["key"], ["id"])).partition(
            "Exchange"
        )[2]
    )


@pytest.mark.parametrize(
    "name", ["tag_rating_summary", "tag_rating_lift", "monthly_rating_trends"]
)
def test_unused_comment_column_is_pruned(spark, tiny_data, name):
    assert "comment_text" not in get_physical_plan(QUERIES[name](spark, tiny_data))


def test_global_ranks_are_contiguous_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(skewed, [F.desc("id")], "rank")
    assert len(ranked_df.inputFiles()) > 1
    assert {row.id + row.rank for row in ranked_df.collect()} == {900}


def test_collect_at_most_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


@pytest.mark.parametrize(
    "name", ["model_ready_reviews", "review_preprocess", "tag_one_hot"]
)
def test_tag_encoding_falls_back_to_join_above_memory_limit(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(tag_encoding, "IN_MEMORY_BYTES", 2)
    assert_same_rows(
        QUERIES[name](spark, awkward_data), run_reference_sql(name, awkward_data)
    )


@pytest.mark.parametrize("short_walk_pages", [0, 2])
def test_pointer_doubling_finds_same_resume_points_and_visited_pages(
    spark, awkward_data, short_walk_pages
):
    parsed_df = parse_review_pages(read_table(spark, awkward_data, "review_pages"))
    resume_points_df = walks.resume_points(
        parsed_df, ["walk_id", "prof_id"], short_walk_pages
    )
    assert_same_rows(
        resume_points_df, run_reference_sql("crawl_resume_points", awkward_data)
    )
    assert_same_rows(
        *(
            walks.visited_pages(parsed_df, ["walk_id", "prof_id"], threshold)
            for threshold in (short_walk_pages, 999)
        )
    )


@pytest.mark.parametrize("short_walk_pages", [0, 100])
def test_classifies_long_cursor_chains_as_complete_loop_or_stopped(
    spark, short_walk_pages
):
    pages = []
    for walk_id, (length, last_cursor) in enumerate(
        [(64, None), (65, "30"), (33, "lost")]
    ):
        cursors = [None, *map(str, range(1, length)), last_cursor]
        for request_cursor, end_cursor in [*zip(cursors, cursors[1:]), ("stray", "5")]:
            pages.append(
                make_fetch_row(
                    len(pages),
                    make_page_body([{}, None], end_cursor),
                    walk_id=walk_id,
                    request_cursor=request_cursor,
                )
            )
    resume_points_df = walks.resume_points(
        parse_review_pages(make_df(spark, "review_pages", pages)),
        ["walk_id"],
        short_walk_pages,
    )
    assert sorted(map(tuple, resume_points_df.collect())) == [
        (0, "complete", None, 64, 128, 1),
        (1, "loop", None, 65, 130, 1),
        (2, "stopped", "lost", 33, 66, 1),
    ]


def make_sizes_df(spark, sizes):
    return make_df(
        spark,
        "prof_id bigint, row_count bigint",
        ({"prof_id": n, "row_count": size} for n, size in enumerate(sizes)),
    )


@pytest.mark.parametrize("seed", range(3))
def test_fold_assignment_matches_greedy_reference(spark, seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.9)) for _ in range(3000)]
    fold_counts = {"two": 2, "five": 5, "eleven": 11}
    assignments = {
        row.prof_id: row
        for row in splits.assign_folds(
            make_sizes_df(spark, sizes), fold_counts
        ).collect()
    }
    for column, num_folds in fold_counts.items():
        fold_sizes = [0] * num_folds
        for prof_id in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
            smallest_fold = fold_sizes.index(min(fold_sizes))
            fold_sizes[smallest_fold] += sizes[prof_id]
            assert assignments[prof_id][column] == smallest_fold + 1


def test_rejects_more_folds_than_professors(spark):
    with pytest.raises(ValueError, match="4 professors into 5 folds"):
        splits.assign_folds(make_sizes_df(spark, [3, 2, 1, 1]), {"fold": 5})


@pytest.mark.parametrize(
    ("professors", "share", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (70_001, 0.2, 14_001)],
)
def test_holdout_contains_exact_fraction_of_professors(
    spark, professors, share, expected
):
    ids_df = spark.range(professors).toDF("prof_id")
    assert (
        ids_df.filter(splits.build_holdout_condition(ids_df, share)).count() == expected
    )


def test_split_depends_only_on_seed(spark):
    ids_df = spark.range(2000).toDF("prof_id")

    def get_holdout_ids(professors_df, seed):
        return {
            row.prof_id
            for row in ids_df.filter(
                splits.build_holdout_condition(professors_df, seed=seed)
            ).collect()
        }

    baseline_ids = get_holdout_ids(ids_df, 42)
    assert baseline_ids == get_holdout_ids(
        ids_df.orderBy(F.desc("prof_id")).repartition(3), 42
    )
    assert 50 < len(baseline_ids & get_holdout_ids(ids_df, 43)) < 110
    assert 170 < sum(prof_id < 1000 for prof_id in baseline_ids) < 230


def test_exact_sample_has_requested_size_and_samples_duplicates_individually(
    spark, skewed
):
    sample_df = words.exact_sample(skewed.select("key"), 300, 900, seed=1)
    assert sample_df.count() == 300
    assert 70 < sample_df.filter("key = 7").count() < 130
    assert_same_rows(
        sample_df,
        words.exact_sample(skewed.select("key").repartition(7), 300, 900, seed=1),
    )
    assert Counter(sample_df.collect()) != Counter(
        words.exact_sample(skewed.select("key"), 300, 900, seed=2).collect()
    )
