"""Test benchmark decontamination against a brute-force window comparison, using synthetic items and edited copies."""

import random
from itertools import combinations

import pytest

from lectern.llm import decontamination, queries
from lectern.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    column,
    make_documents_df,
    random_words,
    replace_words,
    table,
)

BENCHMARK_ITEM = random_words(1, 13)


def make_benchmark_df(spark, texts):
    return table(spark, "item_id bigint, text string", enumerate(texts))


def overlaps(document, item):
    width = min(13, len(item))
    document_windows, item_windows = (
        [words[start : start + width] for start in range(len(words) - width + 1)]
        for words in (document, item)
    )
    distances = (
        sum(map(str.__ne__, left, right))
        for left in document_windows
        for right in item_windows
    )
    return width >= 7 and min(distances, default=99) <= (2 if width == 13 else 0)


def test_flagged_documents_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        random_words(seed, length, vocabulary=3)
        for seed, length in enumerate([6, 7, 8, 12, 13, 14, 30, 40])
    ]
    texts = [
        random_words(seed, rng.randrange(60), vocabulary=3) for seed in range(100, 500)
    ]
    expected = [
        min((n for n, item in enumerate(items) if overlaps(text, item)), default=None)
        for text in texts
    ]
    assert 40 < expected.count(None) < 360
    input_dfs = make_documents_df(spark, map(" ".join, texts)), make_benchmark_df(
        spark, map(" ".join, items)
    )
    flagged_df = flag_contaminated(*input_dfs)
    assert column(flagged_df, "item_id", "contaminated") == [
        (item, item is not None) for item in expected
    ]
    match_columns = ("item_id", "n_hits", "first_token", "last_token")
    for max_contexts in (0, 1):
        lookup_result_df = flag_contaminated(
            *input_dfs, OverlapRule(max_contexts=max_contexts)
        )
        assert column(lookup_result_df, *match_columns) == column(
            flagged_df, *match_columns
        )


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    original_compared = decontamination._compared
    pair_counts = []

    def record_pair_count(hits, contexts, rule):
        pair_counts.append(hits.join(contexts, "seed").count())
        return original_compared(hits, contexts, rule)

    monkeypatch.setattr(decontamination, "_compared", record_pair_count)
    questions = [BENCHMARK_ITEM[:7] + random_words(seed, 8) for seed in range(10, 1010)]
    quotes = [
        replace_words(questions[17], [7, 9]),
        replace_words(questions[18], [7, 8, 9]),
        " ".join(questions[19]),
    ]
    documents_df = make_documents_df(spark, [*quotes, *map(" ".join, questions[500:])])
    flagged_df = flag_contaminated(
        documents_df, make_benchmark_df(spark, map(" ".join, questions[:500]))
    )
    assert column(flagged_df.filter("contaminated"), "doc_id", "item_id") == [
        (0, 17),
        (2, 19),
    ]
    assert sum(pair_counts) < 500


@pytest.mark.parametrize(("substitutions", "caught"), [(2, True), (3, False)])
def test_substitution_limit_is_independent_of_position(spark, substitutions, caught):
    documents_df = make_documents_df(
        spark,
        (
            replace_words(BENCHMARK_ITEM, positions)
            for positions in combinations(range(13), substitutions)
        ),
    )
    assert set(
        column(
            flag_contaminated(
                documents_df, make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)])
            ),
            "contaminated",
        )
    ) == {caught}


def test_detects_reformatted_quote_at_end_of_long_document(spark):
    filler = " ".join(random_words(2, 200_000))
    documents_df = make_documents_df(
        spark,
        [filler, f"{filler}\n«" + ",\t".join(BENCHMARK_ITEM).upper() + "»!!", None],
    )
    benchmark_df = make_benchmark_df(
        spark, [None, "", " ".join(BENCHMARK_ITEM), " ".join(BENCHMARK_ITEM)]
    )
    matches = column(
        flag_contaminated(documents_df, benchmark_df), "item_id", "first_token"
    )
    assert matches == [(None, None), (2, 200_000), (None, None)]
    assert column(drop_contaminated(documents_df, benchmark_df), "doc_id") == [0, 2]
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 3


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))


def test_query_flags_all_verbatim_quotes_with_few_extra_matches(spark, data):
    items = [
        " ".join(text.split())
        for text in column(read_with_inferred_schema(spark, data, "benchmark"), "text")
    ]
    texts = [
        " ".join(text.split())
        for text in column(read_with_inferred_schema(spark, data, "documents"), "text")
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(item in text for item in items)
    }
    flagged_ids = set(
        column(
            queries.benchmark_contamination(spark, data).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
