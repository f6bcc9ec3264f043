"""Test the corpus pipeline on synthetic data with injected low-quality text, duplicates and benchmark quotes."""

from collections import Counter

import pytest

import corpus_pipeline
from lectern.session import materialize
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column,
    random_words,
    replace_words,
    table,
)
from tests.support import assert_same_rows

CLEAN = range(240)
JUNK = range(240, 280)
COPIES = range(280, 320)
QUOTING = range(320, 330)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_item = random_words(999, 30)
    texts = [
        *(" ".join(random_words(n, 150 + n % 50)) for n in CLEAN),
        *("$$$ ".join(random_words(n, 100 + n % 100)) for n in JUNK),
        *(
            replace_words(random_words(n % 10, 150 + n % 10), range(n % 3))
            for n in COPIES
        ),
        *(
            " ".join(
                [
                    *random_words(n, 70),
                    replace_words(benchmark_item, range(n % 8, 30, 8)),
                    *random_words(n + 1000, 70),
                ]
            )
            for n in QUOTING
        ),
    ]
    tables = {
        "documents": table(
            spark,
            DOCUMENT_SCHEMA,
            ((n, text, "abc"[n % 3]) for n, text in enumerate(texts)),
        ),
        "labels": table(
            spark,
            "doc_id bigint, quality int",
            ((n, int(n not in JUNK)) for n in range(0, 280, 2)),
        ),
        "benchmark": table(
            spark, "item_id bigint, text string", [(0, " ".join(benchmark_item))]
        ),
    }
    path = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    documents_df, ids_by_stage = (
        read_with_inferred_schema(spark, folder, "documents"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, folder))
        ids_by_stage.append(column(documents_df, "doc_id"))
    assert ids_by_stage[:3] == [
        [*CLEAN, *COPIES, *QUOTING],
        [*CLEAN, *QUOTING],
        [*CLEAN],
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and max(Counter(ids_by_stage[3]).values()) == 2
    )

    word_counts = Counter(
        source
        for source, text in column(documents_df, "source", "text")
        for _ in text.split()
    )
    assert [
        8 * word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([5, 2, 1], abs=0.05)
    assert set(column(documents_df, "shard")) <= set(range(40))
    assert_same_rows(corpus_pipeline.run(spark, folder), documents_df)
