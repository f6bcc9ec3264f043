"""Stop word lists and word and term frequency statistics for review comments."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import content_words, tokens
from lectern.operators.joins import collect_at_most, lookup_join
from lectern.operators.ranking import top_n_rows
from lectern.session import materialize, ship_package

MAX_STOP_WORDS = 50_000


def stop_word_set(
    stop_words: DataFrame, list_name: str | None = None
) -> frozenset[str]:
    """Collect the stop words in ``list_name`` to the driver, or those in all lists if it is ``None``."""
    selected = (
        stop_words
        if list_name is None
        else stop_words.filter(F.col("list_name") == list_name)
    )
    return frozenset(
        row.word
        for row in collect_at_most(
            selected.select("word").dropna(), MAX_STOP_WORDS, "stop words"
        )
    )


def default_stop_list(stop_words: DataFrame, schools: DataFrame) -> DataFrame:
    """Combine English stop words with school code and name tokens, adding ``is_english`` and ``school_count``.

    School names carry no information about teaching, but would form their own topics if left in the text.
    """
    ship_package(schools.sparkSession)
    english = stop_words.filter(F.col("list_name") == "english").select(
        "word", F.lit(True).alias("is_english")
    )
    school_tokens = tokens(F.concat_ws(" ", "school_code", "school_name"), ())
    schools_by_word = schools.select(
        F.explode(F.array_distinct(school_tokens)).alias("word")
    ).groupBy("word")
    combined = english.distinct().join(
        schools_by_word.agg(F.count("*").alias("school_count")), "word", "full"
    )
    return combined.fillna({"is_english": False, "school_count": 0})


def with_word_frequencies(words: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``occurrences`` and ``doc_count`` to distinct words, counted over the documents' ``tokens``."""
    exploded_tokens = F.posexplode(
        F.concat("tokens", F.array_distinct("tokens"))
    ).alias("place", "word")
    token_rows = documents.withColumn("length", F.size("tokens")).select(
        "length", exploded_tokens
    )
    is_occurrence = F.col("place") < F.col("length")
    counts = (
        lookup_join(token_rows, words.select("word"), ["word"], "left_semi")
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("doc_count"),
        )
    )
    return words.join(counts, "word", "left").fillna(0, ["occurrences", "doc_count"])


def top_words(
    reviews: DataFrame, stop_words: Collection[str], limit: int = 25
) -> DataFrame:
    """Return the most frequent content words in the raw comments."""
    words = reviews.select(
        F.explode(content_words(F.col("comment_text"), stop_words)).alias("word")
    )
    counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
    return top_n_rows(
        counts, [F.desc("occurrences"), "word"], limit, "word_rank"
    ).select("word", "word_rank", "occurrences")


def exact_sample(df: DataFrame, size: int, total_rows: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the ``total_rows`` rows uniformly without replacement.

    Selects the rows with the smallest exponential arrival times. These are derived from a hash of the seed and row
    content, so the sample is independent of partitioning. Duplicate rows are grouped and their times generated in
    order, each as the minimum over the remaining copies. Times more than twelve standard deviations beyond the
    expected cutoff are pruned.
    """
    if total_rows <= size:
        return df
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).alias("_content")
    copies, copy_index = F.col("count"), F.col("copy")

    def add_margin(expected: Column) -> Column:
        return expected + 12 * F.sqrt(expected) + 72

    def draw_interarrival(index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "_content", index.cast("long")), 12
            )
            + 0.5
        ) / 2.0**52
        return -F.log(uniform) / (copies - index + 1)

    fraction = add_margin(F.lit(size)) / total_rows
    sample_counts = (
        df.groupBy(row_hash)
        .count()
        .filter(-F.expm1(-draw_interarrival(F.lit(1))) < fraction)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(copies, F.ceil(add_margin(copies * fraction)))
                )
            ),
        )
        .withColumn(
            "arrival",
            F.sum(draw_interarrival(copy_index)).over(
                Window.partitionBy("_content").orderBy(copy_index)
            ),
        )
        .orderBy("arrival")
        .limit(size)
        .groupBy("_content")
        .agg(F.count("*").cast("int").alias("_times"))
    )
    sampled = (
        df.select("*", row_hash)
        .join(F.broadcast(sample_counts), "_content")
        .dropDuplicates(["_content"])
    )
    return sampled.withColumn(
        "_times", F.explode(F.array_repeat(F.lit(0), "_times"))
    ).select(*df.columns)


def sampled_top_words(
    reviews: DataFrame,
    stop_words: Collection[str],
    size: int = 50_000,
    seed: int = 42,
    limit: int = 25,
) -> DataFrame:
    """Return the most frequent content words in a random sample of ``size`` reviews."""
    total_rows = reviews.count()
    sample = exact_sample(reviews.select("comment_text"), size, total_rows, seed)
    parallelism = reviews.sparkSession.sparkContext.defaultParallelism
    return top_words(sample.repartition(parallelism), stop_words, limit).select(
        "word_rank",
        "word",
        F.col("occurrences").alias("sample_count"),
        F.lit(min(size, total_rows)).cast("bigint").alias("sample_rows"),
    )


def frequent_terms(
    documents: DataFrame, support: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Return all terms with a relative document frequency of at least ``support``, and none below ``support - error``.

    Each Arrow batch emits only the terms whose count reaches ``error`` times the batch size. Counts are therefore
    underestimated by less than ``error`` times the total document count, and the long tail of rare terms is never
    shuffled.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["terms"].flatten())
            frequent = counts.filter(
                pc.greater_equal(counts.field("counts"), 0.999 * error * batch.num_rows)
            )
            yield pa.record_batch(frequent.flatten(), names=["term", "docs"])
            yield pa.record_batch(
                {
                    "term": pa.nulls(1, counts.field("values").type),
                    "docs": [batch.num_rows],
                }
            )

    partial_counts = documents.select("terms").mapInArrow(
        count_frequent_terms, "term string, docs bigint"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(F.sum("docs").alias("approx_docs"))
    )
    total_docs = (
        counts.filter(F.col("term").isNull()).agg(F.sum("approx_docs")).scalar()
    )
    return counts.filter(
        F.col("term").isNotNull()
        & (F.col("approx_docs") >= total_docs * (support - error))
    ).select(
        "term",
        F.size(F.split("term", " ")).alias("words_in_term"),
        "approx_docs",
        total_docs.alias("documents"),
    )
