"""Deduplicate lines that recur across documents, such as notices, licences and navigation text.

Only line fingerprints are sorted. The result is one small bitmap per document, which can be stored and applied to the
texts later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.columns import (
    WHITE_SPACE,
    document_key,
    fingerprint,
    lower_ascii,
    alias_columns,
    text_or_empty,
)
from lectern.llm.joining import join_lookup
from lectern.operators.joins import MAX_HOT_KEYS, unique_column_name
from lectern.session import materialize, scratch_scope

_WORD_BITS = 64
_LINE_KEY = ["line_hash", "line_check"]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and fingerprint of each normalised line of at least ``min_length``."""
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        documents.select(*alias_columns(document_key()), "text")
        .select(*document_key(), F.posexplode(_split_lines()).alias("position", "line"))
        .filter(F.length(stripped) >= min_length)
        .withColumn("line", lower_ascii(stripped))
        .withColumns(dict(zip(_LINE_KEY, fingerprint(F.col("line")).values())))
        .drop("line")
    )


def _find_hot_lines(occurrences: DataFrame, probe_share: float) -> DataFrame:
    """Return the first document and exact document count for up to ``MAX_HOT_KEYS`` of the most frequent lines.

    The lines are selected from a sample, which only affects how the sort is partitioned, never which lines are dropped.
    """
    sample_counts = (
        occurrences.sample(fraction=probe_share, seed=0).groupBy(*_LINE_KEY).count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return (
        occurrences.join(F.broadcast(hot_keys), _LINE_KEY, "left_semi")
        .groupBy(*_LINE_KEY)
        .agg(
            F.min("turn").alias("hot_first"),
            F.count_distinct(F.struct("turn")).alias("hot_documents"),
        )
    )


def _repeats(
    occurrences: DataFrame, hot_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences of lines found in at least ``min_documents`` documents, excluding each line's first document.

    Uses one sorted pass. Range partitioning may split a hot line between any two documents, but never splits other lines.
    """
    partition_cols = [*_LINE_KEY, "cut"]
    sort_cols = [F.asc_nulls_last("turn"), "position"]
    sorted_df = (
        occurrences.join(F.broadcast(hot_lines), _LINE_KEY, "left")
        .withColumn(
            "cut", F.when(F.col("hot_documents").isNotNull(), F.struct("turn", "hash"))
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
    )
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~F.lag(F.struct("turn")).over(window).eqNullSafe(F.struct("turn"))
    return (
        sorted_df.withColumns(
            {
                "first": F.coalesce("hot_first", F.first("turn").over(window)),
                "opens": is_new_document,
            }
        )
        .withColumn(
            "documents",
            F.coalesce("hot_documents", F.count_if("opens").over(unbounded_window)),
        )
        .filter(
            (F.col("documents") >= min_documents)
            & ~F.col("turn").eqNullSafe(F.col("first"))
        )
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    largest_id_first: bool = True,
    probe_share: float = 0.01,
) -> DataFrame:
    """Return the document key and a ``keep_bitmap`` of retained lines for each document with lines to drop.

    Texts are split on ``\\n``. Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. A normalised line
    of at least ``min_length`` code points that appears under at least ``min_documents`` ids is kept only in the first
    of those documents, which retains all its occurrences. Rows with the same id count as one document, as do all rows
    with a null id, which sort last.

    The bitmap is sparse, omitting words with every bit set: it maps ``n`` to the keep bits of lines ``64n`` to
    ``64n + 63`` only if at least one of them is dropped.
    """
    document_order = F.bitwise_not("doc_id") if largest_id_first else F.col("doc_id")
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    key_cols = list(document_key())
    with scratch_scope() as keep_result:
        occurrences = materialize(_line_occurrences(documents, min_length)).withColumn(
            "turn", document_order
        )
        hot_lines = materialize(_find_hot_lines(occurrences, probe_share))
        return keep_result(
            _repeats(occurrences, hot_lines, min_documents)
            .repartition(*key_cols)
            .groupBy(*key_cols, F.floor(F.col("position") / _WORD_BITS).alias("word"))
            .agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
            .groupBy(*key_cols)
            .agg(
                F.map_from_entries(
                    F.sort_array(F.collect_list(F.struct("word", "bits")))
                ).alias("keep_bitmap")
            )
        )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` using the bitmaps, and add ``n_lines`` (the original count) and ``n_dropped``.

    Null or empty text counts as one empty line. A document whose lines are all dropped is kept with empty text.
    """
    bitmap_col, lines_col, kept_lines_col = (
        unique_column_name(name, documents) for name in ("bitmap", "lines", "kept")
    )

    def filter_lines(bits: Column, word_index: Column) -> Column:
        lines = F.slice(lines_col, word_index * _WORD_BITS + 1, _WORD_BITS)
        return F.when(bits.isNull(), lines).otherwise(
            F.filter(lines, lambda _, index: F.getbit(bits, index) == 1)
        )

    word_indices = F.sequence(F.lit(0), F.floor((F.size(lines_col) - 1) / _WORD_BITS))
    bitmap_words = F.transform(
        word_indices, lambda word_index: F.try_element_at(bitmap_col, word_index)
    )
    output_cols = {
        "text": F.array_join(kept_lines_col, "\n"),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": (F.size(lines_col) - F.size(kept_lines_col)).cast("long"),
    }
    return (
        join_lookup(
            documents,
            document_key(),
            bitmaps.withColumnRenamed("keep_bitmap", bitmap_col),
        )
        .withColumn(lines_col, _split_lines())
        .withColumn(kept_lines_col, F.flatten(F.transform(bitmap_words, filter_lines)))
        .withColumns(output_cols)
        .drop(bitmap_col, lines_col, kept_lines_col)
    )
