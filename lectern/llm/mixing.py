"""Mix data sources according to target weights, measured in words.

Each source is repeated for as many full epochs as fit its target. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): documents are selected in order of an exponential key divided by quality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import document_key, alias_columns, text_or_empty, split_words
from lectern.llm.joining import join_lookup
from lectern.llm.running_totals import with_exclusive_running_total
from lectern.operators.joins import unique_column_name
from lectern.operators.ranking import with_global_rank
from lectern.session import materialize, scratch_scope

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""

_MIN_QUALITY = 1e-9


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_rank(sources, [F.asc_nulls_last("source")], "rank")
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn(
            "weight", weights[((F.col("rank") - 1) % len(cycle)).cast("int")]
        ).drop("rank")

    return add_weights


def lexical_variety(text_words: Column) -> Column:
    """Compute Herdan's C, a score from 0 to 1 that is low for repetitive text and largely independent of length."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(text_words))), F.log1p(F.size(text_words))
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    A total of ``budget`` times the corpus word count is allocated by weight, capped at ``max_epochs`` per source.
    ``quality`` computes a document's sampling weight from its words or any of its columns. Documents with a null or
    non-positive quality are sampled last; sources with a null or non-positive weight are excluded.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    quality: Callable[[Column], Column] = lexical_variety
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and at least one epoch must be allowed."
            )


def _positive_or_default(value: Column, default: float) -> Column:
    return F.when((value > 0) & ~F.isnan(value), value).otherwise(default)


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its limit."""
    limit = F.col("source_size") * float(mixture.max_epochs)
    weight = _positive_or_default(F.col("weight"), 0.0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_budget = mixture.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0.0)
        )
        new_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(limit, weight * words_per_weight).alias("target"),
            )
        words_per_weight = new_words_per_weight


def _mix_key() -> dict[str, Column]:
    return {**document_key(), "source": F.col("source")}


def _compute_copy_counts(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the key, ``size``, ``source_size``, ``target`` and ``copies`` for each distinct document."""
    words_col = unique_column_name("words", documents)
    quality = _positive_or_default(
        mixture.quality(F.col(words_col)).cast("double"), _MIN_QUALITY
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), *document_key()), 12) + 0.5
    ) / float(1 << 52)
    with scratch_scope() as keep:
        candidates = materialize(
            documents.withColumn(words_col, split_words(text_or_empty()))
            .select(
                *alias_columns(_mix_key()),
                F.size(words_col).cast("long").alias("size"),
                quality.alias("quality"),
            )
            .groupBy(*_mix_key(), "size")
            .agg(
                F.sum("size").alias("total_size"),
                (-F.log(uniform) / F.max("quality")).alias("draw"),
            )
        )
        sources = candidates.groupBy("source").agg(
            F.sum("total_size").alias("source_size")
        )
        targets = _with_targets(materialize(mixture.weighting(sources)), mixture)
        cumulative = with_exclusive_running_total(
            candidates, "source", ["draw", *document_key()], "total_size", "before"
        )

        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        is_sampled = F.col("before") + F.col("total_size") / 2 < F.col(
            "target"
        ) - epochs * F.col("source_size")
        return keep(
            join_lookup(
                cumulative, {"source": F.col("source")}, targets, hot_keys=True
            ).select(
                *_mix_key(),
                "size",
                "source_size",
                "target",
                (epochs + is_sampled.cast("int")).cast("int").alias("copies"),
            )
        )


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    Documents are never split, so a source misses its target by at most half a document. Null is treated as a separate
    source. Duplicate rows (same id, text and source) all count and are sampled together; ties in the sampling key are
    broken by id. If every source reaches its limit, the remaining budget is unused.
    """
    return join_lookup(documents, _mix_key(), _compute_copy_counts(documents, mixture))


def mix_corpus(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus, repeating each document unchanged as many times as :func:`plan_mix` specifies."""
    copies_col = unique_column_name("copies", documents)
    copy_counts = _compute_copy_counts(documents, mixture).select(
        *_mix_key(), F.col("copies").alias(copies_col)
    )
    repeated = join_lookup(documents, _mix_key(), copy_counts).withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    )
    return repeated.drop(copies_col)
