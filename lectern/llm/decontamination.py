"""Detect benchmark contamination in training documents, tolerating token substitutions.

A spaced seed hashes only the tokens selected by a fixed mask, so it is unaffected by substitutions at the ignored
positions. A seed hit aligns a document with a benchmark item and is then verified against the surrounding tokens.

A hot seed shared by many items, such as one from a question template, would fan out each of its hits to all of them.
These hits are instead verified by hashing every window with every combination of ignored tokens, which bounds the cost
per hit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import document_key, alias_columns, text_or_empty
from lectern.llm.joining import join_lookup, prefilter_by_key
from lectern.operators.joins import lookup_join, unique_column_name
from lectern.session import materialize, scratch_scope


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed position and ``-`` an ignored one. The masks are validated to detect every such
    window. A hit is compared with at most ``max_contexts`` benchmark contexts; this affects performance, not results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")
    max_contexts: int = 256

    def __post_init__(self) -> None:
        if any(len(mask) > self.window for mask in self.masks):
            raise ValueError("A mask is longer than the window.")
        placements = [
            {shift + offset for offset in offsets}
            for mask, offsets in zip(self.masks, self.offsets)
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    @property
    def layouts(self) -> list[list[int]]:
        """All overlap layouts around a seed: a window's first and last positions, then those that must match."""
        seed_positions = {
            self.reach + offset for offset in set.intersection(*map(set, self.offsets))
        }
        layouts = []
        for start, shortfall in product(range(self.reach + 1), repeat=2):
            positions = set(range(start, start + self.window - shortfall))
            for ignored in combinations(
                sorted(positions - seed_positions),
                0 if shortfall else self.substitutions,
            ):
                layouts.append(
                    [start, max(positions), *sorted(positions.difference(ignored))]
                )
        return layouts


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per position and mask: the ``seed``, its context (``around``) and the text's token ``length``.

    Tokens are hashed and null-padded at both ends. ``around`` is only evaluated for rows that pass a downstream filter.
    """
    tokens = F.transform(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0),
        lambda word: F.xxhash64(word),
    )
    padding = F.array_repeat(F.lit(None).cast("long"), rule.reach)
    last_start = F.size("tokens") - rule.reach - rule.window
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *(
                F.get("tokens", F.col("start") + (rule.reach + offset))
                for offset in offsets
            ),
        )
        for mask_index, offsets in enumerate(rule.offsets)
    ]
    return (
        texts.withColumn("tokens", F.concat(padding, tokens, padding))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("seed", F.explode(F.array(*seeds)))
        .withColumn(
            "around", F.slice("tokens", F.col("start") + 1, rule.reach + rule.window)
        )
        .withColumn("length", F.size("tokens") - 2 * rule.reach)
        .drop("text", "tokens")
    )


def _max_matching_tokens(rule: OverlapRule) -> Column:
    """Return the maximum number of matching tokens in any window of ``width`` tokens around a hit.

    Only windows that lie within both texts count; the result is null if there are none.
    """

    def count_matches(start: Column) -> Column:
        return F.aggregate(
            F.slice("equal", start, F.col("width")), F.lit(0), lambda acc, x: acc + x
        )

    return F.array_max(
        F.transform(F.sequence(F.lit(1), F.lit(rule.reach + 1)), count_matches)
    )


def _compared(hits: DataFrame, contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each hit with every context of its seed and return the verified hits with the matching ``item_id``."""
    max_mismatches = F.when(
        F.col("width") == rule.window, rule.substitutions
    ).otherwise(0)
    return (
        lookup_join(
            hits, contexts.withColumnRenamed("around", "item_around"), ["seed"], "inner"
        )
        .withColumn(
            "equal",
            F.zip_with("around", "item_around", lambda x, y: (x == y).cast("int")),
        )
        .filter(_max_matching_tokens(rule) >= F.col("width") - max_mismatches)
        .select(*hits.columns, "item_id")
    )


def _generate_variants(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per seed and layout that fits within the text, with the window's ``span`` and ``variant`` hash."""
    first = F.col("layout")[0]
    last = F.col("layout")[1]
    required_tokens = F.transform(
        F.slice("layout", 3, rule.window), lambda position: F.get("around", position)
    )
    return (
        seeds.withColumn(
            "layout",
            F.explode(F.from_json(F.lit(str(rule.layouts)), "array<array<int>>")),
        )
        .filter(F.get("around", first).isNotNull() & F.get("around", last).isNotNull())
        .withColumns(
            {
                "span": last - first + 1,
                "variant": F.xxhash64("seed", "layout", required_tokens),
            }
        )
        .drop("layout")
    )


def _looked_up(hits: DataFrame, contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Find the same hits as :func:`_compared` by joining on variant hashes, using each one's smallest ``item_id``."""
    join_keys = ["seed", "variant"]
    item_variants = _generate_variants(contexts, rule).filter(
        F.col("span") == F.col("width")
    )
    lookup = materialize(
        item_variants.groupBy(*join_keys).agg(F.min("item_id").alias("item_id"))
    )
    probes = materialize(
        prefilter_by_key(
            _generate_variants(hits, rule), F.col("variant"), lookup.select("variant")
        )
    )
    return lookup_join(probes, lookup, join_keys, "inner").select(
        *hits.columns, "item_id"
    )


def _verify_hits(hits: DataFrame, contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify hits by direct comparison, or by variant lookup for seeds with more than ``max_contexts`` contexts."""
    hot_seeds = materialize(
        contexts.groupBy("seed")
        .count()
        .filter(F.col("count") > rule.max_contexts)
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return _compared(hits, contexts, rule)
    regular_inputs = (
        lookup_join(df, hot_seeds, ["seed"], "left_anti") for df in (hits, contexts)
    )
    hot_inputs = (
        lookup_join(df, hot_seeds, ["seed"], "left_semi") for df in (hits, contexts)
    )
    return _compared(*regular_inputs, rule).unionByName(_looked_up(*hot_inputs, rule))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the key and match details of each document that overlaps a ``benchmark`` item (``item_id``, ``text``).

    ``item_id`` is the smallest matching item ID, ``n_hits`` is the number of verified seed hits, and ``first_token``
    and ``last_token`` are the zero-based start positions of the first and last hits.

    Tokens are lowercased sequences of letters and digits, so case, punctuation and spacing are ignored. An item shorter
    than the window must match in full with no substitutions. Items with no text or shorter than every mask never match,
    as they are too short to distinguish from chance. Duplicate items count once.
    """
    key_columns = list(document_key())
    with scratch_scope() as keep:
        contexts = materialize(
            _extract_seeds(benchmark.select("item_id", "text"), rule)
            .groupBy(
                "seed", "around", F.least("length", F.lit(rule.window)).alias("width")
            )
            .agg(F.min("item_id").alias("item_id"))
        )
        document_seeds = _extract_seeds(
            documents.select(*alias_columns(document_key()), "text"), rule
        ).drop("length")
        hits = materialize(
            prefilter_by_key(document_seeds, F.col("seed"), contexts.select("seed"))
        )
        return keep(
            _verify_hits(hits, contexts, rule)
            .groupBy(*key_columns)
            .agg(
                F.min("item_id").alias("item_id"),
                F.count_distinct("start", "seed").alias("n_hits"),
                F.min("start").alias("first_token"),
                F.max("start").alias("last_token"),
            )
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and the match details from :func:`find_overlaps` to each document.

    For clean documents, ``n_hits`` is 0 and the other match columns are null.
    """
    joined = join_lookup(
        documents, document_key(), find_overlaps(documents, benchmark, rule)
    )
    return joined.withColumns(
        {
            "contaminated": F.col("n_hits").isNotNull(),
            "n_hits": F.coalesce("n_hits", F.lit(0)),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by :func:`find_overlaps` and return the rest unchanged."""
    hits_column = unique_column_name("hits", documents)
    overlaps = find_overlaps(documents, benchmark, rule).select(
        *document_key(), F.col("n_hits").alias(hits_column)
    )
    return (
        join_lookup(documents, document_key(), overlaps)
        .filter(F.col(hits_column).isNull())
        .drop(hits_column)
    )
